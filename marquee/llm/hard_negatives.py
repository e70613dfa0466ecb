"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

The score is the inner product.  The vectors are cut into blocks of neighbouring
rows, and each block becomes an R-tree, packed by sorting and tiling one
coordinate after the other.  A node's bounding box gives each coordinate's part of the
inner product as an interval, and their sums bound the scores inside.  A best-first
queue opens the box with the highest bound first, leaves out boxes outside the wanted
scores, and ends when no open box can reach the k-th best row found.

Anchors are searched in blocks too: every block of anchors meets every tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import GlobalOrder
from marquee.session import materialize

#: Rows of a tree, and anchors that are searched together.
BLOCK = 16_384
LEAF = 128
FAN = 8
#: Steps of one unit in which components count, which makes scores whole numbers.
SCALE = 256


def _packed(points: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing: the rows of each leaf."""
    pages, axes = -(-len(rows) // LEAF), points.shape[1] - axis
    if pages <= 1 or not axes:
        yield from np.split(rows, range(LEAF, len(rows), LEAF))
        return
    slabs = int(np.ceil(pages ** (1 / axes)))
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    size = LEAF * -(-pages // slabs)
    for at in range(0, len(rows), size):
        yield from _packed(points, rows[at:at + size], axis + 1)


class RTree:
    """Bounding boxes over labelled points, level by level from the leaves; a leaf has one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        leaves = [leaf for label in np.unique(labels) for leaf in _packed(points, np.flatnonzero(labels == label))]
        order = np.concatenate(leaves)
        self.ids, self.points = ids[order], points[order]
        starts = np.cumsum([0, *map(len, leaves)])
        self.spans = [starts]
        labels, low, high = labels[order], self.points, self.points
        bounds = (labels, labels, low, high)
        self.levels = []
        while True:
            least, most, low, high = bounds
            at = starts[:-1]
            bounds = (np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
                      np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))
            self.levels.append(bounds)
            if len(at) == 1:
                break
            starts = np.append(np.arange(0, len(at), FAN), len(at))
            self.spans.append(starts)

    def _scores(self, anchor: np.ndarray, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that each node's box allows."""
        _, _, low, high = self.levels[level]
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return low[nodes] @ plus + high[nodes] @ minus, high[nodes] @ plus + low[nodes] @ minus

    def best(self, anchor: np.ndarray, own: int, label: int, same: bool, low: int, high: int, k: int,
             seen: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        """(score, id) of the k best rows with ``low <= score <= high``, of the anchor's label or of others.

        ``seen`` keeps the scores of opened leaves for the anchor's next search.
        """
        found: list[tuple[int, int]] = []  # (score, -id), a heap with the worst row first
        queue = [(-high, len(self.levels), 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == k and -bound < found[0][0]:
                break
            if level:
                # The root's level has one node; others are opened by their span one level down.
                span = slice(0, 1) if level == len(self.levels) else slice(*self.spans[level][node:node + 2])
                least, most = (x[span] for x in self.levels[level - 1][:2])
                fits = (least <= label) & (label <= most) if same else (least != label) | (most != label)
                lowest, highest = self._scores(anchor, level - 1, span)
                fits &= (highest >= low) & (lowest <= high)
                for i in np.flatnonzero(fits).tolist():
                    heapq.heappush(queue, (-min(highest[i], high), level - 1, span.start + i))
                continue
            span = slice(*self.spans[0][node:node + 2])
            if node not in seen:
                seen[node] = self.points[span] @ anchor
            scores = seen[node]
            fits = (scores >= max(low, found[0][0]) if len(found) == k else scores >= low) & (scores <= high)
            for i in np.flatnonzero(fits).tolist():
                row = (int(scores[i]), -int(self.ids[span.start + i]))
                if row[1] == -own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, row)
                elif row > found[0]:
                    heapq.heapreplace(found, row)
        return [(score, -i) for score, i in found]


def _search(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """anchor_id, positive_id, rank, vec_id, score: the k best rows for every anchor and each of its score windows.

    ``rows`` and ``anchors`` carry the ``tile`` and ``pack`` in which they meet.
    """
    def search(_: tuple, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, part in rows.groupby(rows["vector"].str.len()) if len(anchors) else ():
            fitting = anchors[anchors["vector"].str.len() == size]
            if not len(fitting):
                continue
            points, wanted = np.stack(part["vector"]), np.stack(fitting["vector"])
            # Doubles hold whole numbers exactly up to 2^53; beyond that Python's integers do.
            largest = int(size) * max(map(int, (points.max(), -points.min()))) * max(map(int, (wanted.max(), -wanted.min())))
            kind = np.float64 if largest < 1 << 53 else object
            tree = RTree(part["vec_id"].to_numpy(), part["label"].to_numpy(), points.astype(kind))
            for anchor, (i, label, *windows) in zip(wanted.astype(kind), fitting[
                    ["vec_id", "label", "positives", "lows", "highs"]].itertuples(index=False, name=None), strict=True):
                seen: dict[int, np.ndarray] = {}
                for positive, low, high in zip(*windows, strict=True):
                    found += [(i, positive, vec_id, score) for score, vec_id in
                              tree.best(anchor, i, label, same, int(low), int(high), k, seen)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "vec_id", "score"])

    cells = (side.groupBy("tile", "pack") for side in (rows, anchors))
    found = next(cells).cogroup(next(cells)).applyInPandas(search, "anchor_id long, positive_id long, vec_id long, score long")
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def _blocks(n: int) -> int:
    return max(1, -(-n // BLOCK))


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` selects rows
    of it.  An anchor's positives are the rows of its label with the highest scores, and
    its negatives the rows of other labels that score at most as high as the positive and
    at least ``least_percent`` of it.  Ties go to the smaller vec_id.  Components count in
    whole steps of 1/256, rounded down.

    Rows without a vec_id, label or vector, and vectors that are empty or hold a NULL or
    non-finite component, take no part.  Of rows that share a vec_id the one with the smallest label and
    vector counts.  Vectors of different lengths aren't compared.  Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"),
                         whole.alias("vector")).alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    valid = materialize(valid.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                        .select("vec_id", "row.*", "is_anchor"), "labelled-vectors")

    # Of equal rows only the first ones can be among the best, and one more if the anchor is one of them.
    equal = Window.partitionBy("label", "vector").orderBy("vec_id")
    first = valid.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= max(n_positives + 1, n_negatives))
    order = GlobalOrder(first.select("vec_id", "label", "vector"), [
        F.size("vector"), F.col("label"), F.get("vector", F.lit(0)), F.col("vec_id")])
    anchors = valid.filter("is_anchor").select("vec_id", "label", "vector")
    tiles, packs = _blocks(order.rows.count()), _blocks(anchors.count())
    rows = order.numbered("number").select("vec_id", "label", "vector", F.floor((F.col("number") - 1) / BLOCK).alias("tile"))
    tile_labels = materialize(rows.select("tile", "label").distinct(), "tile-labels")
    rows = rows.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    anchors = anchors.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int"))

    every = {"positives": F.array(F.lit(None).cast("long")), "lows": F.array(F.lit(-(1 << 63))), "highs": F.array(F.lit((1 << 63) - 1))}
    positives = materialize(_search(rows, anchors.join(tile_labels, "label").withColumns(every), True, n_positives)
                            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                            "positives")
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
        F.struct("positive_id", "positive_score"))).alias("found"))
    windows = {"positives": F.col("found.positive_id"), "highs": F.col("found.positive_score"),
               "lows": F.transform("found.positive_score", lambda s: F.ceil(s * F.lit(least_percent).cast("decimal(3,0)") / 100))}
    asking = (anchors.join(listed, "vec_id").withColumns(windows).drop("found")
              .withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))))
    return _search(rows, asking, False, n_negatives).join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
