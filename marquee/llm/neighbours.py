"""Approximate nearest neighbours by cosine, over a neighbour graph built with Spark joins.

NN-descent starts from neighbours found in blocks along random directions.  In
each round every vector meets the vectors that it is linked with, in either
direction, and passes them on to each other: neighbours of neighbours become
neighbours.  The rounds end when few links change.  A query walks the graph
greedily from its own vector: it keeps the best vectors seen so far and looks at
the neighbours of those not yet visited, until none is left.

Equal vectors share one node, so that many copies don't fill each other's lists.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

NEIGHBOURS = 20
#: Vectors that start together in a block, and directions in which they are sorted.
BLOCK = 256
DIRECTIONS = 4
#: Links of one vector that meet in one group; more are dealt over several groups.
MEETING = 64
#: Better neighbours that a vector takes from one meeting.
INTRODUCED = 8
#: The graph is done when a round changes less than this share of its links.
SETTLED = 0.05
#: Best vectors that a query keeps while it walks.
BEAM = 160

_LINKS = "node long, other long, score float"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, unit (float16 bytes) and embedding of every usable vector.

    Vectors that are NULL or zero, or that hold NULL, NaN or infinite parts, go.
    """
    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        found = []
        for value in values:
            v = np.asarray([] if value is None else value, dtype=np.float64)
            norm = np.sqrt(v @ v) if len(v) and np.isfinite(v).all() else 0.0
            found.append((v / norm).astype(np.float16).tobytes() if norm > 0 and np.isfinite(norm) else None)
        return pd.Series(found, dtype=object)

    return vectors.select(F.col("vec_id").cast("long"), "embedding", unit("embedding").alias("unit")).na.drop()


def _matrix(units: Iterable[bytes]) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), dtype=np.float16).reshape(len(units), -1).astype(np.float32)


def _best(ids: np.ndarray, matrix: np.ndarray, count: int) -> pd.DataFrame:
    """For each vector its ``count`` nearest of the others."""
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    count = min(count, len(ids) - 1)
    nearest = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    rows = np.repeat(np.arange(len(ids)), count)
    return pd.DataFrame({"node": ids[rows], "other": ids[nearest.ravel()], "score": scores[rows, nearest.ravel()]})


def _first_links(nodes: DataFrame, direction: int) -> DataFrame:
    """Nearest others within blocks of vectors that follow each other along a random direction."""
    @F.pandas_udf("float")
    def along(units: pd.Series) -> pd.Series:
        if not len(units):
            return pd.Series([], dtype="float32")
        matrix = _matrix(units)
        return pd.Series(matrix @ np.random.default_rng(direction).normal(size=matrix.shape[1]).astype(np.float32))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, matrix = batch["node"].to_numpy(), _matrix(batch["unit"]) if len(batch) else None
            for at in range(0, len(batch), BLOCK):
                if len(ids[at:at + BLOCK]) > 1:
                    yield _best(ids[at:at + BLOCK], matrix[at:at + BLOCK], NEIGHBOURS)

    placed = nodes.select("node", "unit", along("unit").alias("along"))
    return placed.repartitionByRange("along").sortWithinPartitions("along", "node").mapInPandas(blocks, _LINKS)


def _nearest_links(links: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return (links.groupBy("node", "other").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).drop("rank"))


def _introduced(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links between vectors that have a neighbour in common, where they better a vector's list."""
    both = links.select("node", "other").unionByName(
        links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    sizes = both.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("groups"))
    dealt = both.join(sizes, "node").withColumn("group", F.pmod(F.xxhash64("other"), F.col("groups")))
    worst = links.groupBy("node").agg(F.min("score").alias("worst"))
    met = (dealt.select(F.col("node").alias("host"), "group", F.col("other").alias("node"))
           .join(nodes.join(worst, "node"), "node")
           .groupBy("host", "group").agg(F.collect_list(F.struct("node", "unit", "worst")).alias("guests")))

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guests = batch.column("guests")
            ends = np.cumsum([0, *guests.value_lengths().to_numpy(zero_copy_only=False)])
            every = guests.flatten()
            ids, worst = (every.field(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            if not len(ids):
                continue
            matrix, found = _matrix(every.field(1).to_pylist()), []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                scores = matrix[a:b] @ matrix[a:b].T
                np.fill_diagonal(scores, -np.inf)
                if b - a > INTRODUCED:
                    least = np.partition(scores, b - a - INTRODUCED, axis=1)[:, b - a - INTRODUCED]
                    low = np.maximum(least - 1e-7, worst[a:b])
                else:
                    low = worst[a:b]
                i, j = np.nonzero(scores > low[:, None])
                found.append((ids[a + i], ids[a + j], scores[i, j]))
            node, other, score = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score)], ["node", "other", "score"])

    return met.select("guests").mapInArrow(introduce, _LINKS)


def neighbour_graph(nodes: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(node, other, score): the ``count`` nearest others found for each vector of ``nodes`` (node, unit)."""
    first = _first_links(nodes, 0)
    for direction in range(1, DIRECTIONS):
        first = first.unionByName(_first_links(nodes, direction))
    links = materialize(_nearest_links(first, count), "graph")
    total = links.count()
    while total:
        better = materialize(_nearest_links(links.unionByName(_introduced(links, nodes)), count), "graph")
        kept = better.join(links, ["node", "other"], "left_semi").count()
        total, links = better.count(), better
        if total - kept <= SETTLED * total:
            break
    return links


def walk(graph: DataFrame, nodes: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query, found): the nodes that each query of ``starts`` (query, node, unit) keeps at the end of its walk."""
    spark = nodes.sparkSession
    # Each node with its neighbours' vectors, so that one join serves a step.
    stops = materialize(
        graph.join(nodes.select(F.col("node").alias("other"), "unit"), "other")
        .groupBy("node").agg(F.collect_list(F.struct(F.col("other").alias("node"), "unit")).alias("near")), "stops")
    state = "query long, unit binary, found array<long>, scores array<float>, visited array<boolean>, next array<long>"
    current = materialize(starts.select(
        "query", "unit", F.array("node").alias("found"), F.array(F.lit(1.0).cast("float")).alias("scores"),
        F.array(F.lit(True)).alias("visited"), F.array("node").alias("next")), "walk")

    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        seen = {n: (s, v) for n, s, v in zip(row["found"], row["scores"], row["visited"], strict=True)}
        near = {x["node"]: x["unit"] for stops_ in rows["near"] if stops_ is not None for x in stops_
                if x["node"] not in seen}
        if near:
            query = np.frombuffer(row["unit"], dtype=np.float16).astype(np.float32)
            scores = _matrix(list(near.values())) @ query
            seen.update((n, (s, False)) for n, s in zip(near, scores, strict=True))
        best = sorted(((s, n, v) for n, (s, v) in seen.items()), key=lambda x: (-x[0], x[1]))[:beam]
        # Half of the beam at a time keeps the number of steps low.
        ahead = [n for _, n, v in best if not v][:beam // 2]
        return pd.DataFrame([{
            "query": key[0], "unit": row["unit"], "found": [n for _, n, _ in best], "scores": [float(s) for s, _, _ in best],
            "visited": [bool(v) or n in ahead for _, n, v in best], "next": ahead}])

    finished = None
    while True:
        done = current.filter(F.size("next") == 0).select("query", "found")
        finished = done if finished is None else finished.unionByName(done)
        open_ = current.filter(F.size("next") > 0)
        if open_.limit(1).count() == 0:
            return finished
        visits = open_.select("*", F.explode("next").alias("node")).join(stops, "node", "left").drop("node", "next")
        current = materialize(visits.groupBy("query").applyInPandas(step, state), "walk")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest other vectors found for each query.

    ``vectors`` has vec_id and embedding, ``queries`` the vec_id of rows to search
    for.  ``score`` is the cosine of the original vectors in double precision; ties
    go to the smaller vec_id.  Unusable vectors (see :func:`unit_vectors`) take no
    part, neither as queries nor as results.  Rows that share a vec_id count once,
    and other columns are ignored.
    """
    usable = materialize(unit_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    of_node = Window.partitionBy("unit").orderBy("vec_id")
    # Of equal vectors only the first k + 1 can be in a result.
    copies = materialize(usable.select("vec_id", "unit", "embedding", F.row_number().over(of_node).alias("copy"))
                         .filter(F.col("copy") <= k + 1), "copies")
    firsts = usable.groupBy("unit").agg(F.min("vec_id").alias("node"))
    nodes = materialize(firsts.select("node", "unit"), "nodes")
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    starts = materialize(asked.join(firsts, "unit").select(F.col("vec_id").alias("query"), "node", "unit"), "starts")
    found = walk(neighbour_graph(nodes), nodes, starts)
    members = copies.join(firsts, "unit").select("node", "vec_id", "embedding")
    pairs = (found.select("query", F.explode("found").alias("node")).join(members, "node")
             .filter(F.col("vec_id") != F.col("query"))
             .join(asked.select(F.col("vec_id").alias("query"), F.col("embedding").alias("asked")), "query"))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [(np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)) for x, y in zip(a, b, strict=True)]
        return pd.Series([float(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y))) for x, y in rows], dtype="float64")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("query", "vec_id", cosine("asked", "embedding").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of the folder."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
