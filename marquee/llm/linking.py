"""Find links between items that share an index key, without listing all pairs of a group.

Near-duplicate searches index every item under several keys; two items can only
be linked if they share one.  :func:`meeting_groups` gathers the items of each
key into arrays of bounded size in which any two items of the key meet, however
many items a key has.  :func:`spanning_links` then links each array's items by a
spanning forest, which connects the same items as all their pairs would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of keys that is broadcast (8 bytes each); beyond it Spark shuffles.
BROADCAST_KEYS = 2_000_000


def join_keys(rows: DataFrame, keys: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with stored ``keys``; these are broadcast only if they are few enough."""
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if small else keys, on, how)


def meeting_groups(members: DataFrame, key: str, item: str, load: str, most: int, sides: bool = False) -> DataFrame:
    """Arrays ``members`` of items, at least two each, in which any two items of a key meet.

    ``members`` also has ``load``, the summed weight of the key's items.  A key
    heavier than ``most`` is dealt into blocks, and every two blocks meet in one
    array, so no array is much heavier than twice ``most``.  With ``sides`` the arrays
    hold structs of the item's block (``side``) and the ``item``: where two blocks meet,
    only pairs of both sides are new.
    """
    blocks = F.ceil(F.col(load) / F.lit(most)).cast("int")
    own = F.pmod(F.xxhash64(item), F.col("__blocks")).cast("int")
    dealt = (members.withColumn("__blocks", F.greatest(blocks, F.lit(1)))
             .withColumn("__own", own)
             .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))))
    # One grouping column: rows that lie together by key alone are dealt anew, so a heavy key's arrays spread out.
    meeting = F.struct(key, F.least("__own", "__other").alias("a"), F.greatest("__own", "__other").alias("b"))
    held = F.struct(F.col("__own").alias("side"), F.col(item).alias("item")) if sides else F.col(item)
    return (dealt.groupBy(meeting.alias("__meeting"))
            .agg(F.collect_set(held).alias("members")).filter(F.size("members") > 1).select("members"))


def spanning_links(groups: Sequence[np.ndarray],
                   near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the items of each group as all pairs accepted by ``near`` would.

    All groups advance together: in each round every group compares one item
    with those that it has not reached yet, so ``near`` gets long arrays.
    """
    waiting, reached = [g[1:] for g in groups], [[g[0]] for g in groups if len(g)]
    active = [i for i, g in enumerate(groups) if len(g) > 1]
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    while active:
        pivots = [reached[i].pop() for i in active]
        sizes = [len(waiting[i]) for i in active]
        a, b = np.repeat(pivots, sizes), np.concatenate([waiting[i] for i in active])
        hits = near(a, b)
        left.append(a[hits])
        right.append(b[hits])
        ends, still = np.cumsum(sizes), []
        for i, end, size in zip(active, ends, sizes, strict=True):
            hit = hits[end - size:end]
            if hit.any():
                reached[i].extend(waiting[i][hit])
                waiting[i] = waiting[i][~hit]
            if not reached[i] and len(waiting[i]):
                reached[i].append(waiting[i][0])
                waiting[i] = waiting[i][1:]
            if len(waiting[i]):
                still.append(i)
        active = still
    none = np.empty(0, dtype=np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)
