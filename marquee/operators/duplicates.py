"""Whole-record frequencies, duplicate flags and skew-safe per-key joins.

Records are compared as whole structs (NULL fields equal, arrays element by
element), never through a hash, because hashes can collide and Spark's hashes
skip NULLs.  Counting uses a grouped aggregation, which Spark pre-aggregates
on the map side, so one record copied millions of times costs one partial
count per task.

Bringing a per-key value back to its rows is a join on the key.  A key with a
huge number of rows would send all of them to one reducer, so the ``max_hot``
keys with the most rows are joined through a broadcast (at most ``max_hot``
rows, a bound that does not grow with the data), and only the remaining rows
are shuffled.  Any key outside that set holds at most ``1/max_hot`` of the
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.record import DUP_DUPLICATED, DUP_UNIQUE
from marquee.session import scratch_path

DEFAULT_MAX_HOT = 1000


def group_counts(df: DataFrame, key: str | Column, count_name: str = "copies") -> DataFrame:
    """One row per distinct non-NULL key value (column ``__key``) with its number of rows."""
    key_col = F.col(key) if isinstance(key, str) else key
    return (df.select(key_col.alias("__key")).filter(F.col("__key").isNotNull())
            .groupBy("__key").agg(F.count(F.lit(1)).alias(count_name)))


def hot_keys(counts: DataFrame, count_name: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """The (at most ``max_hot``) keys with the most rows, among keys with two or more rows.

    The small result is written once to the shared folder, so the joins that
    broadcast it do not each recompute the counts.
    """
    top = (counts.filter(F.col(count_name) >= 2)
           .orderBy(F.col(count_name).desc()).limit(max_hot).select("__key"))
    path = scratch_path(counts.sparkSession, "hot_keys")
    top.write.mode("overwrite").parquet(path)
    return counts.sparkSession.read.parquet(path)


def join_per_key(rows: DataFrame, key: str, table: DataFrame, counts: DataFrame | None = None,
                 max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Left-join ``rows`` to ``table`` (one row per key, key column ``__key``) without skew.

    ``counts`` (``__key``, ``__rows``) gives the rows per key; it is computed
    when not supplied.  Every input row appears once in the output, with the
    table's other columns (NULL when the key has no table row or is NULL).
    """
    if counts is None:
        counts = group_counts(rows, key, "__rows")
    hot = hot_keys(counts, counts.columns[1], max_hot)
    hot_table = table.join(F.broadcast(hot), "__key", "left_semi")
    marked = hot_table.withColumn("__hot", F.lit(True))
    probed = rows.join(F.broadcast(marked), rows[key] == marked["__key"], "left").drop("__key")
    hot_rows = probed.filter(F.col("__hot").isNotNull()).drop("__hot")
    cold = probed.filter(F.col("__hot").isNull()).drop("__hot", *[c for c in table.columns if c != "__key"])
    cold_table = table.join(F.broadcast(hot), "__key", "left_anti")
    cold_rows = cold.join(cold_table, cold[key] == cold_table["__key"], "left").drop("__key")
    return hot_rows.unionByName(cold_rows)


def with_group_count(df: DataFrame, key: str, count_name: str = "copies", max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Attach to every row the number of rows sharing its ``key`` value (NULL key: NULL)."""
    counts = group_counts(df, key, count_name)
    return join_per_key(df, key, counts, counts, max_hot)


def duplicate_flag(count: Column) -> Column:
    """'duplicated' for a record with two or more copies, 'non_duplicated' for one."""
    return F.when(count > 1, F.lit(DUP_DUPLICATED)).when(count == 1, F.lit(DUP_UNIQUE))
