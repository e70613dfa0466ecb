"""Row updates expressed as joins, for tables without a MERGE statement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousSourceError(ValueError):
    """A merge source holds several rows for one target key."""


def assert_unique_keys(source: DataFrame, key: str | Sequence[str]) -> None:
    """Fail when any key value occurs more than once in ``source``."""
    keys = [key] if isinstance(key, str) else list(key)
    repeated = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise AmbiguousSourceError(f"merge source has several rows for key {repeated[0][:len(keys)]}")


def update_matched(target: DataFrame, source: DataFrame, key: str, column: str,
                   source_column: str | None = None) -> DataFrame:
    """Set ``column`` from ``source`` on target rows whose ``key`` matches.

    Unmatched rows keep their value; no row is inserted or deleted.  A source
    with two rows for one key is rejected before anything is computed.
    """
    source_column = source_column or column
    assert_unique_keys(source, key)
    updates = source.select(F.col(key), F.col(source_column).alias("__new"), F.lit(True).alias("__matched"))
    joined = target.join(updates, key, "left")
    updated = joined.withColumn(
        column, F.when(F.col("__matched"), F.col("__new")).otherwise(F.col(column)))
    return updated.select(*target.columns)


def latest_per_key(rows: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row that is greatest under ``order`` (compared left to right).

    ``max_by`` over a struct of the ordering values is a mergeable aggregate, so
    a key that holds a large share of the rows is reduced on the map side.
    """
    rank = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)])
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(p) for p in payload]), rank).alias("__row"))
    return picked.select(key, *[F.col("__row").getField(p).alias(p) for p in payload])
