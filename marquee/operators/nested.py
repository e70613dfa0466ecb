"""Nested-data helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The struct column itself and each of its fields, one level deep, after the kept columns."""
    return df.select(*keep, F.col(column), F.col(f"{column}.*"))
