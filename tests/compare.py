"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("movie_docs", "movie_feed", "landing_json")


def data_dir(scale: str) -> str:
    """Folder of one scale of the landing tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def canonical(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        if hasattr(value, "asDict"):
            return tuple(canonical(v) for v in value)
        return ("[", *[canonical(v) for v in value])
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Describe how a Spark result differs from the SQL result (empty when equal)."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(sql, folder)
    problems = []
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        problems.append(f"columns differ: {s_names} vs {d_names}")
        return problems
    left = sorted((tuple(canonical(v) for v in r) for r in s_rows), key=repr)
    right = sorted((tuple(canonical(v) for v in r) for r in d_rows), key=repr)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    from collections import Counter
    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:limit]
    only_sql = list((rc - lc).elements())[:limit]
    if only_spark or only_sql:
        problems.append(f"only in spark: {only_spark}")
        problems.append(f"only in sql: {only_sql}")
    return problems
