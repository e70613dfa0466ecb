"""Small hand-made landing tables for edge-case tests.

The movie documents below are made up for the tests; they exercise rule
boundaries, NULL fields, exact copies, reordered genre arrays, blank genre
names and an empty document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from marquee.functions.record import RECORD_FIELDS, RECORD_TYPE

DOCS_TYPE = StructType([
    StructField("doc_id", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("landed_at", TimestampType(), False),
    StructField("movie", ArrayType(RECORD_TYPE)),
])


def record(**fields) -> dict:
    """A record with every field not given set to NULL."""
    unknown = set(fields) - set(RECORD_FIELDS)
    assert not unknown, unknown
    return {name: fields.get(name) for name in RECORD_FIELDS}


def g(gid, name):
    return {"id": gid, "name": name}


EDGE_A = [
    record(Id=1, Budget=5000000.0, RunTime=120, OriginalLanguage="en", genres=[g(1, "Action"), g(2, "Drama")]),
    record(Id=2, Budget=999999.0, RunTime=-90, OriginalLanguage="en", genres=[g(2, "Drama"), g(9, "")]),
    record(Id=3, Budget=1000000.0, RunTime=0, OriginalLanguage="fr", genres=[]),
    record(Id=4, RunTime=100),
    record(Id=5, Budget=2000000.0, OriginalLanguage="de", genres=[g(3, None), g(4, " ")]),
]
EDGE_B = [
    record(Id=1, Budget=5000000.0, RunTime=120, OriginalLanguage="en", genres=[g(1, "Action"), g(2, "Drama")]),
    record(Id=1, Budget=5000000.0, RunTime=120, OriginalLanguage="en", genres=[g(2, "Drama"), g(1, "Action")]),
    record(Id=6, Budget=0.0, RunTime=80, OriginalLanguage="ja", genres=[g(1, "Adventure")]),
]

LANDED = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)


def edge_docs(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "landing/movies/2026/02/01/a.json", LANDED, EDGE_A),
        (2, "landing/movies/2026/02/01/b.json", LANDED + dt.timedelta(hours=1), EDGE_B),
        (3, "landing/movies/2026/02/01/c.json", LANDED + dt.timedelta(hours=2), []),
    ]
    return spark.createDataFrame(rows, DOCS_TYPE)
