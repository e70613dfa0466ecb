"""The movie record: its schema, field list and column-level rules.

Every rule here is a plain Column expression so that it stays inside Spark's
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 record fields in schema order.  The order matters:
# it is the sort order of a whole record, which decides the surrogate keys.
RECORD_FIELDS = [
    "BackdropUrl", "Budget", "CreatedBy", "CreatedDate", "Id", "ImdbUrl",
    "OriginalLanguage", "Overview", "PosterUrl", "Price", "ReleaseDate",
    "Revenue", "RunTime", "Tagline", "Title", "TmdbUrl", "UpdatedBy",
    "UpdatedDate", "genres",
]

GENRE_TYPE = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
])

RECORD_TYPE = StructType([
    StructField("BackdropUrl", StringType()),
    StructField("Budget", DoubleType()),
    StructField("CreatedBy", StringType()),
    StructField("CreatedDate", TimestampType()),
    StructField("Id", LongType()),
    StructField("ImdbUrl", StringType()),
    StructField("OriginalLanguage", StringType()),
    StructField("Overview", StringType()),
    StructField("PosterUrl", StringType()),
    StructField("Price", DoubleType()),
    StructField("ReleaseDate", TimestampType()),
    StructField("Revenue", DoubleType()),
    StructField("RunTime", LongType()),
    StructField("Tagline", StringType()),
    StructField("Title", StringType()),
    StructField("TmdbUrl", StringType()),
    StructField("UpdatedBy", StringType()),
    StructField("UpdatedDate", TimestampType()),
    StructField("genres", ArrayType(GENRE_TYPE)),
])

# A landed document: {"movie": [record, ...]}.
DOCUMENT_TYPE = StructType([StructField("movie", ArrayType(RECORD_TYPE))])

STRING_FIELDS = [f.name for f in RECORD_TYPE.fields if isinstance(f.dataType, StringType)]

# Quality rule thresholds: a runtime must not be negative and a budget must
# reach one million; a low budget is raised to exactly that floor.
RUNTIME_FLOOR = 0
BUDGET_FLOOR = 1000000.0

# Load status values kept in bronze, and the duplicate flags.
STATUS_NEW = "new"
STATUS_LOADED = "loaded"
STATUS_QUARANTINED = "quarantined"
DUP_DUPLICATED = "duplicated"
DUP_UNIQUE = "non_duplicated"


def record_columns(struct_col: str = "movie") -> list[Column]:
    """The 19 fields of a record struct column as top-level columns."""
    return [F.col(struct_col).getField(name).alias(name) for name in RECORD_FIELDS]


def record_struct(prefix: str | None = None) -> Column:
    """Rebuild the record struct from 19 top-level (or prefixed) columns."""
    cols = [F.col(f"{prefix}.{n}" if prefix else n).alias(n) for n in RECORD_FIELDS]
    return F.struct(*cols)


def null_as_empty_record(col: Column) -> Column:
    """Treat a NULL record as the record whose 19 fields are all NULL."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_TYPE.fields])
    return F.coalesce(col, empty)


def runtime_split(runtime: Column) -> Column:
    """'clean' (zero included), 'quarantine' for negatives, 'unclassified' for NULL."""
    return (F.when(runtime >= RUNTIME_FLOOR, F.lit("clean"))
            .when(runtime < RUNTIME_FLOOR, F.lit("quarantine"))
            .otherwise(F.lit("unclassified")))


def budget_split(budget: Column) -> Column:
    """'clean' at or above the floor, 'quarantine' below it, 'unclassified' for NULL."""
    return (F.when(budget >= BUDGET_FLOOR, F.lit("clean"))
            .when(budget < BUDGET_FLOOR, F.lit("quarantine"))
            .otherwise(F.lit("unclassified")))


def repaired_runtime(runtime: Column) -> Column:
    """A negative runtime is a sign error: take its absolute value."""
    return F.abs(runtime)


def repaired_budget(budget: Column) -> Column:
    """Raise a budget below the floor to the floor; NULL stays NULL.

    ``greatest`` is not used because it would turn NULL into the floor.
    """
    return F.when(budget < BUDGET_FLOOR, F.lit(BUDGET_FLOOR)).otherwise(budget)


def passes_both_rules(runtime: Column, budget: Column) -> Column:
    """The draft silver gate: both rules pass; a NULL in either field fails."""
    return F.coalesce((runtime >= RUNTIME_FLOOR) & (budget >= BUDGET_FLOOR), F.lit(False))


def load_status(runtime: Column) -> Column:
    """Bronze status after the silver load: loaded, quarantined, or still new."""
    return (F.when(runtime >= RUNTIME_FLOOR, F.lit(STATUS_LOADED))
            .when(runtime < RUNTIME_FLOOR, F.lit(STATUS_QUARANTINED))
            .otherwise(F.lit(STATUS_NEW)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))
