"""The movie load: raw documents to bronze, silver, repairs, audit and dimensions.

Stages read the current version of each table, compute the new rows with
DataFrame operations, and write either an append or a new table version (see
:mod:`marquee.operators.storage`).  Every stage is safe to rerun: appends skip
keys already loaded and rewrites go to a fresh version folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import (
    BUDGET_FLOOR,
    DUP_DUPLICATED,
    RECORD_FIELDS,
    STATUS_LOADED,
    STATUS_NEW,
    STATUS_QUARANTINED,
    load_status,
    record_columns,
    repaired_budget,
    repaired_runtime,
)
from marquee.operators.dimensions import genre_lookup, language_lookup, movie_genre_junction
from marquee.operators.duplicates import duplicate_flag, with_group_count
from marquee.operators.keys import dense_keys, max_key
from marquee.operators.storage import VersionedTable, use_database

log = logging.getLogger(__name__)

# Catalog names of the published tables.
BRONZE = "bronze"
SILVER = "silver"
GENRE = "genre"
MOVIE_GENRE = "movieGenre"
LANGUAGE = "languageLookup"
PARTITION = "p_ingestdate"

DEFAULT_INGEST_TIME = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_DATABASE = "movies"

BRONZE_COLUMNS = ["surrogateKEY", "movie", "ingesttime", "status", PARTITION, "dup_status"]
SILVER_COLUMNS = ["surrogateKEY", PARTITION, *RECORD_FIELDS]


def ingest_date(ingest_time: datetime) -> date:
    """UTC calendar date of an ingest time."""
    if ingest_time.tzinfo is None:
        ingest_time = ingest_time.replace(tzinfo=timezone.utc)
    return ingest_time.astimezone(timezone.utc).date()


@dataclass
class MovieLake:
    """Locations and catalog names of the five tables of one movie catalog."""

    spark: SparkSession
    root: str
    database: str | None = DEFAULT_DATABASE
    report: dict = field(default_factory=dict)

    def __post_init__(self):
        root = self.root.rstrip("/")
        self.bronze = VersionedTable(self.spark, f"{root}/bronze", PARTITION)
        self.silver = VersionedTable(self.spark, f"{root}/silver", PARTITION)
        self.genre = VersionedTable(self.spark, f"{root}/genre")
        self.movie_genre = VersionedTable(self.spark, f"{root}/movie_genre")
        self.language = VersionedTable(self.spark, f"{root}/language")
        self.quarantine = VersionedTable(self.spark, f"{root}/quarantined_files")
        self.batches = VersionedTable(self.spark, f"{root}/loaded_batches")

    def tables(self) -> dict[str, VersionedTable]:
        return {BRONZE: self.bronze, SILVER: self.silver, GENRE: self.genre,
                MOVIE_GENRE: self.movie_genre, LANGUAGE: self.language}

    def register(self, name: str) -> None:
        """Bind one catalog name to its table's current version."""
        if self.database:
            use_database(self.spark, self.database)
        self.tables()[name].register(name, self.database)

    def register_all(self) -> None:
        for name, table in self.tables().items():
            if table.exists():
                self.register(name)


def flatten_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the record spread into its 19 fields."""
    return bronze.select("surrogateKEY", *record_columns("movie"), "ingesttime", "status", PARTITION, "dup_status")


def to_bronze_rows(records: DataFrame, ingest_time: datetime, start_key: int) -> DataFrame:
    """Key records in whole-record order and stamp them with ingest metadata."""
    keyed = dense_keys(records.select("movie"), [F.col("movie").asc_nulls_first()], "surrogateKEY", start_key,
                       rows=records.count())
    return keyed.select(
        "surrogateKEY",
        "movie",
        F.lit(ingest_time).cast("timestamp").alias("ingesttime"),
        F.lit(STATUS_NEW).alias("status"),
        F.lit(ingest_date(ingest_time)).alias(PARTITION),
        F.lit(None).cast("string").alias("dup_status"),
    )


def _is_finished(lake: MovieLake, ingest_time: datetime) -> bool:
    """Whether a batch with this ingest time was loaded to its end."""
    if not lake.batches.exists():
        return False
    return bool(lake.batches.read().filter(F.col("ingesttime") == F.lit(ingest_time).cast("timestamp")).limit(1).count())


def _dates(rows: DataFrame) -> list[date]:
    """The ingest dates of some bronze or silver rows; a load has one, so there are few."""
    return [r[0] for r in rows.select(PARTITION).distinct().collect()]


def load_raw_to_bronze(lake: MovieLake, records: DataFrame, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Append one batch of records to bronze with keys after the highest existing key.

    Each batch needs an ingest time of its own.  A batch that bronze already holds
    is not loaded again, and what an interrupted load left of it is replaced.  Other
    records under the time of an earlier batch raise a ValueError; bronze stays as it is.
    Whole records are compared, with NULLs in their places.
    """
    loaded, day = False, ingest_date(ingest_time)
    before = lake.bronze.read() if lake.bronze.exists() else None
    rest = None
    if before is not None:
        of_batch = F.col("ingesttime").eqNullSafe(F.lit(ingest_time).cast("timestamp"))
        held = before.filter((F.col(PARTITION) == day) & of_batch).select("movie")
        size = held.count()
        if size:
            others = held.exceptAll(records.select("movie")).limit(1).count()
            loaded = not others and size == records.count()
            if others or not loaded and _is_finished(lake, ingest_time):
                raise ValueError(f"bronze holds other records with the ingest time {ingest_time}: "
                                 "load this batch with a time of its own")
            before = before.filter(~of_batch)
            rest = before.filter(F.col(PARTITION) == day)
    if not loaded:
        batch = to_bronze_rows(records, ingest_time, max_key(before) if before is not None else 0)
        if rest is not None:
            lake.bronze.replace_partitions(rest.unionByName(batch))
        else:
            lake.bronze.append(batch)
        lake.batches.append(lake.spark.range(1).select(F.lit(ingest_time).cast("timestamp").alias("ingesttime")))
    lake.register(BRONZE)
    return lake.bronze.read()


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Flatten new bronze rows with a runtime; the runtime is repaired to its absolute value."""
    new = bronze.filter(F.col("status") == STATUS_NEW)
    judged = new.filter(F.col("movie.RunTime").isNotNull())
    cols = [repaired_runtime(c).alias("RunTime") if name == "RunTime" else c
            for name, c in zip(RECORD_FIELDS, record_columns("movie"))]
    return judged.select("surrogateKEY", PARTITION, *cols)


def append_new_to_silver(lake: MovieLake) -> None:
    """First half of the silver load: append new bronze rows not yet in silver.

    A silver row keeps its bronze row's ingest date, so only the silver
    partitions of dates that still have new bronze rows (one value per load
    batch) are read to find keys already loaded.
    """
    rows = silver_rows(lake.bronze.read())
    if lake.silver.exists():
        loaded_keys = (lake.silver.read().filter(F.col(PARTITION).isin(_dates(rows)))
                       .select(PARTITION, "surrogateKEY"))
        # Only a stopped load left such rows; without any, whole records needn't be shuffled to compare keys.
        if rows.select(PARTITION, "surrogateKEY").join(loaded_keys, [PARTITION, "surrogateKEY"], "left_semi").limit(1).count():
            rows = rows.join(loaded_keys, [PARTITION, "surrogateKEY"], "left_anti")
    lake.silver.append(rows.select(*SILVER_COLUMNS))
    lake.register(SILVER)


def _loaded_status(bronze: DataFrame) -> DataFrame:
    """Bronze with new rows' status set from their runtime (other rows unchanged).

    Every new row with a runtime is in silver once the silver append is done,
    and its status depends only on its own runtime, so the keyed update is a
    projection of bronze rather than a join back to silver.
    """
    status = F.when(F.col("status") == STATUS_NEW, load_status(F.col("movie.RunTime"))).otherwise(F.col("status"))
    return bronze.withColumn("status", status)


def _unmarked(bronze: DataFrame) -> DataFrame:
    """Rows whose status has to change after the silver load."""
    return bronze.filter((F.col("status") == STATUS_NEW) & F.col("movie.RunTime").isNotNull())


def _report_bronze(lake: MovieLake, **counts: Column) -> None:
    """Add counts of bronze rows to the report; only the columns that they need are read."""
    lake.report.update(lake.bronze.read().agg(*[c.alias(name) for name, c in counts.items()]).first().asDict())


def _report_status(lake: MovieLake) -> None:
    status = F.col("status")
    _report_bronze(lake, loaded=F.count_if(status == STATUS_LOADED), quarantined=F.count_if(status == STATUS_QUARANTINED),
                   unclassified=F.count_if(status == STATUS_NEW))


def mark_loaded_in_bronze(lake: MovieLake) -> None:
    """Second half of the silver load: set bronze status by each row's runtime.

    Only the ingest dates that hold such rows are written.
    """
    bronze = lake.bronze.read()
    dates = _dates(_unmarked(bronze))
    if dates:
        lake.bronze.replace_partitions(_loaded_status(bronze.filter(F.col(PARTITION).isin(dates))).select(*BRONZE_COLUMNS))
    _report_status(lake)
    lake.register(BRONZE)


def load_bronze_to_silver(lake: MovieLake) -> DataFrame:
    """Load new bronze rows into silver and record their status in bronze."""
    append_new_to_silver(lake)
    mark_loaded_in_bronze(lake)
    return lake.silver.read()


def repair_silver_budgets(lake: MovieLake) -> DataFrame:
    """Raise low budgets in silver, in one write of the ingest dates that have any."""
    silver = lake.silver.read()
    dates = _dates(silver.filter(F.col("Budget") < BUDGET_FLOOR))
    lake.report["budget_repaired"] = 0
    if dates:
        obs = Observation("budget_repair")
        repaired = silver.filter(F.col(PARTITION).isin(dates)).observe(
            obs, F.count_if(F.col("Budget") < BUDGET_FLOOR).alias("budget_repaired"))
        lake.silver.replace_partitions(
            repaired.withColumn("Budget", repaired_budget(F.col("Budget"))).select(*SILVER_COLUMNS))
        lake.report.update(obs.get)
    lake.register(SILVER)
    return lake.silver.read()


def _write_duplicate_flags(lake: MovieLake, bronze: DataFrame, dates: list[date]) -> None:
    """Write ``bronze`` with new duplicate flags on the given ingest dates and on those where a flag changes.

    Dates that were never audited need no comparison.  On others a row changes
    only if a later batch brought a copy of its record, or a withdrawn one took it away.
    """
    dates = {*dates, *_dates(bronze.filter(F.col("dup_status").isNull() & F.col("movie").isNotNull()))}
    flag = duplicate_flag(F.col("__copies"))
    counted = with_group_count(bronze, "movie", "__copies")
    audited = ~F.col(PARTITION).isin(dates)
    if bronze.filter(audited).limit(1).count():
        dates.update(_dates(counted.filter(audited & ~flag.eqNullSafe(F.col("dup_status")))))
    if dates:
        lake.bronze.replace_partitions(
            counted.filter(F.col(PARTITION).isin(dates)).withColumn("dup_status", flag).select(*BRONZE_COLUMNS))
    _report_bronze(lake, duplicate_rows=F.count_if(F.col("dup_status") == DUP_DUPLICATED))
    lake.register(BRONZE)


def audit_bronze_duplicates(lake: MovieLake) -> DataFrame:
    """Bring dup_status of every bronze row up to date; load status is left as it is."""
    _write_duplicate_flags(lake, lake.bronze.read(), [])
    return lake.bronze.read()


def mark_loaded_and_audit(lake: MovieLake) -> None:
    """The status update and the duplicate audit in one write of the ingest dates that change.

    The duplicate flag doesn't depend on the status, so the full load pays for one
    write of the new rows instead of two.  Run after the silver append, like
    :func:`mark_loaded_in_bronze`.
    """
    bronze = lake.bronze.read()
    _write_duplicate_flags(lake, _loaded_status(bronze), _dates(_unmarked(bronze)))
    _report_status(lake)


def publish_dimension_tables(lake: MovieLake) -> DataFrame:
    """Build the genre lookup, movie-genre junction and language lookup from all of bronze."""
    bronze = lake.bronze.read()
    lake.genre.replace(genre_lookup(bronze))
    lake.movie_genre.replace(movie_genre_junction(bronze))
    lake.language.replace(language_lookup(bronze))
    for name in (GENRE, MOVIE_GENRE, LANGUAGE):
        lake.register(name)
    return published_dimensions(lake)


def published_dimensions(lake: MovieLake) -> DataFrame:
    """The three published tables as one tagged table."""
    null_long = F.lit(None).cast("long")
    null_str = F.lit(None).cast("string")
    genre = lake.genre.read().select(
        F.lit(GENRE).alias("table_name"), F.col("id").alias("row_id"), "name",
        null_long.alias("movie_id"), null_long.alias("genre_id"))
    junction = lake.movie_genre.read().select(
        F.lit(MOVIE_GENRE).alias("table_name"), F.col("moviegenre_id").alias("row_id"), null_str.alias("name"),
        "movie_id", "genre_id")
    language = lake.language.read().select(
        F.lit(LANGUAGE).alias("table_name"), F.col("language_id").alias("row_id"), "name",
        null_long.alias("movie_id"), null_long.alias("genre_id"))
    return genre.unionByName(junction).unionByName(language)


def run_full_load(lake: MovieLake, records: DataFrame, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """All five stages in order; returns the final bronze table, flattened.

    ``lake.report`` receives the counts of loaded, quarantined, unclassified,
    budget-repaired and duplicate rows.
    """
    load_raw_to_bronze(lake, records, ingest_time)
    append_new_to_silver(lake)
    mark_loaded_and_audit(lake)
    repair_silver_budgets(lake)
    publish_dimension_tables(lake)
    log.info("movie load counts: %s", lake.report)
    return flatten_bronze(lake.bronze.read())
