"""Work on tables that are already loaded: reloads, backfills, dimension refreshes and compaction.

Every step leaves the tables so that a stopped run can simply be started again.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import (
    RECORD_FIELDS,
    STATUS_LOADED,
    STATUS_NEW,
    STATUS_QUARANTINED,
    record_columns,
    repaired_budget,
    repaired_runtime,
    utc_date,
)
from marquee.operators.dimensions import genre_lookup, movie_genre_junction
from marquee.operators.duplicates import join_per_key
from marquee.operators.keys import dense_keys, max_key
from marquee.operators.storage import VersionedTable
from marquee.plans.load_jobs import DEFAULT_CUT, full_load_lake, landed_records, new_lake, update_status
from marquee.plans.pipeline import (
    GENRE,
    LANGUAGE,
    MOVIE_GENRE,
    PARTITION,
    SILVER,
    SILVER_COLUMNS,
    MovieLake,
    flatten_bronze,
    ingest_date,
    load_bronze_to_silver,
    load_raw_to_bronze,
    publish_dimension_tables,
    published_dimensions,
)
from marquee.session import materialize
from marquee.sources.tables import read_table

FIRST_INGEST = datetime(2026, 7, 1, tzinfo=timezone.utc)
SECOND_INGEST = datetime(2026, 7, 1, 12, tzinfo=timezone.utc)
RELOAD_INGEST = datetime(2026, 7, 2, tzinfo=timezone.utc)
#: Size that a partition's data files should have.
FILE_BYTES = 128 << 20


# --- reloading a batch ---------------------------------------------------------------------

def _keep(table: VersionedTable, rows: DataFrame, day: object) -> None:
    """Leave only ``rows`` in one ingest date of a table."""
    table.replace_partitions(rows, [] if rows.limit(1).count() else [day])


def withdraw_batch(lake: MovieLake, ingest_time: datetime) -> None:
    """Take the rows of one ingest time out of silver, then out of bronze.

    Bronze tells which silver rows belong to the batch, so it is changed last.
    Other batches of the same ingest date stay, as do all files of other dates.
    """
    day = ingest_date(ingest_time)
    of_day = lake.bronze.read().filter(F.col(PARTITION) == day)
    of_batch = F.col("ingesttime") == F.lit(ingest_time).cast("timestamp")
    keys = of_day.filter(of_batch).select("surrogateKEY")
    low, high, size = keys.agg(F.min("surrogateKEY"), F.max("surrogateKEY"), F.count_distinct("surrogateKEY")).first()
    if not size:
        return
    if lake.silver.exists():
        rows = lake.silver.read().filter(F.col(PARTITION) == day)
        # A load numbers its batch without gaps, so the range of keys tells its rows without a shuffle.
        rest = (rows.filter(~F.col("surrogateKEY").between(low, high)) if size == high - low + 1
                else rows.join(keys, "surrogateKEY", "left_anti"))
        _keep(lake.silver, rest.select(*SILVER_COLUMNS), day)
        lake.register(SILVER)
    _keep(lake.bronze, of_day.filter(~of_batch), day)
    lake.register("bronze")


def reload_batch(lake: MovieLake, records: DataFrame, old: datetime, new: datetime) -> None:
    """Load a batch's documents again under a new ingest time, in place of its old rows.

    The new rows come first, so keys that were given out are never used again.
    """
    load_raw_to_bronze(lake, records, new)
    withdraw_batch(lake, old)
    load_bronze_to_silver(lake)


def batch_reload(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT, first: datetime = FIRST_INGEST,
                 second: datetime = SECOND_INGEST, again: datetime = RELOAD_INGEST) -> DataFrame:
    """Bronze after two batches, split by landing time, of which the first was loaded again."""
    lake = new_lake(spark, "batch_reload")
    records = landed_records(spark, sf_dir)
    early = records.filter(F.col("landed_at") < F.lit(cut))
    for batch, ingest_time in ((early, first), (records.filter(F.col("landed_at") >= F.lit(cut)), second)):
        load_raw_to_bronze(lake, batch, ingest_time)
        load_bronze_to_silver(lake)
    reload_batch(lake, early, first, again)
    return flatten_bronze(lake.bronze.read())


# --- history of loads -------------------------------------------------------------------------

def half_month_ingest(landed_at: Column) -> Column:
    """When a document loads: at the start of the next month if it landed by the 15th, else at noon of that day."""
    hours = F.when(F.dayofmonth(landed_at) > 15, 12).otherwise(0)
    return F.date_trunc("month", landed_at) + F.make_ym_interval(F.lit(0), F.lit(1)) + F.make_dt_interval(F.lit(0), hours)


def batch_counts(lake: MovieLake, batches: DataFrame) -> DataFrame:
    """For each ingest time in ``batches``: its bronze rows, and how many are in silver, were quarantined or are still new."""
    loaded = lake.silver.read().select(PARTITION, "surrogateKEY").withColumn("loaded", F.lit(1))
    counts = (lake.bronze.read().select(PARTITION, "surrogateKEY", "ingesttime", "status")
              .join(loaded, [PARTITION, "surrogateKEY"], "left").groupBy("ingesttime").agg(
                  F.count(F.lit(1)).alias("bronze_rows"), F.count("loaded").alias("silver_rows"),
                  F.count_if(F.col("status") == STATUS_QUARANTINED).alias("quarantined_rows"),
                  F.count_if(F.col("status") == STATUS_NEW).alias("new_rows")))
    return batches.join(counts, "ingesttime", "left").na.fill(0).select(
        utc_date(F.col("ingesttime")).alias(PARTITION), "ingesttime", "bronze_rows", "silver_rows", "quarantined_rows", "new_rows")


def load_batch_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of each batch after loading the landed documents by half months."""
    lake = new_lake(spark, "load_batch_history")
    records = landed_records(spark, sf_dir)
    docs = read_table(spark, sf_dir, "movie_docs")
    batches = materialize(docs.select(half_month_ingest(F.col("landed_at")).alias("ingesttime")).distinct(), "batches")
    for micros, in batches.select(F.unix_micros("ingesttime")).orderBy("ingesttime").collect():  # two for each month
        ingest_time = datetime.fromtimestamp(micros / 1e6, tz=timezone.utc)
        batch = records.filter(half_month_ingest(F.col("landed_at")) == F.lit(ingest_time))
        if batch.limit(1).count():
            load_raw_to_bronze(lake, batch, ingest_time)
            load_bronze_to_silver(lake)
    return batch_counts(lake, batches)


# --- runtimes from other records of a movie ---------------------------------------------------

def backfill_runtimes(lake: MovieLake) -> DataFrame:
    """Load bronze rows without a runtime, with that of the same movie's newest record that has one.

    Returns surrogateKEY, Id, filled_runtime and status for every row that was still new.
    """
    bronze = lake.bronze.read()
    record = ["surrogateKEY", F.col("movie.Id").alias("Id"), F.col("movie.RunTime").alias("runtime"),
              F.col("movie.UpdatedDate").alias("updated")]
    waiting = bronze.filter((F.col("status") == STATUS_NEW) & F.col("movie.RunTime").isNull()).select("surrogateKEY", F.col("movie.Id").alias("Id"))
    donors = (bronze.select(*record).filter(F.col("Id").isNotNull() & F.col("runtime").isNotNull())
              .groupBy(F.col("Id").alias("__key"))
              .agg(F.max_by(repaired_runtime(F.col("runtime")), F.struct("updated", -F.col("surrogateKEY"))).alias("filled_runtime")))
    filled = materialize(join_per_key(waiting, "Id", donors), "filled-runtimes")
    found = filled.filter(F.col("filled_runtime").isNotNull()).select("surrogateKEY", "filled_runtime")

    values = {"RunTime": F.col("filled_runtime"), "Budget": repaired_budget(F.col("movie.Budget"))}
    fields = [values[n].alias(n) if n in values else c for n, c in zip(RECORD_FIELDS, record_columns("movie"), strict=True)]
    rows = bronze.join(found, "surrogateKEY").select("surrogateKEY", PARTITION, *fields)
    # A run that stopped before the status was set has left its rows in silver.
    lake.silver.append(rows.join(lake.silver.read().select("surrogateKEY"), "surrogateKEY", "left_anti").select(*SILVER_COLUMNS))
    lake.register(SILVER)
    update_status(lake, found.select("surrogateKEY", F.lit(STATUS_LOADED).alias("status")))
    status = F.when(F.col("filled_runtime").isNull(), STATUS_NEW).otherwise(STATUS_LOADED)
    return filled.select("surrogateKEY", "Id", "filled_runtime", status.alias("status"))


def runtime_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze rows that a full load left as new, with the runtime that other records gave them."""
    return backfill_runtimes(full_load_lake(spark, sf_dir))


# --- dimensions after a further batch -------------------------------------------------------------

def refresh_dimension_tables(lake: MovieLake, records: DataFrame) -> DataFrame:
    """Add what ``records`` bring to the published dimensions; rows and numbers given out stay.

    Each batch is added once: the junction has a row for every genre of every record.
    """
    genre, junction, language = lake.genre.read(), lake.movie_genre.read(), lake.language.read()
    lake.genre.append(genre_lookup(records).select(*genre.columns).subtract(genre))
    names = records.select(F.col("movie.OriginalLanguage").alias("name")).distinct().subtract(language.select("name"))
    numbered = dense_keys(names, [F.col("name").asc_nulls_first()], "language_id", max_key(language, "language_id"))
    lake.language.append(numbered.select(*language.columns))
    lake.movie_genre.append(movie_genre_junction(records, start=max_key(junction, "moviegenre_id")).select(*junction.columns))
    for name in (GENRE, MOVIE_GENRE, LANGUAGE):
        lake.register(name)
    return published_dimensions(lake)


def dimension_refresh(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """The dimensions of the documents that landed before the cut, refreshed with the later ones."""
    lake = new_lake(spark, "dimension_refresh")
    records = landed_records(spark, sf_dir)
    load_raw_to_bronze(lake, records.filter(F.col("landed_at") < F.lit(cut)))
    publish_dimension_tables(lake)
    return refresh_dimension_tables(lake, records.filter(F.col("landed_at") >= F.lit(cut)))


# --- compaction ------------------------------------------------------------------------------------

def partition_files(table: VersionedTable) -> DataFrame:
    """Number and total size of the data files of each partition; the files aren't opened."""
    spark = table.spark
    places = list(table.partitions().values())
    if not places:
        return spark.createDataFrame([], "partition string, files long, bytes long")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(places)
    return (files.groupBy(F.element_at(F.split("path", "/"), -2).alias("partition"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def compact_partitions(table: VersionedTable, name: str, database: str, spread: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each partition, and point the table's name at the merged ones.

    A partition gets one file for every started ``file_bytes`` that its files hold;
    one that has no more files than that isn't written.  ``spread`` is a column whose
    values deal the rows of a large partition over its files.  Returns the partition column,
    row_count (read through the name), files_before and files_after.
    """
    column, spark = table.partition_column, table.spark
    before = partition_files(table).collect()  # one row per partition
    wanted = {r.partition: math.ceil(r.bytes / file_bytes) for r in before}
    merge = [(r.partition, wanted[r.partition]) for r in before if r.files > wanted[r.partition]]
    if merge:
        sizes = spark.createDataFrame(merge, "__partition string, __files int")
        folder = F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        rows = table.read().join(F.broadcast(sizes), folder == F.col("__partition"))
        dealt = rows.withColumn("__file", F.pmod(F.xxhash64(spread), F.col("__files"))).repartition("__partition", "__file")
        table.replace_partitions(dealt.drop("__partition", "__files", "__file"))
    table.register(name, database)
    after = partition_files(table).select("partition", F.col("files").alias("files_after"))
    counts = spark.table(f"`{database}`.`{name}`").groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    counts = counts.withColumn("partition", F.concat(F.lit(f"{column}="), F.coalesce(
        F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))))
    old = spark.createDataFrame([(r.partition, r.files) for r in before], "partition string, files_before long")
    return counts.join(old, "partition").join(after, "partition").select(column, "row_count", "files_before", "files_after")
