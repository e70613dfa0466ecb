"""Runnable movie-load jobs: each takes a session and the folder of landing tables.

Every job writes its tables into a fresh folder under the session's shared
checkpoint root, runs the load stages of :mod:`marquee.plans.pipeline`, and
returns the table the job is about, read back from storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import (
    RECORD_FIELDS,
    STATUS_LOADED,
    STATUS_NEW,
    STATUS_QUARANTINED,
    passes_both_rules,
    record_columns,
    record_struct,
    utc_date,
)
from marquee.operators.duplicates import join_per_key
from marquee.operators.merge import update_matched
from marquee.operators.storage import save_table, use_database
from marquee.plans.pipeline import (
    BRONZE,
    BRONZE_COLUMNS,
    DEFAULT_INGEST_TIME,
    GENRE,
    LANGUAGE,
    MOVIE_GENRE,
    PARTITION,
    SILVER,
    SILVER_COLUMNS,
    MovieLake,
    append_new_to_silver,
    audit_bronze_duplicates,
    flatten_bronze,
    load_bronze_to_silver,
    load_raw_to_bronze,
    publish_dimension_tables,
    repair_silver_budgets,
    run_full_load,
)
from marquee.session import scratch_path, use_utc
from marquee.sources.tables import document_records, read_table

# Two-batch load: documents landed before the cut form the first batch.
DEFAULT_CUT = datetime(2026, 4, 1, tzinfo=timezone.utc)
DEFAULT_FIRST_INGEST = datetime(2026, 4, 1, 6, 0, 0, tzinfo=timezone.utc)
DEFAULT_SOURCE_LABEL = "movie_docs"


def landed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All records of the landed documents, whole."""
    return document_records(read_table(spark, sf_dir, "movie_docs"))


def new_lake(spark: SparkSession, purpose: str, database: str | None = None) -> MovieLake:
    """A fresh lake under the shared folder, in its own catalog database."""
    use_utc(spark)
    return MovieLake(spark, scratch_path(spark, purpose), database or f"movies_{uuid.uuid4().hex[:12]}")


def raw_to_bronze(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Load every landed record into bronze with a dense whole-record-ordered key."""
    lake = new_lake(spark, "raw_to_bronze")
    return flatten_bronze(load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time))


def bronze_to_silver(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Load new bronze rows with a runtime into silver; negative runtimes are repaired."""
    lake = new_lake(spark, "bronze_to_silver")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    return load_bronze_to_silver(lake).select(*SILVER_COLUMNS)


def silver_budget_repair(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Raise every silver budget below one million to one million, rewriting silver once."""
    lake = new_lake(spark, "silver_budget_repair")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    load_bronze_to_silver(lake)
    return repair_silver_budgets(lake).select(*SILVER_COLUMNS)


def bronze_duplicate_audit(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Flag every bronze row as duplicated or non_duplicated, keeping its load status."""
    lake = new_lake(spark, "bronze_duplicate_audit")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    load_bronze_to_silver(lake)
    return audit_bronze_duplicates(lake).select("surrogateKEY", "status", "dup_status")


def publish_dimensions(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Publish genre, movieGenre and languageLookup from all bronze records, as one tagged table."""
    lake = new_lake(spark, "publish_dimensions")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    return publish_dimension_tables(lake)


def full_load_lake(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME,
                   database: str | None = None) -> MovieLake:
    """Run the whole load into a fresh lake and return it."""
    lake = new_lake(spark, "full_movie_load", database)
    run_full_load(lake, landed_records(spark, sf_dir), ingest_time)
    return lake


def full_movie_load(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Raw to bronze, bronze to silver, budget repair, duplicate audit and dimensions; final bronze."""
    return flatten_bronze(full_load_lake(spark, sf_dir, ingest_time).bronze.read())


def incremental_batch_load(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT,
                           first_ingest: datetime = DEFAULT_FIRST_INGEST,
                           second_ingest: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Two batches split by landing time; the second keys after the first and loads only new rows."""
    lake = new_lake(spark, "incremental_batch_load")
    records = landed_records(spark, sf_dir)
    for batch, ingest_time in ((records.filter(F.col("landed_at") < F.lit(cut)), first_ingest),
                               (records.filter(F.col("landed_at") >= F.lit(cut)), second_ingest)):
        load_raw_to_bronze(lake, batch, ingest_time)
        load_bronze_to_silver(lake)
    return flatten_bronze(lake.bronze.read())


def silver_load_restart(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Silver after a load that stopped between the silver append and the status update, then reran."""
    lake = new_lake(spark, "silver_load_restart")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    append_new_to_silver(lake)  # the interrupted first attempt
    load_bronze_to_silver(lake)  # the rerun to completion
    return lake.silver.read().select(*SILVER_COLUMNS)


def status_source(bronze: DataFrame) -> DataFrame:
    """Key and new status for every bronze row whose runtime can be judged."""
    runtime = F.col("movie.RunTime")
    return bronze.filter(runtime.isNotNull()).select(
        "surrogateKEY",
        F.when(runtime >= 0, F.lit(STATUS_LOADED)).otherwise(F.lit(STATUS_QUARANTINED)).alias("status"))


def update_status(lake: MovieLake, source: DataFrame) -> None:
    """Set the status of the bronze rows whose key is in ``source`` (surrogateKEY, status).

    Only the ingest dates on which a status changes are written.
    """
    bronze = lake.bronze.read()
    new = source.select("surrogateKEY", F.col("status").alias("__new"))
    dates = [r[0] for r in bronze.join(new, "surrogateKEY").filter(~F.col("__new").eqNullSafe(F.col("status")))
             .select(PARTITION).distinct().collect()]
    updated = update_matched(bronze.filter(F.col(PARTITION).isin(dates)), source, "surrogateKEY", "status")
    if dates:
        lake.bronze.replace_partitions(updated.select(*BRONZE_COLUMNS))
    lake.register(BRONZE)


def status_update_merge(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Update bronze status from a keyed source; unmatched rows keep 'new'."""
    lake = new_lake(spark, "status_update_merge")
    bronze = load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    update_status(lake, status_source(bronze))
    return flatten_bronze(lake.bronze.read())


def catalog_registration(spark: SparkSession, sf_dir: str, database: str = "movie_catalog",
                         ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Register the five layer tables in a database and count their rows through the names."""
    lake = full_load_lake(spark, sf_dir, ingest_time, database)
    lake.register_all()
    rows = []
    for name, table in lake.tables().items():
        count = spark.table(f"`{database}`.`{name}`").count()
        rows.append((name, table.partition_column, count))
    return spark.createDataFrame(rows, "table_name string, partition_column string, row_count bigint")


def bronze_integrity_check(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """One row of key and status checks over the final bronze table."""
    bronze = full_load_lake(spark, sf_dir, ingest_time).bronze.read()
    key = F.col("surrogateKEY")
    return bronze.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(key.isNull()).alias("null_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.count_if(~F.coalesce(F.col("status").isin(STATUS_NEW, STATUS_LOADED, STATUS_QUARANTINED), F.lit(False)))
        .alias("bad_status"),
        F.count_if(F.col("movie").isNotNull()
                   & ~F.coalesce(F.col("dup_status").isin("duplicated", "non_duplicated"), F.lit(False)))
        .alias("bad_dup_status"),
    )


def bronze_status_summary(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Final bronze rows per ingest date, load status and duplicate status."""
    bronze = full_load_lake(spark, sf_dir, ingest_time).bronze.read()
    return bronze.groupBy(PARTITION, "status", "dup_status").agg(F.count(F.lit(1)).alias("row_count"))


def layer_reconciliation(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Per bronze status, how many rows reached silver, and silver rows unknown to bronze."""
    lake = full_load_lake(spark, sf_dir, ingest_time)
    bronze = lake.bronze.read().select("surrogateKEY", "status")
    silver_keys = lake.silver.read().select("surrogateKEY").withColumn("__in_silver", F.lit(1))
    orphans = silver_keys.join(bronze.select("surrogateKEY"), "surrogateKEY", "left_anti").count()
    per_status = (bronze.join(silver_keys, "surrogateKEY", "left")
                  .groupBy("status")
                  .agg(F.count(F.lit(1)).alias("bronze_rows"),
                       F.count("__in_silver").alias("in_silver")))
    return per_status.withColumn("silver_orphans", F.lit(orphans).cast("long"))


def deduplicated_silver(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Silver with exact copies removed, keeping the lowest-keyed row of each distinct record."""
    silver = full_load_lake(spark, sf_dir, ingest_time).silver.read()
    kept = silver.groupBy(record_struct().alias("rec")).agg(
        F.min(F.struct("surrogateKEY", PARTITION)).alias("first"))
    return kept.select("first.surrogateKEY", f"first.{PARTITION}",
                       *[F.col("rec").getField(n).alias(n) for n in RECORD_FIELDS])


def silver_language_keys(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Every silver row with the language lookup key of its OriginalLanguage (NULL matches NULL)."""
    lake = full_load_lake(spark, sf_dir, ingest_time)
    # Struct keys compare NULL fields as equal, so a NULL language meets the lookup's NULL row.
    silver = (lake.silver.read().select("surrogateKEY", "OriginalLanguage")
              .withColumn("__lang", F.struct("OriginalLanguage")))
    lookup = lake.language.read().select(F.struct(F.col("name").alias("OriginalLanguage")).alias("__key"),
                                         "language_id")
    joined = join_per_key(silver, "__lang", lookup)
    return joined.select("surrogateKEY", "OriginalLanguage", "language_id")


def draft_bronze_rows(records: DataFrame, source_label: str, ingest_time: datetime) -> DataFrame:
    """The draft load's rows: record fields plus ingest date, time, source label and status."""
    return records.select(
        *record_columns("movie"),
        F.lit(ingest_time).cast("timestamp").alias("__t"),
    ).select(
        *RECORD_FIELDS,
        utc_date(F.col("__t")).alias("ingestdate"),
        F.col("__t").alias("ingesttime"),
        F.lit(source_label).alias("resource"),
        F.lit(STATUS_NEW).alias("status"),
    )


def draft_bronze_table(spark: SparkSession, sf_dir: str, source_label: str = DEFAULT_SOURCE_LABEL,
                       ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Tag records with a source label and ingest metadata and replace a named table at a location."""
    use_utc(spark)
    location = scratch_path(spark, "draft_bronze")
    database = f"draft_{uuid.uuid4().hex[:12]}"
    use_database(spark, database)
    save_table(draft_bronze_rows(landed_records(spark, sf_dir), source_label, ingest_time),
               "bronze", location, "overwrite", database)
    return spark.table(f"`{database}`.`bronze`")


def draft_silver_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append records passing both the runtime and the budget rule to a named silver table."""
    use_utc(spark)
    database = f"draft_{uuid.uuid4().hex[:12]}"
    use_database(spark, database)
    flat = landed_records(spark, sf_dir).select(*record_columns("movie"))
    gated = flat.filter(passes_both_rules(F.col("RunTime"), F.col("Budget")))
    save_table(gated, "silver", scratch_path(spark, "draft_silver"), "append", database)
    return spark.table(f"`{database}`.`silver`")


__all__ = [
    "raw_to_bronze", "bronze_to_silver", "silver_budget_repair", "bronze_duplicate_audit",
    "publish_dimensions", "full_movie_load", "incremental_batch_load", "silver_load_restart",
    "status_update_merge", "catalog_registration", "bronze_integrity_check", "bronze_status_summary",
    "layer_reconciliation", "deduplicated_silver", "silver_language_keys", "draft_bronze_table",
    "draft_silver_gate", "full_load_counts", "GENRE", "LANGUAGE", "MOVIE_GENRE", "SILVER",
]


def full_load_counts(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """The counts one full load reports: loaded, quarantined, unclassified, budget-repaired and duplicate rows.

    The counts are observed while the load writes its tables, so reporting
    them costs no extra pass over the data.
    """
    report = full_load_lake(spark, sf_dir, ingest_time).report
    names = ["loaded", "quarantined", "unclassified", "budget_repaired", "duplicate_rows"]
    return spark.createDataFrame([tuple(int(report.get(n, 0)) for n in names)],
                                 ", ".join(f"{n} bigint" for n in names))
