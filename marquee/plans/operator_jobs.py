"""Jobs that each exercise one building block of the load on the landed documents.

They make the individual operators runnable and checkable on their own:
scans by path and by name, partitioned appends and overwrites, explosion and
flattening of records, ingest stamping, status filters and repairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import RECORD_FIELDS, STATUS_NEW, record_columns, repaired_runtime, utc_date
from marquee.operators.nested import flatten_struct as flatten_struct_columns
from marquee.operators.storage import append_partitioned as append_rows
from marquee.operators.storage import overwrite_partitioned as overwrite_rows
from marquee.operators.storage import write_unpartitioned as write_rows
from marquee.plans.load_jobs import DEFAULT_CUT, landed_records, new_lake
from marquee.plans.pipeline import (
    BRONZE,
    DEFAULT_INGEST_TIME,
    PARTITION,
    flatten_bronze,
    ingest_date,
    load_bronze_to_silver,
    load_raw_to_bronze,
)
from marquee.plans.record_reports import record_frequency_rows, records_of
from marquee.session import scratch_path, use_utc
from marquee.sources.tables import read_named, read_path

LANDING_PARTITION = "p_landdate"
EXCLUDED_COLUMN = "Overview"


def path_scan(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Bronze after a load, read back by its storage path."""
    lake = new_lake(spark, "path_scan")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    return flatten_bronze(read_path(spark, lake.bronze.current_path()))


def table_scan(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Bronze after a load, read back through its catalog name."""
    lake = new_lake(spark, "table_scan")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    return flatten_bronze(read_named(spark, f"`{lake.database}`.`{BRONZE}`"))


def _landed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = records_of(spark, sf_dir)
    return records.select("doc_id", "pos", "landed_at", *record_columns("movie"),
                          utc_date(F.col("landed_at")).alias(LANDING_PARTITION))


def append_partitioned(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Records appended in two landing-time batches to a table partitioned by landing date, without Overview."""
    rows = _landed_rows(spark, sf_dir)
    path = scratch_path(spark, "append_partitioned")
    append_rows(rows.filter(F.col("landed_at") < F.lit(cut)), path, LANDING_PARTITION, (EXCLUDED_COLUMN,))
    append_rows(rows.filter(F.col("landed_at") >= F.lit(cut)), path, LANDING_PARTITION, (EXCLUDED_COLUMN,))
    return spark.read.parquet(path)


def overwrite_partitioned(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """All records written partitioned by landing date, then replaced by the early batch alone.

    The overwrite replaces the whole table, so landing dates absent from the
    early batch disappear too.
    """
    rows = _landed_rows(spark, sf_dir)
    path = scratch_path(spark, "overwrite_partitioned")
    append_rows(rows, path, LANDING_PARTITION, (EXCLUDED_COLUMN,))
    early = scratch_path(spark, "overwrite_source")
    # The replacement rows are staged first: a table cannot be overwritten from a read of itself.
    write_rows(rows.filter(F.col("landed_at") < F.lit(cut)), early)
    overwrite_rows(spark.read.parquet(early), path, LANDING_PARTITION, (EXCLUDED_COLUMN,))
    return spark.read.parquet(path)


def write_unpartitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records with document and position written as one unpartitioned table and read back."""
    path = scratch_path(spark, "write_unpartitioned")
    write_rows(records_of(spark, sf_dir).select("doc_id", "pos", *record_columns("movie")), path, "overwrite")
    return spark.read.parquet(path)


def explode_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record element, its fields as columns, other document columns discarded."""
    docs = records_of(spark, sf_dir)
    return docs.select(*record_columns("movie"))


def explode_with_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record element with its document's id, file name and landing time repeated."""
    return records_of(spark, sf_dir).select("doc_id", "file_name", "landed_at", "pos", *record_columns("movie"))


def flatten_struct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record as a struct next to its 19 fields, one level deep."""
    return flatten_struct_columns(records_of(spark, sf_dir), "movie", ("doc_id", "pos"))


def extract_bronze(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Bronze key, record, partition date and the record's fields, read back from a loaded bronze."""
    lake = new_lake(spark, "extract_bronze")
    bronze = load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    return bronze.select("surrogateKEY", "movie", PARTITION, *record_columns("movie"))


def ingest_metadata(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Every record stamped with ingest time, status 'new' and the UTC ingest date."""
    use_utc(spark)
    return records_of(spark, sf_dir).select(
        "doc_id", "pos", *record_columns("movie"),
        F.lit(ingest_time).cast("timestamp").alias("ingesttime"),
        F.lit(STATUS_NEW).alias("status"),
        F.lit(ingest_date(ingest_time)).alias(PARTITION))


def filter_status(spark: SparkSession, sf_dir: str, status: str = STATUS_NEW,
                  ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Bronze rows still holding one status after the silver load (by default 'new': no runtime)."""
    lake = new_lake(spark, "filter_status")
    load_raw_to_bronze(lake, landed_records(spark, sf_dir), ingest_time)
    load_bronze_to_silver(lake)
    return flatten_bronze(lake.bronze.read().filter(F.col("status") == status))


def filter_non_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every genre element whose name is neither NULL nor '' (names of spaces stay)."""
    records = records_of(spark, sf_dir, ("genres",))
    elements = records.select("doc_id", "pos", F.posexplode("movie.genres").alias("element_pos", "g"))
    named = elements.filter(F.col("g.name").isNotNull() & (F.col("g.name") != ""))
    return named.select("doc_id", "pos", (F.col("element_pos") + 1).cast("int").alias("element_pos"),
                        F.col("g.id").alias("id"), F.col("g.name").alias("name"))


def repair_runtime_abs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record with a negative runtime replaced by its absolute value (others unchanged)."""
    records = records_of(spark, sf_dir)
    cols = [repaired_runtime(c).alias("RunTime") if name == "RunTime" else c
            for name, c in zip(RECORD_FIELDS, record_columns("movie"))]
    return records.select("doc_id", "pos", *cols)


def unique_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole records that occur exactly once among all landed records."""
    return record_frequency_rows(records_of(spark, sf_dir)).filter(F.col("copies") == 1)


def distinct_values(spark: SparkSession, sf_dir: str, field: str = "OriginalLanguage") -> DataFrame:
    """Distinct values of one record field, NULL counted as a value."""
    return records_of(spark, sf_dir, (field,)).select(F.col("movie").getField(field).alias("value")).distinct()


__all__ = ["path_scan", "table_scan", "append_partitioned", "overwrite_partitioned", "write_unpartitioned",
           "explode_records", "explode_with_parent", "flatten_struct", "extract_bronze", "ingest_metadata",
           "filter_status", "filter_non_empty", "repair_runtime_abs", "unique_groups", "distinct_values"]
