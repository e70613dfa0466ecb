"""Jobs over uploaded JSON files: inventory, parsing, quarantine, audits and the bronze load."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.record import record_columns
from marquee.operators.storage import VersionedTable
from marquee.plans.pipeline import DEFAULT_INGEST_TIME, BRONZE, MovieLake, flatten_bronze, load_raw_to_bronze
from marquee.session import materialize, scratch_path, use_utc
from marquee.sources import landing
from marquee.sources.salvage import salvaged_records
from marquee.sources.tables import read_table, read_text_files


def landing_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    # A file whose object repeats a key is read with the last value, as JSON readers commonly do.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, sf_dir, "landing_json")


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every uploaded file with its landing time and size in UTF-8 bytes."""
    return landing.inventory(landing_of(spark, sf_dir))


def json_scan_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record of each readable upload, parsed with the fixed record schema."""
    records = landing.parsed_records(landing_of(spark, sf_dir))
    return records.select("file_name", "landed_at", "pos", *record_columns("movie"))


def json_scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uploads written back as JSON text, many to a file, and read with a schema inferred from all of them."""
    folder = scratch_path(spark, "landing_files")
    return landing.read_inferred(spark, folder, landing.write_together(landing_of(spark, sf_dir), folder))


def corrupt_file_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uploads that are not exactly one JSON object, with the reason, kept in their own table."""
    table = VersionedTable(spark, scratch_path(spark, "quarantined_files"))
    table.replace(landing.faulty_files(landing_of(spark, sf_dir)))
    return table.read()


def json_bad_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value in readable uploads that does not fit its schema type and would load as NULL."""
    return landing.json_bad_value_rows(landing_of(spark, sf_dir))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record keys found in readable uploads, flagged when the fixed schema does not know them."""
    return landing.schema_drift_rows(landing_of(spark, sf_dir))


def load_uploads_to_bronze(lake: MovieLake, uploads: DataFrame,
                           ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Quarantine unreadable uploads and load the readable ones' records into bronze."""
    bronze = load_raw_to_bronze(lake, landing.parsed_records(uploads), ingest_time)
    lake.quarantine.replace(landing.unreadable_files(uploads))
    return bronze


def load_folder_to_bronze(lake: MovieLake, folder: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Load every JSON file below ``folder`` into bronze; unreadable files go to quarantine by path.

    The files stay as they are.  Spark skips files without any content and names
    that start with ``_`` or ``.``.
    """
    use_utc(lake.spark)
    lake.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return load_uploads_to_bronze(lake, read_text_files(lake.spark, folder), ingest_time)


def raw_json_to_bronze(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Parse uploads with the fixed schema, quarantine unreadable files, and load records into bronze."""
    uploads = landing_of(spark, sf_dir)
    lake = MovieLake(spark, scratch_path(spark, "raw_json_to_bronze"), f"movies_{uuid.uuid4().hex[:12]}")
    load_uploads_to_bronze(lake, uploads, ingest_time)
    lake.register(BRONZE)
    return flatten_bronze(lake.bronze.read())


def corrupt_file_salvage(spark: SparkSession, sf_dir: str, ingest_time: datetime = DEFAULT_INGEST_TIME) -> DataFrame:
    """Load uploads to bronze, then add the complete records that faulty files still hold.

    The salvaged records form a batch of their own, a second after the first, and their
    keys continue after the highest.  Returns them with their file, the file's fault and their place.
    """
    uploads = landing_of(spark, sf_dir)
    lake = MovieLake(spark, scratch_path(spark, "corrupt_file_salvage"), f"movies_{uuid.uuid4().hex[:12]}")
    load_uploads_to_bronze(lake, uploads, ingest_time)
    salvaged = materialize(salvaged_records(uploads), "salvaged")
    load_raw_to_bronze(lake, salvaged, ingest_time + timedelta(seconds=1))
    return salvaged.select("file_name", "landed_at", "reason", "pos", *record_columns("movie"))


__all__ = ["file_inventory", "json_scan_schema", "json_scan_inferred", "corrupt_file_quarantine",
           "json_bad_values", "schema_drift_report", "raw_json_to_bronze", "corrupt_file_salvage",
           "load_uploads_to_bronze", "load_folder_to_bronze"]
