"""Readers for the landing tables and the record streams derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.record import DOCUMENT_TYPE, RECORD_FIELDS, record_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table by its path (Parquet)."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the catalog by name."""
    return spark.table(name)


def document_records(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "file_name", "landed_at"),
                     fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per record of every landed document.

    ``movie`` holds the record struct and ``pos`` its 1-based position in the
    document's array.  NULL and empty arrays contribute no rows; a NULL element
    gives a row whose ``movie`` is NULL.  Columns named in ``keep`` are carried
    along from the document.

    With ``fields``, ``movie`` holds only those record fields (a NULL element
    then gives all of them NULL).  The per-field arrays are zipped before the
    explode, which lets the Parquet scan read just those nested columns
    instead of whole records.
    """
    if fields is None:
        exploded = docs.select(*keep, F.posexplode("movie").alias("pos0", "movie"))
    else:
        zipped = F.arrays_zip(*[F.col("movie").getField(f).alias(f) for f in fields])
        exploded = docs.select(*keep, F.posexplode(zipped).alias("pos0", "movie"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "movie")


def flat_records(records: DataFrame, keep: tuple[str, ...] = ("doc_id", "pos")) -> DataFrame:
    """Records with their 19 fields as top-level columns."""
    return records.select(*keep, *record_columns("movie"))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Feed messages with redelivered copies removed (copies share msg_id and are identical)."""
    return feed.dropDuplicates(["msg_id"])


def feed_flat(feed: DataFrame, keep: tuple[str, ...] = ("msg_id", "topic_partition", "published_at", "movie_id")) -> DataFrame:
    """Feed messages with the payload spread into its 19 fields (all NULL for a tombstone)."""
    return feed.select(*keep, *[F.col("record").getField(n).alias(n) for n in RECORD_FIELDS])


def read_json_documents(spark: SparkSession, path: str, schema=None, mode: str = "PERMISSIVE",
                        corrupt_column: str | None = None) -> DataFrame:
    """Read a folder of multi-line JSON files, one document per file, with a fixed schema.

    ``mode`` is Spark's parse mode; with ``corrupt_column`` an unreadable file
    keeps its text in that column instead of vanishing as a NULL document.
    """
    schema = schema or DOCUMENT_TYPE
    reader = spark.read.option("multiLine", True).option("mode", mode)
    if corrupt_column:
        schema = StructType(schema.fields + [StructField(corrupt_column, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below a folder as one row: file_name (its path), landed_at (its time) and body (its text)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("landed_at"),
                        F.col("content").cast("string").alias("body"))


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Files under a folder with their path, name, size and modification time (content is not read)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        "length", "modificationTime")
