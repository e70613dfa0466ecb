"""Structured Streaming jobs over the update feed and the landed documents.

Every job reads its table's folder as a file stream, keeps its progress in a
checkpoint folder, and runs with ``availableNow`` so that it processes what
has landed and stops; run again, it continues where it stopped.  Writes are
exactly once:

* appends put each micro-batch under its batch id and overwrite it, so a
  replayed batch replaces its own earlier attempt;
* upserts write a new table version per batch (merging the same batch twice
  gives the same table).

Files can arrive in any order and any time after publishing, so no message is
dropped as late.  Redelivered messages are found in a narrow table of the
``msg_id`` values seen so far, partitioned by publishing day: a batch is compared
with its own days only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.functions.record import RECORD_FIELDS, record_struct, repaired_budget, runtime_split
from marquee.operators.keys import dense_keys
from marquee.operators.merge import latest_per_key
from marquee.operators.storage import VersionedTable
from marquee.session import scratch_path, use_utc
from marquee.sources.tables import document_records, read_table

#: Tasks that share one partition value of a batch, so that a large day isn't one file.
FILES_PER_PARTITION = 4


@dataclass
class StreamLocation:
    """Where a streaming job keeps its output tables and its checkpoint, and how much a batch takes."""

    root: str
    max_files_per_batch: int = 10_000

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int) -> DataFrame:
    """Stream the Parquet files of one landing table: the file ``<folder>/<name>.parquet`` or those in that folder."""
    schema = read_table(spark, folder, name).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            # As a pattern the path may name a single file, which a stream doesn't accept otherwise.
            .parquet(f"{folder}/{{{name}.parquet}}"))


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def unseen_messages(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's messages that no other batch had, once each; their ids are added to the table ``seen``."""
    spark = batch.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(86400 * 1000000)).cast("int"))
    ids = batch.select("msg_id", day.alias("day")).distinct()
    (ids.repartition("day").write.mode("overwrite").partitionBy("day").parquet(_batch_path(seen, batch_id)))
    own = spark.read.parquet(_batch_path(seen, batch_id))
    days = [r.day for r in own.select("day").distinct().collect()]  # one value per publishing day
    earlier = spark.read.schema("msg_id long, batch long, day date").parquet(seen).filter(
        (F.col("batch") != batch_id) & F.col("day").isin(days))
    return batch.dropDuplicates(["msg_id"]).join(earlier.select("msg_id"), "msg_id", "left_anti")


def append_batches(messages: DataFrame, location: StreamLocation, name: str,
                   rows: Callable[[DataFrame], DataFrame], partition_column: str | None = None) -> None:
    """Write ``rows`` of each micro-batch's unseen messages to the table ``name``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        found = rows(unseen_messages(batch, batch_id, location.table("seen")))
        if partition_column:
            found = found.repartition(partition_column, F.pmod(F.xxhash64("msg_id"), F.lit(FILES_PER_PARTITION)))
        writer = found.write.mode("overwrite")
        (writer.partitionBy(partition_column) if partition_column else writer).parquet(
            _batch_path(location.table(name), batch_id))

    run_to_end(messages.writeStream.foreachBatch(store), location.checkpoint)


def _record_fields() -> list:
    return [F.col("record").getField(n).alias(n) for n in RECORD_FIELDS]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop("batch")


# --- feed to bronze ---------------------------------------------------------------------

def feed_bronze_rows(messages: DataFrame) -> DataFrame:
    kept = messages.filter(F.col("record").isNotNull())
    return kept.select(
        "msg_id", *_record_fields(), "published_at",
        F.lit("new").alias("status"),
        F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(86400 * 1000000)).cast("int"))
        .alias("p_ingestdate"))


def stream_feed_to_bronze(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Append every distinct feed record to a bronze table partitioned by p_ingestdate."""
    messages = table_stream(spark, folder, "movie_feed", location.max_files_per_batch)
    append_batches(messages, location, "bronze", feed_bronze_rows, "p_ingestdate")
    return _read_batches(spark, location.table("bronze"))


def feed_to_bronze_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream update-feed records into bronze, exactly once despite redelivery and restarts."""
    use_utc(spark)
    return stream_feed_to_bronze(spark, sf_dir, StreamLocation(scratch_path(spark, "feed_bronze_stream")))


# --- redelivery removal ---------------------------------------------------------------------

def stream_unique_messages(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Pass every distinct feed message through once, the record spread into its fields."""
    messages = table_stream(spark, folder, "movie_feed", location.max_files_per_batch)
    append_batches(messages, location, "messages", lambda unseen: unseen.select(
        "msg_id", "topic_partition", "published_at", "movie_id", *_record_fields()))
    return _read_batches(spark, location.table("messages"))


def feed_redelivery_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The update stream with redelivered copies removed, every message exactly once."""
    use_utc(spark)
    return stream_unique_messages(spark, sf_dir, StreamLocation(scratch_path(spark, "feed_dedup_stream")))


# --- latest version per movie -----------------------------------------------------------------

LATEST_COLUMNS = ["Id", "msg_id", *[n for n in RECORD_FIELDS if n != "Id"]]


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of messages into the per-Id latest table (greatest UpdatedDate, then msg_id)."""
    incoming = batch.filter(F.col("record").isNotNull() & F.col("record.Id").isNotNull()).select(
        F.col("record.Id").alias("Id"), "msg_id", "record")
    if current is not None:
        incoming = current.select("Id", "msg_id", record_struct().alias("record")).unionByName(incoming)
    latest = latest_per_key(incoming, "Id", [F.col("record.UpdatedDate"), F.col("msg_id")], ["msg_id", "record"])
    return latest.select("Id", "msg_id", *[F.col("record").getField(n).alias(n) for n in RECORD_FIELDS if n != "Id"])


def stream_latest_versions(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Keep a continuously upserted table of the latest record per movie id."""
    table = VersionedTable(spark, location.table("current"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = table.read() if table.exists() else None
        table.replace(merge_latest(current, batch))

    # A redelivered message is its own latest version again, so copies need no removal here.
    messages = table_stream(spark, folder, "movie_feed", location.max_files_per_batch)
    run_to_end(messages.select("msg_id", "record").writeStream.foreachBatch(upsert), location.checkpoint)
    return table.read().select(*LATEST_COLUMNS)


def feed_latest_version_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest record per movie id from the update stream; late older versions never win."""
    use_utc(spark)
    return stream_latest_versions(spark, sf_dir, StreamLocation(scratch_path(spark, "feed_latest_stream")))


# --- runtime routing -----------------------------------------------------------------------------

def routed_rows(messages: DataFrame) -> DataFrame:
    present = ~F.col("__tombstone") if "__tombstone" in messages.columns else F.col("record").isNotNull()
    kept = messages.filter(present)
    runtime = F.col("record.RunTime")
    label = runtime_split(runtime)
    split = F.when(label == "quarantine", F.lit("repaired")).otherwise(label)
    return kept.select("msg_id", F.col("record.Id").alias("Id"), split.alias("split"),
                       F.abs(runtime).alias("runtime"), repaired_budget(F.col("record.Budget")).alias("budget"))


def stream_quality_split(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Route streamed records: clean and repaired rows to silver, missing runtimes to a hold table."""
    silver, hold = location.table("silver"), location.table("hold")

    def route(batch: DataFrame, batch_id: int) -> None:
        rows = routed_rows(unseen_messages(batch, batch_id, location.table("seen"))).persist()
        rows.filter(F.col("split") != "unclassified").write.mode("overwrite").parquet(_batch_path(silver, batch_id))
        rows.filter(F.col("split") == "unclassified").write.mode("overwrite").parquet(_batch_path(hold, batch_id))
        rows.unpersist()

    messages = table_stream(spark, folder, "movie_feed", location.max_files_per_batch).select(
        "msg_id", "published_at", F.struct(
            F.col("record.Id").alias("Id"), F.col("record.RunTime").alias("RunTime"),
            F.col("record.Budget").alias("Budget")).alias("record"), F.col("record").isNull().alias("__tombstone"))
    run_to_end(messages.writeStream.foreachBatch(route), location.checkpoint)
    return _read_batches(spark, silver).unionByName(_read_batches(spark, hold))


def feed_quality_split_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streamed records routed by runtime into silver (clean or repaired) or a hold table."""
    use_utc(spark)
    return stream_quality_split(spark, sf_dir, StreamLocation(scratch_path(spark, "feed_split_stream")))


# --- hourly counts -------------------------------------------------------------------------------

def hourly_partials(messages: DataFrame) -> DataFrame:
    """Per hour window and movie id: messages and negative runtimes (one micro-batch's share)."""
    hour = F.window("published_at", "1 hour")
    return messages.groupBy(hour.start.alias("window_start"), hour.end.alias("window_end"),
                            F.col("record.Id").alias("Id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("record.RunTime") < 0).alias("negative_runtime"))


def combine_hourly(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.count_distinct("Id").alias("movies"),
        F.sum("negative_runtime").cast("long").alias("negative_runtime"))


def stream_hourly_counts(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Messages, distinct movies and negative runtimes per UTC hour of publishing time.

    Each micro-batch stores its partial counts per (hour, movie); the hourly
    table combines them, so an exact distinct count needs no unbounded state.
    """
    partial_root = location.table("hourly_partials")

    def store(batch: DataFrame, batch_id: int) -> None:
        unseen = unseen_messages(batch, batch_id, location.table("seen"))
        hourly_partials(unseen).write.mode("overwrite").parquet(_batch_path(partial_root, batch_id))

    messages = table_stream(spark, folder, "movie_feed", location.max_files_per_batch).select(
        "msg_id", "published_at", F.struct(
            F.col("record.Id").alias("Id"), F.col("record.RunTime").alias("RunTime")).alias("record"))
    run_to_end(messages.writeStream.foreachBatch(store), location.checkpoint)
    return combine_hourly(_read_batches(spark, partial_root))


def feed_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC hour of publishing: distinct messages, distinct movies, negative runtimes."""
    use_utc(spark)
    return stream_hourly_counts(spark, sf_dir, StreamLocation(scratch_path(spark, "feed_hourly_stream")))


# --- document auto-load ---------------------------------------------------------------------------

KEY_BATCH_BITS = 32


def stream_documents_to_bronze(spark: SparkSession, folder: str, location: StreamLocation) -> DataFrame:
    """Append the records of newly landed documents to bronze, one key range per micro-batch.

    A key is ``batch_id * 2**32`` plus the record's dense position within the
    batch (by doc_id and position), so keys never collide across batches and
    a replayed batch gets the same keys.
    """
    bronze = location.table("bronze")

    def load(batch: DataFrame, batch_id: int) -> None:
        records = document_records(batch, ("doc_id",))
        keyed = dense_keys(records, [F.col("doc_id").asc(), F.col("pos").asc()], "__n")
        rows = keyed.select(
            "doc_id", "pos",
            (F.lit(batch_id << KEY_BATCH_BITS) + F.col("__n")).alias("surrogateKEY"),
            *[F.col("movie").getField(n).alias(n) for n in RECORD_FIELDS],
            F.lit("new").alias("status"),
            F.current_timestamp().alias("ingesttime"))
        rows.write.mode("overwrite").parquet(_batch_path(bronze, batch_id))

    documents = table_stream(spark, folder, "movie_docs", location.max_files_per_batch)
    run_to_end(documents.writeStream.foreachBatch(load), location.checkpoint)
    return _read_batches(spark, bronze)


def docs_autoload_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuously load newly landed documents' records into bronze without loss or doubles."""
    use_utc(spark)
    return stream_documents_to_bronze(spark, sf_dir, StreamLocation(scratch_path(spark, "docs_autoload_stream")))
