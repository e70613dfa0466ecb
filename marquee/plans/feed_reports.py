"""Analyses of the record update feed, and of versions of one movie over time.

Per-movie sequences (price changes, late arrivals, editing sessions, version
histories) are computed over a global ordering (:class:`GlobalOrder`) instead
of a window partitioned by movie id, so one very active movie does not land in
a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import RECORD_FIELDS, record_struct
from marquee.operators.keys import GlobalOrder, dense_keys
from marquee.operators.merge import latest_per_key
from marquee.operators.storage import VersionedTable
from marquee.plans.record_reports import current_versions, records_of
from marquee.session import materialize, scratch_path, use_utc
from marquee.sources.tables import distinct_messages, read_table

MIN_LONG = -(1 << 63)


def feed_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "movie_feed")


def _rec(name: str) -> Column:
    return F.col("record").getField(name)


def _micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


# --- keys over the whole feed -----------------------------------------------------

def feed_surrogate_keys(feed: DataFrame) -> DataFrame:
    keyed = dense_keys(feed.select("record"), [F.col("record").asc_nulls_first()], "surrogateKEY", rows=feed.count())
    return keyed.select("surrogateKEY", *[_rec(n).alias(n) for n in RECORD_FIELDS])


def surrogate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number every feed row's record 1..N in whole-record order (NULL records first)."""
    return feed_surrogate_keys(feed_of(spark, sf_dir))


# --- sketches ------------------------------------------------------------------------

# log2 of the HyperLogLog sketch size: 2**16 buckets give about 0.4% relative
# standard error, and small groups are counted exactly in the sketch's list mode.
HLL_LG_K = 16


def approx_distinct_movie_rows(feed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    rows = feed.filter(F.col("record").isNotNull() & _rec("Id").isNotNull())
    sketches = rows.groupBy(_rec("OriginalLanguage").alias("language")).agg(
        F.hll_sketch_agg(_rec("Id"), lg_k).alias("sketch"))
    return sketches.select("language", F.hll_sketch_estimate("sketch").cast("double").alias("approx_movies"))


def approx_distinct_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct movie ids per language in the feed, from mergeable HLL sketches."""
    return approx_distinct_movie_rows(feed_of(spark, sf_dir))


def runtime_quantile_rows(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    runtime = F.col("movie").getField("RunTime")
    rows = records.filter(runtime.isNotNull()).select(
        F.col("movie").getField("OriginalLanguage").alias("language"), F.abs(runtime).alias("rt"))
    q = F.percentile_approx("rt", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("language").agg(q.alias("q")).select(
        "language", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def approx_runtime_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute runtime per language."""
    return runtime_quantile_rows(records_of(spark, sf_dir, ("OriginalLanguage", "RunTime")))


def frequent_id_rows(feed: DataFrame, support: float = 0.01) -> DataFrame:
    messages = distinct_messages(feed.select("msg_id", _rec("Id").alias("Id"))).filter(F.col("Id").isNotNull())
    per_id = messages.groupBy("Id").agg(F.count(F.lit(1)).alias("c"))
    total = per_id.agg(F.sum("c")).first()[0] or 0
    return (per_id.filter(F.col("c") >= F.lit(support * total))
            .select("Id", F.col("c").cast("double").alias("approx_messages"),
                    (F.col("c") / F.lit(float(total or 1))).alias("share")))


def frequent_movie_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie ids holding at least 1% of distinct feed messages, with their message counts."""
    return frequent_id_rows(feed_of(spark, sf_dir))


# --- per-movie sequences ----------------------------------------------------------------

def price_change_rows(feed: DataFrame) -> DataFrame:
    versions = (feed.filter(F.col("record").isNotNull() & _rec("Id").isNotNull() & _rec("UpdatedDate").isNotNull())
                .select(_rec("Id").alias("Id"), F.unix_micros(_rec("UpdatedDate")).alias("u"),
                        _rec("Price").alias("Price"))
                .distinct())
    order = GlobalOrder(versions, [F.col("Id").asc(), F.col("u").asc(), F.col("Price").asc_nulls_first()])
    linked = order.with_previous(order.rows, ["Id", "Price"])
    changed = linked.filter((F.col("prev_Id") == F.col("Id")) & ~F.col("Price").eqNullSafe(F.col("prev_Price")))
    return changed.select("Id", _micros_to_ts(F.col("u")).alias("updated_at"),
                          F.col("prev_Price").alias("old_price"), F.col("Price").alias("new_price"))


def price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of a movie's price from one version to the next."""
    return price_change_rows(feed_of(spark, sf_dir))


def late_update_rows(feed: DataFrame) -> DataFrame:
    # Copies of a message are identical, so project first and shuffle only these fields.
    messages = distinct_messages(
        feed.filter(F.col("record").isNotNull() & _rec("Id").isNotNull() & _rec("UpdatedDate").isNotNull())
        .select("msg_id", "published_at", _rec("Id").alias("Id"), F.unix_micros(_rec("UpdatedDate")).alias("u")))
    order = GlobalOrder(messages, [F.col("Id").asc(), F.col("msg_id").asc()])
    seen = order.with_running_max(order.rows, "Id", "u", "newest", inclusive=False)
    late = seen.filter(F.col("newest").isNotNull() & (F.col("u") < F.col("newest")))
    return late.select("msg_id", "Id", "published_at", _micros_to_ts(F.col("u")).alias("updated_at"),
                       _micros_to_ts(F.col("newest")).alias("newest_seen"))


def late_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages arriving after a newer version of the same movie was already delivered."""
    return late_update_rows(feed_of(spark, sf_dir))


SESSION_GAP_MINUTES = 30


def edit_session_rows(feed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    messages = distinct_messages(
        feed.filter(F.col("record").isNotNull() & _rec("Id").isNotNull() & _rec("UpdatedDate").isNotNull())
        .select("msg_id", _rec("Id").alias("Id"), F.unix_micros(_rec("UpdatedDate")).alias("u"),
                _rec("UpdatedBy").alias("editor")))
    order = GlobalOrder(messages, [F.col("Id").asc(), F.col("u").asc(), F.col("msg_id").asc()])
    numbered = order.numbered("g")
    linked = order.with_previous(numbered, ["Id", "u"])
    gap = F.lit(gap_minutes * 60 * 1000000)
    starts = (F.col("prev_Id").isNull() | (F.col("prev_Id") != F.col("Id"))
              | ((F.col("u") - F.col("prev_u")) > gap))
    marked = materialize(
        linked.withColumn("start_g", F.when(starts, F.col("g")).otherwise(F.lit(MIN_LONG))), "session_starts")
    sessions = order.with_running_max(marked, None, "start_g", "session")
    return sessions.groupBy("Id", "session").agg(
        _micros_to_ts(F.min("u")).alias("session_start"),
        _micros_to_ts(F.max("u")).alias("session_end"),
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("editor").alias("editors"),
    ).drop("session")


def edit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's feed updates grouped into editing sessions split by 30-minute quiet gaps."""
    return edit_session_rows(feed_of(spark, sf_dir))


# --- latest versions -----------------------------------------------------------------------

def feed_latest_rows(feed: DataFrame) -> DataFrame:
    """Latest record per Id from distinct messages: greatest UpdatedDate (NULL oldest), then msg_id."""
    rows = distinct_messages(feed.filter(F.col("record").isNotNull() & _rec("Id").isNotNull())
                             .select(_rec("Id").alias("Id"), "msg_id", "record"))
    latest = latest_per_key(rows, "Id", [F.col("record.UpdatedDate"), F.col("msg_id")], ["msg_id", "record"])
    return latest.select("Id", "msg_id", *[F.col("record").getField(n).alias(n) for n in RECORD_FIELDS if n != "Id"])


def source_divergence_rows(feed: DataFrame, records: DataFrame) -> DataFrame:
    others = [n for n in RECORD_FIELDS if n != "Id"]
    docs = current_versions(records).select("Id", F.struct(*others).alias("d"))
    fresh = feed_latest_rows(feed).select("Id", F.struct(*others).alias("f"))
    both = docs.join(fresh, "Id")
    differ = both.filter(~F.col("d").eqNullSafe(F.col("f")))
    du, fu = F.col("d.UpdatedDate"), F.col("f.UpdatedDate")
    newer = (F.when(du.isNull() & fu.isNull(), F.lit("tie"))
             .when(du.isNull(), F.lit("feed"))
             .when(fu.isNull(), F.lit("docs"))
             .when(fu > du, F.lit("feed"))
             .when(du > fu, F.lit("docs"))
             .otherwise(F.lit("tie")))
    return differ.select("Id", du.alias("docs_updated"), fu.alias("feed_updated"), newer.alias("newer_source"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies whose latest feed version and latest landed version disagree, and which is newer."""
    return source_divergence_rows(feed_of(spark, sf_dir), records_of(spark, sf_dir))


# --- current table and history ---------------------------------------------------------------

CURRENT_COLUMNS = ["Id", *[n for n in RECORD_FIELDS if n != "Id"], "doc_id"]


def upsert_current(current: DataFrame | None, incoming_records: DataFrame) -> DataFrame:
    """Merge landed records into a current table keyed by Id.

    New ids are inserted and a stored row is replaced only by a newer version
    (greater UpdatedDate, NULL oldest; ties by later landing, doc_id, position),
    so merging batches in any order gives the same table.
    """
    incoming = incoming_records.filter(F.col("movie.Id").isNotNull()).select(
        F.col("movie.Id").alias("Id"), "movie", "doc_id", "landed_at", "pos")
    if current is not None:
        stored = current.select(
            "Id", record_struct().alias("movie"), "doc_id", F.col("__landed_at").alias("landed_at"),
            F.col("__pos").alias("pos"))
        incoming = stored.unionByName(incoming)
    latest = latest_per_key(incoming, "Id",
                            [F.col("movie.UpdatedDate"), F.col("landed_at"), F.col("doc_id"), F.col("pos")],
                            ["movie", "doc_id", "landed_at", "pos"])
    return latest.select("Id", *[F.col("movie").getField(n).alias(n) for n in RECORD_FIELDS if n != "Id"],
                         "doc_id", F.col("landed_at").alias("__landed_at"), F.col("pos").alias("__pos"))


def movie_current_upsert(spark: SparkSession, sf_dir: str, batch_starts: tuple[datetime, ...] = ()) -> DataFrame:
    """Maintain a current table with the latest landed record per movie id.

    Documents are merged in landing-time batches split at ``batch_starts``
    (one batch when empty); each merge writes a new table version.
    """
    records = records_of(spark, sf_dir)
    table = VersionedTable(spark, scratch_path(spark, "movie_current"))
    edges = [None, *sorted(batch_starts), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        batch = records
        if lo is not None:
            batch = batch.filter(F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            batch = batch.filter(F.col("landed_at") < F.lit(hi))
        current = table.read() if table.exists() else None
        table.replace(upsert_current(current, batch))
    return table.read().select(*CURRENT_COLUMNS)


def history_rows(records: DataFrame) -> DataFrame:
    rows = records.filter(F.col("movie.Id").isNotNull())
    versions = rows.groupBy(F.col("movie.Id").alias("Id"), F.col("movie").alias("rec")).agg(
        F.min(F.struct("landed_at", "doc_id", "pos")).alias("first"))
    versions = materialize(versions, "versions")
    # Order and scan only the narrow (Id, first landing) columns; a version's
    # first landing (doc_id, pos) is unique, so the record joins back on it
    # without skew.
    narrow = versions.select("Id", F.col("first.landed_at").alias("from"),
                             F.col("first.doc_id").alias("doc_id"), F.col("first.pos").alias("pos"))
    order = GlobalOrder(narrow, [F.col("Id").asc(), F.col("from").asc(), F.col("doc_id").asc(), F.col("pos").asc()])
    numbered = order.numbered("g")
    linked = order.with_previous(numbered, ["Id"])
    marked = materialize(linked.withColumn(
        "start_g", F.when(F.col("prev_Id").isNull() | (F.col("prev_Id") != F.col("Id")), F.col("g"))
        .otherwise(F.lit(MIN_LONG))), "version_starts")
    firsts = materialize(order.with_running_max(marked, None, "start_g", "first_g"), "version_numbers")
    spans = order.with_next(firsts, ["Id", "from"])
    same = F.coalesce(F.col("next_Id") == F.col("Id"), F.lit(False))
    spans = spans.select(
        "doc_id", "pos",
        (F.col("g") - F.col("first_g") + 1).cast("int").alias("version"),
        F.col("from").alias("valid_from"),
        F.when(same, F.col("next_from")).alias("valid_to"),
        (~same).alias("is_current"))
    wide = versions.select(F.col("first.doc_id").alias("doc_id"), F.col("first.pos").alias("pos"), "Id", "rec")
    joined = wide.join(spans, ["doc_id", "pos"])
    return joined.select(
        "Id", "version",
        *[F.col("rec").getField(n).alias(n) for n in RECORD_FIELDS if n != "Id"],
        "valid_from", "valid_to", "is_current")


def movie_history_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versioned history per movie id: each distinct record is valid from its first landing to the next."""
    history = history_rows(records_of(spark, sf_dir))
    table = VersionedTable(spark, scratch_path(spark, "movie_history"))
    table.replace(history)
    return table.read()
