"""Streaming jobs: exactly-once results, and restarts that add nothing twice."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.streaming import feed as streams


def distinct_message_count(folder):
    path = os.path.join(folder, "movie_feed.parquet")
    return duckdb.sql(f"SELECT count(DISTINCT msg_id) FROM read_parquet('{path}')").fetchall()[0][0]


def test_feed_to_bronze_restart_adds_nothing(spark, small):
    location = streams.StreamLocation(scratch_path(spark, "test_feed_bronze"))
    first = streams.stream_feed_to_bronze(spark, small, location).count()
    again = streams.stream_feed_to_bronze(spark, small, location).count()
    assert first == again
    bronze = spark.read.parquet(location.table("bronze"))
    assert bronze.select("msg_id").distinct().count() == first


def test_dedup_passes_every_message_once(spark, small):
    location = streams.StreamLocation(scratch_path(spark, "test_dedup"))
    out = streams.stream_unique_messages(spark, small, location)
    assert out.count() == distinct_message_count(small)
    assert out.select("msg_id").distinct().count() == out.count()
    again = streams.stream_unique_messages(spark, small, location)
    assert again.count() == out.count()


@pytest.fixture(scope="module")
def late_feed(spark, small):
    """The feed as a folder of four files, the newest messages first."""
    folder = scratch_path(spark, "late_feed")
    feed = spark.read.parquet(os.path.join(small, "movie_feed.parquet"))
    ordered = feed.withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("published_at"))))
    for part in range(1, 5):
        (ordered.filter(F.col("part") == part).drop("part").coalesce(1)
         .write.mode("append").parquet(f"{folder}/movie_feed.parquet"))
    return folder


@pytest.mark.parametrize("job", [streams.stream_feed_to_bronze, streams.stream_unique_messages,
                                 streams.stream_latest_versions, streams.stream_quality_split,
                                 streams.stream_hourly_counts])
def test_late_files_give_the_same_result(spark, small, late_feed, job):
    def rows(folder, files):
        location = streams.StreamLocation(scratch_path(spark, "test_late"), max_files_per_batch=files)
        first = sorted(map(repr, job(spark, folder, location).collect()))
        assert sorted(map(repr, job(spark, folder, location).collect())) == first
        return first

    assert rows(late_feed, 1) == rows(small, 100)


def test_latest_versions_restart_is_stable(spark, small):
    location = streams.StreamLocation(scratch_path(spark, "test_latest"))
    first = sorted(map(tuple, streams.stream_latest_versions(spark, small, location).collect()), key=repr)
    second = sorted(map(tuple, streams.stream_latest_versions(spark, small, location).collect()), key=repr)
    assert first == second


def test_quality_split_routes_every_message_once(spark, small):
    location = streams.StreamLocation(scratch_path(spark, "test_split"))
    out = streams.stream_quality_split(spark, small, location)
    ids = out.select("msg_id").distinct().count()
    assert ids == out.count()
    hold = spark.read.parquet(location.table("hold"))
    assert hold.filter(F.col("split") != "unclassified").count() == 0
    again = streams.stream_quality_split(spark, small, location)
    assert again.count() == out.count()


def test_document_autoload_keys_unique_and_restart_safe(spark, small):
    location = streams.StreamLocation(scratch_path(spark, "test_autoload"))
    out = streams.stream_documents_to_bronze(spark, small, location)
    path = os.path.join(small, "movie_docs.parquet")
    records = duckdb.sql(f"SELECT coalesce(sum(len(movie)), 0) FROM read_parquet('{path}')").fetchall()[0][0]
    assert out.count() == records
    assert out.select("surrogateKEY").distinct().count() == records
    assert out.filter(F.col("surrogateKEY").isNull()).count() == 0
    again = streams.stream_documents_to_bronze(spark, small, location)
    assert again.count() == records
