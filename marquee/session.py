"""Session-level helpers: the shared work folder and time zone handling."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder comes from the session: either a checkpoint directory already
    set on the SparkContext or the ``spark.checkpoint.dir`` setting.  It must name
    storage that every executor can reach, so no default is invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared location "
            "(for example an object-store or HDFS path) before running these jobs."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/marquee/{purpose}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Ingest dates, landing dates and text timestamps are defined in UTC, and
    Spark resolves time zones when a plan is analysed, so jobs call this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df, purpose: str, options: dict | None = None):
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    Cuts the lineage where a result is used several times by later steps, so
    Spark does not recompute it for each use.  ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return spark.read.parquet(path)
