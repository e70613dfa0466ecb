"""The catalog over time: the price level of each day, and which editors bring errors in."""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.record import BUDGET_FLOOR
from marquee.operators.keys import GlobalOrder
from marquee.plans.feed_reports import feed_of
from marquee.session import materialize

FIRST_DAY, LAST_DAY = date(2026, 1, 1), date(2026, 6, 30)


def price_levels(feed: DataFrame, first: date, last: date) -> DataFrame:
    """day, genre_id, movies, average_price over the records in force on each day from ``first`` to ``last``.

    A movie's record is in force until a newer one replaces it, also on days without
    messages.  Records without an Id or an update time, and prices that are NULL, don't count.
    """
    record = F.col("record")
    dated = feed.filter(record["Id"].isNotNull() & record["UpdatedDate"].isNotNull()).select(
        record["Id"].alias("Id"), F.greatest(F.to_date(record["UpdatedDate"]), F.lit(first)).alias("start"),
        F.struct(record["UpdatedDate"], "msg_id").alias("version"),
        F.struct(record["Price"].alias("price"), F.array_distinct(record["genres"]["id"]).alias("genres")).alias("now"))
    # One record a day is left of each movie, so a movie's window has no more rows than there are days.
    daily = dated.filter(F.col("start") <= F.lit(last)).groupBy("Id", "start").agg(F.max_by("now", "version").alias("now"))
    following = F.lead("start").over(Window.partitionBy("Id").orderBy("start"))
    spans = daily.withColumn("end", F.coalesce(F.date_sub(following, 1), F.lit(last))).filter("now.price IS NOT NULL")
    # Movies with the same first and last day are added up before the days between are listed.
    summed = (spans.select("start", "end", "now.price", F.explode("now.genres").alias("genre_id")).filter("genre_id IS NOT NULL")
              .groupBy("start", "end", "genre_id").agg(F.count(F.lit(1)).alias("movies"), F.sum("price").alias("total")))
    return (summed.select(F.explode(F.sequence("start", "end")).alias("day"), "genre_id", "movies", "total")
            .groupBy("day", "genre_id").agg(F.sum("movies").alias("movies"), F.sum("total").alias("total"))
            .select("day", "genre_id", "movies", (F.col("total") / F.col("movies")).alias("average_price")))


def price_level_by_day(spark: SparkSession, sf_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """How many movies of each genre had a price on each day, and their average price."""
    return price_levels(feed_of(spark, sf_dir), first, last)


def editor_errors(feed: DataFrame) -> DataFrame:
    """editor, versions, runtime_errors, budget_errors: the errors that each editor's versions brought in.

    A version brings an error in if it has one and no version of the movie's previous
    update time has it.  First versions bring in nothing: their errors may be older than the feed.
    """
    record = F.col("record")
    name = F.translate(F.trim(record["UpdatedBy"]), ascii_uppercase, ascii_lowercase)
    whole = feed.filter(record["Id"].isNotNull() & record["UpdatedDate"].isNotNull()).select("record").distinct()
    versions = whole.select(
        record["Id"].alias("Id"), record["UpdatedDate"].alias("updated"), F.when(name != "", name).alias("editor"),
        F.coalesce(record["RunTime"] < 0, F.lit(False)).alias("runtime"),
        F.coalesce(record["Budget"] < BUDGET_FLOOR, F.lit(False)).alias("budget"))
    counted = materialize(versions.groupBy("Id", "updated", "editor").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("runtime").alias("runtime"), F.count_if("budget").alias("budget")), "versions")
    times = counted.groupBy("Id", "updated").agg((F.sum("runtime") == 0).alias("runtime_right"), (F.sum("budget") == 0).alias("budget_right"))
    order = GlobalOrder(times, [F.col("Id").asc(), F.col("updated").asc()])
    before = order.with_previous(order.rows, ["Id", "runtime_right", "budget_right"])
    known = before.select("Id", "updated", *[
        ((F.col("prev_Id") == F.col("Id")) & F.col(f"prev_{c}_right")).alias(f"{c}_new") for c in ("runtime", "budget")])
    return counted.join(known, ["Id", "updated"]).groupBy("editor").agg(F.sum("versions").alias("versions"), *[
        F.sum(F.when(F.col(f"{c}_new"), F.col(c)).otherwise(0)).alias(f"{c}_errors") for c in ("runtime", "budget")])


def editor_error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per editor account, how many versions it made and how many brought in a negative runtime or a low budget."""
    return editor_errors(feed_of(spark, sf_dir))
