"""Reports and tables about films rather than single records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.record import RECORD_FIELDS, repaired_budget, repaired_runtime
from marquee.operators.merge import latest_per_key
from marquee.plans.identity import identity_cluster_rows
from marquee.plans.record_reports import records_of
from marquee.session import use_utc
from marquee.sources.tables import read_table


def _exact_sum(money: Column) -> Column:
    """A sum that doesn't depend on the order of its rows."""
    return F.sum(money.cast("decimal(30,6)")).cast("double")


def returns(movies: DataFrame) -> DataFrame:
    """Revenue against budget per release year and genre, per year, and in all.

    ``movies`` has one row per movie with ReleaseDate, Budget, Revenue and genres; those
    without one of the first three aren't counted.  A movie counts once under each of its
    genre ids, and once in its year and in the total, whatever its genres.
    """
    known = movies.filter(F.col("ReleaseDate").isNotNull() & F.col("Budget").isNotNull() & F.col("Revenue").isNotNull())
    known = known.select(F.year("ReleaseDate").alias("release_year"), repaired_budget(F.col("Budget")).alias("budget"),
                         F.col("Revenue").alias("revenue"), F.array_distinct("genres.id").alias("ids"))
    listed = known.withColumn("genre_id", F.explode("ids")).filter(F.col("genre_id").isNotNull())
    sums = [F.count(F.lit(1)).alias("movies"), _exact_sum(F.col("budget")).alias("budget"), _exact_sum(F.col("revenue")).alias("revenue")]
    none = F.lit(None)
    levels = [
        listed.groupBy("release_year", "genre_id").agg(*sums).withColumn("level", F.lit("genre")),
        known.groupBy("release_year").agg(*sums).withColumns({"level": F.lit("year"), "genre_id": none.cast("long")}),
        known.agg(*sums).filter("movies > 0").withColumns(
            {"level": F.lit("total"), "genre_id": none.cast("long"), "release_year": none.cast("int")}),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2]).select(
        "level", "release_year", "genre_id", "movies", "budget", "revenue",
        (F.col("revenue") / F.col("budget")).alias("revenue_per_budget"))


def return_by_year_and_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue against budget by release year and genre, from each movie's latest landed record."""
    fields = ["ReleaseDate", "Budget", "Revenue", "genres"]
    records = records_of(spark, sf_dir, ("Id", "UpdatedDate", *fields)).filter(F.col("movie.Id").isNotNull())
    flat = records.select("movie.*", "landed_at", "doc_id", "pos")
    return returns(latest_per_key(flat, "Id", [F.col(c) for c in ("UpdatedDate", "landed_at", "doc_id", "pos")], fields))


def _newest(values: dict[str, Column]) -> list[Column]:
    return [F.max(v).alias(n) for n, v in values.items()]


def consolidated_films(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per film, each field with its newest known value.

    ``records`` has the column ``movie``, and ``clusters`` (Id, cluster_id) names the ids of films
    that have several.  A field's value comes from the record with the greatest UpdatedDate that
    has one; '' and empty arrays count as none, and ties go to the greatest value.
    Runtimes and budgets are repaired first.
    """
    flat = records.filter(F.col("movie.Id").isNotNull()).select("movie.*")
    flat = flat.withColumns({"RunTime": repaired_runtime(F.col("RunTime")), "Budget": repaired_budget(F.col("Budget"))})
    dated = {}
    for field, kind in flat.dtypes:
        if field != "Id":
            value = F.col(field)
            known = value.isNotNull() & (value != "" if kind == "string" else F.size(value) > 0 if kind.startswith("array") else F.lit(True))
            dated[field] = F.when(known, F.struct(F.col("UpdatedDate").alias("at"), value.alias("value")))
    # Ids are merged after their records are, so a film with very many records is no large group.
    by_id = flat.groupBy("Id").agg(*_newest(dated)).join(clusters.select("Id", "cluster_id"), "Id", "left")
    films = by_id.groupBy(F.coalesce("cluster_id", "Id").alias("film_id")).agg(
        F.sort_array(F.collect_set("Id")).alias("ids"), *_newest({f: F.col(f) for f in dated}))
    return films.select("film_id", "ids", *[F.col(f)["value"].alias(f) for f in RECORD_FIELDS if f != "Id"])


def consolidated_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One record per film from the landed documents and the update feed."""
    use_utc(spark)
    landed = records_of(spark, sf_dir).select("movie")
    feed = read_table(spark, sf_dir, "movie_feed").select(F.col("record").alias("movie"))
    clusters = identity_cluster_rows(records_of(spark, sf_dir, ("Id", "ImdbUrl", "TmdbUrl")))
    return consolidated_films(landed.unionByName(feed), clusters)
