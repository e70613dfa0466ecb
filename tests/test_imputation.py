"""Imputation models: held-out accuracy against the constant baselines, and output shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fixtures import g, record
from marquee.functions.record import RECORD_TYPE
from marquee.plans import imputation
from marquee.plans.record_reports import records_of


def test_runtime_model_beats_training_median(spark, data_root):
    records = records_of(spark, os.path.join(data_root, "sf0.01"))
    result = imputation.evaluate_runtime(records)
    assert result.model_mae <= result.median_mae


def test_runtime_predictions_cover_every_missing_runtime(spark, small):
    records = records_of(spark, small)
    got = imputation.runtime_imputation(spark, small)
    targets = records.filter(F.col("movie.RunTime").isNull()).count()
    assert got.count() == targets
    assert got.select("doc_id", "pos").distinct().count() == targets
    bounds = got.agg(F.min("predicted_runtime"), F.max("predicted_runtime")).first()
    assert targets == 0 or (bounds[0] >= 1 and bounds[1] <= 400)


def test_genre_model_beats_most_frequent_genre(spark, data_root):
    records = records_of(spark, os.path.join(data_root, "sf0.01"))
    result = imputation.evaluate_genres(records)
    assert result.model_f1 >= result.most_frequent_f1


def test_genre_predictions_one_to_three_per_target(spark, small):
    records = records_of(spark, small)
    got = imputation.genre_imputation(spark, small)
    targets = records.filter(F.coalesce(F.size("movie.genres"), F.lit(0)) <= 0).count()
    per_target = got.groupBy("doc_id", "pos").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"),
                                                 F.max("score").alias("hi"))
    assert per_target.count() == targets
    row = per_target.agg(F.min("n"), F.max("n"), F.min("lo"), F.max("hi")).first()
    assert targets == 0 or (row[0] >= 1 and row[1] <= 3 and row[2] >= 0 and row[3] <= 1)
    assert got.select("doc_id", "pos", "genre_id").distinct().count() == got.count()


def test_any_number_of_languages(spark, small):
    """Made-up language codes, more than a tree has bins by default."""
    records = records_of(spark, small, imputation.MODEL_FIELDS)
    spread = records.withColumn("movie", F.col("movie").withField(
        "OriginalLanguage", F.concat(F.lit("l"), F.pmod(F.xxhash64("doc_id", "pos"), F.lit(40)))))
    assert imputation.runtime_imputation_rows(spread).filter("predicted_runtime IS NULL").count() == 0


def test_number_of_genres_is_chosen_in_one_scoring(spark, monkeypatch):
    # Made-up records: each word stands for two genres.
    rows = [(i, 1, record(Id=i, Title=word, genres=[g(n, "a"), g(n + 1, "b")]))
            for i, (word, n) in enumerate([("sea", 1), ("war", 5), ("love", 9)] * 8)]
    records = spark.createDataFrame(rows, "doc_id long, pos int, movie " + RECORD_TYPE.simpleString())
    labelled = imputation.genre_labelled(records)
    train, valid = labelled.filter("doc_id < 15"), labelled.filter("doc_id >= 15")
    model, tokens, scorings = imputation.fit_genre_model(train), imputation._tokens, []
    monkeypatch.setattr(imputation, "_tokens", lambda: scorings.append(1) or tokens())
    assert imputation.choose_top(model, train, valid) == 2
    assert len(scorings) == 1
