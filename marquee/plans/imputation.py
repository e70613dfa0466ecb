"""Filling in missing runtimes and genres with Spark ML models.

Both jobs learn from the records that have the value and predict it for the
records that lack it.  A movie id whose other records carry the value is the
strongest evidence (versions of one title share runtime and genres), so that
is used first; the model covers ids never seen with a value.  Each job has an
evaluation helper that holds out a random share of movie ids (all records of
an id on one side) and compares the model with a constant baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.duplicates import group_counts, join_per_key
from marquee.plans.record_reports import records_of

RUNTIME_MIN, RUNTIME_MAX = 1, 400
# Record fields the models read.
MODEL_FIELDS = ("Id", "RunTime", "Budget", "Revenue", "Price", "ReleaseDate", "Title", "Overview", "Tagline",
                "OriginalLanguage", "genres")
MAX_GENRES = 3
TEXT_FEATURES = 1 << 18


def _f(name: str) -> Column:
    return F.col("movie").getField(name)


def _log_money(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


def numeric_features(records: DataFrame) -> DataFrame:
    """Record fields turned into model inputs (NULLs become 0 plus an indicator)."""
    genre_ids = F.filter(F.transform(_f("genres"), lambda g: g.getField("id")), lambda i: i.isNotNull())
    return records.select(
        "*",
        _log_money(_f("Budget")).alias("f_budget"),
        _f("Budget").isNull().cast("double").alias("f_budget_missing"),
        _log_money(_f("Revenue")).alias("f_revenue"),
        F.coalesce(_f("Price"), F.lit(0.0)).alias("f_price"),
        F.coalesce(F.year(_f("ReleaseDate")), F.lit(0)).cast("double").alias("f_year"),
        F.coalesce(F.length(_f("Title")), F.lit(0)).cast("double").alias("f_title_len"),
        F.coalesce(F.size(F.split(_f("Overview"), r"\s+")), F.lit(0)).cast("double").alias("f_overview_words"),
        F.coalesce(F.size(genre_ids), F.lit(0)).cast("double").alias("f_genre_count"),
        F.coalesce(F.array_min(genre_ids), F.lit(0)).cast("double").alias("f_first_genre"),
        F.coalesce(F.lower(F.trim(_f("OriginalLanguage"))), F.lit("")).alias("f_language"),
    )


NUMERIC = ["f_budget", "f_budget_missing", "f_revenue", "f_price", "f_year", "f_title_len",
           "f_overview_words", "f_genre_count", "f_first_genre", "f_language_ix"]


# --- runtime -------------------------------------------------------------------------------

def runtime_training(records: DataFrame) -> DataFrame:
    label = F.abs(_f("RunTime"))
    return records.filter(label.between(RUNTIME_MIN, RUNTIME_MAX)).withColumn("label", label.cast("double"))


def fit_runtime_model(training: DataFrame, seed: int = 11) -> PipelineModel:
    features = numeric_features(training)
    # The trees need a bin for each language, and one for those that only the targets have.
    languages = features.select("f_language").distinct().count() + 1
    stages = [
        StringIndexer(inputCol="f_language", outputCol="f_language_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=40, maxDepth=5,
                     maxBins=max(32, languages), seed=seed),
    ]
    return Pipeline(stages=stages).fit(features)


def _clip_runtime(c: Column) -> Column:
    return F.least(F.greatest(F.round(c), F.lit(float(RUNTIME_MIN))), F.lit(float(RUNTIME_MAX))).cast("long")


def id_runtimes(training: DataFrame) -> DataFrame:
    """Median known runtime per movie id (key column ``__key``)."""
    return training.groupBy(_f("Id").alias("__key")).agg(
        F.percentile_approx("label", 0.5, 1000).alias("__id_runtime"))


def predict_runtime(model: PipelineModel, training: DataFrame, targets: DataFrame) -> DataFrame:
    scored = model.transform(numeric_features(targets))
    known = id_runtimes(training)
    with_id = join_per_key(scored.withColumn("__id", _f("Id")), "__id", known)
    return with_id.withColumn("predicted_runtime",
                              _clip_runtime(F.coalesce(F.col("__id_runtime"), F.col("prediction"))))


def runtime_imputation_rows(records: DataFrame) -> DataFrame:
    training = runtime_training(records)
    targets = records.filter(_f("RunTime").isNull())
    model = fit_runtime_model(training)
    return predict_runtime(model, training, targets).select("doc_id", "pos", "predicted_runtime")


def runtime_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A whole-minute runtime in [1, 400] for every record whose runtime is missing."""
    return runtime_imputation_rows(records_of(spark, sf_dir, MODEL_FIELDS))


def _split_by_id(rows: DataFrame, holdout: float, seed: int) -> tuple[DataFrame, DataFrame]:
    draw = (F.xxhash64(F.lit(seed), _f("Id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))
    marked = rows.filter(_f("Id").isNotNull()).withColumn("__held", draw < F.lit(holdout))
    return marked.filter(~F.col("__held")).drop("__held"), marked.filter(F.col("__held")).drop("__held")


@dataclass
class RuntimeEvaluation:
    model_mae: float
    median_mae: float


def evaluate_runtime(records: DataFrame, holdout: float = 0.2, seed: int = 5) -> RuntimeEvaluation:
    """Mean absolute error on held-out ids: the model versus the training median."""
    train, test = _split_by_id(runtime_training(records), holdout, seed)
    model = fit_runtime_model(train)
    median = train.agg(F.percentile_approx("label", 0.5, 10000)).first()[0]
    predicted = predict_runtime(model, train, test)
    errors = predicted.agg(
        F.avg(F.abs(F.col("predicted_runtime") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("median")).first()
    return RuntimeEvaluation(float(errors["model"]), float(errors["median"]))


# --- genres --------------------------------------------------------------------------------------

def _genre_ids(records_col: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(records_col, lambda g: g.getField("id")), lambda i: i.isNotNull()))


def _tokens() -> Column:
    text = F.concat_ws(" ", F.coalesce(_f("Title"), F.lit("")), F.coalesce(_f("Overview"), F.lit("")),
                       F.coalesce(_f("Tagline"), F.lit("")))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    lang = F.concat(F.lit("lang:"), F.coalesce(F.lower(F.trim(_f("OriginalLanguage"))), F.lit("")))
    return F.concat(words, F.array(lang))


def genre_labelled(records: DataFrame) -> DataFrame:
    return records.withColumn("__ids", _genre_ids(_f("genres"))).filter(F.size("__ids") > 0)


@dataclass
class GenreModel:
    """A fitted genre classifier and the genre id of each of its class indices."""

    pipeline: PipelineModel
    genre_ids: list[int]


def fit_genre_model(labelled: DataFrame) -> GenreModel:
    """Multinomial Naive Bayes over word counts, one training row per (record, genre)."""
    exploded = (labelled.select(_tokens().alias("tokens"), F.explode("__ids").alias("genre_id"))
                .withColumn("genre", F.col("genre_id").cast("string")))
    stages = [StringIndexer(inputCol="genre", outputCol="label"),
              HashingTF(inputCol="tokens", outputCol="features", numFeatures=TEXT_FEATURES),
              NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial")]
    fitted = Pipeline(stages=stages).fit(exploded)
    return GenreModel(fitted, [int(label) for label in fitted.stages[0].labels])


def id_genres(labelled: DataFrame) -> DataFrame:
    """Per movie id, its known genre ids ranked by the share of its labelled records listing them."""
    per_id = labelled.select(_f("Id").alias("__key"), F.explode("__ids").alias("genre_id"))
    counts = per_id.groupBy("__key", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    totals = labelled.groupBy(_f("Id").alias("__key")).agg(F.count(F.lit(1)).alias("total"))
    scored = counts.join(totals, "__key").select("__key", "genre_id", (F.col("n") / F.col("total")).alias("score"))
    # At most one entry per distinct genre id of the movie, a small bounded list.
    return scored.groupBy("__key").agg(F.slice(F.sort_array(F.collect_list(
        F.struct(F.col("score").alias("s"), F.col("genre_id").alias("g"))), asc=False), 1, MAX_GENRES).alias("__known"))


def _with_chosen_genres(model: GenreModel, labelled: DataFrame, targets: DataFrame, top: int) -> DataFrame:
    """Targets with ``__known``, the id's known genres, and ``__model``, the model's top genres: arrays of (s, g), best first."""
    scored = targets.withColumn("tokens", _tokens())
    for stage in model.pipeline.stages:
        if not isinstance(stage, StringIndexerModel):  # that one numbers the known labels
            scored = stage.transform(scored)
    probs = vector_to_array("probability")
    ids = F.array(*[F.lit(g).cast("long") for g in model.genre_ids])
    ranked = F.slice(F.sort_array(F.transform(
        F.sequence(F.lit(0), F.lit(len(model.genre_ids) - 1)),
        lambda i: F.struct(probs[i].alias("s"), ids[i].alias("g"))), asc=False), 1, top)
    kept = [c for c in ("doc_id", "pos", "__ids") if c in targets.columns]
    with_model = scored.select(*kept, ranked.alias("__model"), _f("Id").alias("__id"))
    return join_per_key(with_model, "__id", id_genres(labelled), group_counts(targets, _f("Id"), "__rows"))


def _chosen(model_genres: Column) -> Column:
    return F.when(F.size(F.coalesce(F.col("__known"), F.array())) > 0, F.col("__known")).otherwise(model_genres)


def predict_genres(model: GenreModel, labelled: DataFrame, targets: DataFrame, top: int) -> DataFrame:
    """(doc_id, pos, genre_id, score) rows: the id's known genres, else the model's top genres."""
    joined = _with_chosen_genres(model, labelled, targets, top)
    return joined.select("doc_id", "pos", F.explode(_chosen(F.col("__model"))).alias("p")).select(
        "doc_id", "pos", F.col("p.g").cast("long").alias("genre_id"), F.col("p.s").cast("double").alias("score"))


def _micro_f1(predicted: DataFrame, truth: DataFrame) -> float:
    """Micro-averaged F1 of predicted (doc_id, pos, genre_id) against true ones."""
    hits = predicted.join(truth, ["doc_id", "pos", "genre_id"]).count()
    p, t = predicted.count(), truth.count()
    return 0.0 if hits == 0 else 2.0 * hits / (p + t)


def _truth(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "pos", F.explode("__ids").alias("genre_id"))


def choose_top(model: GenreModel, train: DataFrame, valid: DataFrame) -> int:
    """How many genres to predict per record (1 to 3), by F1 on a validation split that is scored once."""
    scored = _with_chosen_genres(model, train, valid, MAX_GENRES)
    sums = [F.sum(F.size("__ids")).alias("true")]
    for k in range(1, MAX_GENRES + 1):
        genres = F.transform(_chosen(F.slice("__model", 1, k)), lambda p: p["g"])
        sums += [F.sum(F.size(genres)).alias(f"predicted_{k}"),
                 F.sum(F.size(F.array_intersect(genres, F.col("__ids")))).alias(f"hits_{k}")]
    found = scored.agg(*sums).first()
    scores = {k: 2.0 * (found[f"hits_{k}"] or 0) / ((found[f"predicted_{k}"] or 0) + (found["true"] or 0) or 1)
              for k in range(1, MAX_GENRES + 1)}
    return max(scores, key=lambda k: (scores[k], -k))


def genre_imputation_rows(records: DataFrame) -> DataFrame:
    labelled = genre_labelled(records)
    targets = records.filter(F.coalesce(F.size(_f("genres")), F.lit(0)) <= 0)
    fit_part, valid = _split_by_id(labelled, 0.2, 23)
    top = choose_top(fit_genre_model(fit_part), fit_part, valid)
    model = fit_genre_model(labelled)
    return predict_genres(model, labelled, targets, top)


def genre_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One to three predicted genre ids with scores for every record whose genre array is missing or empty."""
    return genre_imputation_rows(records_of(spark, sf_dir, MODEL_FIELDS))


@dataclass
class GenreEvaluation:
    model_f1: float
    most_frequent_f1: float


def evaluate_genres(records: DataFrame, holdout: float = 0.2, seed: int = 5) -> GenreEvaluation:
    """Micro-F1 on held-out ids: the model versus always predicting the most frequent genre."""
    labelled = genre_labelled(records)
    train, test = _split_by_id(labelled, holdout, seed)
    fit_part, valid = _split_by_id(train, 0.2, seed + 1)
    top = choose_top(fit_genre_model(fit_part), fit_part, valid)
    model = fit_genre_model(train)
    truth = _truth(test)
    model_f1 = _micro_f1(predict_genres(model, train, test, top), truth)
    commonest = _truth(train).groupBy("genre_id").count().orderBy(F.desc("count"), "genre_id").first()["genre_id"]
    baseline = test.select("doc_id", "pos", F.lit(commonest).cast("long").alias("genre_id"))
    return GenreEvaluation(model_f1, _micro_f1(baseline, truth))
