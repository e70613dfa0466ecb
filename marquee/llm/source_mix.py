"""Mix the sources of a corpus to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no document is used
more than a few times.  A source whose share is above that limit is held at the
limit, and what it can't give is shared out again among the others by weight, until
every target can be met.

A target is reached by whole repetitions of all documents of the source and by a
sample for the rest: the documents are put in a seeded order and taken until the
words suffice.  The last one is taken in part, so a source misses its target by less
than one word, however long its documents are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.duplicates import join_per_key
from marquee.operators.keys import PART, POS, GlobalOrder, dense_keys
from marquee.session import materialize

MAX_EPOCHS = 3
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, words: int, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source_size, weight, ...) with the words that each source gives as ``target``.

    The water level is the number of words for each unit of weight.  Every round
    raises it by what the sources below it can't give.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, at_limit = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        found = sources.agg(F.count_if(full).alias("full"), F.sum(F.when(full, limit)).alias("given"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if found.full <= at_limit or not found.open:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(level)))
        level, at_limit = (words - (found.given or 0.0)) / float(found.open), found.full


def mix_sources(docs: DataFrame, weight: Column, words: int | None = None, max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target, taken, source for every document (doc_id, source, text).

    ``weight`` is a positive expression over a source's name ``source`` and its ``place``
    (from 1) in the order of names, where the NULL source is last.  ``words`` is the
    size of the mix, that of all documents unless given.  ``size`` counts a text's
    words, none if it is NULL, ``target`` is what the source gives, and ``taken`` what
    the mix takes of the document, with repetitions.  The same rows and seed give the
    same mix.  Repeated rows count as documents of their own; other columns are ignored.
    """
    # A struct holds the name, so that the NULL source is equal to itself.
    sized = materialize(docs.select("doc_id", F.struct("source").alias("kind"), n_words(F.col("text")).alias("size")),
                        "document-sizes")
    sizes = sized.groupBy("kind").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    placed = materialize(dense_keys(sizes, [F.col("kind.source").asc_nulls_last()], "place")
                         .withColumn("source", F.col("kind.source")).withColumn("weight", weight), "sources")
    if words is None:
        words = placed.agg(F.sum("source_size")).first()[0] or 0
    filled = fill_targets(placed, words, max_epochs).select(F.col("kind").alias("__key"), "source_size", "target")
    joined = join_per_key(sized, "kind", filled, placed.select(F.col("kind").alias("__key"), "n"))
    order = GlobalOrder(joined, [F.col("kind"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")])
    rows = order.with_running(order.rows, "kind", {"upto": "size"}, F.sum,
                              lambda own, carried: own + F.coalesce(carried, F.lit(0)))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampled = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), sampled - (F.col("upto") - F.col("size"))))
    return rows.withColumn("taken", (whole * F.col("size") + part).cast("long")).drop(PART, POS).select(
        "doc_id", "size", "source_size", "target", "taken", F.col("kind.source").alias("source"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document of the folder, with weights 5, 2 and 1 in turn."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "source", "text")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    return mix_sources(docs, F.get(weights, ((F.col("place") - 1) % len(WEIGHTS)).cast("int")))
