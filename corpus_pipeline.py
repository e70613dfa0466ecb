"""Turn raw documents into packed training sequences.

The stages run in order, each on all that the one before kept.  Every stage takes
the session, the documents and the folder of the input tables and returns a
DataFrame, which is written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.packing import pack_documents
from marquee.llm.pseudonyms import pseudonymize_documents
from marquee.llm.quality_rules import quality
from marquee.llm.simhash import near_duplicates
from marquee.session import materialize


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` true to the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return docs.filter(quality(F.col("text"))["kept"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line; every document stays."""
    return _recounted(remove_repeated_lines(docs), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and those without a doc_id."""
    found = near_duplicates(docs, words=4, max_bits=4)
    repeats = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses.

    The key comes from the environment variable PSEUDONYM_KEY, so that several runs can share
    pseudonyms.  Without it each run makes a key that isn't kept, and nobody can reverse them.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return _recounted(pseudonymize_documents(docs, key), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
