"""Document quality rules: a threshold table compiled into one Spark projection.

Every rule bounds a ratio of a document's lengths, symbols, stop words or lines.
The measures and the rules are built-in Spark expressions over the whole text,
so a document is judged where it is read, without a shuffle or a user function.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with", "be", "by", "on", "as", "at", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "ein", "eine", "le", "la", "les", "de", "et", "un", "une", "du", "en", "est", "que", "qui", "dans", "pour", "pas",
    "sur", "par", "au", "el", "los", "las", "y", "del", "se", "por", "con", "no", "su", "al", "lo",
)


class Rule(NamedTuple):
    """A document passes if ``low <= measure / per <= high``."""

    name: str
    measure: str
    per: str
    low: float
    high: float


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamation marks", "n_exclamations", "n_words", 0.0, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.03, 1.0),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.6),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside another lambda."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+", -1), "")


def _without(text: Column, symbols: str) -> Column:
    """How many characters of a regular expression's class the text has."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{symbols}]+", ""))


def _covered(starts: Column, width: int) -> Column:
    """How many positions windows of ``width`` at the ascending ``starts`` cover."""
    steps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1),
                       lambda after, before: F.least(after - before, F.lit(width)))
    return F.when(F.size(starts) == 0, 0).otherwise(F.aggregate(steps, F.lit(width), lambda total, step: total + step))


def _repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words inside windows of eight words that occur more than once in the text."""
    def windows(of: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - width), of)

    def exact(_: Column) -> Column:
        # Equal windows stand side by side once they are sorted with their places.
        placed = F.array_sort(windows(lambda i: F.struct(
            F.array_join(F.slice(words, i + 1, width), " ").alias("w"), i.alias("i"))))
        return _let(placed, lambda p: _covered(F.array_sort(F.transform(
            F.filter(p, lambda x, k: ((k > 0) & (F.get(p, k - 1)["w"] == x["w"]))
                     | F.coalesce(F.get(p, k + 1)["w"] == x["w"], F.lit(False))),
            lambda x: x["i"])), width))

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of windows twice as wide, each from two windows ``step`` words apart."""
        return _let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, 1 + step, F.size(h) - step), lambda x, y: F.xxhash64(x, y)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = joined(hashes, step)
    # Without two equal hashes no window repeats, which settles most documents.
    return F.when(F.size(words) <= width, 0).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(exact(h))))


def _measures(text: Column, stop_words: Sequence[str]) -> Column:
    listed = [*stop_words, *(w.capitalize() for w in stop_words)]
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _without(text, "#*$%&|<>").cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            _without(text, "!").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.isin(listed))).alias("n_stop_words"))

    return _let(_words(text), of)


def quality(text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    A NULL or empty text has no words and fails the base rule.
    """
    def judged(m: Column) -> Column:
        base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        failed = F.array_compact(F.array(*[
            F.when(~F.coalesce(m[r.measure] / F.greatest(m[r.per], F.lit(1)), F.lit(0.0)).between(r.low, r.high), r.name)
            for r in rules]))
        fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[f].alias(f) for f in fields], base.alias("base_failed"), failed.alias("failed_rules"),
                        (~base & (F.size(failed) == 0)).alias("kept"))

    return _let(_measures(F.coalesce(text, F.lit("")), stop_words), judged)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of the folder."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return docs.select("doc_id", quality(F.col("text")).alias("quality")).select("doc_id", "quality.*")
