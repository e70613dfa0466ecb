"""Lookup and junction tables derived from the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keys import dense_keys


def genre_lookup(records: DataFrame, record_col: str = "movie") -> DataFrame:
    """Distinct ``(id, name)`` genre pairs whose name is neither NULL nor ''.

    A name of only spaces is kept, and one id may carry several names.
    """
    genres = records.select(F.explode(F.col(record_col).getField("genres")).alias("g"))
    pairs = genres.select(F.col("g.id").alias("id"), F.col("g.name").alias("name"))
    return pairs.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def movie_genre_junction(records: DataFrame, record_col: str = "movie",
                         movie_field: str = "Id", genres_field: str = "genres",
                         key: str = "moviegenre_id", start: int = 0) -> DataFrame:
    """One numbered row per record and genre element, in (movie id, genre id) order.

    No de-duplication and no name filter: repeated records and elements give
    repeated rows.  Numbers are dense from ``start + 1``, NULL ids sort first.
    """
    rec = F.col(record_col)
    rows = records.select(
        rec.getField(movie_field).alias("movie_id"),
        F.explode(rec.getField(genres_field)).alias("g"),
    ).select("movie_id", F.col("g.id").alias("genre_id"))
    numbered = dense_keys(rows, [F.col("movie_id").asc_nulls_first(), F.col("genre_id").asc_nulls_first()], key, start)
    return numbered.select(key, "movie_id", "genre_id")


def language_lookup(records: DataFrame, record_col: str = "movie", field: str = "OriginalLanguage",
                    key: str = "language_id", name: str = "name") -> DataFrame:
    """Every distinct value of a field, NULL included, numbered in ascending order (NULL first)."""
    values = records.select(F.col(record_col).getField(field).alias(name)).distinct()
    numbered = dense_keys(values, [F.col(name).asc_nulls_first()], key)
    return numbered.select(key, name)
