"""Approximate, sampled and map-valued reports checked against exact brute force."""

from __future__ import annotations

import math
import os

import duckdb

from marquee.plans import feed_reports, record_reports

RECORDS = """SELECT doc_id, generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
             FROM read_parquet('{path}')"""


def records_sql(folder):
    return RECORDS.format(path=os.path.join(folder, "movie_docs.parquet"))


def test_distinct_movie_estimates_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    path = os.path.join(folder, "movie_feed.parquet")
    exact = dict(duckdb.sql(f"""SELECT record.OriginalLanguage, count(DISTINCT record.Id) FROM read_parquet('{path}')
                                WHERE record IS NOT NULL AND record.Id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.language: r.approx_movies for r in feed_reports.approx_distinct_movies(spark, folder).collect()}
    assert set(got) == set(exact)
    for language, count in exact.items():
        assert abs(got[language] - count) <= 0.02 * count, language


def test_runtime_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(f"""SELECT m.OriginalLanguage, list_sort(list(abs(m.RunTime)))
                          FROM ({records_sql(folder)}) WHERE m.RunTime IS NOT NULL GROUP BY 1""").fetchall()
    values = dict(rows)
    got = {r.language: r for r in feed_reports.approx_runtime_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for language, sorted_values in values.items():
        n = len(sorted_values)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[language], column)
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
            assert ranks, (language, column)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (language, column)


def test_frequent_ids_support(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    path = os.path.join(folder, "movie_feed.parquet")
    counts = dict(duckdb.sql(f"""SELECT record.Id, count(DISTINCT msg_id) FROM read_parquet('{path}')
                                 WHERE record.Id IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r.Id: r for r in feed_reports.frequent_movie_ids(spark, folder).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    for i, row in got.items():
        assert counts[i] >= 0.005 * n
        assert abs(row.approx_messages - counts[i]) <= 0.001 * n
        assert abs(row.share - row.approx_messages / n) < 1e-9


def test_quarantine_sample_is_reproducible_and_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    report = record_reports.quarantine_report(spark, folder)
    n = report.count()
    p = 0.05
    first = record_reports.quarantine_sample(spark, folder, fraction=p, seed=3)
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert rows == sorted(map(tuple, record_reports.quarantine_sample(spark, folder, fraction=p, seed=3).collect()),
                          key=repr)
    assert abs(len(rows) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    report_keys = {(r.doc_id, r.pos) for r in report.select("doc_id", "pos").collect()}
    assert {(r[0], r[1]) for r in rows} <= report_keys
    other = record_reports.quarantine_sample(spark, folder, fraction=p, seed=4).collect()
    assert sorted(map(tuple, other), key=repr) != rows


def test_genre_language_pivot_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(f"""
        WITH listed AS (
            SELECT doc_id, pos, m.OriginalLanguage AS language,
                   unnest(list_distinct(list_filter(list_transform(m.genres, lambda g: g.id), lambda x: x IS NOT NULL))) AS gid
            FROM ({records_sql(folder)}))
        SELECT language, gid, count(*) FROM listed GROUP BY 1, 2""").fetchall()
    expected = {}
    for language, gid, count in rows:
        expected.setdefault(language, {})[gid] = count
    got = {r.language: dict(r.genre_counts) for r in record_reports.genre_language_pivot(spark, folder).collect()}
    assert got == expected
