"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from compare import differences
from marquee.plans import catalog_reports, catalog_trends, feed_reports, landing_jobs, load_jobs, maintenance, operator_jobs, record_reports
from marquee.plans.sql import available, reference_sql
from marquee.streaming import feed as streams

JOBS = {}
for module in (load_jobs, record_reports, feed_reports, landing_jobs, streams, operator_jobs, catalog_reports, catalog_trends, maintenance):
    for name in available():
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__:
            JOBS[name] = job


def test_every_sql_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, small, name):
    problems = differences(JOBS[name](spark, small), reference_sql(name), small)
    assert not problems, "\n".join(problems)


ODD_CHECKED = ["raw_to_bronze", "full_movie_load", "record_frequency", "select_non_duplicated", "quality_counts",
               "genre_lookup", "movie_genre_junction", "language_lookup", "late_updates", "edit_sessions",
               "price_changes", "movie_history_scd2", "surrogate_key", "feed_redelivery_dedup", "column_null_profile",
               "batch_reload", "dimension_refresh", "return_by_year_and_genre", "runtime_backfill",
               "price_level_by_day", "editor_error_report"]
