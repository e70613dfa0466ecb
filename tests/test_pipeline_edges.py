"""The movie load on a hand-sized edge fixture, stage by stage."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import edge_docs
from marquee.operators.merge import AmbiguousSourceError, update_matched
from marquee.operators.storage import register_table
from marquee.plans.load_jobs import status_source
from marquee.plans.pipeline import (
    MovieLake,
    append_new_to_silver,
    audit_bronze_duplicates,
    flatten_bronze,
    load_bronze_to_silver,
    load_raw_to_bronze,
    publish_dimension_tables,
    repair_silver_budgets,
    run_full_load,
    to_bronze_rows,
)
from marquee.session import scratch_path
from marquee.sources.tables import document_records

T1 = dt.datetime(2026, 3, 1, 9, 30, tzinfo=dt.timezone.utc)


def new_lake(spark):
    return MovieLake(spark, scratch_path(spark, "test"), f"t_{uuid.uuid4().hex[:10]}")


@pytest.fixture(scope="module")
def loaded(spark):
    lake = new_lake(spark)
    run_full_load(lake, document_records(edge_docs(spark)), T1)
    return lake


def test_keys_follow_whole_record_order(loaded):
    rows = flatten_bronze(loaded.bronze.read()).orderBy("surrogateKEY").collect()
    assert [r.surrogateKEY for r in rows] == list(range(1, 9))
    assert [r.Id for r in rows] == [4, 6, 2, 3, 5, 1, 1, 1]
    assert [[gg.id for gg in r.genres] if r.genres is not None else None for r in rows][5:] == [[1, 2], [1, 2], [2, 1]]


def test_status_and_duplicate_flags(loaded):
    rows = {r.surrogateKEY: (r.status, r.dup_status) for r in loaded.bronze.read().collect()}
    assert rows == {
        1: ("loaded", "non_duplicated"), 2: ("loaded", "non_duplicated"), 3: ("quarantined", "non_duplicated"),
        4: ("loaded", "non_duplicated"), 5: ("new", "non_duplicated"), 6: ("loaded", "duplicated"),
        7: ("loaded", "duplicated"), 8: ("loaded", "non_duplicated"),
    }


def test_ingest_metadata(loaded):
    row = loaded.bronze.read().select("ingesttime", "p_ingestdate").distinct().collect()
    assert len(row) == 1
    assert row[0].p_ingestdate == dt.date(2026, 3, 1)
    assert row[0].ingesttime.replace(tzinfo=dt.timezone.utc) == T1


def test_silver_holds_clean_and_repaired_rows_once(loaded):
    silver = {r.surrogateKEY: (r.RunTime, r.Budget) for r in loaded.silver.read().collect()}
    assert silver == {1: (100, None), 2: (80, 1000000.0), 3: (90, 1000000.0), 4: (0, 1000000.0),
                      6: (120, 5000000.0), 7: (120, 5000000.0), 8: (120, 5000000.0)}


def test_dimensions(loaded):
    genres = {(r.id, r.name) for r in loaded.genre.read().collect()}
    assert genres == {(1, "Action"), (1, "Adventure"), (2, "Drama"), (4, " ")}
    junction = loaded.movie_genre.read().orderBy("moviegenre_id").collect()
    assert [r.moviegenre_id for r in junction] == list(range(1, 12))
    assert {r.genre_id for r in junction} >= {3, 9}
    languages = [(r.language_id, r.name) for r in loaded.language.read().orderBy("language_id").collect()]
    assert languages == [(1, None), (2, "de"), (3, "en"), (4, "fr"), (5, "ja")]


def test_tables_registered_by_name(spark, loaded):
    assert spark.table(f"`{loaded.database}`.`bronze`").count() == 8
    assert spark.table(f"`{loaded.database}`.`silver`").count() == 7
    assert spark.table(f"`{loaded.database}`.`languageLookup`").count() == 5


def test_report_counts(loaded):
    assert loaded.report["loaded"] == 6
    assert loaded.report["quarantined"] == 1
    assert loaded.report["unclassified"] == 1
    assert loaded.report["budget_repaired"] == 2
    assert loaded.report["duplicate_rows"] == 2


def test_budget_repair_is_idempotent(spark):
    lake = new_lake(spark)
    load_raw_to_bronze(lake, document_records(edge_docs(spark)), T1)
    load_bronze_to_silver(lake)
    once = sorted(map(tuple, repair_silver_budgets(lake).collect()))
    twice = sorted(map(tuple, repair_silver_budgets(lake).collect()))
    assert once == twice


def test_second_batch_keys_continue_and_silver_gets_only_new_rows(spark):
    lake = new_lake(spark)
    docs = edge_docs(spark)
    records = document_records(docs)
    load_raw_to_bronze(lake, records.filter(F.col("doc_id") == 1), T1)
    load_bronze_to_silver(lake)
    first = {r.surrogateKEY: tuple(r) for r in lake.silver.read().collect()}
    load_raw_to_bronze(lake, records.filter(F.col("doc_id") != 1), T1 + dt.timedelta(days=1))
    load_bronze_to_silver(lake)
    bronze = lake.bronze.read()
    keys = sorted(r.surrogateKEY for r in bronze.collect())
    assert keys == list(range(1, 9))
    second_batch = bronze.filter(F.col("p_ingestdate") == dt.date(2026, 3, 2)).select("surrogateKEY").collect()
    assert sorted(r.surrogateKEY for r in second_batch) == [6, 7, 8]
    silver = {r.surrogateKEY: tuple(r) for r in lake.silver.read().collect()}
    assert len(silver) == 7
    assert all(silver[k] == v for k, v in first.items())


def test_other_records_need_an_ingest_time_of_their_own(spark):
    lake = new_lake(spark)
    records = document_records(edge_docs(spark))
    first = records.filter(F.col("doc_id") == 1)
    before = sorted(map(repr, load_raw_to_bronze(lake, first, T1).collect()))
    for other in (records.filter(F.col("doc_id") != 1), records):
        with pytest.raises(ValueError, match="ingest time"):
            load_raw_to_bronze(lake, other, T1)
    assert sorted(map(repr, load_raw_to_bronze(lake, first, T1).collect())) == before


def test_remainder_of_an_interrupted_load_is_replaced(spark):
    lake = new_lake(spark)
    records = document_records(edge_docs(spark))
    lake.bronze.append(to_bronze_rows(records.filter(F.col("doc_id") == 1), T1, 0))
    assert sorted(r.surrogateKEY for r in load_raw_to_bronze(lake, records, T1).collect()) == list(range(1, 9))


def test_restart_after_silver_append(spark):
    lake = new_lake(spark)
    load_raw_to_bronze(lake, document_records(edge_docs(spark)), T1)
    append_new_to_silver(lake)
    load_bronze_to_silver(lake)
    load_bronze_to_silver(lake)
    keys = [r.surrogateKEY for r in lake.silver.read().collect()]
    assert sorted(keys) == [1, 2, 3, 4, 6, 7, 8]
    statuses = {r.surrogateKEY: r.status for r in lake.bronze.read().collect()}
    assert statuses[5] == "new" and statuses[3] == "quarantined"


def test_merge_rejects_ambiguous_source_and_keeps_target(spark):
    lake = new_lake(spark)
    bronze = load_raw_to_bronze(lake, document_records(edge_docs(spark)), T1)
    source = status_source(bronze)
    before = sorted(map(tuple, lake.bronze.read().select("surrogateKEY", "status").collect()))
    with pytest.raises(AmbiguousSourceError):
        update_matched(bronze, source.unionByName(source.limit(1)), "surrogateKEY", "status")
    after = sorted(map(tuple, lake.bronze.read().select("surrogateKEY", "status").collect()))
    assert before == after
    updated = {r.surrogateKEY: r.status for r in update_matched(bronze, source, "surrogateKEY", "status").collect()}
    assert updated[5] == "new" and updated[3] == "quarantined" and updated[1] == "loaded"


def test_duplicate_audit_leaves_load_status(spark):
    lake = new_lake(spark)
    load_raw_to_bronze(lake, document_records(edge_docs(spark)), T1)
    audited = audit_bronze_duplicates(lake)
    assert {r.status for r in audited.collect()} == {"new"}
    publish_dimension_tables(lake)


def test_unusual_catalog_names(spark):
    # Spark catalog names allow letters, digits and '_'; a leading digit and a
    # reserved word both need quoting in SQL.
    lake = MovieLake(spark, scratch_path(spark, "test"), f"2026_{uuid.uuid4().hex[:6]}")
    load_raw_to_bronze(lake, document_records(edge_docs(spark)), T1)
    register_table(spark, "select", lake.bronze.current_path(), "p_ingestdate", lake.database)
    register_table(spark, "select", lake.bronze.current_path(), "p_ingestdate", lake.database)
    assert spark.table(f"`{lake.database}`.`select`").count() == 8
