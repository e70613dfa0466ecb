"""Reloads, backfills, refreshes and compaction on small tables, stopped and run again."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import edge_docs, g, record
from marquee.functions.record import RECORD_FIELDS, RECORD_TYPE
from marquee.operators.storage import VersionedTable, use_database
from marquee.plans import maintenance
from marquee.plans.catalog_reports import consolidated_catalog
from marquee.plans.pipeline import MovieLake, load_bronze_to_silver, load_raw_to_bronze, run_full_load
from marquee.session import scratch_path
from marquee.sources.tables import document_records, read_table

T1 = dt.datetime(2026, 3, 1, 0, tzinfo=dt.timezone.utc)
T2, T3 = T1 + dt.timedelta(hours=12), T1 + dt.timedelta(days=1)


def tables(lake):
    return [sorted(map(repr, t.read().collect())) for t in (lake.bronze, lake.silver)]


@pytest.mark.parametrize("stop", ["withdraw_batch", "load_bronze_to_silver", None])
def test_stopped_reload_ends_the_same(spark, monkeypatch, stop):
    records = document_records(edge_docs(spark))
    lake = MovieLake(spark, scratch_path(spark, "reload"), None)
    early = records.filter("doc_id = 1")
    for batch, time in ((early, T1), (records.filter("doc_id > 1"), T2)):
        load_raw_to_bronze(lake, batch, time)
        load_bronze_to_silver(lake)
    if stop:
        def broken(*_):
            raise InterruptedError(stop)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(maintenance, stop, broken)
            maintenance.reload_batch(lake, early, T1, T3)
    maintenance.reload_batch(lake, early, T1, T3)
    bronze = {r.surrogateKEY: (r.status, r.ingesttime.replace(tzinfo=dt.timezone.utc)) for r in lake.bronze.read().collect()}
    assert bronze == {**{k: ("loaded", T2) for k in (6, 7, 8)}, 9: ("loaded", T3), 10: ("quarantined", T3),
                      11: ("loaded", T3), 12: ("new", T3), 13: ("loaded", T3)}
    assert sorted(r.surrogateKEY for r in lake.silver.read().collect()) == [6, 7, 8, 9, 10, 11, 13]


def test_backfill_loads_rows_once(spark):
    # Made-up records: the newest donor wins, and a movie without a runtime anywhere stays new.
    movies = [record(Id=1, Budget=5.0), record(Id=1, RunTime=-90, UpdatedDate=T2), record(Id=1, RunTime=80, UpdatedDate=T1),
              record(Id=1, Budget=5.0), record(Id=2), record(RunTime=7), record()]
    lake = MovieLake(spark, scratch_path(spark, "backfill"), None)
    run_full_load(lake, spark.createDataFrame([(m,) for m in movies], "movie " + RECORD_TYPE.simpleString()), T1)
    before = tables(lake)
    found = sorted((r.Id or 0, r.filled_runtime, r.status) for r in maintenance.backfill_runtimes(lake).collect())
    assert found == [(0, None, "new"), (1, 90, "loaded"), (1, 90, "loaded"), (2, None, "new")]
    after = tables(lake)
    added = [r for r in lake.silver.read().collect() if repr(r) not in before[1]]
    assert [(r.Id, r.RunTime, r.Budget) for r in added] == [(1, 90, 1_000_000.0)] * 2
    assert len(after[1]) == len(before[1]) + 2
    assert {r.status for r in maintenance.backfill_runtimes(lake).collect()} == {"new"}
    assert tables(lake) == after


def test_compaction_keeps_rows_and_runs_once(spark):
    table = VersionedTable(spark, scratch_path(spark, "compact"), "day")
    for i in range(3):
        table.append(spark.range(100 * i, 100 * i + 100, numPartitions=2).withColumn(
            "day", F.expr("date_add(DATE '2026-01-01', cast(id % 2 AS int))")))
    table.append(spark.sql("SELECT 900L AS id, DATE '2026-02-01' AS day"))
    database = f"t_{uuid.uuid4().hex[:10]}"
    use_database(spark, database)
    table.register("small", database)

    def compacted(size):
        rows = maintenance.compact_partitions(table, "small", database, "id", size).collect()
        assert sorted(r.id for r in spark.table(f"{database}.small").collect()) == [*range(300), 900]
        return {(str(r.day), r.row_count, r.files_before, r.files_after) for r in rows}

    assert compacted(1 << 27) == {("2026-01-01", 150, 6, 1), ("2026-01-02", 150, 6, 1), ("2026-02-01", 1, 1, 1)}
    written = table.changes()
    assert compacted(1 << 27) == {("2026-01-01", 150, 1, 1), ("2026-01-02", 150, 1, 1), ("2026-02-01", 1, 1, 1)}
    assert table.changes() == written


def plain_films(records, film_of):
    films = {}
    for r in records:
        if r is not None and r["Id"] is not None:
            films.setdefault(film_of.get(r["Id"], r["Id"]), []).append(r)

    def low(x):  # None sorts before everything, also inside genres
        return (x is not None, [tuple((v is not None, v) for v in (e["id"], e["name"])) for e in x] if isinstance(x, list) else x)

    result = {}
    for film, rows in films.items():
        row = [film, sorted({r["Id"] for r in rows})]
        for field in RECORD_FIELDS:
            if field != "Id":
                known = [(low(r["UpdatedDate"]), low(r[field]), r[field]) for r in rows if r[field] not in (None, "", [])]
                row.append(max(known, key=lambda x: x[:2])[2] if known else None)
        result[film] = row
    return result


def test_refresh_keeps_numbers(spark):
    lake = MovieLake(spark, scratch_path(spark, "refresh"), None)
    records = document_records(edge_docs(spark))
    load_raw_to_bronze(lake, records.filter("doc_id = 1"), T1)
    first = set(maintenance.publish_dimension_tables(lake).collect())
    movies = [record(Id=9, OriginalLanguage="ab", genres=[g(1, "Action"), g(None, "New")]), record(Id=None, genres=[g(7, "")])]
    more = spark.createDataFrame([(m,) for m in movies], "movie " + RECORD_TYPE.simpleString())
    added = {tuple(r) for r in set(maintenance.refresh_dimension_tables(lake, more).collect()) - first}
    n = sum(r.table_name == "movieGenre" for r in first)
    assert added == {("genre", None, "New", None, None), ("languageLookup", 5, "ab", None, None),
                     ("movieGenre", n + 1, None, None, 7), ("movieGenre", n + 2, None, 9, None), ("movieGenre", n + 3, None, 9, 1)}


def test_reload_compares_no_whole_silver_rows(spark, monkeypatch):
    records = document_records(edge_docs(spark))
    lake, plans = MovieLake(spark, scratch_path(spark, "reload"), None), []
    for name in ("append", "replace_partitions"):
        def write(table, rows, *rest, to=getattr(VersionedTable, name)):
            if table is lake.silver:
                plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            return to(table, rows, *rest)

        monkeypatch.setattr(VersionedTable, name, write)
    early = records.filter("doc_id = 1")
    for batch, time in ((early, T1), (records.filter("doc_id > 1"), T2)):
        load_raw_to_bronze(lake, batch, time)
        load_bronze_to_silver(lake)
    maintenance.reload_batch(lake, early, T1, T3)
    assert len(plans) >= 4 and not any("Join" in plan for plan in plans)
    assert sorted(r.surrogateKEY for r in lake.silver.read().collect()) == [6, 7, 8, 9, 10, 11, 13]
