"""Changes of single partitions: other files stay, readers see all or nothing, names never vanish."""

from __future__ import annotations

import threading
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators.storage import VersionedTable, use_database
from marquee.session import scratch_path


def rows(table):
    return sorted((r.k, r.v, str(r.day)) for r in table.collect())


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root.removeprefix("file:")).rglob("*.parquet")}


@pytest.fixture
def table(spark):
    table = VersionedTable(spark, scratch_path(spark, "partitioned"), "day")
    table.replace(spark.sql("SELECT id AS k, 0 AS v, date_add(DATE '2026-01-01', cast(id % 3 AS int)) AS day FROM range(9)"))
    return table


def test_only_changed_partitions_are_written(spark, table):
    before, old = files(table.root), rows(table.read())
    changed = table.read().filter("day = DATE '2026-01-02'").withColumn("v", F.lit(1))
    table.replace_partitions(changed, emptied=["2026-01-03"])
    assert before.items() <= files(table.root).items()
    new = [p for p in files(table.root) if p not in before]
    assert new and not any("2026-01-01" in str(p) for p in new)
    assert rows(table.read()) == [(k, int(d == "2026-01-02"), d) for k, _, d in old if d != "2026-01-03"]


def test_appended_rows_join_their_partition(spark, table):
    table.replace_partitions(table.read().filter("k = 1"), emptied=["2026-01-03"])
    more = "SELECT 10L + id AS k, 5 AS v, date_add(DATE '2026-01-01', cast(id AS int)) AS day FROM range(4)"
    table.append(spark.sql(more))
    assert rows(table.read()) == [(0, 0, "2026-01-01"), (1, 0, "2026-01-02"), (3, 0, "2026-01-01"), (6, 0, "2026-01-01"),
                                  *[(10 + i, 5, f"2026-01-0{i + 1}") for i in range(4)]]
    table.replace(table.read().filter("v = 5"))
    assert not table.changes() and len(rows(table.read())) == 4


def test_stopped_change_is_not_read(spark, table):
    before = rows(table.read())
    changed = table.read().withColumn("v", F.lit(1))
    target = table.replace_partitions(changed)
    Path(target.removeprefix("file:"), "_SUCCESS").rename(Path(target.removeprefix("file:"), "_stopped"))
    assert rows(table.read()) == before
    assert table.replace_partitions(changed) != target
    assert {v for _, v, _ in rows(table.read())} == {1}


def test_name_can_be_read_while_it_moves(spark, table):
    database = f"t_{uuid.uuid4().hex[:10]}"
    use_database(spark, database)
    table.register("moving", database)
    other = VersionedTable(spark, scratch_path(spark, "plain"))
    other.replace(spark.range(5))
    other.register("plain", database)
    seen, problems, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                by_day = spark.table(f"{database}.moving").groupBy("day").agg(F.collect_set("v"), F.count("k")).collect()
                seen.update((len(r[1]), r[2]) for r in by_day)
                assert len(by_day) == 3 and spark.table(f"{database}.plain").count() == 5
            except Exception as problem:  # any failure of a reader is what this test looks for
                problems.append(problem)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 5):
        changed = table.read().withColumn("v", F.lit(i))
        table.replace(changed) if i == 3 else table.replace_partitions(changed.filter("day > DATE '2026-01-01'"))
        table.register("moving", database)
        other.replace(spark.range(5))
        other.register("plain", database)
    done.set()
    reader.join()
    assert not problems
    assert seen == {(1, 3)}
    assert rows(spark.table(f"{database}.moving")) == rows(table.read())


def test_name_takes_other_columns(spark, table):
    database = f"t_{uuid.uuid4().hex[:10]}"
    use_database(spark, database)
    table.register("changing", database)
    table.replace(table.read().withColumn("w", F.lit("x")))
    table.register("changing", database)
    assert spark.table(f"{database}.changing").columns == ["k", "v", "w", "day"]
    assert spark.table(f"{database}.changing").count() == 9
