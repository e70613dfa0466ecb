"""Operators checked against brute-force versions on small, skewed inputs."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import keys
from marquee.operators.duplicates import join_per_key, group_counts, with_group_count
from marquee.operators.keys import GlobalOrder, dense_keys


def skewed_rows(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key; the rest spread over few values with NULLs.
        key = 7301 if i % 3 == 0 else rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9])
        rows.append((i, key, rng.choice([None, "a", "b", " b", "B"]), rng.randint(-5, 50)))
    return spark.createDataFrame(rows, "row_id long, k long, s string, v long")


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_dense_keys_equal_row_number_under_any_partitioning(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = skewed_rows(spark)
        order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()]
        keyed = dense_keys(df, order, "key", start=100)
        got = keyed.collect()
        assert sorted(r.key for r in got) == list(range(101, 101 + df.count()))
        # Equal (k, s) rows take consecutive keys in some order: compare the key ranges per group.
        ref = df.withColumn("key", F.row_number().over(Window.orderBy(*order)) + 100)
        expected, actual = {}, {}
        for r in ref.collect():
            expected.setdefault((r.k, r.s), []).append(r.key)
        for r in got:
            actual.setdefault((r.k, r.s), []).append(r.key)
        assert {g: sorted(v) for g, v in actual.items()} == {g: sorted(v) for g, v in expected.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_dense_keys_plan_has_no_single_partition_window(spark):
    df = skewed_rows(spark, 200)
    plan = dense_keys(df, [F.col("k").asc_nulls_first()], "key")._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    # Only the one-row-per-partition counts may meet in a single task; data rows never do.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert lines[i + 1].startswith("HashAggregate(keys=[__part"), plan


def test_running_max_and_previous_match_pandas(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = skewed_rows(spark).filter(F.col("k").isNotNull())
        order = GlobalOrder(df, [F.col("k").asc(), F.col("row_id").asc()])
        numbered = order.numbered("g")
        linked = order.with_next(order.with_previous(numbered, ["k", "v"]), ["k", "v"])
        out = order.with_running_max(linked, "k", "v", "before", inclusive=False)
        out = order.with_running_max(out, "k", "v", "upto", inclusive=True)
        out = order.with_running_max(out, None, "g", "gmax", inclusive=True)
        got = out.toPandas().sort_values("g").reset_index(drop=True)
        ref = df.toPandas().sort_values(["k", "row_id"]).reset_index(drop=True)
        ref["g"] = range(1, len(ref) + 1)
        ref["prev_k"] = ref["k"].shift(1)
        ref["prev_v"] = ref["v"].shift(1)
        ref["next_k"] = ref["k"].shift(-1)
        ref["next_v"] = ref["v"].shift(-1)
        ref["upto"] = ref.groupby("k")["v"].cummax()
        ref["before"] = ref.groupby("k")["upto"].shift(1)
        assert got["row_id"].tolist() == ref["row_id"].tolist()
        for c in ["prev_k", "prev_v", "next_k", "next_v", "before", "upto"]:
            left = pd.to_numeric(got[c]).tolist()
            right = pd.to_numeric(ref[c]).tolist()
            assert [None if pd.isna(x) else int(x) for x in left] == [None if pd.isna(x) else int(x) for x in right], c
        assert got["gmax"].astype(int).tolist() == got["g"].astype(int).tolist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("max_hot", [2, 1000])
def test_group_count_with_hot_keys_matches_brute_force(spark, max_hot):
    df = skewed_rows(spark)
    got = {r.row_id: r.n for r in with_group_count(df, "k", "n", max_hot=max_hot).collect()}
    pdf = df.toPandas()
    sizes = pdf.groupby("k").size()
    expected = {int(r.row_id): (None if pd.isna(r.k) else int(sizes[r.k])) for r in pdf.itertuples()}
    assert got == expected


def test_join_per_key_keeps_every_row_once(spark):
    df = skewed_rows(spark)
    table = df.groupBy(F.col("k").alias("__key")).agg(F.max("v").alias("vmax"))
    joined = join_per_key(df, "k", table, group_counts(df, "k", "__rows"), max_hot=3)
    assert joined.count() == df.count()
    assert joined.select("row_id").distinct().count() == df.count()
    bad = joined.filter(F.col("k").isNotNull() & F.col("vmax").isNull()).count()
    assert bad == 0


def test_copies_of_wide_rows_are_sorted_in_ranges_of_like_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "PART_ROWS", 500)
    # Most rows are copies of one wide row, which compress to a few bytes.
    df = spark.range(10_000).select(F.when(F.col("id") % 10 > 0, F.lit("x" * 2_000)).otherwise(F.col("id").cast("string")).alias("v"))
    order = keys.GlobalOrder(df, [F.col("v")], df.count())
    sizes = [r["count"] for r in order.rows.groupBy(keys.PART).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 1_500
    numbered = dense_keys(df, [F.col("v")], "key", rows=df.count()).collect()
    assert [r.v for r in sorted(numbered, key=lambda r: r.key)] == sorted(r.v for r in df.collect())
    assert {r.key for r in numbered} == set(range(1, 10_001))
