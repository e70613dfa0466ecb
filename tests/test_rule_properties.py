"""Properties of the quality rules on generated rows, including NULLs and boundaries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.record import budget_split, load_status, repaired_budget, runtime_split

runtimes = st.one_of(st.none(), st.sampled_from([0, -1, 1, -90, 120]), st.integers(-10**6, 10**6))
budgets = st.one_of(st.none(), st.sampled_from([0.0, 999999.99, 1000000.0, -5.0, 5e6]),
                    st.floats(-1e9, 1e9, allow_nan=False))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(runtimes, budgets), min_size=1, max_size=40))
def test_splits_cover_every_row_once_and_repairs_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "rt long, b double")
    out = df.select(
        runtime_split(F.col("rt")).alias("rs"), budget_split(F.col("b")).alias("bs"),
        repaired_budget(F.col("b")).alias("b1"), repaired_budget(repaired_budget(F.col("b"))).alias("b2"),
        F.abs("rt").alias("r1"), F.abs(F.abs("rt")).alias("r2"), load_status(F.col("rt")).alias("st"),
    ).collect()
    assert len(out) == len(rows)
    for (rt, b), r in zip(rows, out):
        assert r.rs == ("unclassified" if rt is None else "clean" if rt >= 0 else "quarantine")
        assert r.bs == ("unclassified" if b is None else "clean" if b >= 1000000 else "quarantine")
        assert r.b1 == r.b2 and r.r1 == r.r2
        assert (r.b1 is None) == (b is None)
        assert r.b1 is None or r.b1 >= 1000000
        assert r.st == ("new" if rt is None else "loaded" if rt >= 0 else "quarantined")
