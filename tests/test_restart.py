"""A full load that stops after any stage and starts again ends with the same tables."""

from __future__ import annotations

import pytest

from marquee.plans import pipeline
from marquee.plans.load_jobs import landed_records
from marquee.plans.pipeline import MovieLake, run_full_load
from marquee.session import scratch_path

STAGES = ["append_new_to_silver", "mark_loaded_and_audit", "repair_silver_budgets", "publish_dimension_tables"]


def tables(lake):
    return {name: sorted(map(repr, table.read().collect())) for name, table in lake.tables().items()}


@pytest.mark.parametrize("stage", STAGES)
def test_load_can_stop_before_any_stage(spark, small, monkeypatch, stage):
    records = landed_records(spark, small).limit(200).cache()
    whole, stopped = (MovieLake(spark, scratch_path(spark, "restart"), None) for _ in range(2))
    run_full_load(whole, records)

    def stop(*_):
        raise InterruptedError(stage)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pipeline, stage, stop)
        run_full_load(stopped, records)
    run_full_load(stopped, records)
    assert tables(stopped) == tables(whole)
