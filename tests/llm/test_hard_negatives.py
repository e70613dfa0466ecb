"""Mined negatives against all inner products."""

import math

import numpy as np
import pytest

from marquee.llm import hard_negatives as mining


def plain_negatives(rows, is_anchor):
    kept = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(x)) for x in vector])
            kept[i] = min(kept.get(i, row), row)
    result = set()
    for a in filter(is_anchor, kept):
        label, vector = kept[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other)
                        for i, (other, v) in kept.items() if i != a and len(v) == len(vector))
        for high, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(-s, i) for s, i, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high][:5]
            result |= {(a, positive, rank, i, -high, s) for rank, (s, i) in enumerate(fitting, 1)}
    return result


def mined(table, every):
    found = [tuple(r) for r in mining.hard_negatives(table, table.vec_id % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize(("block", "leaf"), [(16_384, 4), (60, 8)])
def test_matches_all_products(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "LEAF", leaf)
    rng = np.random.default_rng(block)
    rows = [(int(i), int(rng.choice([0, 0, 0, 1, 2])), rng.normal(size=6).round(1).tolist()) for i in range(400)]
    # Many equal vectors under two labels, near ties, rows that take no part, and repeated ones.
    rows += [(1000 + i, i % 2, [0.5, 0.5, 0.0, 0.0, 0.25, 1.0]) for i in range(150)]
    rows += [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [1.0, None] * 3), (2030, 1, [float("nan")] * 6), (2040, 1, []),
             (2050, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (2060, 1, [1.0, 2.0]), (2070, 0, [1.0, 1.9]), (2080, 1, [1.0, 2.0]),
             (2090, 7, [0.0] * 6), rows[0], (0, 2, [0.1] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    assert mined(table, 10) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_few_or_large_vectors(spark):
    rows = [(0, 0, [3e6, -2e6]), (1, 0, [1e6, 1.0]), (2, 1, [1e6, 0.0]), (3, 1, [9e5, 7.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert mined(table, 4) == plain_negatives(rows, lambda i: i % 4 == 0)
    assert mined(table.limit(0), 4) == mined(table.filter("label = 0"), 4) == set()
