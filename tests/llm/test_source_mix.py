"""Targets against a plain water-filling, and the sample against its rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm.source_mix import mix_sources

def mixed(table):
    return mix_sources(table, F.get(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), ((F.col("place") - 1) % 3).cast("int")))


def plain_targets(sizes, epochs=3):
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    targets, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = {n for n in open_ if share[n] >= epochs * sizes[n]}
        if not above:
            return targets | share
        targets |= {n: epochs * sizes[n] for n in above}
        open_ -= above
    return targets


def checked(table, rows):
    found = mixed(table).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    return found


def test_targets_and_sample(spark):
    rng = random.Random(1)
    names = ["a", "Z", "é", "z", "", None, "\U00010000", "￿"]
    # One source holds most documents, others too few for their share.
    rows = [(i, rng.choice(names + ["a"] * 15), " ".join("w" * rng.randint(1, 60))) for i in range(900)]
    rows += [(1000, "z", None), (1001, "z", " \n"), (1002, None, "x y z\x1fw " * 40_000), (1003, "only empty", ""), (None, "a", "b c")]
    rows += [rows[0]] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    found = checked(table, rows)
    assert sorted(map(str, found)) == sorted(map(str, mixed(table.repartition(5)).collect()))


def test_one_long_document_is_taken_in_part(spark):
    rows = [(1, "a", "w " * 100), (2, "b", "w " * 900)]
    found = checked(spark.createDataFrame(rows, "doc_id long, source string, text string"), rows)
    assert {r.doc_id: r.taken for r in found} == {1: 300, 2: 700}


def test_no_documents(spark):
    table = spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")
    assert {(r.doc_id, r.size, r.target, r.taken) for r in mixed(table).collect()} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
    assert mixed(table.limit(0)).count() == 0
