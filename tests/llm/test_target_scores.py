"""Cross-entropy differences tell held-out documents of two kinds apart."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee.llm import cross_entropy
from marquee.llm.cross_entropy import score_documents, scored_documents


def test_held_out_documents(spark):
    rng = random.Random(8)
    common = [f"c{i}" for i in range(60)]
    kinds = [common + [f"{kind}{i}" for i in range(40)] for kind in "ab"]
    rows = []
    for i in range(400):
        kind = i % 2
        # A quarter of the wanted kind isn't labelled.
        rows.append((i, " ".join(rng.choices(kinds[kind], k=80)), kind == 0 and i % 8 != 0, "x"))
    rows += [(1000, None, True, "x"), (1001, " \n", None, "x"), (None, "c1 c2", None, "x"), (1002, "c1 " * 50_000, False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean, score string")
    scores = {r.doc_id: (r.n_tokens, r.score) for r in score_documents(docs).collect()}
    assert len(scores) == len(rows)
    assert scores[1000] == scores[1001] == (0, None)
    held_out = [scores[i][1] for i in range(0, 400, 8)]
    others = [scores[i][1] for i in range(1, 400, 2)]
    right = sum(a < b for a in held_out for b in others)
    assert right >= 0.95 * len(held_out) * len(others)
    assert score_documents(docs.limit(0)).count() == 0


def plain_scores(docs):
    texts = [(text.lower().split(), target) for _, text, target in docs]
    counted = Counter(w for words, target in texts if target for w in words)
    known = {w for w, n in counted.items() if n > 1}
    read = [([w if w in known else " " for w in words], target) for words, target in texts]
    losses = []
    for words, target in read:
        found = []
        for model in (True, False):
            others = [w for w, t in read if t or not model]
            if target or not model:
                others.remove(words)
            pairs = Counter(p for w in others for p in zip(["", *w], w, strict=False))
            single, first = Counter(), Counter()
            for (a, b), n in pairs.items():
                first[a] += n
                single[b] += n
            total = sum(single.values()) + len(known) + 2
            found.append(-sum(math.log((pairs[p] + 20 * (single[p[1]] + 1) / total) / (first[p[0]] + 20))
                              for p in zip(["", *words], words, strict=False)) / len(words))
        losses.append(found)
    return losses


def test_every_pair_has_its_own_count(spark):
    rng = random.Random(3)
    # More different words than a fixed vocabulary of 50,000 would hold, each twice in the target.
    many = [f"w{i}" for i in range(60_000)]
    docs = [(0, " ".join(many), True), (1, " ".join(many), True), (2, " ".join(many[-50:]), False)]
    docs += [(i, " ".join(rng.choices(many[-40:] + ["rare%d" % i], k=30)), i % 2 == 0) for i in range(3, 12)]
    table = spark.createDataFrame(docs, "doc_id long, text string, is_target boolean")
    found = {r.doc_id: (r.target_loss, r.background_loss) for r in score_documents(table).collect()}
    for (i, _, _), losses in zip(docs, plain_scores(docs), strict=True):
        assert found[i] == pytest.approx(losses, rel=1e-9)


def test_keys_travel_as_small_steps():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 32, 20_000))
    steps = cross_entropy._steps(keys)
    assert np.cumsum(cross_entropy._unpacked(steps)).tolist() == keys.tolist()
    assert len(zlib.compress(steps)) < 0.9 * len(zlib.compress(cross_entropy._packed(keys)))


def test_keys_are_sorted_together_with_their_places(monkeypatch):
    rng = np.random.default_rng(2)
    cases = [rng.integers(0, most, n) for most, n in ((50, 1_000), (1 << 40, 5_000), (1 << 62, 5_000), (9, 0))]
    want = [np.unique(keys, return_inverse=True) for keys in cases]
    searched, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda keys, **options: searched.append(len(keys)) or unique(keys, **options))
    for keys, (different, place) in zip(cases, want, strict=True):
        found = cross_entropy._different(keys)
        assert found[0].tolist() == different.tolist() and found[1].tolist() == place.tolist()
    # Only keys that leave no room for a place take the slower way.
    assert searched == [5_000]


def test_few_blocks_are_read_at_once(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "GROUP_BYTES", 1 << 16)
    written, write = [], cross_entropy.materialize

    def kept(df, purpose, *options):
        found = write(df, purpose, *options)
        written.extend(found.inputFiles() if purpose == "text-blocks" else [])
        return found

    monkeypatch.setattr(cross_entropy, "materialize", kept)
    monkeypatch.setattr(cross_entropy, "text_blocks", lambda docs, f=cross_entropy.text_blocks: f(docs.coalesce(1)))
    monkeypatch.setattr(cross_entropy, "BLOCK_WORDS", 20_000)
    rng = random.Random(4)
    docs = [(i, " ".join(f"w{rng.randrange(30_000)}" for _ in range(20_000)), i % 2 == 0) for i in range(12)]
    assert score_documents(spark.createDataFrame(docs, "doc_id long, text string, is_target boolean")).count() == 12
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in written]
    assert sum(f.num_rows for f in files) == 12
    assert max(f.row_group(g).num_rows for f in files for g in range(f.num_row_groups)) <= 4


def test_texts_stay_in_place_for_the_labels(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, "a b"), (1, "a c"), (2, "a b"), (None, "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    read = []
    monkeypatch.setattr(cross_entropy, "score_documents", lambda docs: read.append(docs) or docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = scored_documents(spark, str(tmp_path))
        assert sorted(map(tuple, docs.select("doc_id", "text", "is_target").collect()), key=str) == [
            (1, "a b", True), (1, "a c", True), (2, "a b", None), (None, "a", None)]
        assert "SortMergeJoin" not in docs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
