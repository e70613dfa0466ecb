"""Nearest neighbours against all cosines."""

import numpy as np

from marquee.llm.neighbours import nearest_vectors


def test_recall_and_scores(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(20, size=1500)] + 0.5 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_vectors(table, table.filter("vec_id % 25 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1500, 25))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, ranks in found.items():
        scores = unit @ unit[query]
        scores[query] = -np.inf
        nearest = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len({ranks[i][0] for i in range(1, 6)} & set(nearest.tolist()))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in ranks.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[100][i][0] for i in range(1, 6)] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
