"""SimHash classes against all pairs of fingerprints computed bit by bit."""

import random

import pytest
import xxhash

from marquee.llm.simhash import byte_groups, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest id reachable for each (id, fingerprint), over all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "ÄB c"]
    for _ in range(25):
        text = rng.choices(words, k=200)
        texts.append(" ".join(text))
        for _ in range(3):
            text[rng.randrange(200)] = "changed"
            texts.append(" ".join(text))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    want = classes(prints)
    assert found == {i: (p, want[i]) for i, p in prints}
    assert len(set(want.values())) < len(texts) - 20


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", range(8))
def test_every_guaranteed_match_holds_an_index_group(bits):
    groups = [sum(1 << i for i in g) for g in byte_groups(bits)]
    assert all(any(g & kept == g for g in groups) for kept in range(256) if kept.bit_count() == 8 - bits)
