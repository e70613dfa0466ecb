"""The trie against one that is built conversation by conversation."""

import hashlib
import random
import re

from marquee.llm import prefix_trie as trie


def plain_trie(conversations):
    """Rows as the operator returns them, from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(i)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        saved = sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(node))
        leaves = sum(not any(len(m) > len(n) and m[:len(n)] == n for m in nodes) for n in below)
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                  sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(*tables):
    rows = [tuple(r) for r in trie.prefix_trie(*tables).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK", 7)
    rng = random.Random(4)
    # Made-up turns; most conversations are the same one, and one is very long.
    texts = ["", " ", "a b", "a  b", "x\ny z", "é"]
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(texts[:3])) for _ in range(rng.randint(1, 5))] for i in range(120)}
    conversations |= {i: [("user", "a b"), ("user", "é")] for i in range(120, 260)}
    conversations |= {i: [("user", rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(-20, 0)}
    conversations[500] = [("user", "a b"), ("user", "é")] * 60
    conversations[501] = [("user", "word " * 100_000)]
    rows = [(i, None if k == 0 else k, role or None, text or None, "x") for i, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    assert found(turns) == plain_trie(conversations)
    silent = spark.createDataFrame([(7000,), (-7000,), (None,), (7000,), (3,)], "conv_id long")
    assert found(turns, silent) == plain_trie(conversations | {7000: [], -7000: []})


def test_few_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert found(turns) == plain_trie({1: [("user", "hi")] * 2})
    assert found(turns.limit(0)) == set()
    assert found(turns.limit(0), spark.createDataFrame([(5,)], "conv_id long")) == plain_trie({5: []})
