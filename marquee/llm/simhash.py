"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes
of its word shingles.  Two documents are linked if their fingerprints differ in
at most ``max_bits`` bits.  The search uses an inverted index on the bytes of a
fingerprint and their positions: ``max_bits`` differing bits touch at most that
many of the eight bytes, so a linked pair shares at least ``8 - max_bits`` bytes
in place.  One posting list per single byte would hold 1/256 of all documents;
the index therefore lists fingerprints under groups of bytes, chosen so that any
``8 - max_bits`` shared bytes contain one of the groups.  Pairs that meet in a
list are tallied by their shared bytes, those under the guaranteed minimum go,
and the rest are verified by their differing bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.linking import join_keys, meeting_groups, spanning_links
from marquee.operators.graph import connected_components
from marquee.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Most fingerprints of one posting list that are compared in one go.
BLOCK = 20_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    last = ends[words - 1:] or ends[-1:]
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` as a signed long; lower-case A-Z, white space separates words."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", signed(F.col(text)))


def byte_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``8 - max_bits`` positions contain one group.

    With up to four bits the groups have three positions: the positions are dealt
    into rings, and a group is one ring, or two positions of a ring and one of the
    next.  With more bits each position is a group of its own.
    """
    shared = 8 - max_bits
    if shared < 4:
        return [(i,) for i in range(8)] if shared > 0 else [()]
    rings = [range(0, 3), range(3, 6), range(6, 8)]
    groups = [tuple(r) for r in rings if len(r) == 3]
    for i, ring in enumerate(rings):
        groups += [(*two, one) for two in combinations(ring, 2) for one in rings[(i + 1) % 3]]
    return groups


def _close(values: np.ndarray, max_bits: int):
    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = values[a] ^ values[b]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        kept = shared >= 8 - max_bits
        kept[kept] = np.bitwise_count(differ[kept].view(np.uint64)) <= max_bits
        return kept
    return near


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): links that connect the distinct ``fingerprint`` values within ``max_bits`` bits."""
    keys = []
    for number, group in enumerate(byte_groups(max_bits)):
        mask = sum(0xFF << (8 * i) for i in group)
        masked = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        keys.append(F.xxhash64(F.lit(number), masked))
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = materialize(postings.groupBy("key").agg(F.count(F.lit(1)).alias("load")).filter("load > 1"), "simhash-keys")
    groups = meeting_groups(join_keys(postings, shared, "key"), "key", "fingerprint", "load", BLOCK)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = [np.sort(np.asarray(x, dtype=np.int64)) for x in batch["members"]]
            if not lists:
                continue
            values = np.concatenate(lists)
            ends = np.cumsum([len(x) for x in lists])
            spans = [np.arange(e - len(x), e) for x, e in zip(lists, ends, strict=True)]
            a, b = spanning_links(spans, _close(values, max_bits))
            yield pd.DataFrame({"src": values[a], "dst": values[b]}).drop_duplicates()

    return groups.mapInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long), component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.  A NULL or empty text has fingerprint 0 and is linked like any
    other; repeated rows are repeated in the result; a NULL doc_id keeps its row
    and takes no part in the minimum.  Other columns are ignored.
    """
    prints = materialize(with_fingerprints(docs.select("doc_id", "text"), words=words)
                         .select("doc_id", "fingerprint"), "simhash-prints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    labels = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate class of every document of the folder."""
    found = near_duplicates(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
