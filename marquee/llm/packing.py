"""Pack tokenized documents into fixed-length training sequences.

Each document becomes its token ids plus an end id.  Only documents longer than
a sequence are cut: their first piece takes the remainder, the others fill whole
sequences.  Packing works on the histogram of piece lengths, whose size is
bounded by the sequence length, so it costs the same for any number of
documents:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often each pattern repeats to the histogram by non-negative least squares;
3. round the counts, never taking more pieces of a length than there are;
4. pack the pieces that are left, longest first, each into the fullest sequence
   with room.

The plan says which ranks within a length go where.  Spark ranks the pieces and
joins them with the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

SEQUENCE_LENGTH = 2048
END_ID = 0
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Middle lengths tried for each shortest length of a three-piece pattern.
MIDDLE_LENGTHS = 24
#: The vocabulary's special token, which counts as one id wherever a text spells it out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces of one length that are ranked in one window.
RANK_GROUP = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def _slow_encoding(ranks_path: str):
    import tokenizers

    return tokenizers.Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """The text's ids and the end id, as little-endian unsigned 32-bit numbers.

    The vocabulary's other form, a ``.json`` file of the same name, gives the same ids.
    It is only read for a text that the faster library can't split, such as one with a million spaces in a row.
    """
    try:
        ids = _encoding(ranks_path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        ids = _slow_encoding(ranks_path).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


def cut(total: int, length: int = SEQUENCE_LENGTH) -> list[int]:
    """Where the pieces of a document of ``total`` ids start; 0 comes first."""
    return [0, *range(total % length or length, total, length)]


def tokenized_pieces(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = token_ids(text, ranks_path)
                starts = cut(len(ids), length)
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, number, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def patterns(present: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that sum to the sequence length and occur in the histogram."""
    full = len(present) - 1
    found = [(full, 0, 0)]
    found += [(full - a, a, 0) for a in range(1, full // 2 + 1)]
    for c in range(1, full // 3 + 1):
        last = (full - c) // 2
        for b in np.unique(np.linspace(c, last, MIDDLE_LENGTHS).astype(int)):
            found.append((full - b - c, int(b), c))
    rows = np.array(found)
    return rows[(present[rows] | (rows == 0)).all(1)]


def fit_repeats(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats x >= 0 of each pattern that minimise the squared gap to the histogram.

    Multiplicative updates keep x non-negative and never raise the gap.
    """
    used = (rows > 0).astype(float)
    target = counts.astype(float)
    wanted = (target[rows] * used).sum(1)
    x = np.full(len(rows), target.sum() / max(1.0, used.sum()))
    for _ in range(steps):
        made = np.bincount(rows.ravel(), weights=(x[:, None] * used).ravel(), minlength=len(counts))
        x *= wanted / np.maximum((made[rows] * used).sum(1), 1e-9)
    return x


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces go: ``counts[n]`` pieces of length n into sequences of ``len(counts) - 1``.

    Each row sends the pieces of ``length`` ranked ``first_rank`` up to
    ``last_rank`` to consecutive sequences from ``first_sequence``, at ``offset``.
    """
    full, left, taken = len(counts) - 1, counts.astype(np.int64).copy(), np.zeros(len(counts), dtype=np.int64)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, int(taken[length]), int(taken[length]) + number - 1, sequence, offset))
        taken[length] += number
        left[length] -= number

    rows = patterns(left > 0)
    repeats = np.rint(fit_repeats(rows, counts)).astype(np.int64) if len(rows) else np.empty(0, np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        row = [int(n) for n in rows[i] if n]
        times = min([int(repeats[i]), *(int(left[n]) // row.count(n) for n in row)])
        if times > 0:
            offset = 0
            for n in row:
                place(n, times, sequences, offset)
                offset += n
            sequences += times

    room: dict[int, list[tuple[int, int]]] = {}  # free ids -> runs of (first sequence, how many)
    for length in range(full, 0, -1):
        while (rest := int(left[length])) > 0:
            free = next((f for f in range(length, full) if room.get(f)), full)
            fits = free // length
            if free < full:
                first, many = room[free].pop()
            else:
                first, many = sequences, -(-rest // fits)
                sequences += many
            whole = min(many, rest // fits)
            # Sequences that take as many pieces as fit, then one that takes the last few.
            for start, number, copies in ((first, whole, fits), (first + whole, min(1, many - whole), rest - whole * fits)):
                copies = min(copies, fits)
                if number <= 0 or copies <= 0:
                    continue
                for k in range(copies):
                    place(length, number, start, full - free + k * length)
                room.setdefault(free - copies * length, []).append((start, number))
                many, first = many - number, start + number
            if many > 0:
                room.setdefault(free, []).append((first, many))
    return pd.DataFrame(plan, columns=["length", "first_rank", "last_rank", "first_sequence", "offset"], dtype="int64")


def _ranked(pieces: DataFrame, largest: int) -> DataFrame:
    """Add ``rank``, from 0 within each length; a frequent length is ranked in several groups."""
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    groups = -(-largest // RANK_GROUP)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1)
    if groups == 1:
        return ranked.drop("deal")
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "deal").agg(F.count(F.lit(1)).alias("n"))
               .select("length", "deal", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (ranked.join(offsets, ["length", "deal"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("deal", "before"))


def pack_documents(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into as few sequences as the plan finds; one row per piece.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A NULL
    or empty text is a single end id.  Repeated rows are packed once each, a NULL
    doc_id is kept, and other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenized_pieces(docs, ranks_path, length), "pieces")
    # One row per length: bounded by the sequence length.
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(length + 1, dtype=np.int64)
    for n, number in histogram:
        counts[n] = number
    plan = plan_sequences(counts)
    # The plan's size depends on the number of patterns, not on the number of documents.
    where = F.broadcast(spark.createDataFrame(plan, "length long, first_rank long, last_rank long, "
                                                    "first_sequence long, offset long"))
    ranked = _ranked(pieces, max(1, int(counts.max())))
    return (ranked.join(where, "length")
            .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document of the folder; ``tokenizers`` defaults to the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), path)
