"""Packing and piece encoding against the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
import tokenizers

from marquee.llm.packing import pack_documents, plan_sequences
from marquee.llm.pieces import codec, encode_documents

FOLDER = os.environ["TOKENIZER_DIR"]
SYMBOLS = ["a", "B", " ", "  ", "\n", "\t", "\r", "\u00a0", "\u200b", "\u0301", "é", "ß", "中", "😀", "▁", "'s", "²", "\x00",
           "\ufeff", "</s>", "<unk>", "<|endoftext|>", "<0x41>", "the", "ing", "\x85", "ﬁ", "."]


def long_spaces():
    """Runs of white space that no pattern can step back over."""
    return ["a" + " " * 1_000_000 + "b", "x" + " \n\u00a0" * 350_000 + ".  y", " " * 1_200_000]


def odd_texts(count):
    rng = random.Random(9)
    return [None, "", "a" * 9_000, " " * 5_000, "word " * 6_000, *long_spaces(),
            *("".join(rng.choices(SYMBOLS, k=rng.randint(0, 60))) for _ in range(count))]


def test_pieces_are_whole_and_sequences_gapless(spark):
    tokenizer = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    texts = odd_texts(400)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        total, end = total + len(ids), 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (k, end, zlib.crc32(ids[start:start + length].tobytes()))
            assert k == 0 or length == 2048
            end += length
        assert end == len(ids)
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack_documents(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    rng = np.random.default_rng(4)
    lengths = np.minimum(2048, rng.lognormal(5.5, 1.0, 50_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_sequences(counts)
    placed = plan.groupby("length").apply(lambda x: (x.last_rank - x.first_rank + 1).sum(), include_groups=False)
    assert placed.to_dict() == {n: c for n, c in enumerate(counts) if c}
    sequences = (plan.first_sequence + plan.last_rank - plan.first_rank).max() + 1
    assert sequences <= 1.01 * lengths.sum() / 2048


def test_piece_ids_and_texts_match_the_library(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts(400)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in encode_documents(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_documents(docs.limit(0), path).count() == 0
    assert codec(path).decode(codec(path).encode("two  words\n")) == "two  words\n"
