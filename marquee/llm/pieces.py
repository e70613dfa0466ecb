"""Encode and decode text with a merge-type SentencePiece vocabulary.

Encoding joins adjacent symbols into vocabulary pieces in the order of their
scores: an agenda holds the adjacent pairs that form a piece, and the best one,
then the leftmost, is merged first.  No piece continues over a word mark (the
sign for a space) or a line break, so words are encoded on their own and kept in
a bounded cache.  Every word that enters the cache is checked against the
sentencepiece library, one call for each Arrow batch.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Words that a worker process remembers.
CACHED_WORDS = 600_000
#: Longer words keep their agenda in a heap.
SHORT_WORD = 64

_WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n[^{MARK}\n]*")

DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """The vocabulary of one model file; ``encode`` and ``decode`` work as the library's."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        bytes_ = [self.library.is_byte(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:-1], 16): i for i in range(size) if bytes_[i]}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not bytes_[i]}
        self.ranks = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.end_id = self.library.eos_id()
        if len(self.byte_ids) != 256 or any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary must fall back to bytes and keep words apart")
        self._byte_values = {i: bytes([b]) for b, i in self.byte_ids.items()}
        # A line break stands for a byte here: no piece has one, and it isn't printable.
        self._texts = ["\n" if bytes_[i] else "" if special[i] else p.replace(MARK, " ") for i, p in enumerate(self.pieces)]
        self._word_ids: dict[str, str] = {}
        self._word_texts: dict[str, str] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, its word mark included."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        ids: list[int] = []
        for symbol in symbols:
            found = self.ids.get(symbol)
            ids += [found] if found is not None else [self.byte_ids[b] for b in symbol.encode("utf-8")]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a list beside the symbols, which is quickest to search while it is short."""
        rank, never = self.ranks.get, float("inf")
        symbols = list(word)
        agenda = [rank(a + b, never) for a, b in zip(word, word[1:])]
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(pair + symbols[i + 1], never)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + pair, never)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, for words without a length limit."""
        symbols: list[str | None] = list(word)
        ranks = self.ranks
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(word, word[1:])) if a + b in ranks]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= len(symbols) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                if (wider := pair + symbols[k]) in ranks:
                    heappush(agenda, (ranks[wider], i, wider))
            if (h := before[i]) >= 0 and (wider := symbols[h] + pair) in ranks:
                heappush(agenda, (ranks[wider], h, wider))
        return [symbol for symbol in symbols if symbol is not None]

    def text(self, ids: list[int]) -> str:
        """The pieces' text, with spaces for word marks and bytes read as UTF-8."""
        pieces = self._texts
        if (text := "".join([pieces[i] for i in ids])).isprintable():
            return text
        raw = b"".join([self._byte_values.get(i) or pieces[i].encode("utf-8") for i in ids])
        return raw.decode("utf-8", "replace")

    def _words(self, text: str) -> list[str]:
        """Words after their first word mark; those that start with a line break have none."""
        if "  " not in text and MARK not in text and text[:1] != " ":
            return text.replace("\n", " \n").split(" ")
        return [w.removeprefix(MARK) for w in _WORDS.findall(MARK + text.replace(" ", MARK))]

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't in the cache, and compare them with the library."""
        new = list(words - self._word_ids.keys())
        if len(self._word_ids) + len(new) > CACHED_WORDS:
            self._word_ids, self._word_texts, new = {}, {}, list(words)
        # The library puts a word mark before each text, which a line break doesn't have.
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            if not word:
                own = ids = self.merge(MARK)
            elif word[0] == "\n":
                own, ids = self.merge(word), ids[1:]
            else:
                own = self.merge(MARK + word)
            if own != ids:
                raise ValueError(f"the library encodes {word!r} as {ids}, not {own}")
            self._word_ids[word] = " ".join(map(str, own))
            self._word_texts[word] = self.text(own)

    def encode_batch(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its ids, joined by spaces and with the end id, and the text they decode to."""
        split = [self._words(t) if t else [] for t in texts]
        self._learn(set().union(*split))
        ids, text, end = self._word_ids.__getitem__, self._word_texts.__getitem__, str(self.end_id)
        return [(" ".join([*map(ids, words), end]), "".join(map(text, words))[1:]) for words in split]

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_batch([text])[0][0].split()]

    def decode(self, ids: list[int]) -> str:
        return self.text(ids)[1:]


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A NULL text counts as empty and has the end id alone.  Repeated rows and
    NULL ids are kept, other columns are ignored.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model_path)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                for ids, text in own.encode_batch([t or "" for t in part["text"]]):
                    rows.append((ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(),
                                 hashlib.sha256(text.encode("utf-8")).hexdigest()))
            frame = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield frame

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(digests, DIGESTS)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document of the folder; ``tokenizers`` defaults to the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), path)
