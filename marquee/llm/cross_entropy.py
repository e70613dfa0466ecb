"""Score documents by cross-entropy difference between two n-gram models.

A target model is counted on documents of the wanted kind and a background model
on all documents.  Both are bigram models over one vocabulary, the words that occur
at least twice in the target; other words count as one.  A document's score is its
loss per token under the target model minus that under the background model: the
lower, the more it resembles the target.  The document itself is taken out of the
counts that judge it.

Every pair of neighbouring words has its exact count.  Documents are read in blocks
of about a million words.  A block counts its own words and pairs and deals them over
parts by their number; each part adds up the counts of all blocks and answers each block.
A word or pair travels once a block, however often it occurs there, and the number of
parts grows with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.linking import join_keys
from marquee.operators.keys import dense_keys
from marquee.session import materialize

#: Weight of the single-word model, in tokens, where few bigrams were seen.
BACKOFF = 20.0
#: A block is closed when it has this many words; a document stays in one block.
BLOCK_WORDS = 1 << 20
#: Words of the corpus for each part that adds up counts.
PART_WORDS = 1 << 19
#: Bytes of text blocks that are read at once.
GROUP_BYTES = 16 << 20
#: Numbers of the start of a text and of all words outside the vocabulary.
START, OTHER = 0, 1

_BLOCKS = ("block long, doc_ids array<long>, is_target array<boolean>, sizes array<long>, tokens binary, "
           "words array<string>, wanted array<long>, n_every long, n_target long")
_COUNTS = "block long, part long, keys binary, every binary, target binary"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _packed(numbers: np.ndarray, kind: str = "<i8") -> bytes:
    """The numbers' lowest bytes, then their second and so on, which compress well."""
    return np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T).tobytes()


def _unpacked(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the place of each key among them."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.unique(keys, return_inverse=True)
    # Keys and their places sort much faster as one number.
    both = np.sort(keys << bits | np.arange(len(keys)))
    ordered = both >> bits
    new = np.diff(ordered, prepend=-1) != 0
    place = np.empty(len(keys), dtype=np.int64)
    place[both & (1 << bits) - 1] = np.cumsum(new) - 1
    return ordered[new], place


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys as steps from one to the next, which are small and take less room."""
    return _packed(np.diff(keys, prepend=0))


def _record(schema: str, values: list) -> pa.RecordBatch:
    """One row of a block's values."""
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_()), "array<string>": pa.list_(pa.string())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], types[t]) for v, (_, t) in zip(values, fields, strict=True)],
                                      [name for name, _ in fields])


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: each has its texts as word numbers, its words, and how often the target has them."""
    def block(number: int, held: list[tuple], words: _Numbers) -> pa.RecordBatch:
        doc_ids, is_target, texts = zip(*held, strict=True)
        sizes, tokens = np.array([len(t) for t in texts]), np.concatenate(texts)
        wanted = tokens[np.repeat(is_target, sizes)]
        return _record(_BLOCKS, [number, doc_ids, is_target, sizes, _packed(tokens, "<i4"), list(words),
                                 np.bincount(wanted, minlength=len(words)), len(tokens), len(wanted)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, words = TaskContext.get().partitionId() << 32, [], 0, _Numbers()
        for batch in batches:
            for doc_id, text, is_target in zip(*(batch.column(c) for c in ("doc_id", "text", "is_target")), strict=True):
                found = (text.as_py() or "").lower().split()
                tokens = np.fromiter(map(words.__getitem__, found), np.int32, len(found))
                held.append((doc_id.as_py(), is_target.as_py(), tokens))
                size += len(found)
                if size >= BLOCK_WORDS:
                    yield block(number, held, words)
                    number, held, size, words = number + 1, [], 0, _Numbers()
        if held:
            yield block(number, held, words)

    return docs.select("doc_id", "text", "is_target").mapInArrow(read, _BLOCKS)


class _Texts:
    """One block's tokens and its counts of pairs, of words, and of words as the first of a pair.

    Each of the three has keys of its own: a pair is ``before * size + word``, and the
    other two follow as if ``size`` and ``size + 1`` stood before the word.
    """

    def __init__(self, table: pa.Table | pa.RecordBatch, row: int, size: int):
        def value(name: str) -> pa.Scalar:
            return table.column(name)[row]

        self.block, self.doc_ids = value("block").as_py(), value("doc_ids").values
        self.is_target, self.sizes = (value(c).values.to_numpy(zero_copy_only=False) for c in ("is_target", "sizes"))
        numbers = np.full(value("n_words").as_py(), OTHER)
        known = value("known").values
        if known is not None:
            numbers[known.field(0).to_numpy()] = known.field(1).to_numpy()
        # The block's own few numbers, in the same order, are smaller and sort faster.
        numbers, rank = _different(np.append(numbers, START))
        word = rank[_unpacked(value("tokens").as_py(), "<i4")]
        before = np.concatenate([rank[-1:], word[:-1]])[:len(word)]
        before[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = rank[-1]
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        pairs, place = _different(before * len(numbers) + word)
        kinds = [(numbers[pairs // len(numbers)] * size + numbers[pairs % len(numbers)], place)]
        for first, of in ((size, word), (size + 1, before)):
            used = np.bincount(of, minlength=len(numbers)) > 0
            kinds.append((first * size + numbers[used], (np.cumsum(used) - 1)[of]))
        self.keys = np.concatenate([keys for keys, _ in kinds])
        starts = np.cumsum([0, *(len(keys) for keys, _ in kinds[:-1])])
        #: For each kind, the place of each token's key among all keys.
        self.places = [place + start for (_, place), start in zip(kinds, starts, strict=True)]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs, in all texts and in those of the target."""
        wanted = self.is_target[self.doc]
        return tuple(sum(np.bincount(place[kept], minlength=len(self.keys)) for place in self.places)
                     for kept in (slice(None), wanted))

    def own(self, place: np.ndarray) -> np.ndarray:
        """For each token, how often its key occurs in its document."""
        _, at = _different(self.doc * len(self.keys) + place)
        return np.bincount(at)[at]

    def parts(self, count: int) -> Iterator[tuple[int, np.ndarray]]:
        """The places of the keys that each part adds up."""
        part = (self.keys % count).astype(np.min_scalar_type(count))
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        return zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(part) else iter(())


def _add_up(rows: pa.Table) -> pa.Table:
    """Replace each block's counts by those of all blocks."""
    # All keys of a part leave the same rest when divided by the number of parts, so the quotients tell them apart.
    keys = [np.cumsum(_unpacked(k)) for k in rows.column("keys").to_pylist()]
    _, place = _different(np.concatenate(keys))
    ends = np.cumsum([len(k) for k in keys])[:-1]
    sums = []
    for model in ("every", "target"):
        counts = np.concatenate([_unpacked(c, "<i4") for c in rows.column(model).to_pylist()])
        total = np.bincount(place, counts).astype(np.int64)
        sums.append(pa.array([_packed(c) for c in np.split(total[place], ends)], pa.binary()))
    return pa.table([rows.column("block"), rows.column("part"), *sums], names=["block", "part", "every", "target"])


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss, score for every document.

    ``docs`` has doc_id, text and the boolean ``is_target``, where NULL counts as
    false.  Words are lower-cased and stand between white space.  A NULL or blank text
    has no tokens and NULL losses.  Repeated rows are counted and scored like others;
    other columns are ignored.  Without a target document both models fall back to
    even chances.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    # A reader holds a row group's blocks at once, so there are few in each, however large the files are.
    blocks = materialize(text_blocks(docs), "text-blocks", {
        "parquet.block.size": GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1})
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "wanted")).alias("place", "of"))
    wanted = words.filter("of.wanted > 0").groupBy(F.col("of.words").alias("word")).agg(F.sum("of.wanted").alias("n"))
    vocabulary = materialize(dense_keys(wanted.filter("n > 1").select("word"), [F.col("word")], "number", OTHER), "vocabulary")
    size = vocabulary.count() + 2
    totals = {m: n or 0 for m, n in blocks.agg(F.sum("n_every").alias("every"), F.sum("n_target").alias("target")).first().asDict().items()}
    parts = totals["every"] // PART_WORDS + 1

    known = materialize(words.select("block", "place", F.col("of.words").alias("word")).join(vocabulary, "word")
                        .groupBy("block").agg(F.collect_list(F.struct("place", "number")).alias("known")), "block-words")
    texts = blocks.select("block", "doc_ids", "is_target", "sizes", "tokens", F.size("words").alias("n_words")).join(known, "block", "left")

    def count(table: pa.Table) -> pa.Table:
        block = _Texts(table, 0, size)
        every, target = block.counts()
        found = [_record(_COUNTS, [block.block, part, _steps(block.keys[places] // parts), *(_packed(x[places], "<i4") for x in (every, target))])
                 for part, places in block.parts(parts)]
        return pa.Table.from_batches(found, _record(_COUNTS, [0, 0, b"", b"", b""]).schema)

    # One block at a time, as a batch of rows could hold all blocks of a task.
    summed = texts.groupBy("block").applyInArrow(count, _COUNTS).groupBy("part").applyInArrow(_add_up, "block long, part long, every binary, target binary")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Texts(left, 0, size)
        answers = {part: counts for part, *counts in zip(*(right.column(c).to_pylist() for c in ("part", "every", "target")), strict=True)}
        counts = {model: np.zeros(len(block.keys), dtype=np.int64) for model in ("every", "target")}
        for part, places in block.parts(parts):
            for model, found in zip(counts, answers[part], strict=True):
                counts[model][places] = _unpacked(found)
        own_counts = [block.own(place) for place in block.places]
        n_tokens, losses = np.maximum(block.sizes, 1), []
        for model in ("target", "every"):
            # The counts of a model include the text itself if the model was counted on it.
            own = block.is_target[block.doc] if model == "target" else 1
            pair, single, first = (counts[model][place] - own * n for place, n in zip(block.places, own_counts, strict=True))
            chance = (single + 1) / (totals[model] - own * block.sizes[block.doc] + size)
            loss = -np.log((pair + BACKOFF * chance) / (first + BACKOFF))
            losses.append(np.bincount(block.doc, loss, minlength=len(n_tokens)) / n_tokens)
        blank = block.sizes == 0
        return pa.table([block.doc_ids, pa.array(block.sizes), *[pa.array(x, mask=blank) for x in (*losses, losses[0] - losses[1])]],
                        names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return texts.groupBy("block").cogroup(summed.groupBy("block")).applyInArrow(score, _SCORES)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder against those labelled as good."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    good = labels.filter("quality = 1").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    return score_documents(join_keys(docs, materialize(good, "good-documents"), "doc_id", "left"))
