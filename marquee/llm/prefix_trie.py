"""A trie of conversations by their common beginnings, from whole sequences.

Equal conversations collapse into one weighted sequence, represented by its
smallest conv_id, with the list of the conversations that end there.  A trie node is
a beginning of some sequence; its fingerprint combines the digests of its turns with
their places.  Sequences that aren't a proper beginning of another one are the leaves.

What a node counts over its subtree needs no walk through the tree.  The smallest
conversation that passes through a node owns it, and from the first node that a
conversation owns it owns all further ones.  So each node sums the totals of the
sequences that pass through it, less what its owner owns above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.source_mix import n_words
from marquee.operators.duplicates import join_per_key
from marquee.operators.keys import PART, POS, GlobalOrder
from marquee.session import materialize

#: Conversations whose numbers are joined into one piece of a node's list.
CHUNK = 10_000
NODE = ["depth", "a", "b"]


def _plus(own: Column, carried: Column) -> Column:
    return F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))


def _xor(own: Column, carried: Column) -> Column:
    return own.bitwiseXOR(F.coalesce(carried, F.lit(0)))


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn, the node that it reaches (depth, a, b), the node before (a, b in ``up``) and its words."""
    read = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    read = materialize(read.select("conv_id", "turn", F.xxhash64("role", "text").alias("x"),
                                   F.xxhash64(F.lit(1), "text", "role").alias("y"), n_words(F.col("text")).alias("words")),
                       "turn-digests")
    order = GlobalOrder(read, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")])
    placed = order.with_running(order.rows.withColumn("one", F.lit(1).cast("long")), "conv_id", {"depth": "one"}, F.sum, _plus)
    placed = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("y", "depth")})
    reached = order.with_running(placed, "conv_id", {"a": "x", "b": "y"}, F.bit_xor, _xor)
    up = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    return materialize(reached.select("conv_id", *NODE, up.alias("up"), "words"), "prefixes")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending, comma-joined conv_ids, from ``ends`` (conv_id and node).

    A node's list can hold most conversations, so it is put together in pieces,
    and one task only passes the pieces through the hash.
    """
    rows = GlobalOrder(ends.select(*NODE, "conv_id"), [F.col(c) for c in (*NODE, "conv_id")]).rows
    numbers = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = (rows.groupBy(*NODE, PART, F.floor(F.col(POS) / CHUNK).alias("chunk"))
              .agg(F.array_join(numbers, ",").alias("piece")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, piece in batch[[*NODE, "piece"]].itertuples(index=False, name=None):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(piece.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, PART, "chunk")
    return ordered.mapInPandas(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each different sequence of first turns, from the root without any.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are ordered by
    ``turn``, NULL first, and those with the same number by a digest of their content;
    repeated rows are turns of their own.  A NULL role or text counts as empty, and
    rows without a conv_id take no part.  ``conversations`` (conv_id) can add
    conversations without turns, which are members of the root only.  Other columns
    are ignored, and without any conversation there are no rows.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` that of the node
    above, ``n_convs`` the number of members, ``n_children`` and ``n_leaves`` count
    nodes below, the node itself included if it is a leaf.  ``saved_tokens`` is the number of
    words in the subtree that needn't be read again if equal beginnings are read once,
    and ``ends_sha256`` a digest of the conversations that end at the node.
    """
    reached = prefixes(turns)
    ends = reached.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]))
    ends = materialize(ends, "conversation-ends")
    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")), "sequences")

    lengths = ends.select(F.col("conv_id").alias("__key"), "depth")
    steps = join_per_key(reached, "conv_id", sequences.select(F.col("conv_id").alias("__key"), "n"), lengths).filter("n IS NOT NULL")
    none = F.lit(0).cast("long")
    roots = sequences.select("conv_id", *[none.alias(c) for c in NODE], F.lit(None).cast("struct<a:long,b:long>").alias("up"),
                             none.alias("words"), "n")
    steps = materialize(steps.unionByName(roots), "sequence-steps")
    nodes = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
                                     F.max("up").alias("up"), F.max("words").alias("words"))
    order = GlobalOrder(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), [F.col("conv_id"), F.col("depth")])
    nodes = order.rows

    children = materialize(nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), "up.a", "up.b")
                           .agg(F.count(F.lit(1)).alias("n_children")), "node-children")
    leaves = sequences.join(children, NODE, "left_anti")
    owned = (nodes.select("conv_id", "saved", none.alias("leaf"))
             .unionByName(leaves.select("conv_id", none.alias("saved"), F.lit(1).cast("long").alias("leaf")))
             .groupBy(F.col("conv_id").alias("__key")).agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")))
    below = (join_per_key(steps.select("conv_id", *NODE), "conv_id", owned, lengths)
             .groupBy(*NODE).agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("n_leaves")))

    found = order.with_running(nodes, "conv_id", {"above": "saved"}, F.sum, _plus, inclusive=False).drop(PART, POS)
    found = (found.join(below, NODE).join(children, NODE, "left").join(end_digests(ends), NODE, "left")
             .withColumn("parent", F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), "up.a", "up.b"))))
    parents = nodes.select(F.struct(*NODE).alias("__key"), F.col("conv_id").alias("parent_conv_id"))
    found = join_per_key(found, "parent", parents, children.select(F.struct(*NODE).alias("__key"), "n_children"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves",
        (F.coalesce("all_saved", none) - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
