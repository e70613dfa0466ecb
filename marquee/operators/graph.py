"""Connected components of a large undirected graph with DataFrames.

The edges are contracted by alternating two steps until nothing changes.  In
the large-star step every node links its larger neighbours to the smallest node
it knows; in the small-star step it links its smaller neighbours and itself to
that node.  Each component ends as a star around its smallest node.  The number
of rounds grows with the logarithm of the longest chain, so there is no limit
on the depth of links.  Each round's edges are written to the shared checkpoint
folder, which cuts the lineage and survives executor loss.

A node with a huge number of edges is the key of a join with one row per node,
so Spark's adaptive execution can split it over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.duplicates import join_per_key
from marquee.session import materialize


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member (no all-pairs expansion)."""
    pairs = members.select(group, node).filter(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    centres = pairs.groupBy(F.col(group).alias("__key")).agg(F.min(node).alias("__centre"))
    linked = join_per_key(pairs, group, centres)
    return (linked.filter(F.col(node) != F.col("__centre"))
            .select(F.col(node).alias("src"), F.col("__centre").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.filter(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = (edges.join(least, "src").filter(F.col("dst") > F.col("least"))
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node on an edge; label = smallest node id of its component.

    ``edges`` has the columns ``src`` and ``dst``.  Edges with a NULL end are ignored.
    """
    nodes = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    current, state = materialize(nodes, "components"), None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        current = materialize(_small_star(_large_star(current)), "components")
    centres = current.select(F.col("dst").alias("node")).distinct()
    return (current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
            .unionByName(centres.select("node", F.col("node").alias("label"))))
