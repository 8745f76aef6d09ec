"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize

LINKS_PER_PARTITION = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is named by its smallest node.

    Alternates large-star and small-star steps until every node hangs on the smallest of its component, which takes
    a logarithmic number of rounds. A node with very many links costs no single task its whole neighbourhood: minima
    are partial aggregates, and the joins are ones that adaptive execution splits. Null nodes and loops are ignored;
    without links the result is empty.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = edges.coalesce(max(state[0] // LINKS_PER_PARTITION, 1))  # a small graph needs no shuffles
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
