"""Connected components of a link table, by alternating large-star and small-star steps.

Each step links every node to the least node among its neighbours.  The
least neighbour comes from an aggregate, which combines before the shuffle,
and is joined back, so a node with very many links is split like any other
skewed join key.  Steps repeat until every node links to its component's
least node; their number grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .tables import stored


def connected_components(links: DataFrame, source: str, target: str) -> DataFrame:
    """(node, component) for every node with a link to another node; component is its least node.

    Links have no direction; repeated links, links of a node to itself and
    links with a null end change nothing.
    """
    edges = stored(links.select(F.col(source).alias("a"), F.col(target).alias("b")).filter("a != b"), "links")
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its neighbours below it, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
