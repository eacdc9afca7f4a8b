"""Connected components of a graph too large for one machine.

Alternates two steps until the edges stop changing: every node hands its larger neighbours to its
smallest neighbour, then every node hands its smaller neighbours to the smallest of them. Both keep
components whole, and the graph ends as one star around the smallest node of each component after
a number of rounds that grows with the logarithm of its size, also for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with each ``other`` replaced by the smallest one of the node."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b), of any type that can be ordered; component: its smallest node.

    Nodes without an edge to another node are not listed; repeated edges and loops do no harm.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                        .where("node > other").distinct(), "edges")
    state = None
    while state != (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()):
        state = now
        both = stars.union(stars.select("other", "node"))
        large = (_toward_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        small = _toward_smallest(large)
        stars = materialize(small.select("node", F.col("least").alias("other"))
                            .union(small.where("other > least").select("other", "least")).distinct(), "edges")
    # The smallest node of a component is the star's centre and has no link of its own.
    return stars.select("node", F.col("other").alias("component")).union(stars.select("other", "other").distinct())
