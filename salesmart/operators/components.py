"""Connected components of a graph, by alternating large-star and small-star steps.

Both steps replace links by links to a smaller node without joining or splitting
a component (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
They end in stars around each component's smallest node, after a number of rounds
that grows with the logarithm of the longest chain.

A step is one grouped minimum, with a partial aggregate before its shuffle, and one
join back to the links, which adaptive execution splits when a node has very many.
Every round is materialised: the plan stays short, and losing an executor costs one
round at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialize

#: Links that one task handles in a round, about.
LINKS_PER_TASK = 100_000


def _towards_least(links: DataFrame) -> DataFrame:
    """(node, other, least): each link with the smallest node among ``node`` and all its others."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    found = _towards_least(both).where("other > node")
    return found.select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    found = _towards_least(links)
    inner = found.select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = found.select("node", F.col("least").alias("other"))
    return inner.union(own).where("node > other").distinct()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node of a link; ``label`` is the smallest node of its component.

    ``links`` holds pairs of nodes in any direction.  A link with a NULL end is
    ignored; a node linked only with itself is its own component.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    pairs = materialize(pairs.distinct())
    alone = pairs.where("node = other").select("node", F.col("node").alias("label"))
    stars, before = pairs.where("node > other"), None
    # Few links take few tasks: every task of every round leaves files of its own.
    tasks = math.ceil((pairs.count() + 1) / LINKS_PER_TASK)
    while True:
        stars = materialize(_small_star(_large_star(stars.coalesce(tasks)).coalesce(tasks)).coalesce(tasks))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("label"))
    found = stars.select("node", F.col("other").alias("label")).union(roots).union(alone)
    return found.groupBy("node").agg(F.min("label").alias("label"))


def connected_components(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """(node, label): ``label`` is the smallest node (in the column's order) of the node's component.

    ``edges`` holds (node, link) pairs; nodes that share a link value belong together.
    A node without any link does not appear.
    """
    pairs = edges.select(F.col(node).alias("a"), F.col(link).alias("_link")).where("_link IS NOT NULL")
    least = pairs.groupBy("_link").agg(F.min("a").alias("b"))
    return linked_components(pairs.join(least, "_link").select("a", "b")).withColumnRenamed("node", node)
