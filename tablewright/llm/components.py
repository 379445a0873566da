"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; direction and repeats don't
    matter, and rows with a NULL or with a = b are ignored. Returns ``node`` and
    ``component`` for nodes that have a link.

    Links are rewired to ever smaller neighbours until each component is a star
    around its smallest node (alternating large-star and small-star steps), which
    takes a number of rounds that grows with the logarithm of the longest path.
    The smallest neighbour is a partial aggregate, so a node with very many links
    is no burden for one task. Every round is written to the shared folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, size = _stored(links, work, "links-0")
    for i in range(1, 100):
        if size[0] == 0:
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links, now = _stored(small.where("a > b").distinct(), work, f"links-{i}")
        if now == size:
            break
        size = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _stored(links: DataFrame, work: Workspace, name: str) -> tuple[DataFrame, tuple]:
    """The written links, and a digest of them that tells whether a round changed anything."""
    links = work.materialize(links, name)
    digest = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("a") - F.col("b"))).first()
    return links, tuple(digest)
