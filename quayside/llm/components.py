"""Connected components of a link table by alternating large-star and small-star steps.

Every step is a grouped minimum joined back to the links, so a node with very many links
is spread over tasks, and the links shrink towards one star for each component in about
log(n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import discard, stored


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` other than the roots themselves.

    The root is the smallest node of the component.  An empty table gives an empty result.
    """
    links = stored(_ordered(links), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = _ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        older, links = links, stored(_ordered(small), "links")
        discard(older)
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
