"""Connected components of a large graph, by alternating stars.

Each round rewires every node to the smallest node it can see: first its larger
neighbours (large star), then its smaller ones (small star).  Paths shorten
geometrically, so few rounds are needed, and no step holds a component in one
place: nodes are only grouped to find a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.sources.stores import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def _mark(edges: DataFrame):
    return edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of a link, from ``links`` with two long columns.

    ``root`` is the smallest node reachable.  Repeated links, links in either
    direction and links of a node to itself are allowed; the latter count for
    nothing, and no links give no rows.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    edges = stored(edges.distinct(), "links")
    before = _mark(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "stars")
        after = _mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
