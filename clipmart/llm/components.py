"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.llm.storage import discard, saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge with the lowest neighbour of its node; a partial aggregate and a join, so that a node of very many edges
    is no single task's."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("low")), "node")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge only, and that to a node without edges of its own."""
    ends = edges.select("node", F.lit(1).alias("own"), F.lit(0).alias("met")).union(edges.select("other", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg((F.sum("own") + F.max("met")).alias("roles"))
    return (ends.agg(F.max("roles")).first()[0] or 0) < 2


def components(links: DataFrame) -> DataFrame:
    """`node` and the lowest node reachable from it, `component`, for every node of a link (columns a and b).

    Large-star and small-star steps take turns until the links are stars around their lowest nodes. Each turn is
    written to the shared folder of the session, so a lost executor costs no earlier turn. Links with a null end,
    repeated links and links of a node to itself change nothing. Earlier turns are deleted.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = saved(links.where("a <> b").select(high.alias("node"), low.alias("other")).distinct(), "links")
    while not _are_stars(stars):
        both = stars.union(stars.select("other", "node"))
        large = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        near = _lowest(large)
        small = near.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        earlier, stars = stars, saved(small.union(near.select("node", F.col("low").alias("other"))).distinct(), "links")
        discard(earlier)
    found = stars.select("node", F.col("other").alias("component"))
    return found.union(found.select("component", "component").distinct())
