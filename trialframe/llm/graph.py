"""Connected components of an undirected graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import materialize


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``least``: the smallest neighbour of u, or u itself."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every vertex of ``links`` (columns ``a``, ``b``) to its component's smallest vertex.

    Alternates the large-star and small-star steps until the links stop
    changing; each round is two shuffles of at most the present links and is
    checkpointed. No vertex's neighbours are gathered in one place. Returns
    ``vertex``, ``root`` with one row per vertex; an empty input gives no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = materialize(links), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _with_least_neighbour(large.distinct())
        hung = small.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v")
        links = materialize(hung.unionByName(small.select("u", F.col("least").alias("v"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
    return roots.unionByName(links.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct())
