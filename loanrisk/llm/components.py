"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether every id of ``links`` either has one smaller neighbour or is one."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("leads"), F.lit(0).alias("ends")),
                                         F.struct(F.col("b").alias("id"), F.lit(0).alias("leads"), F.lit(1).alias("ends")))))
    roles = ends.groupBy("id").agg(F.sum("leads").alias("leads"), F.max("ends").alias("ends"))
    return roles.where("leads + ends > 1").isEmpty()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Links are rewired to ever smaller neighbours (large-star and small-star steps
    in turn) until every id leads straight to its component. Only minima are
    gathered per id, so hubs with any number of links are safe. Each step is
    written to ``folder``, which cuts its lineage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, step = stored(links, f"{folder}/0"), 0
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least("u", F.min("b")).alias("m"))
        # Every larger neighbour of u goes to u's smallest neighbour.
        wide = both.join(least, F.col("a") == F.col("u")).where("b > u").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.union(least.where("m < u").select("u", "m")).distinct()
        least = wide.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        # u and its smaller neighbours go to the smallest of them.
        near = wide.join(least, F.col("a") == F.col("u")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        links = stored(near.union(least).distinct(), f"{folder}/{step}")
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.union(found.select("component", "component").distinct())
