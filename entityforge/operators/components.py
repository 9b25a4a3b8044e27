"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``links`` (a, b: of one type that can be ordered).

    Alternates two steps until only stars are left: every node hands its larger neighbours, then
    its smaller ones, to the smallest node around it. The links shrink to stars in about as
    many steps as the logarithm of the longest path. Each step is an aggregation and a join on
    a node, so a node with very many links is split like any skewed join key; steps are cut by
    ``checkpoint()``, which survives the loss of an executor.

    Returns node, component. Links with a null end and links from a node to itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _are_stars(links):
        both = links.union(links.select(F.col("b"), F.col("a")))
        links = _to_smallest(both, both.where("b > a"))
        links = _to_smallest(links, links).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or links to larger ones only."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _to_smallest(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the far end of every moved link, and its near end, to the near end's smallest neighbour."""
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    far = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    near = least.select("a", F.col("m").alias("b"))
    return far.union(near).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
