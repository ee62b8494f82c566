"""Graphs given as tables of links: connected components and core levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.sources.storage import cut_lineage


def ordered_links(links: DataFrame) -> DataFrame:
    """Distinct links (a, b) with the smaller end as a and no loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reached.

    Alternates two rewritings until nothing changes: each node's larger
    neighbours are linked to its smallest one, then its smaller neighbours
    are. Every round is a minimum per node and a join, so a node with very
    many links never has to fit into one task.
    """
    edges = cut_lineage(ordered_links(links))
    mark = None
    while True:
        both = both_ways(edges)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(ordered_links(large))
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        near = large.join(lowest, "b")
        small = near.select("a", F.col("low").alias("b")).union(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = cut_lineage(ordered_links(small))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            break
        mark = now
    members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(members.select("component", "component").distinct().toDF("node", "component")).distinct()


def core_levels(links: DataFrame) -> DataFrame:
    """(node, level): the largest k for which a set of nodes with k neighbours each inside the set holds the node.

    Starts from the number of neighbours and lowers each node to the largest
    h such that h of its neighbours still have a level of h or more, until
    nothing changes. Neighbours are counted by level before they are moved,
    so a node with very many links is no burden to one task.
    """
    edges = cut_lineage(both_ways(ordered_links(links)))
    levels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("level")))
    total = None
    while True:
        now = levels.agg(F.sum("level")).first()[0]
        if now == total:
            return levels
        total = now
        near = edges.join(levels.withColumnRenamed("node", "b"), "b").groupBy("a", "level").agg(F.count("*").alias("nodes"))
        above = F.sum("nodes").over(Window.partitionBy("a").orderBy(F.desc("level")))
        levels = near.withColumn("reached", F.least("level", above)).groupBy(F.col("a").alias("node"))
        levels = cut_lineage(levels.agg(F.max("reached").alias("level")))
