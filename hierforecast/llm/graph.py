"""Connected components of an undirected graph, by alternating stars.

Each pass points every node's neighbours at the smallest node among them, so
long chains collapse into stars in a few passes. All passes are aggregates and
joins over edges; a hub's edges are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages

# Parts over which the rows of one join key are dealt.
SALTS = 8


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join `lookup` (one row for each key) to `rows` so that a key which holds many rows is split over tasks."""
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    right = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    return salted_join(edges, least, "a", "b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that points at another points at one only, and nothing points at it."""
    ends = edges.select("a", F.lit(1).alias("out")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("out")))
    return not ends.groupBy("a").agg(F.sum("out").alias("outs"), F.min("out").alias("least")).where("outs > 1 or outs = 1 and least = 0").count()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of `links` (a long, b long) with the smallest node of their component.

    One row for each node that has a link to another node: node, component.
    Repeated links, links in both directions and links of a node to itself
    change nothing; rows with a null end are ignored.
    """
    stages = Stages(links.sparkSession, "components")
    edges = stages.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        # Larger neighbours of a node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stages.keep(_star(both, least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = _star(large, least).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stages.keep(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
