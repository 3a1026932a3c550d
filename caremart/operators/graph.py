"""Connected components of large graphs.

Links are contracted to stars: in every round each node first points its larger
neighbours, then its smaller ones, at the smallest node it knows.  Paths at
least halve in this way, so the number of rounds grows with the logarithm of the
longest chain, and no node ever gathers its neighbours: both steps are a
grouped minimum and a join.  Each round's links are written to the shared
checkpoint area, so the plan does not grow and a lost executor repeats one
round.  Only one count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.sources.tables import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point all larger neighbours of a node at the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them.  Links go from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either points at one other or is only pointed at.  Links are distinct."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("points"), F.lit(0).alias("centre"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("id").agg((F.sum("points") + F.max("centre")).alias("roles"))
    return not nodes.agg(F.count_if(F.col("roles") > 1)).first()[0]


def linked_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links``, two columns of linked ids;
    component is the smallest id that can be reached.  Links with a NULL do not count."""
    pairs = links.toDF("a", "b").dropna().filter("a <> b")
    found = materialize(spark, pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(found):
        found = materialize(spark, _smaller_to_smallest(_to_smallest(found)), "links")
    return found.union(found.select("b", "b").distinct()).toDF("id", "component")


def connected_components(spark: SparkSession, edges: DataFrame, item: str, attr: str) -> DataFrame:
    """(item, component) where items that share an attribute value are linked and
    component is the smallest item id that can be reached.

    ``edges`` holds (item, attr) pairs.  Each value links its items to the smallest
    of them, so a value shared by many items gives no more links than items."""
    pairs = edges.select(F.col(item).alias("item"), F.col(attr).alias("attr")).dropna(subset=["item"])
    centres = pairs.dropna().groupBy("attr").agg(F.min("item").alias("centre"))
    linked = linked_components(spark, pairs.join(centres, "attr").select("item", "centre"))
    return (
        pairs.select("item").distinct().join(linked.withColumnRenamed("id", "item"), "item", "left")
        .select(F.col("item").alias(item), F.coalesce("component", "item").alias("component"))
    )
