"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a and b); a component is its smallest node.

    Alternates two steps that hang each node's neighbours under its smallest
    neighbour, until nothing changes. The number of links never grows, and each
    step ends in the shared checkpoint folder. An empty table gives no rows.
    """
    by_node = Window.partitionBy("a")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.withColumn("low", F.least("a", F.min("b").over(by_node))).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.withColumn("low", F.min("b").over(by_node))
        edges = (low.select("a", F.col("low").alias("b")).unionByName(low.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
