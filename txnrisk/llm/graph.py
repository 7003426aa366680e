"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected to) of every id in ``edges`` (``a``, ``b``).

    Alternates the large-star and small-star steps: each links the neighbours of an id to the smallest of them, first
    the larger neighbours and then the smaller ones, until nothing changes. Every step shuffles each link a constant
    number of times and counts rows on the cluster only. Loops and repeated links are allowed.
    """
    links = staged(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = staged(spark, small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    parents = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return parents.unionByName(parents.select(F.col("component").alias("id"), "component").distinct())
