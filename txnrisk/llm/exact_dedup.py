"""Exact deduplication of texts that stays even when a few texts make up much of the corpus.

A frequent-items pass (bounded counters, merged over partitions) proposes the digests that may be
heavy hitters. Their exact counts are then taken, and the verified ones, at most ``1 / heavy_share``
rows, are broadcast: their copies are settled where they lie. Only the remaining digests, none of which
holds more than ``heavy_share`` of the rows, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged

HEAVY_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space counts as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def heavy_groups(digests: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Exact size and smallest id of every digest held by more than ``heavy_share`` of the rows."""
    candidates = digests.stat.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    rows = digests.agg(F.count("*").alias("rows"))
    return (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"))
        .join(F.broadcast(rows), F.col("group_size") > F.col("rows") * heavy_share)
        .drop("rows")
    )


def copy_groups(spark: SparkSession, docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: its digest, the size of its group of equal texts and the id that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The smallest id of a group stays. Rows that
    repeat an id and its text each count in the group and share its fate. A null id gives way to any other id.
    An empty table gives no rows.
    """
    digests = staged(spark, docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    heavy = staged(spark, heavy_groups(digests, heavy_share), "heavy-digests")
    group = Window.partitionBy("text_sha256")
    settled = digests.join(F.broadcast(heavy), "text_sha256")
    others = (
        digests.join(F.broadcast(heavy), "text_sha256", "left_anti")
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("keep_id", F.min("doc_id").over(group))
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(spark: SparkSession, docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One document of each group of equal texts, with all its columns: the one with the smallest id.

    Of rows that repeat both id and text, any one stays. Rows that share an id but not the text are judged apart. A null
    id gives way to any other id. Null and empty texts are one group. An empty table gives no rows.
    """
    digests = staged(spark, docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    heavy = staged(spark, heavy_groups(digests, heavy_share), "heavy-digests").select("text_sha256", F.struct("keep_id").alias("heavy"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_digest(F.col("text")).alias("text_sha256"))
    # A frequent text's copies go where they lie; every other document is shuffled once.
    left = rows.join(F.broadcast(heavy), "text_sha256", "left").where(
        F.col("heavy").isNull() | F.col("doc_id").eqNullSafe(F.col("heavy.keep_id"))
    )
    first = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")
