"""Approximate per-group statistics from mergeable sketches.

Both operators are single aggregates whose buffers are fixed-size sketches
(HyperLogLog++ registers, quantile summaries), merged map-side before the
shuffle, so a merchant or category holding a large share of rows costs no
more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_cards_by_merchant(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct cards per merchant (relative standard error ``rsd``)."""
    return tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.approx_count_distinct("card_id", rsd).alias("approx_cards"),
    )


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact non-NULL amount count and sketched median and 99th percentile per category.

    The sketch's rank error is at most count / ``accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (tx.filter(F.col("amount").isNotNull())
            .groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("txns"), q.alias("_q"))
            .select("merchant_category", "txns", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))
