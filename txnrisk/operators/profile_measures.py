"""Card risk profiles as sums that rows can be added to and withdrawn from.

The totals are kept per card and stored 24-hour count, so that the largest count, too, is known after a row is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import risk_flag
from txnrisk.functions.measures import cents, round_ratio

MEASURES = ("txns", "frauds", "labelled", "cents", "amounts")


def card_measures(rows: DataFrame) -> DataFrame:
    """Totals of transaction rows, each counted ``sign`` times (1 to add it, -1 to withdraw it)."""
    sign = F.col("sign")
    totals = (sign, sign * F.col("is_fraud"), F.when(F.col("is_fraud").isNotNull(), sign), sign * cents("amount"),
              F.when(F.col("amount").isNotNull(), sign))
    return rows.groupBy("card_id", "txn_count_24h").agg(
        *[F.coalesce(F.sum(total), F.lit(0)).cast("long").alias(name) for name, total in zip(MEASURES, totals, strict=True)])


def profiles_of(measures: DataFrame) -> DataFrame:
    """The profile of each card from any number of its totals; a card whose rows were all withdrawn has 0 ``txns``."""
    counts = measures.groupBy("card_id", "txn_count_24h").agg(*[F.sum(c).alias(c) for c in MEASURES])
    cards = counts.groupBy("card_id").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.max(F.when(F.col("txns") > 0, F.col("txn_count_24h"))).cast("int").alias("max_txn_24h"))
    cards = cards.withColumn("fraud_txns", F.when(F.col("labelled") > 0, F.col("frauds")))
    return cards.select("card_id", "txns", "fraud_txns", round_ratio("cents", F.col("amounts") * 100, 2).alias("avg_amount"),
                        "max_txn_24h", risk_flag("fraud_txns").alias("risk_flag"))
