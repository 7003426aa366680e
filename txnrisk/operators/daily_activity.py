"""Card and amount statistics per merchant category that are stored by day and merged for any range of days.

Distinct cards and quantiles don't add up over days, but their sketches do: each day keeps a HyperLogLog sketch of its
cards and a KLL sketch of its amounts, both of bounded size. Questions about a range read these alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the card sketch: 2^12 registers give a standard error of 1.6%.
CARD_REGISTERS = 12
#: Size of the amount sketch: ranks are off by about 0.3%, and not at all for fewer amounts than this.
AMOUNT_ITEMS = 1000


def daily_activity(tx: DataFrame) -> DataFrame:
    """Per category (NULL is one) and day with transactions: their number and the two sketches. Rows without a time are left out."""
    return (tx.filter(F.col("transaction_ts").isNotNull())
            .groupBy("merchant_category", F.to_date("transaction_ts").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("txns"), F.count("amount").alias("amounts"),
                 F.hll_sketch_agg("card_id", CARD_REGISTERS).alias("cards"),
                 F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amount_sketch")))


def _merged() -> list[Column]:
    def quantile(share: float) -> Column:
        merged = F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch")), AMOUNT_ITEMS)
        return F.when(F.sum("amounts") > 0, F.kll_sketch_get_quantile_double(merged, F.lit(share)))

    return [F.sum("txns").alias("txns"), F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
            quantile(0.5).alias("p50"), quantile(0.99).alias("p99")]


def activity_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per category with transactions from ``first`` to ``last``: their number, distinct cards, median and 99th percentile."""
    return daily.filter(F.col("txn_date").between(first, last)).groupBy("merchant_category").agg(*_merged())


def rolling_activity(daily: DataFrame, days: int = 7) -> DataFrame:
    """The same for each stored day and the ``days`` - 1 before it.

    Each stored day is handed to the days whose window holds it, so a category's days are merged by many tasks.
    """
    window = F.sequence(F.col("txn_date"), F.date_add("txn_date", days - 1))
    handed = daily.withColumn("own", F.col("txn_date")).withColumn("txn_date", F.explode(window))
    merged = handed.groupBy("merchant_category", "txn_date").agg(*_merged(), F.max("own").alias("_latest"))
    return merged.filter(F.col("_latest") == F.col("txn_date")).drop("_latest")
