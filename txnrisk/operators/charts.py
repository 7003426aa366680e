"""The series behind the report's charts, labelled and in plotting order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.measures import round_ratio
from txnrisk.operators import evaluation, summaries


def presence_label() -> Column:
    """The channel and whether the card was present; null when either is unknown."""
    presence = F.when(F.col("card_present") == 1, " (card present)").when(F.col("card_present") == 0, " (card not present)")
    return F.concat("channel", presence)


def _rates(chart: str, report: DataFrame, label: Column, order: Column) -> DataFrame:
    """A report's fraud rates with the rate of all its rows as baseline."""
    whole = Window.partitionBy(F.lit(chart))  # a report has one row per category, hour or channel
    baseline = round_ratio(F.sum("fraud_txns").over(whole), F.sum("txns").over(whole), 3, 100)
    return report.select(F.lit(chart).alias("chart"), F.lit("fraud_pct").alias("series"), label.alias("label"),
                         F.col("fraud_pct").alias("value"), baseline.alias("baseline"), order.cast("double").alias("_order"))


def chart_data(tx: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per plotted point: fraud rates by category, hour and channel, and fraud caught per model.

    Hours and models are in their own order, categories and channels by rising rate; nulls come last.
    """
    rate = F.col("fraud_pct")
    models = evaluation.queue_metrics(scores, tx).select(
        F.lit("models").alias("chart"), F.when(F.col("fraction") == 0.01, "top1").otherwise("top5").alias("series"),
        F.col("model").alias("label"), F.col("recall_pct").alias("value"), F.lit(None).cast("double").alias("baseline"),
        F.lit(0.0).alias("_order"))
    points = (_rates("category", summaries.fraud_by_category(tx), F.col("merchant_category"), rate)
              .unionByName(_rates("hour", summaries.fraud_by_hour(tx), F.col("txn_hour").cast("string"), F.col("txn_hour")))
              .unionByName(_rates("channel", summaries.fraud_by_channel_presence(tx), presence_label(), rate))
              .unionByName(models))
    place = Window.partitionBy("chart", "series").orderBy(
        F.col("_order").asc_nulls_last(), F.col("label").asc_nulls_last(), F.col("value").asc_nulls_last())
    return points.select("chart", "series", F.row_number().over(place).alias("position"), "label", "value", "baseline")
