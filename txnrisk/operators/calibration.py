"""Fraud probabilities from ranking scores, learned on earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import scratch_path
from txnrisk.sources.files import write_parquet

CALIBRATED_FROM = dt.datetime(2025, 12, 1)


def labelled_scores(scores: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per model and transaction with a score and a time: its best score, first time and 0/1 label, if any."""
    known = (tx.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
             .agg(F.min("transaction_ts").alias("first_ts"), F.max(F.when(F.col("is_fraud").isin(0, 1), F.col("is_fraud"))).alias("is_fraud"))
             .filter(F.col("first_ts").isNotNull()))
    best = (scores.filter(F.col("score").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy("model", "transaction_id").agg(F.max("score").alias("score")))
    return best.join(known, "transaction_id")


def calibrated_scores(scores: DataFrame, tx: DataFrame, start: dt.datetime = CALIBRATED_FROM) -> DataFrame:
    """Scores of transactions from ``start`` on, with the probability of fraud that such a score has meant before.

    For each model, the best non-decreasing function of the score is fitted to the labels before ``start``. Equal scores
    are counted together first, so the fit grows with the number of distinct scores. Between learned scores the function
    is a straight line, beyond them it stays level. A model without earlier labels gives NULL. The labelled scores are
    written once, so that the join isn't done again for each model.
    """
    rows = write_parquet(labelled_scores(scores, tx), scratch_path(tx.sparkSession, "labelled-scores"))
    cut = F.lit(start.isoformat(" ")).cast("timestamp_ntz")
    later = rows.filter(F.col("first_ts") >= cut).select("model", "transaction_id", "score", "is_fraud")
    learned = (rows.filter((F.col("first_ts") < cut) & F.col("is_fraud").isNotNull()).groupBy("model", "score")
               .agg(F.avg("is_fraud").alias("rate"), F.count(F.lit(1)).cast("double").alias("n")).persist())
    try:
        names = [r.model for r in learned.select("model").distinct().collect()]
        found = later.filter(~F.coalesce(F.col("model").isin(names), F.lit(False))).withColumn("probability", F.lit(None).cast("double"))
        for name in names:
            fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="probability")
            found = found.unionByName(fit.fit(learned.filter(F.col("model").eqNullSafe(name))).transform(
                later.filter(F.col("model").eqNullSafe(name))))
    finally:
        learned.unpersist()
    return found
