"""Review queues of newly landed payments: the riskiest of each arrival day by a fitted model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import evaluation
from txnrisk.operators.features import enrich
from txnrisk.schema import NUMERIC_FEATURES, TRANSACTION_COLUMNS
from txnrisk.sources.broadcast import bounded_broadcast
from txnrisk.sources.files import write_parquet


def first_versions(feed: DataFrame) -> DataFrame:
    """One row per non-NULL transaction id with its ``arrival_date``: the first by arrival date, file name and line."""
    row = F.min_by(F.struct(*TRANSACTION_COLUMNS, "arrival_date"), F.struct("arrival_date", "file_name", "line_no")).alias("row")
    return feed.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(row).select("row.*")


def score_payments(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """``arrival_date, transaction_id, card_id, amount, p`` of each payment; ``p`` is NULL without a time or a numeric feature.

    The model's own encoders are used; categories and channels that they haven't seen encode as zeros.
    """
    columns = ["arrival_date", "transaction_id", "card_id", "amount"]
    rows = enrich(payments, ["arrival_date"])
    complete = F.col("transaction_ts").isNotNull()
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(rows.filter(complete)).select(*columns, vector_to_array("probability")[1].alias("p"))
    return scored.unionByName(rows.filter(~complete).select(*columns, F.lit(None).cast("double").alias("p")))


def arrival_queues(model: PipelineModel, payments: DataFrame, out: str, share: float = 0.01) -> DataFrame:
    """Every payment with its probability and whether it is among the riskiest ``share`` of its arrival day, ties included.

    The flagged ones are written by day under ``<out>/flagged``. A day's queue depends on that day's payments alone.
    """
    scored = write_parquet(score_payments(model, payments), f"{out}/scored")
    known = scored.filter(F.col("p").isNotNull()).select(
        "arrival_date", F.col("p").alias("score"), F.lit(0).alias("label"), F.lit(None).cast("double").alias("amount"))
    thresholds = evaluation.queue_stats(evaluation.score_curve(known, "arrival_date"), (share,), "arrival_date")
    thresholds = write_parquet(thresholds.select("arrival_date", "threshold"), f"{out}/thresholds")
    queue = scored.join(bounded_broadcast(thresholds, 100_000), "arrival_date", "left").select(
        *scored.columns, F.coalesce(F.col("p") >= F.col("threshold"), F.lit(False)).alias("flagged"))
    write_parquet(queue.filter("flagged").drop("flagged"), f"{out}/flagged", ["arrival_date"])
    return queue
