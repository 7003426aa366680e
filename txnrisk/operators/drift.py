"""Drift of logged model scores between the training rows and the test rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.evaluation import score_curve
from txnrisk.sources.broadcast import stored_broadcast

BANDS = 10


def best_scores(scores: DataFrame) -> DataFrame:
    """The largest score of each model for each transaction; rows without a score or an id are left out."""
    return (scores.filter(F.col("score").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy("model", "transaction_id").agg(F.max("score").alias("score")))


def band_cuts(scores: DataFrame, bands: int = BANDS) -> DataFrame:
    """Per model, the ``bands - 1`` smallest scores that have at least 1, 2, ... shares of all scores at or below them."""
    curve = score_curve(scores.select("model", "score", F.lit(0).alias("label"), F.lit(0.0).alias("amount")))
    reached = (F.col("total_n") - F.col("above_n")) * bands
    cuts = [F.min(F.when(reached >= F.col("total_n") * k, F.col("score"))) for k in range(1, bands)]
    return curve.groupBy("model").agg(*[c.alias(f"cut{k}") for k, c in enumerate(cuts)]).select(
        "model", F.array(*[f"cut{k}" for k in range(bands - 1)]).alias("cuts"))


def score_drift(train: DataFrame, test: DataFrame, tx: DataFrame) -> DataFrame:
    """Per model and score band: rows, mean score and fraud rate on both sides, and the band's share of the drift.

    Bands are tenths of the training scores; a band's drift is ``(q - p) * ln(q / p)`` for its shares ``p`` of the
    training and ``q`` of the test scores, null where either is 0. The sum over bands is the population stability
    index. Models that lack one side are left out.
    """
    best = best_scores(train)
    cuts = stored_broadcast(band_cuts(best), 10_000)  # one row per model
    sides = best.withColumn("side", F.lit("train")).unionByName(best_scores(test).withColumn("side", F.lit("test")))
    labels = (tx.filter(F.col("transaction_id").isNotNull() & F.col("is_fraud").isin(0, 1))
              .groupBy("transaction_id").agg(F.max("is_fraud").alias("label")))
    rows = sides.join(labels, "transaction_id", "left").join(cuts, "model").withColumn(
        "band", F.size(F.filter("cuts", lambda cut: cut < F.col("score"))) + 1)

    def of(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    bands = rows.groupBy("model", "band").agg(
        *[F.count(of(s, "score")).alias(f"{s}_rows") for s in ("train", "test")],
        *[F.avg(of(s, "score")).alias(f"{s}_avg_score") for s in ("train", "test")],
        *[(F.avg(of(s, "label")) * 100).alias(f"{s}_fraud_pct") for s in ("train", "test")])
    model = Window.partitionBy("model")
    p = F.col("train_rows") / F.sum("train_rows").over(model)
    q = F.try_divide(F.col("test_rows"), F.sum("test_rows").over(model))
    shares = bands.withColumns({"p": p, "q": q}).filter(F.col("q").isNotNull())
    drift = F.when((F.col("p") > 0) & (F.col("q") > 0), (F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p")))
    return shares.select(*bands.columns, drift.alias("drift"))
