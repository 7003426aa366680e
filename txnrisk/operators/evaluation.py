"""Evaluation of fraud scores: exact curve areas, review queues and confusion counts.

Everything derives from a *score curve*: for each model and each distinct
score, the rows and frauds at that score and at all strictly higher scores.
It is built in two levels so that no task sorts a model's whole score set:

1. rows are aggregated per (model, score) with a map-side partial aggregate;
2. distinct scores are grouped into coarse buckets (``floor(score * scale)``);
   cumulative totals over buckets run per model over at most one row per
   bucket, and cumulative totals within a bucket run per (model, bucket).

A coarse bucket holds at most ``10^digits / scale`` distinct scores when
scores carry ``digits`` decimals (10 for logged 4-dp scores, 1,000 for 6-dp
scores), so every window runs over a bounded number of rows.

From the curve, the exact ROC area is a sum of integer products, the
precision-recall area a trapezoid sum with one point per distinct score, and
a queue threshold the smallest score whose cumulative count reaches the
required rank; each is one more aggregate over the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.measures import cents, round_ratio
from txnrisk.sources.broadcast import stored_broadcast

FRACTIONS = (0.01, 0.05)
_WIDE = "decimal(38,0)"


def evaluation_set(scores: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per (model, transaction) with a non-NULL score and a 0/1 label.

    ``score`` is the model's largest non-NULL score for the id; ``label`` the
    largest 0/1 label among the id's transactions (a later fraud label wins);
    ``amount`` the largest non-NULL amount among them.
    """
    labels = (tx.filter(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.max(F.when(F.col("is_fraud").isin(0, 1), F.col("is_fraud"))).alias("label"),
                   F.max("amount").alias("amount"))
              .filter(F.col("label").isNotNull()))
    best = (scores.filter(F.col("score").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy("model", "transaction_id").agg(F.max("score").alias("score")))
    return best.join(labels, on="transaction_id", how="inner").select(
        "model", "transaction_id", "score", "label", "amount")


def score_curve(evalset: DataFrame, group: str = "model", scale: int = 1000) -> DataFrame:
    """Per (group, distinct score): counts at the score, strictly above it, and group totals.

    Columns: ``n, pos, pos_cents`` at the score; ``above_n, above_pos,
    above_pos_cents`` over strictly higher scores; ``total_n, total_pos, total_cents`` totals.
    """
    at = evalset.groupBy(group, "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("long").alias("pos"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, cents("amount"))), F.lit(0)).alias("pos_cents"),
    ).withColumn("_coarse", F.floor(F.col("score") * scale).cast("long"))

    buckets = at.groupBy(group, "_coarse").agg(
        F.sum("n").alias("_bn"), F.sum("pos").alias("_bpos"), F.sum("pos_cents").alias("_bcents"))
    higher_buckets = Window.partitionBy(group).orderBy(F.col("_coarse").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    buckets = buckets.select(
        group, "_coarse",
        F.coalesce(F.sum("_bn").over(higher_buckets), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bpos").over(higher_buckets), F.lit(0)).alias("_off_pos"),
        F.coalesce(F.sum("_bcents").over(higher_buckets), F.lit(0)).alias("_off_cents"),
        F.sum("_bn").over(whole).alias("total_n"),
        F.sum("_bpos").over(whole).alias("total_pos"),
        F.sum("_bcents").over(whole).alias("total_cents"),
    )
    higher_in_bucket = Window.partitionBy(group, "_coarse").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    at = at.select(
        group, "_coarse", "score", "n", "pos", "pos_cents",
        F.coalesce(F.sum("n").over(higher_in_bucket), F.lit(0)).alias("_in_n"),
        F.coalesce(F.sum("pos").over(higher_in_bucket), F.lit(0)).alias("_in_pos"),
        F.coalesce(F.sum("pos_cents").over(higher_in_bucket), F.lit(0)).alias("_in_cents"),
    )
    curve = at.join(buckets, on=[group, "_coarse"], how="inner")
    return curve.select(
        group, "score", "n", "pos", "pos_cents",
        (F.col("_off_n") + F.col("_in_n")).alias("above_n"),
        (F.col("_off_pos") + F.col("_in_pos")).alias("above_pos"),
        (F.col("_off_cents") + F.col("_in_cents")).alias("above_pos_cents"),
        "total_n", "total_pos", "total_cents",
    )


def _roc_term() -> Column:
    """Twice the pairs of a fraud at this score and a genuine row below it, ties half."""
    neg = F.col("n") - F.col("pos")
    above_neg = F.col("above_n") - F.col("above_pos")
    negatives = F.col("total_n") - F.col("total_pos")
    below_neg = negatives - above_neg - neg
    return F.col("pos").cast(_WIDE) * (below_neg * 2 + neg).cast(_WIDE)


def _roc_whole(frauds: str, rows: str) -> Column:
    """Twice the pairs of a fraud and a genuine row."""
    return F.col(frauds).cast(_WIDE) * (F.col(rows) - F.col(frauds)).cast(_WIDE) * 2


def roc_areas(curve: DataFrame, group: str = "model") -> DataFrame:
    """``area`` under the ROC curve per group, exact and unrounded; NULL when a class is absent."""
    agg = curve.groupBy(group).agg(F.sum(_roc_term()).alias("_roc"), F.first("total_n").alias("_n"), F.first("total_pos").alias("_pos"))
    return agg.select(group, F.try_divide(F.col("_roc").cast("double"), _roc_whole("_pos", "_n").cast("double")).alias("area"))


def curve_areas(curve: DataFrame, group: str = "model") -> DataFrame:
    """Exact ROC and precision-recall areas per group, 4 dp; NULL when a class is absent.

    ROC: probability a random fraud outscores a random genuine row, ties half.
    PR: trapezoids through one point per distinct score, highest first,
    starting at (recall 0, precision of the first point).
    """
    tp = F.col("above_pos") + F.col("pos")
    seen = F.col("above_n") + F.col("n")
    precision = tp.cast("double") / seen
    prev_precision = F.when(F.col("above_n") > 0, F.col("above_pos").cast("double") / F.col("above_n")).otherwise(
        precision)
    pr_term = F.when(F.col("total_pos") > 0, F.col("pos").cast("double") / F.col("total_pos") * (precision + prev_precision) / 2)
    agg = curve.groupBy(group).agg(
        F.first("total_n").alias("rows"),
        F.first("total_pos").alias("frauds"),
        F.sum(_roc_term()).alias("_roc"),
        F.sum(pr_term).alias("_pr"),
    )
    has_both = (F.col("frauds") > 0) & (F.col("rows") > F.col("frauds"))
    roc_den = _roc_whole("frauds", "rows")
    return agg.select(
        group, F.col("rows").cast("long").alias("rows"), F.col("frauds").cast("long").alias("frauds"),
        F.when(has_both, round_ratio(F.col("_roc"), roc_den, 4)).alias("auc_roc"),
        F.when(has_both, F.round(F.col("_pr"), 4)).alias("auc_pr"),
    )


def _basis_points(f: float) -> int:
    bp = round(f * 10_000)
    if not 0 < bp < 10_000:
        raise ValueError("queue fractions must lie strictly between 0 and 1")
    return bp


def queue_stats(curve: DataFrame, fractions: Sequence[float] = FRACTIONS, group: str = "model") -> DataFrame:
    """Exact queue threshold and counts per group and fraction.

    The threshold is the smallest score s with at least (1 - f) of the rows at
    or below s, i.e. rank ceil((1 - f) * N); every row scoring at least the
    threshold is flagged, ties included.
    """
    at_or_below = F.col("total_n") - F.col("above_n")
    per_fraction = []
    for f in fractions:
        bp = _basis_points(f)
        rank = F.call_function("div", F.col("total_n") * (10_000 - bp) + 9_999, F.lit(10_000))
        key = F.when(at_or_below >= rank, F.col("score"))
        stats = F.struct(
            F.lit(float(f)).alias("fraction"),
            F.col("score").alias("threshold"),
            (F.col("above_n") + F.col("n")).alias("flagged"),
            (F.col("above_pos") + F.col("pos")).alias("caught_fraud"),
            (F.col("above_pos_cents") + F.col("pos_cents")).alias("caught_cents"),
            F.col("total_n").alias("rows"),
            F.col("total_pos").alias("frauds"),
            F.col("total_cents").alias("fraud_cents"),
        )
        per_fraction.append(F.min_by(stats, key).alias(f"q{bp}"))
    agg = curve.groupBy(group).agg(*per_fraction)
    return agg.select(group, F.inline(F.array(*[F.col(c) for c in agg.columns if c != group])))


def queue_metrics_from_stats(stats: DataFrame, group: str = "model") -> DataFrame:
    """Recall, precision, lift and fraud amount caught of each queue."""
    tp, flagged = F.col("caught_fraud"), F.col("flagged")
    return stats.select(
        group, "fraction", "flagged", "caught_fraud",
        round_ratio(tp, F.col("frauds"), 2, 100).alias("recall_pct"),
        round_ratio(tp, flagged, 2, 100).alias("precision_pct"),
        round_ratio(tp.cast(_WIDE) * F.col("rows").cast(_WIDE),
                    flagged.cast(_WIDE) * F.col("frauds").cast(_WIDE), 1).alias("lift"),
        round_ratio(F.col("caught_cents"), F.col("fraud_cents"), 2, 100).alias("fraud_amount_caught_pct"),
    )


def model_auc(scores: DataFrame, tx: DataFrame) -> DataFrame:
    return curve_areas(score_curve(evaluation_set(scores, tx)))


def review_queue(scores: DataFrame, tx: DataFrame, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    """Every flagged transaction of each model's queues, with the queue threshold."""
    evalset = evaluation_set(scores, tx)
    thresholds = queue_stats(score_curve(evalset), fractions).select("model", "fraction", "threshold")
    # One row per (model, fraction): bounded by the number of models.
    thresholds = stored_broadcast(thresholds, 10_000)
    flagged = evalset.join(thresholds, on="model", how="inner").filter(F.col("score") >= F.col("threshold"))
    return flagged.select("model", "fraction", "transaction_id", "score",
                          F.col("label").alias("is_fraud"), "threshold")


def queue_metrics(scores: DataFrame, tx: DataFrame, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    return queue_metrics_from_stats(queue_stats(score_curve(evaluation_set(scores, tx)), fractions))


def confusion(stats: DataFrame, fraction: float = 0.01, group: str = "model") -> DataFrame:
    """Four (actual, predicted) cells per group at a queue's threshold; empty cells are 0."""
    one = stats.filter(F.col("fraction") == float(fraction))
    tp = F.col("caught_fraud")
    fp = F.col("flagged") - tp
    fn = F.col("frauds") - tp
    tn = F.col("rows") - F.col("frauds") - fp
    cells = [(1, 1, tp), (0, 1, fp), (1, 0, fn), (0, 0, tn)]
    return one.select(group, F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), v.cast("long").alias("rows"))
        for a, p, v in cells])))


def confusion_top1(scores: DataFrame, tx: DataFrame) -> DataFrame:
    return confusion(queue_stats(score_curve(evaluation_set(scores, tx)), (0.01,)), 0.01)


def compare_models(scores: DataFrame, tx: DataFrame) -> DataFrame:
    """Curve areas, queue recall, PR lift over the base rate and the single best model by ROC area."""
    curve = score_curve(evaluation_set(scores, tx))
    areas = curve_areas(curve)
    metrics = queue_metrics_from_stats(queue_stats(curve, (0.01, 0.05)))
    recall = metrics.groupBy("model").agg(
        F.max(F.when(F.col("fraction") == 0.01, F.col("recall_pct"))).alias("recall_top1_pct"),
        F.max(F.when(F.col("fraction") == 0.05, F.col("recall_pct"))).alias("recall_top5_pct"),
    )
    base = F.col("frauds").cast("double") / F.col("rows")
    # The comparison holds one row per model, so one ordered window over it is small.
    best = Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("model").asc())
    return (areas.join(recall, on="model", how="left")
            .select("model", "auc_roc", "auc_pr", base.alias("base_rate"),
                    F.round(F.col("auc_pr") / base, 2).alias("auc_pr_lift"),
                    "recall_top1_pct", "recall_top5_pct")
            .withColumn("is_best", F.row_number().over(best) == 1))


def scorecard_evaluation(scored: DataFrame, test_start_col: Column, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    """Areas and queue metrics of the fixed scorecard over the test rows (repeats count as rows)."""
    evalset = (scored.filter(test_start_col & F.col("is_fraud").isin(0, 1) & F.col("risk_score").isNotNull())
               .select(F.lit("scorecard").alias("model"), F.round("risk_score", 6).alias("score"),
                       F.col("is_fraud").alias("label"), "amount"))
    curve = score_curve(evalset)
    areas = curve_areas(curve)
    stats = queue_stats(curve, fractions)
    metrics = queue_metrics_from_stats(stats).join(stats.select("model", "fraction", "threshold"),
                                                   on=["model", "fraction"])
    return metrics.join(areas, on="model").select(
        "fraction", "auc_roc", "auc_pr", "threshold", "flagged", "caught_fraud",
        "recall_pct", "precision_pct", "lift").orderBy("fraction")


def review_queue_approx(scores: DataFrame, tx: DataFrame, fractions: Sequence[float] = FRACTIONS,
                        accuracy: int = 10_000) -> DataFrame:
    """Queue thresholds from a quantile sketch (rank error at most N / accuracy), with exact queue counts."""
    evalset = evaluation_set(scores, tx)
    qs = [1.0 - f for f in fractions]
    sketch = evalset.groupBy("model").agg(F.percentile_approx("score", qs, accuracy).alias("_t"))
    thresholds = sketch.select("model", F.inline(F.arrays_zip(
        F.array(*[F.lit(float(f)) for f in fractions]).alias("fraction"), F.col("_t").alias("threshold"))))
    thresholds = stored_broadcast(thresholds, 10_000)
    joined = evalset.join(thresholds, on="model", how="inner")
    flagged = F.col("score") >= F.col("threshold")
    return (joined.groupBy("model", "fraction", "threshold")
            .agg(F.count_if(flagged).alias("flagged"),
                 F.count_if(flagged & (F.col("label") == 1)).alias("caught_fraud"))
            .select("model", "fraction", "threshold", "flagged", "caught_fraud"))
