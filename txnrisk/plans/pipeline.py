"""The whole batch analysis, and the land-then-analyse job around it.

Stages: read and check the transactions, enrich them and write the
processed copy (Parquet by month), compute the named summaries from that
copy, split in time, fit three class-weighted classifiers, evaluate them on
the test quarter, reconcile totals and write one metrics document.

The processed table is written once and every later stage reads it back:
the written table cuts the lineage (a lost executor recomputes from files,
not from the raw input) and lets each stage read only the columns it needs.
Only bounded results (one row per segment, per model or per check) are
brought to the driver, to build the metrics document.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import age_group, amount_band
from txnrisk.operators import evaluation, features, insights, models, quality, ranking, summaries
from txnrisk.operators.merge import merge_feed
from txnrisk.plans.parallel import run_concurrently
from txnrisk.plans.reports import read_reports, run_sql_reports, write_reports
from txnrisk.sources import feed, files, zones
from txnrisk.sources.files import PROCESSED_COLUMNS
from txnrisk.sources.tables import spread, table_path

MODEL_KINDS = ("logistic", "random_forest", "gbt")


class StageClock:
    """Cumulative wall-clock seconds at the end of each named stage."""

    def __init__(self) -> None:
        self.start = time.perf_counter()
        self.marks: dict[str, float] = {}

    def tick(self, stage: str) -> None:
        self.marks[stage] = round(time.perf_counter() - self.start, 2)


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def segments() -> list[tuple]:
    """The one-key pipeline summaries: output name, key column, key expression, ordered by rate or key."""
    return [
        ("category_summary", "merchant_category", F.col("merchant_category"), "rate"),
        ("channel_summary", "channel", F.col("channel"), "rate"),
        ("hour_summary", "txn_hour", F.hour("transaction_ts"), "key"),
        ("state_summary", "customer_state", F.col("customer_state"), "rate"),
        ("amount_band_summary", "amount_band", amount_band("amount"), "key"),
        ("month_summary", "txn_month", F.month("transaction_ts"), "key"),
        ("age_summary", "age_group", age_group("customer_age"), "key"),
    ]


def named_summaries(tx: DataFrame, regions: DataFrame, work: str) -> dict[str, DataFrame]:
    """The eleven pipeline summaries; the seven one-key ones share one scan, written once under ``work``."""
    specs = segments()
    keys = [k for _, k, _, _ in specs]
    measures = files.write_parquet(summaries.segment_measures(tx, {k: e for _, k, e, _ in specs}),
                                   f"{work}/segment_measures")
    out = {}
    for name, key, _, order in specs:
        by = ([F.col("fraud_pct").desc_nulls_last(), F.col(key).asc_nulls_first()] if order == "rate"
              else [F.col(key).asc_nulls_first()])
        out[name] = summaries.segment_summary(measures, keys, key, "labelled", name != "age_summary", by)
    return {
        **out,
        "card_risk_profile": summaries.card_risk_profile(tx),
        "channel_category_rank": ranking.channel_category_rank(tx),
        "daily_trend": ranking.daily_trend(tx),
        "region_summary": summaries.region_summary(tx, regions),
    }


# Summaries whose size grows with the data are written as many files.
_UNBOUNDED = {"card_risk_profile"}


def write_summaries(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """One header CSV folder per summary, replacing earlier output; bounded ones as a single file."""
    def writer(name: str, df: DataFrame) -> Callable[[], str]:
        def write() -> str:
            path = f"{out.rstrip('/')}/{name}"
            parts = df if name in _UNBOUNDED else df.coalesce(1)
            parts.write.mode("overwrite").options(header=True, **files.EXACT_TEXT).csv(path)
            return path
        return write

    return run_concurrently({name: writer(name, df) for name, df in tables.items()})


# Model probabilities are evaluated at this many decimal places. It bounds the
# distinct scores in one coarse curve bucket (width 1/1000) to 1,000 however
# the probabilities concentrate, and is finer than a 1,000-bin curve.
SCORE_DIGITS = 6


def evaluate_scored(scored: DataFrame, name: str, work: str) -> dict:
    """Areas, queue metrics and confusion cells of one model's scored test rows.

    The score curve is written once under ``work`` and read by all three
    evaluations, so the model is applied to the test rows only once.
    """
    evalset = scored.select(F.lit(name).alias("model"), F.round("p", SCORE_DIGITS).alias("score"),
                            F.col("is_fraud").alias("label"), "amount")
    curve = files.write_parquet(evaluation.score_curve(evalset), f"{work}/curve-{name}")
    area = _rows(evaluation.curve_areas(curve))[0]
    stats = evaluation.queue_stats(curve)
    queues = _rows(evaluation.queue_metrics_from_stats(stats).drop("model"))
    cells = _rows(evaluation.confusion(stats).drop("model"))
    return {"model": name, "auc_roc": area["auc_roc"], "auc_pr": area["auc_pr"], "test_rows": area["rows"],
            "test_frauds": area["frauds"], "queues": queues, "confusion_top1": cells}


def reconcile_written(spark: SparkSession, tx: DataFrame, named: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the reports to check under ``out``, and check them and the summaries that are written there already.

    ``named`` gives the summaries' columns. The seven checks are written too and returned as read back.
    """
    reports = run_sql_reports(spark, tx, list(insights.RECONCILED_REPORTS))
    write_reports(reports, f"{out}/reports")
    written = read_reports(spark, f"{out}/reports", reports) | read_reports(
        spark, f"{out}/summaries", {name: named[name] for name in insights.RECONCILED_SUMMARIES})
    return files.write_parquet(insights.reconcile_totals(tx, written).coalesce(1), f"{out}/reconciliation")


def check_reports(spark: SparkSession, tx: DataFrame, out: str) -> DataFrame:
    """Write the summaries and reports under ``out`` and check their totals; a wrong one fails the run."""
    named = {"channel_summary": summaries.channel_summary(tx), "hour_summary": summaries.hour_summary(tx),
             "time_split_stats": features.time_split_stats(tx)}
    write_summaries(named, f"{out}/summaries")
    checks = reconcile_written(spark, tx, named, out)
    insights.signal_failures(checks, strict=True)
    return checks


def run_fraud_analysis(spark: SparkSession, tx: DataFrame, regions: DataFrame, out: str,
                       model_kinds: tuple[str, ...] = MODEL_KINDS, strict: bool = True) -> DataFrame:
    """Run the whole analysis writing under ``out``; return the metrics document read back (one row).

    Written totals that disagree with the data are listed in the document and fail the run once it is written; without
    ``strict`` they are only logged.
    """
    out = out.rstrip("/")
    clock = StageClock()
    metrics: dict = {}

    metrics["records"] = tx.count()
    clock.tick("read_and_count")

    counters = _rows(quality.quality_counters(tx))[0]
    metrics["null_counts"] = {k[len("nulls_"):]: v for k, v in counters.items() if k.startswith("nulls_")}
    metrics["quality"] = {k: v for k, v in counters.items() if not k.startswith("nulls_")}
    clock.tick("quality_checks")

    processed = files.write_processed(features.enrich(spread(tx)), f"{out}/processed")
    clock.tick("enrich_and_write_processed")

    base = processed.select(*PROCESSED_COLUMNS[:16])
    named = named_summaries(base, regions, f"{out}/work") | {"time_split_stats": features.time_split_stats(base)}
    paths = write_summaries(named, f"{out}/summaries")
    metrics["summaries"] = paths
    profile = spark.read.schema(summaries.card_risk_profile(base).schema).options(
        header=True, **files.EXACT_TEXT).csv(paths["card_risk_profile"])
    metrics["card_risk_distribution"] = {
        r["risk_flag"]: r["cards"] for r in _rows(summaries.card_risk_distribution(profile))}
    metrics["distinct_cards"] = _rows(summaries.distinct_cards(profile))[0]["cards"]
    clock.tick("summaries")

    split = read_reports(spark, f"{out}/summaries", {"time_split_stats": named["time_split_stats"]})
    metrics["split"] = _rows(split["time_split_stats"])
    metrics["class_weights"] = _rows(features.class_weights(base))
    fitted = models.train_models(base, model_kinds)
    for kind, model in fitted.items():
        models.save(model, f"{out}/models/{kind}")
    clock.tick("train_models")

    scored, encoded = models.score_test_all(fitted, base)
    evaluations = run_concurrently({kind: (lambda df=df, kind=kind: evaluate_scored(df, kind, f"{out}/work"))
                                    for kind, df in scored.items()})
    metrics["models"] = [evaluations[kind] for kind in scored]
    encoded.unpersist()
    trees = {k: fitted[k] for k in ("random_forest", "gbt") if k in fitted}
    if trees:
        metrics["feature_importance"] = _rows(models.feature_importance(trees, spark))
    if "logistic" in fitted:
        metrics["logistic_coefficients"] = _rows(models.logistic_coefficients(fitted["logistic"], spark))
    clock.tick("evaluate")

    checks = reconcile_written(spark, base, named, out)
    metrics["reconciliation"] = _rows(checks)
    metrics["reconciliation_failed"] = insights.signal_failures(checks)
    clock.tick("reconcile")
    metrics["timings_sec"] = clock.marks
    document = write_metrics(spark, metrics, f"{out}/metrics")
    if strict and metrics["reconciliation_failed"]:
        raise insights.ReconciliationError("reconciliation checks failed: " + ", ".join(metrics["reconciliation_failed"]))
    return document


def write_metrics(spark: SparkSession, metrics: dict, path: str) -> DataFrame:
    """Write the metrics document as one JSON file (replacing ``path``) and read it back as one row."""
    doc = json.dumps(metrics, default=str, sort_keys=True)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.json(path)


def run_sql_report_job(spark: SparkSession, tx: DataFrame, out: str) -> DataFrame:
    """The eight SQL reports, each written as its own CSV; returns the manifest."""
    return write_reports(run_sql_reports(spark, tx), f"{out.rstrip('/')}/reports")


def land_and_analyse(spark: SparkSession, feed_source: str, stored: DataFrame, regions: DataFrame,
                     base: str) -> DataFrame:
    """Land the raw feed, audit the landed files, merge them into the table and analyse the result.

    Returns the metrics document with the landing audit added under ``landing``.
    """
    landed = zones.ingest_raw(spark, feed_source, base, "transactions_feed", overwrite=True)
    inventory = files.write_parquet(feed.file_inventory(landed), f"{base}/results/file_inventory")
    totals = inventory.agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
                           F.sum("bytes").alias("bytes"), F.sum("data_lines").alias("data_lines"))
    audit = {"inventory": _rows(totals)[0], "read_back": _rows(feed.read_back_counts(landed))[0]}
    parsed = files.write_parquet(feed.parse_lines(spread(landed)), f"{base}/processed/feed_parsed", ["malformed"])
    merged = files.write_parquet(merge_feed(stored, feed.feed_rows(parsed)), f"{base}/processed/transactions")
    metrics = run_fraud_analysis(spark, merged, regions, f"{base}/results")
    doc = json.dumps(audit, default=str, sort_keys=True)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{base}/results/landing_audit")
    return metrics.withColumn("landing", F.from_json(F.lit(doc), F.schema_of_json(F.lit(doc))))


def feed_source_path(base: str) -> str:
    return table_path(base, "txn_lines")
