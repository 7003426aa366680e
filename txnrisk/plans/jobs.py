"""Named jobs: each reads the tables it needs from a dataset folder and returns a DataFrame.

A dataset folder holds one Parquet dataset per table (``card_txns.parquet``,
``txn_lines.parquet``, ...). Jobs stay lazy unless their purpose is a write,
in which case they write under the session's checkpoint folder and return
the written data read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import scratch_path
from txnrisk.operators import (
    approx, arrival_queue, backtest, before, calibration, charts, daily_activity, drift, evaluation, features, history, insights, merge, models, monthly_measures,
    permutation, profile_history, profiles, quality, ranking, repeats, richer_models, screening, summaries,
)
from txnrisk.plans import pipeline, reports
from txnrisk.schema import TRANSACTION_COLUMNS
from txnrisk.sources import catalog, feed, files, tables, zones


def _tx(spark: SparkSession, base: str) -> DataFrame:
    """The transactions table of a dataset folder."""
    return tables.card_txns(spark, base)


# ---------------------------------------------------------------- summaries

def overall_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Overall totals: rows, frauds, report fraud rate, fraud amount and mean amount."""
    return summaries.overall_fraud(_tx(spark, base))


def fraud_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Report of fraud by merchant category, riskiest first (rate over all rows)."""
    return summaries.fraud_by_category(_tx(spark, base))


def fraud_by_channel_presence(spark: SparkSession, base: str) -> DataFrame:
    """Report of fraud by channel and card presence, riskiest first."""
    return summaries.fraud_by_channel_presence(_tx(spark, base))


def fraud_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Report of fraud by hour of day."""
    return summaries.fraud_by_hour(_tx(spark, base))


def fraud_by_amount_band(spark: SparkSession, base: str) -> DataFrame:
    """Report of fraud by amount band."""
    return summaries.fraud_by_amount_band(_tx(spark, base))


def fraud_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Report of the monthly fraud trend, years merged."""
    return summaries.fraud_by_month(_tx(spark, base))


def fraud_by_international_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Report of fraud by international flag and 24-hour velocity flag."""
    return summaries.fraud_by_international_velocity(_tx(spark, base))


def riskiest_merchants(spark: SparkSession, base: str) -> DataFrame:
    """The ten riskiest merchants among those with at least 150 transactions."""
    return summaries.riskiest_merchants(_tx(spark, base))


def category_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by merchant category (rate over labelled rows), with fraud amount."""
    return summaries.category_summary(_tx(spark, base))


def channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by channel (rate over labelled rows), with fraud amount."""
    return summaries.channel_summary(_tx(spark, base))


def hour_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by hour of day, with fraud amount."""
    return summaries.hour_summary(_tx(spark, base))


def state_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by customer state as written, with fraud amount."""
    return summaries.state_summary(_tx(spark, base))


def amount_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by amount band, with fraud amount."""
    return summaries.amount_band_summary(_tx(spark, base))


def month_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by month, years merged, with fraud amount."""
    return summaries.month_summary(_tx(spark, base))


def age_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pipeline summary by cardholder age group."""
    return summaries.age_summary(_tx(spark, base))


def with_region(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction with its state's region; unknown states keep a NULL region."""
    tx = tables.card_txns(spark, base, ["transaction_id", "customer_state"])
    return summaries.with_region(tx, tables.state_regions(spark, base)).select(
        "transaction_id", "customer_state", "region")


def region_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fraud by region after the region lookup; unmatched states form a NULL region."""
    return summaries.region_summary(_tx(spark, base), tables.state_regions(spark, base))


def card_risk_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per card: rows, frauds, mean amount, peak stored 24-hour count and risk flag."""
    return summaries.card_risk_profile(_tx(spark, base))


def card_risk_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of cards at each risk flag."""
    return summaries.card_risk_distribution(summaries.card_risk_profile(_tx(spark, base)))


def distinct_cards(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct cards."""
    return summaries.distinct_cards(_tx(spark, base))


def channel_category_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rows and labelled fraud rate of every channel and category pair."""
    return summaries.channel_category_rates(_tx(spark, base))


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and frauds per calendar date present."""
    return summaries.daily_counts(_tx(spark, base))


# ---------------------------------------------------------------- quality and features

def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality counters in one row: records, non-positive amounts, invalid labels, surplus ids."""
    return quality.quality_report(_tx(spark, base))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULL cells per column of the transactions table."""
    return quality.null_counts(_tx(spark, base))


def validate_and_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rows; the quarantine and its per-reason counts are written beside them."""
    return files.write_validation(_tx(spark, base), scratch_path(spark, "validated"))


def enrich_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction with calendar, night, velocity, repeat, log-amount and band columns."""
    return features.enrich(_tx(spark, base))


def scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-weight logistic risk score of every transaction."""
    return features.scorecard(_tx(spark, base))


def time_split_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows and labelled fraud rate on each side of the October 2025 time split."""
    return features.time_split_stats(_tx(spark, base))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Class weights that balance fraud against genuine training rows."""
    return features.class_weights(_tx(spark, base))


# ---------------------------------------------------------------- history and ranking

def card_txn_count_24h(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's card count in the preceding 24 hours, from the log itself."""
    return history.card_txn_count_24h(_tx(spark, base), bucket_seconds="auto")


def card_minutes_since_last(spark: SparkSession, base: str) -> DataFrame:
    """Minutes since the same card's previous transaction, from the log itself."""
    return history.card_minutes_since_last(_tx(spark, base), bucket_seconds="auto")


def card_amount_vs_avg(spark: SparkSession, base: str) -> DataFrame:
    """Amount over the mean of the card's earlier amounts, from the log itself."""
    return history.card_amount_vs_avg(_tx(spark, base), bucket_seconds="auto")


def card_history_features(spark: SparkSession, base: str) -> DataFrame:
    """All three card-history features and their flags, recomputed from the log."""
    return history.card_history_features(_tx(spark, base), bucket_seconds="auto")


def channel_category_rank(spark: SparkSession, base: str) -> DataFrame:
    """The three riskiest merchant categories within each channel."""
    return ranking.channel_category_rank(_tx(spark, base))


def daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows and frauds with the 7-day moving average of daily frauds."""
    return ranking.daily_trend(_tx(spark, base))


def report_sample_by_label(spark: SparkSession, base: str) -> DataFrame:
    """The first three genuine and first two fraud transactions in time order."""
    return ranking.sample_by_label(_tx(spark, base))


# ---------------------------------------------------------------- score evaluation and sketches

def _scores(spark: SparkSession, base: str) -> DataFrame:
    return tables.txn_scores(spark, base)


def _eval_tx(spark: SparkSession, base: str) -> DataFrame:
    return tables.card_txns(spark, base, ["transaction_id", "amount", "is_fraud"])


def model_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC and PR areas of each logged model's scores."""
    return evaluation.model_auc(_scores(spark, base), _eval_tx(spark, base))


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction in each model's top-1% and top-5% review queues."""
    return evaluation.review_queue(_scores(spark, base), _eval_tx(spark, base))


def review_queue_approx(spark: SparkSession, base: str) -> DataFrame:
    """Queue thresholds from a quantile sketch, with exact queue counts."""
    return evaluation.review_queue_approx(_scores(spark, base), _eval_tx(spark, base))


def queue_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Recall, precision, lift and fraud amount caught by each model's review queues."""
    return evaluation.queue_metrics(_scores(spark, base), _eval_tx(spark, base))


def confusion_top1(spark: SparkSession, base: str) -> DataFrame:
    """Four-cell confusion matrix of each model at its top-1% threshold."""
    return evaluation.confusion_top1(_scores(spark, base), _eval_tx(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Side-by-side model comparison with the best model by ROC area."""
    return evaluation.compare_models(_scores(spark, base), _eval_tx(spark, base))


def scorecard_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Curve areas and queue metrics of the fixed scorecard on the test quarter."""
    scored = features.scorecard(_tx(spark, base))
    return evaluation.scorecard_evaluation(scored, features.split_column() == "test")


def approx_distinct_cards_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct cards per merchant (HyperLogLog sketch)."""
    return approx.approx_distinct_cards_by_merchant(tables.card_txns(spark, base, ["merchant_id", "card_id"]))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketched median and 99th-percentile amount per merchant category."""
    return approx.approx_amount_quantiles(tables.card_txns(spark, base, ["merchant_category", "amount"]))


def rolling_category_activity(spark: SparkSession, base: str) -> DataFrame:
    """Active cards and typical amounts per category over seven days, for every day, from stored daily sketches."""
    tx = tables.card_txns(spark, base, ["merchant_category", "transaction_ts", "card_id", "amount"])
    daily = files.write_parquet(daily_activity.daily_activity(tx), scratch_path(spark, "daily-activity"))
    return daily_activity.rolling_activity(daily)


# ---------------------------------------------------------------- landed feed

def _lines(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines spread over the cores: parsing is the CPU-heavy part of every feed job."""
    return tables.spread(tables.txn_lines(spark, base))


def parse_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed feed rows; the parse is written once, malformed lines in their own partition."""
    parsed = files.write_parquet(feed.parse_lines(_lines(spark, base)), scratch_path(spark, "feed-parsed"),
                                 ["malformed"])
    return parsed.select(*feed.FEED_COLUMNS)


def read_back_counts(spark: SparkSession, base: str) -> DataFrame:
    """Audit counts of the landed feed read back as text: files, records, columns."""
    return feed.read_back_counts(_lines(spark, base))


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: arrival date, lines, bytes and data lines."""
    return feed.file_inventory(_lines(spark, base))


def ingest_raw(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw feed in the raw zone and return it read back."""
    landed = zones.ingest_raw(spark, tables.table_path(base, "txn_lines"), scratch_path(spark, "zones"),
                              "transactions_feed")
    return landed.select("file_name", "line_no", "line")


def _landed_feed(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The feed's rows, parsed once under ``root``; malformed lines and lines without an id are quarantined there."""
    parsed = files.write_parquet(feed.parse_lines(_lines(spark, base)), f"{root}/feed", ["malformed"])
    quarantine = parsed.filter(F.col("malformed") | F.col("transaction_id").isNull()).select(
        "file_name", "line_no", F.coalesce("reason", F.lit("missing_transaction_id")).alias("reason"), "line")
    quarantine.write.mode("overwrite").parquet(f"{root}/feed_quarantine")
    return feed.feed_rows(parsed)


def merge_feed_into_store(spark: SparkSession, base: str) -> DataFrame:
    """The transactions table after upserting the feed, written as a new version."""
    root = scratch_path(spark, "store")
    merged = merge.merge_feed(_tx(spark, base), _landed_feed(spark, base, root))
    return files.write_parquet(merged, f"{root}/transactions/version=1")


def refresh_summaries(spark: SparkSession, base: str) -> DataFrame:
    """The fraud summaries after the feed merge, counting again only the months that the feed touched."""
    root = scratch_path(spark, "summaries")
    stored, regions = _tx(spark, base), tables.state_regions(spark, base)
    measures = files.write_parquet(monthly_measures.monthly_measures(stored, regions), f"{root}/measures/version=0")
    latest = files.write_parquet(merge.latest_feed_versions(_landed_feed(spark, base, root)), f"{root}/feed_latest")
    months = [row["month"] for row in monthly_measures.touched_months(stored, latest).collect()]
    measures = monthly_measures.refresh_measures(measures, merge.merge_latest(stored, latest), regions, months)
    measures = files.write_parquet(measures, f"{root}/measures/version=1")
    return files.write_parquet(monthly_measures.summaries_from(measures), f"{root}/summaries")


def incremental_profile_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Profiles after the feed merge, recomputing only the cards the feed touched."""
    root = scratch_path(spark, "profiles")
    stored = _tx(spark, base)
    current = profiles.write_sorted_by_key(summaries.card_risk_profile(stored), "card_id", f"{root}/v1")
    parsed = files.write_parquet(feed.parse_lines(_lines(spark, base)), f"{root}/feed", ["malformed"])
    latest = merge.latest_feed_versions(feed.feed_rows(parsed))
    latest = files.write_parquet(latest, f"{root}/feed_latest")
    merged = merge.merge_latest(stored, latest)
    touched = merge.touched_cards(stored, latest)
    refreshed = merge.refresh_profiles(current, merged, touched)
    return profiles.write_sorted_by_key(refreshed, "card_id", f"{root}/v2")


# ---------------------------------------------------------------- profile store

def _store(spark: SparkSession, base: str, store: str | None) -> DataFrame:
    """The profile store written at ``store``; without a path, a new one from the cell writes in ``base``."""
    return spark.read.parquet(store) if store else card_profile_upsert(spark, base)


def card_profile_load(spark: SparkSession, base: str) -> DataFrame:
    """Build the card profiles and bulk-load them as a key-sorted store."""
    profile = summaries.card_risk_profile(_tx(spark, base))
    return profiles.write_sorted_by_key(profile, "card_id", scratch_path(spark, "card-profiles"))


def card_profile_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Apply versioned cell writes and write a new snapshot of the profile store."""
    cells = profiles.apply_cells(tables.profile_cells(spark, base))
    return profiles.write_sorted_by_key(cells, "row_key", scratch_path(spark, "profile-store"))


def profile_lookup(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Store rows of every card with a fraud-labelled transaction."""
    keys = (tables.card_txns(spark, base, ["card_id", "is_fraud"]).filter(F.col("is_fraud") == 1)
            .select(F.col("card_id").alias("row_key")))
    return profiles.lookup(_store(spark, base, store), keys)


def profile_scan(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The first five store rows in key order."""
    return profiles.scan(_store(spark, base, store))


def high_risk_profiles(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Store rows flagged HIGH, plus rows without a flag cell (with has_flag false)."""
    return profiles.filter_flag(_store(spark, base, store)).select("row_key", "risk_flag", "fraud_txns", "has_flag")


def profile_count(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Number of keys in the profile store."""
    return profiles.count_keys(_store(spark, base, store))


def profile_changes(spark: SparkSession, base: str) -> DataFrame:
    """History of every card profile: each state of the store with the time from and to which it held."""
    return profile_history.profile_history(tables.profile_cells(spark, base))


# ---------------------------------------------------------------- insights and reconciliation

def reconcile_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per-channel fraud counts of the report, the summary and the cross-check, compared."""
    return insights.reconcile_channel(_tx(spark, base))


def segment_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's share of rows and frauds and its rate against the overall rate."""
    return insights.segment_shares(_tx(spark, base))


def concentration_top3(spark: SparkSession, base: str) -> DataFrame:
    """Share of rows, frauds and fraud amount in the three riskiest categories."""
    return insights.concentration(_tx(spark, base))


def night_vs_day(spark: SparkSession, base: str) -> DataFrame:
    """Pooled night and day fraud rates, their ratio and night's share of rows."""
    return insights.night_vs_day(_tx(spark, base))


def rate_spread(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest channel rates, their ratio, and Online against POS."""
    return insights.rate_spread(_tx(spark, base))


def headline_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline totals and the riskiest category, channel, hour and pair."""
    return insights.headline_kpis(_tx(spark, base))


def report_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The seven checks of the written reports and summaries; fails if one does."""
    return pipeline.check_reports(spark, _tx(spark, base), scratch_path(spark, "reconciliation"))


# ---------------------------------------------------------------- writers and catalog

def pig_channel_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    """The channel cross-check written as headerless comma-delimited text, read back."""
    return files.write_delimited(summaries.channel_crosscheck(_tx(spark, base)),
                                 scratch_path(spark, "channel-crosscheck"))


def write_processed_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Enriched rows without log_amount written as Parquet by month, fully replacing earlier output."""
    return files.write_processed(features.enrich(_tx(spark, base)), scratch_path(spark, "processed"))


def describe_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the transactions table with their positions and types."""
    _tx(spark, base).createOrReplaceTempView("transactions")
    return catalog.describe_columns(spark, "transactions")


def reload_months(spark: SparkSession, base: str) -> DataFrame:
    """Load the month table from all rows, then reload January from the validated rows."""
    root = scratch_path(spark, "months")
    table = "transactions_by_month_" + root.rsplit("-", 1)[-1]
    catalog.create_month_table(spark, table, location=f"{root}/table")
    tx = _tx(spark, base)
    catalog.load_by_month(tx, table)
    accepted = files.write_validation(tx, f"{root}/validated")
    catalog.load_by_month(accepted.filter(F.month("transaction_ts") == 1), table)
    return catalog.partition_rows(spark, table)


# ---------------------------------------------------------------- risk models

def fitted_model(spark: SparkSession, base: str, kind: str, saved: str | None = None):
    """A model of ``kind`` fitted on ``base`` as it is now, or the one saved under the path ``saved``."""
    return models.load(saved) if saved else models.train(_tx(spark, base), kind)


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Model input vectors of every usable transaction, encoded on training data."""
    return models.feature_vectors(_tx(spark, base))


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted logistic regression scores of the labelled test rows."""
    return models.score_test(fitted_model(spark, base, "logistic"), _tx(spark, base))


def train_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted random forest scores of the labelled test rows."""
    return models.score_test(fitted_model(spark, base, "random_forest"), _tx(spark, base))


def train_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted gradient-boosted tree scores of the labelled test rows."""
    return models.score_test(fitted_model(spark, base, "gbt"), _tx(spark, base))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Twelve largest importances of the forest and boosted trees, named by slot."""
    return models.feature_importance(models.train_models(_tx(spark, base), ("random_forest", "gbt")), spark)


def logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Twelve largest logistic coefficients by magnitude, named by slot."""
    return models.logistic_coefficients(fitted_model(spark, base, "logistic"), spark)


def rolling_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The three classifiers, fitted anew before each quarter and tested on it."""
    return backtest.rolling_backtest(spark, _tx(spark, base))


def history_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The three classifiers fitted with and without merchant and card history, compared on the test rows."""
    return richer_models.history_model_comparison(spark, _tx(spark, base), scratch_path(spark, "history-models"))


def daily_review_queue(spark: SparkSession, base: str, saved: str | None = None) -> DataFrame:
    """Landed payments scored by the logistic model, the riskiest percent of each arrival day flagged."""
    root = scratch_path(spark, "review-days")
    payments = arrival_queue.first_versions(_landed_feed(spark, base, root))
    return arrival_queue.arrival_queues(fitted_model(spark, base, "logistic", saved), payments, root)


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much each model's ranking of the test rows suffers when one input column is shuffled."""
    tx = _tx(spark, base)
    fitted = models.train_models(tx, tuple(models.MODEL_PARAMS))
    return permutation.permutation_importance(spark, fitted, tx, scratch_path(spark, "permutation"))


# ---------------------------------------------------------------- whole jobs

def sql_report_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The eight SQL reports written as CSV files; returns (report, path, rows)."""
    return pipeline.run_sql_report_job(spark, _tx(spark, base), out or scratch_path(spark, "sql-reports"))


def fraud_analysis_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole batch analysis; returns the metrics document."""
    return pipeline.run_fraud_analysis(spark, _tx(spark, base), tables.state_regions(spark, base),
                                       out or scratch_path(spark, "fraud-analysis"))


def csv_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The eight SQL reports over the CSV files under the path ``base``; fails if the written totals disagree."""
    return reports.reports_from_csv(spark, base, out or scratch_path(spark, "csv-reports"))


def csv_analysis(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole batch analysis over the well-formed lines of the CSV files under the path ``base``."""
    tx = feed.feed_rows(feed.parse_lines(tables.spread(feed.csv_lines(spark, base))))
    out = out or scratch_path(spark, "csv-analysis")
    stored = files.write_parquet(tx.select(*TRANSACTION_COLUMNS), f"{out}/transactions")
    return pipeline.run_fraud_analysis(spark, stored, tables.state_regions(spark), out)


def write_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metrics document of a whole run, as written and read back."""
    return fraud_analysis_run(spark, base)


def land_and_analyse_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the feed, audit it, merge it into the table and run the batch analysis."""
    return pipeline.land_and_analyse(spark, pipeline.feed_source_path(base), _tx(spark, base),
                                     tables.state_regions(spark, base), out or scratch_path(spark, "land-and-analyse"))


# ---------------------------------------------------------------- screening

def merchant_daily_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant and day, rows, frauds and the pooled 7-day fraud rate."""
    return screening.merchant_daily_rates(_tx(spark, base))


def card_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each card's rows by channel and card presence, and their share."""
    return screening.card_channel_mix(_tx(spark, base))


def compromise_points(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant, how many of its cards later had fraud at another merchant."""
    return screening.compromise_points(_tx(spark, base))


def merchant_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction with its merchant's earlier rows, frauds, fraud rate and mean amount."""
    return screening.merchant_history_features(_tx(spark, base))


def card_profile_before_payment(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction with its card's risk profile as it stood just before."""
    return before.card_profile_before(_tx(spark, base))


def double_charges(spark: SparkSession, base: str) -> DataFrame:
    """Accepted payments that nearly repeat an earlier one of the same card at the same merchant within a day."""
    return repeats.double_charges(quality.validate(_tx(spark, base))[0])


def calibrated_scores(spark: SparkSession, base: str) -> DataFrame:
    """December's logged scores as fraud probabilities, learned on October and November."""
    return calibration.calibrated_scores(_scores(spark, base), _tx(spark, base))


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Training and test scores of each logged model by score band, with each band's drift."""
    return drift.score_drift(tables.read_table(spark, base, "train_scores"), tables.txn_scores(spark, base), _tx(spark, base))


def chart_data(spark: SparkSession, base: str) -> DataFrame:
    """The points of the report's charts: fraud rates by category, hour and channel, and fraud caught per model."""
    return charts.chart_data(_tx(spark, base), tables.txn_scores(spark, base))
