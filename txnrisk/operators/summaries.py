"""Fraud summaries by segment.

Every summary is one hash aggregate that Spark splits into a map-side partial
aggregate and a final one, so a segment holding a large share of the rows (a
marketplace merchant, a fleet card) is pre-combined inside each task before
the shuffle. Two rate conventions exist and both are kept:

* report rates (``denominator="rows"``) divide frauds by all rows, so
  unlabelled rows lower the rate;
* pipeline rates (``denominator="labelled"``) are the mean of the non-NULL
  labels, so unlabelled rows leave the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import age_group, amount_band, risk_flag, velocity_flag
from txnrisk.functions.measures import cents, fraud_amount, fraud_cents, round_ratio
from txnrisk.sources.broadcast import bounded_broadcast


def fraud_measures(label: str = "is_fraud", amount: str = "amount") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("txns"),
        F.sum(label).cast("long").alias("fraud_txns"),
        F.count(label).alias("_labelled"),
        F.sum(fraud_cents(label, amount)).alias("_fraud_cents"),
    ]


def fraud_summary(
    tx: DataFrame,
    by: Sequence[str | Column],
    denominator: str = "labelled",
    with_amount: bool = True,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Core fraud measures per group: ``txns, fraud_txns, fraud_pct[, fraud_amount]``.

    ``fraud_txns`` sums the labels (NULL labels ignored, NULL when a group has
    none); ``fraud_pct`` is 100 * frauds / rows or / labelled rows, rounded half
    up to 3 dp; ``fraud_amount`` sums fraud-row amounts exactly, 0 when none.
    """
    grouped = tx.groupBy(*by).agg(*fraud_measures())
    keys = [c for c in grouped.columns if c not in _MEASURE_COLUMNS]
    return finish_summary(grouped, keys, denominator, with_amount, order)


_MEASURE_COLUMNS = ("txns", "fraud_txns", "_labelled", "_fraud_cents")


def finish_summary(grouped: DataFrame, keys: Sequence[str], denominator: str = "labelled",
                   with_amount: bool = True, order: Sequence[Column] | None = None) -> DataFrame:
    """Turn aggregated measures (``txns, fraud_txns, _labelled, _fraud_cents``) into the summary columns."""
    if denominator not in ("rows", "labelled"):
        raise ValueError("denominator must be 'rows' or 'labelled'")
    den = F.col("txns") if denominator == "rows" else F.col("_labelled")
    cols = [F.col(k) for k in keys] + [
        F.col("txns"),
        F.col("fraud_txns"),
        round_ratio(F.col("fraud_txns"), den, 3, scale=100).alias("fraud_pct"),
    ]
    if with_amount:
        cols.append(fraud_amount("_fraud_cents").alias("fraud_amount"))
    out = grouped.select(*cols)
    if order is not None:
        out = out.orderBy(*order)
    return out


def segment_measures(tx: DataFrame, segments: dict[str, Column]) -> DataFrame:
    """Measures for several one-key segmentations from a single scan (grouping sets).

    Each input row is expanded once per segmentation inside the scanning task
    and pre-aggregated there, so the data is read once for all of them.
    ``gid`` tells the segmentations apart; see ``segment_summary``.
    """
    names = list(segments)
    base = tx.select(*[e.alias(n) for n, e in segments.items()], "is_fraud", "amount")
    return base.groupingSets([[n] for n in names], *names).agg(F.grouping_id().alias("gid"), *fraud_measures())


def segment_summary(measures: DataFrame, segments: Sequence[str], name: str, denominator: str = "labelled",
                    with_amount: bool = True, order: Sequence[Column] | None = None) -> DataFrame:
    """One segmentation's summary out of ``segment_measures`` output."""
    n, i = len(segments), list(segments).index(name)
    gid = (1 << n) - 1 - (1 << (n - 1 - i))
    return finish_summary(measures.filter(F.col("gid") == gid), [name], denominator, with_amount, order)


def _by_rate(key: Sequence[str]) -> list[Column]:
    return [F.col("fraud_pct").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in key]


def _by_key(key: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in key]


# ---------------------------------------------------------------- SQL-style reports


def overall_fraud(tx: DataFrame) -> DataFrame:
    """One row of totals: rows, frauds, rate over all rows, fraud amount and mean amount."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("is_fraud").cast("long").alias("fraud_txns"),
        F.sum(fraud_cents()).alias("_fraud_cents"),
        F.sum(cents("amount")).alias("_amount_cents"),
        F.count("amount").alias("_amounts"),
    )
    return agg.select(
        "total_txns",
        "fraud_txns",
        round_ratio(F.col("fraud_txns"), F.col("total_txns"), 3, scale=100).alias("fraud_pct"),
        fraud_amount("_fraud_cents").alias("fraud_amount"),
        round_ratio(F.col("_amount_cents"), F.col("_amounts") * 100, 2).alias("avg_amount"),
    )


def fraud_by_category(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx, ["merchant_category"], "rows", True, _by_rate(["merchant_category"]))


def fraud_by_channel_presence(tx: DataFrame) -> DataFrame:
    key = ["channel", "card_present"]
    return fraud_summary(tx, key, "rows", False, _by_rate(key))


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("txn_hour", F.hour("transaction_ts")), ["txn_hour"], "rows", False,
                         _by_key(["txn_hour"]))


def fraud_by_amount_band(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("amount_band", amount_band("amount")), ["amount_band"], "rows", False,
                         _by_key(["amount_band"]))


def fraud_by_month(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("txn_month", F.month("transaction_ts")), ["txn_month"], "rows", False,
                         _by_key(["txn_month"]))


def fraud_by_international_velocity(tx: DataFrame) -> DataFrame:
    key = ["is_international", "velocity_flag"]
    return fraud_summary(tx.withColumn("velocity_flag", velocity_flag("txn_count_24h")), key, "rows", False,
                         _by_rate(key))


def riskiest_merchants(tx: DataFrame, min_txns: int = 150, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest report rate among those with ``min_txns`` rows or more."""
    summary = fraud_summary(tx, ["merchant_id"], "rows", False)
    return (summary.filter(F.col("txns") >= min_txns)
            .orderBy(F.col("fraud_pct").desc_nulls_last(), F.col("fraud_txns").desc_nulls_last(),
                     F.col("merchant_id").asc_nulls_first())
            .limit(k))


# ---------------------------------------------------------------- pipeline summaries


def category_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx, ["merchant_category"], "labelled", True, _by_rate(["merchant_category"]))


def channel_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx, ["channel"], "labelled", True, _by_rate(["channel"]))


def hour_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("txn_hour", F.hour("transaction_ts")), ["txn_hour"], "labelled", True,
                         _by_key(["txn_hour"]))


def state_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx, ["customer_state"], "labelled", True, _by_rate(["customer_state"]))


def amount_band_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("amount_band", amount_band("amount")), ["amount_band"], "labelled", True,
                         _by_key(["amount_band"]))


def month_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("txn_month", F.month("transaction_ts")), ["txn_month"], "labelled", True,
                         _by_key(["txn_month"]))


def age_summary(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx.withColumn("age_group", age_group("customer_age")), ["age_group"], "labelled", False,
                         _by_key(["age_group"]))


def with_region(tx: DataFrame, lookup: DataFrame, max_lookup_rows: int = 10_000) -> DataFrame:
    """Left join of each row to its state's region; unknown states keep the row with a NULL region.

    The lookup is broadcast only after its row count is checked against
    ``max_lookup_rows``; a larger lookup falls back to a shuffled join. The
    lookup must be unique on ``customer_state`` so that no row is multiplied.
    """
    lookup = lookup.select("customer_state", "region")
    return tx.join(bounded_broadcast(lookup, max_lookup_rows), on="customer_state", how="left")


def region_summary(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    joined = with_region(tx.select("customer_state", "is_fraud", "amount"), lookup)
    return fraud_summary(joined, ["region"], "labelled", False, _by_rate(["region"]))


def card_risk_profile(tx: DataFrame, high: int = 2) -> DataFrame:
    """Per card: rows, frauds, mean amount (2 dp), peak stored 24-hour count and risk flag."""
    agg = tx.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("is_fraud").cast("long").alias("fraud_txns"),
        F.sum(cents("amount")).alias("_amount_cents"),
        F.count("amount").alias("_amounts"),
        F.max("txn_count_24h").alias("max_txn_24h"),
    )
    return agg.select(
        "card_id",
        "txns",
        "fraud_txns",
        round_ratio(F.col("_amount_cents"), F.col("_amounts") * 100, 2).alias("avg_amount"),
        F.col("max_txn_24h").cast("int").alias("max_txn_24h"),
        risk_flag("fraud_txns", high).alias("risk_flag"),
    )


def card_risk_distribution(profile: DataFrame) -> DataFrame:
    """Number of cards at each risk flag."""
    return (profile.groupBy("risk_flag").agg(F.count(F.lit(1)).alias("cards"))
            .orderBy(F.col("risk_flag").asc_nulls_first()))


def distinct_cards(tx: DataFrame) -> DataFrame:
    """Exact number of distinct card ids; a NULL card would count as one value."""
    # Grouping first keeps the distinct set distributed; the count is then a
    # partial-plus-final aggregate over the grouped keys.
    return tx.select("card_id").distinct().agg(F.count(F.lit(1)).alias("cards"))


def channel_category_rates(tx: DataFrame) -> DataFrame:
    return fraud_summary(tx, ["channel", "merchant_category"], "labelled", False,
                         _by_key(["channel", "merchant_category"])).drop("fraud_txns")


def daily_counts(tx: DataFrame) -> DataFrame:
    """Rows and frauds per calendar date present; NULL times form one NULL-date row."""
    return (tx.groupBy(F.to_date("transaction_ts").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("long").alias("fraud_txns"))
            .orderBy(F.col("txn_date").asc_nulls_first()))


def channel_crosscheck(tx: DataFrame) -> DataFrame:
    """Dataflow-style channel check.

    Rows with a NULL id or an id equal to the header text are dropped first.
    ``fraud_amount`` is the unrounded fraud amount and stays NULL for a channel
    with no fraud row carrying an amount.
    """
    kept = tx.filter(F.col("transaction_id") != "transaction_id")
    agg = kept.groupBy("channel").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.sum(fraud_cents()).alias("_fraud_cents"),
    )
    return (agg.select("channel", "txns", "fraud_txns",
                       (F.col("_fraud_cents").cast("double") / F.lit(100.0)).alias("fraud_amount"))
            .orderBy(F.col("fraud_txns").desc(), F.col("channel").asc_nulls_first()))
