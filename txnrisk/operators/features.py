"""Enrichment, the fixed scorecard, and the train/test split.

All of it is projection or a one-pass aggregate: no shuffle beyond the
aggregate's own, and every expression stays in generated code.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import (
    amount_band,
    calendar_columns,
    high_velocity,
    is_night,
    log_amount,
    rapid_repeat,
)
from txnrisk.functions.measures import round_ratio
from txnrisk.schema import TRANSACTION_COLUMNS

# Weight of each merchant category in the fixed scorecard, matched on exact text.
CATEGORY_WEIGHTS = {
    "Grocery": -0.6, "Fuel": -0.2, "Restaurant": -0.4, "Utilities": -0.8,
    "Healthcare": -0.7, "Apparel": 0.0, "Travel": 0.5, "Electronics": 0.9,
    "Jewelry": 1.2, "Gift Cards": 1.5, "Entertainment": 0.1, "Online Services": 0.4,
}

# Scorecard coefficients: intercept, channel, night, history and amount terms.
SCORECARD = {
    "intercept": -8.3,
    "online": 0.9,
    "atm": 0.5,
    "night": 0.9,
    "ratio": 1.3,
    "amount": 0.45,
    "distance": 0.012,
    "distance_cap": 250.0,
    "international": 1.4,
    "velocity": 0.55,
    "velocity_base": 3,
    "rapid": 1.1,
    "rapid_under": 5.0,
}

# First instant of the test period of the time split.
TEST_START = _dt.datetime(2025, 10, 1)

ENRICHED_COLUMNS = TRANSACTION_COLUMNS + [
    "txn_hour", "txn_month", "txn_dow", "txn_date", "is_night",
    "high_velocity", "rapid_repeat", "log_amount", "amount_band",
]


def enrich(tx: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 16 columns plus calendar fields, night/velocity/repeat flags, log amount, amount band and the ``extra`` columns of ``tx``."""
    cal = calendar_columns("transaction_ts")
    out = tx.select(*TRANSACTION_COLUMNS, *extra, *[v.alias(k) for k, v in cal.items()])
    out = out.withColumns({
        "is_night": is_night("txn_hour"),
        "high_velocity": high_velocity("txn_count_24h"),
        "rapid_repeat": rapid_repeat("minutes_since_last_txn"),
        "log_amount": log_amount("amount"),
        "amount_band": amount_band("amount"),
    })
    return out.select(*ENRICHED_COLUMNS, *extra)


def _flag(cond: Column) -> Column:
    """1/0 for a condition, NULL when the condition is NULL."""
    return cond.cast("int")


def scorecard_z(tx: DataFrame | None = None, weights: dict | None = None,
                coef: dict | None = None) -> Column:
    """The scorecard's linear term; NULL when any input it uses is NULL or out of domain."""
    w = weights or CATEGORY_WEIGHTS
    c = coef or SCORECARD
    cat_map = F.create_map(*[x for k, v in w.items() for x in (F.lit(k), F.lit(float(v)))])
    category_w = F.try_element_at(cat_map, F.col("merchant_category"))
    hour = F.hour("transaction_ts")
    night = _flag((hour <= 4) | (hour == 23))
    ratio = F.col("amount_vs_card_avg")
    excess = F.when(ratio > 1, ratio - 1).when(ratio <= 1, F.lit(0.0))
    dist = F.col("distance_from_home_km")
    capped = F.when(dist < c["distance_cap"], dist).when(dist >= c["distance_cap"], F.lit(c["distance_cap"]))
    count = F.col("txn_count_24h")
    over = F.when(count > c["velocity_base"], count - c["velocity_base"]).when(count <= c["velocity_base"], 0)
    return (F.lit(c["intercept"])
            + c["online"] * _flag(F.col("channel") == "Online")
            + c["atm"] * _flag(F.col("channel") == "ATM")
            + category_w
            + c["night"] * night
            + c["ratio"] * F.log1p(2 * excess)
            + c["amount"] * F.log1p(F.col("amount") / 1000)
            + c["distance"] * capped
            + c["international"] * F.col("is_international")
            + c["velocity"] * over
            + c["rapid"] * _flag(F.col("minutes_since_last_txn") < c["rapid_under"]))


def scorecard(tx: DataFrame, weights: dict | None = None, coef: dict | None = None) -> DataFrame:
    """Fixed-weight logistic risk score ``1 / (1 + exp(-z))`` for every row."""
    z = scorecard_z(weights=weights, coef=coef)
    return tx.select("transaction_id", "transaction_ts", "card_id", "amount", "is_fraud",
                     (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("risk_score"))


def split_column(ts: str = "transaction_ts", test_start: _dt.datetime = TEST_START) -> Column:
    """'train' before ``test_start``, 'test' from it, NULL for a NULL time."""
    start = F.lit(test_start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.when(F.col(ts) < start, "train").when(F.col(ts) >= start, "test")


def time_split_stats(tx: DataFrame, test_start: _dt.datetime = TEST_START) -> DataFrame:
    """Rows and labelled fraud rate of each side of the time split; always two rows."""
    s = split_column(test_start=test_start)
    agg = tx.agg(*[
        e for side in ("train", "test") for e in (
            F.count_if(s == side).alias(f"{side}_rows"),
            F.sum(F.when(s == side, F.col("is_fraud"))).alias(f"{side}_frauds"),
            F.count(F.when(s == side, F.col("is_fraud"))).alias(f"{side}_labelled"),
        )
    ])
    rows = [
        F.struct(F.lit(side).alias("split"), F.col(f"{side}_rows").alias("rows"),
                 round_ratio(F.col(f"{side}_frauds"), F.col(f"{side}_labelled"), 3, 100).alias("fraud_pct"))
        for side in ("train", "test")
    ]
    return agg.select(F.inline(F.array(*rows)))


def class_weights(tx: DataFrame, test_start: _dt.datetime = TEST_START) -> DataFrame:
    """Weights (0 -> 1.0, 1 -> (1 - r) / r) over labelled training rows; fails without fraud."""
    train = tx.filter((split_column(test_start=test_start) == "train") & F.col("is_fraud").isin(0, 1))
    agg = train.agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("f"))
    weight = F.when(F.col("f") > 0, (F.col("n") - F.col("f")).cast("double") / F.col("f")).otherwise(
        F.raise_error(F.lit("class_weights: the training rows hold no fraud label")))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(0).alias("is_fraud"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("is_fraud"), weight.cast("double").alias("weight")),
    )))
