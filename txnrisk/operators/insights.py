"""Headline figures and reconciliation checks over the fraud summaries.

Each insight first aggregates to one row per segment (a map-side partial
aggregate), then works on that small table: shares, ratios and rankings
run over at most one row per segment, never over raw rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import is_night
from txnrisk.functions.measures import cents, fraud_cents, round_ratio
from txnrisk.operators import summaries

log = logging.getLogger(__name__)
_WIDE = "decimal(38,0)"


def _all_segments() -> Window:
    # Over one row per segment only.
    return Window.partitionBy()


def segment_shares(tx: DataFrame, by: str = "channel") -> DataFrame:
    """Each segment's share of rows and of frauds, and its rate as a multiple of the overall rate."""
    seg = tx.groupBy(by).agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("long").alias("fraud_txns"))
    w = _all_segments()
    seg = seg.withColumns({"_rows": F.sum("txns").over(w), "_frauds": F.sum("fraud_txns").over(w)})
    return seg.select(
        by, "txns", "fraud_txns",
        round_ratio(F.col("txns"), F.col("_rows"), 1, 100).alias("volume_share_pct"),
        round_ratio(F.col("fraud_txns"), F.col("_frauds"), 1, 100).alias("fraud_share_pct"),
        round_ratio(F.col("fraud_txns").cast(_WIDE) * F.col("_rows").cast(_WIDE),
                    F.col("txns").cast(_WIDE) * F.col("_frauds").cast(_WIDE), 2).alias("rate_vs_overall"),
    )


def concentration(tx: DataFrame, by: str = "merchant_category", k: int = 3) -> DataFrame:
    """Combined share of rows, frauds and fraud amount in the ``k`` riskiest non-NULL segments."""
    seg = tx.groupBy(by).agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("is_fraud").cast("long").alias("fraud_txns"),
        F.coalesce(F.sum(fraud_cents()), F.lit(0)).alias("cents"),
    ).withColumn("fraud_pct", round_ratio(F.col("fraud_txns"), F.col("txns"), 3, 100))
    rank = F.when(F.col(by).isNotNull(), F.row_number().over(
        Window.partitionBy(F.col(by).isNull()).orderBy(F.col("fraud_pct").desc_nulls_last(), F.col(by).asc())))
    seg = seg.withColumn("_rank", rank)
    top = F.col("_rank") <= k
    agg = seg.agg(
        F.sort_array(F.collect_list(F.when(top, F.struct("_rank", F.col(by).alias("name"))))).alias("_top"),
        F.sum(F.when(top, F.col("txns"))).alias("_top_txns"), F.sum("txns").alias("_all_txns"),
        F.sum(F.when(top, F.col("fraud_txns"))).alias("_top_frauds"), F.sum("fraud_txns").alias("_all_frauds"),
        F.sum(F.when(top, F.col("cents"))).alias("_top_cents"), F.sum("cents").alias("_all_cents"),
    )
    return agg.select(
        F.transform("_top", lambda s: s["name"]).alias("segments"),
        round_ratio(F.coalesce(F.col("_top_txns"), F.lit(0)), F.col("_all_txns"), 1, 100).alias("volume_share_pct"),
        round_ratio(F.coalesce(F.col("_top_frauds"), F.lit(0)), F.col("_all_frauds"), 1, 100).alias("fraud_share_pct"),
        round_ratio(F.coalesce(F.col("_top_cents"), F.lit(0)), F.col("_all_cents"), 1, 100).alias("fraud_amount_share_pct"),
    )


def night_vs_day(tx: DataFrame) -> DataFrame:
    """Pooled fraud rate at night (23:00-04:59) and during the day, their ratio, and night's share of rows."""
    timed = tx.filter(F.col("transaction_ts").isNotNull())
    night = is_night(F.hour("transaction_ts")) == 1
    agg = timed.agg(
        F.count_if(night).alias("rn"), F.sum(F.when(night, F.col("is_fraud"))).alias("fn"),
        F.count_if(~night).alias("rd"), F.sum(F.when(~night, F.col("is_fraud"))).alias("fd"),
    )
    return agg.select(
        round_ratio(F.col("fn"), F.col("rn"), 2, 100).alias("night_fraud_pct"),
        round_ratio(F.col("fd"), F.col("rd"), 2, 100).alias("day_fraud_pct"),
        round_ratio(F.col("fn").cast(_WIDE) * F.col("rd").cast(_WIDE),
                    F.col("rn").cast(_WIDE) * F.col("fd").cast(_WIDE), 2).alias("night_to_day"),
        round_ratio(F.col("rn"), F.col("rn") + F.col("rd"), 1, 100).alias("night_volume_pct"),
    )


def rate_spread(tx: DataFrame, by: str = "channel", top: str = "Online", baseline: str = "POS") -> DataFrame:
    """Lowest and highest segment rate, their ratio, and one named segment against another."""
    seg = (tx.filter(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").cast("long").alias("f"))
           .withColumn("_rate", F.col("f").cast("double") / F.col("n")))
    w = _all_segments()
    seg = seg.withColumns({
        "_lo": F.when(F.col("_rate").isNotNull(), F.row_number().over(
            w.orderBy(F.col("_rate").asc_nulls_last(), F.col(by).asc()))),
        "_hi": F.when(F.col("_rate").isNotNull(), F.row_number().over(
            w.orderBy(F.col("_rate").desc_nulls_last(), F.col(by).asc()))),
    })
    agg = seg.agg(
        _pick(F.col("_lo") == 1, by).alias("min_segment"), _pick(F.col("_lo") == 1, "f").alias("lf"),
        _pick(F.col("_lo") == 1, "n").alias("ln"),
        _pick(F.col("_hi") == 1, by).alias("max_segment"), _pick(F.col("_hi") == 1, "f").alias("hf"),
        _pick(F.col("_hi") == 1, "n").alias("hn"),
        _pick(F.col(by) == top, "f").alias("tf"), _pick(F.col(by) == top, "n").alias("tn"),
        _pick(F.col(by) == baseline, "f").alias("bf"), _pick(F.col(by) == baseline, "n").alias("bn"),
    )
    return agg.select(
        "min_segment", round_ratio(F.col("lf"), F.col("ln"), 3, 100).alias("min_rate"),
        "max_segment", round_ratio(F.col("hf"), F.col("hn"), 3, 100).alias("max_rate"),
        _rate_ratio("hf", "hn", "lf", "ln").alias("top_to_bottom"),
        _rate_ratio("tf", "tn", "bf", "bn").alias("online_to_pos"),
    )


def _pick(cond, c: str):
    """The value of ``c`` on the row meeting ``cond`` (at most one row does)."""
    return F.max(F.when(cond, F.col(c)))


def _rate_ratio(fa: str, na: str, fb: str, nb: str):
    """(fa / na) / (fb / nb) rounded half up to 2 dp, exactly."""
    return round_ratio(F.col(fa).cast(_WIDE) * F.col(nb).cast(_WIDE), F.col(na).cast(_WIDE) * F.col(fb).cast(_WIDE), 2)


def headline_kpis(tx: DataFrame) -> DataFrame:
    """Totals, mean fraud amount against mean amount, and the riskiest segment of four kinds.

    One scan with grouping sets computes the grand total and the four
    segmentations together; the riskiest segment of each kind is picked
    over the small grouped table.
    """
    hour = F.hour("transaction_ts").alias("txn_hour")
    pair = F.when(F.col("channel").isNotNull() & F.col("merchant_category").isNotNull(),
                  F.concat_ws(" / ", "channel", "merchant_category")).alias("pair")
    base = tx.select("merchant_category", "channel", hour, pair, "is_fraud", "amount")
    grouped = base.groupingSets(
        [[], ["merchant_category"], ["channel"], ["txn_hour"], ["pair"]],
        "merchant_category", "channel", "txn_hour", "pair",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("is_fraud").cast("long").alias("f"),
        F.sum(cents("amount")).alias("amount_cents"),
        F.count("amount").alias("amounts"),
        F.sum(fraud_cents()).alias("fraud_cents"),
        F.count(F.when(F.col("is_fraud") == 1, F.col("amount"))).alias("fraud_amounts"),
    )
    # Grouping ids: a bit is set for each grouping column left out of the set.
    gids = {"merchant_category": 7, "channel": 11, "txn_hour": 13, "pair": 14}
    total = F.col("gid") == 15
    key = F.coalesce(*[F.col(c).cast("string") for c in gids])
    ranked = grouped.withColumn("_key", key).filter(F.col("_key").isNotNull() | total)
    # Rank segments within each grouping set, over the grouped rows only;
    # hours tie-break numerically, text keys by their text.
    order = [(F.col("f").cast("double") / F.col("n")).desc_nulls_last(),
             F.col("txn_hour").asc_nulls_last(), F.col("_key").asc()]
    ranked = ranked.withColumn("_r", F.row_number().over(Window.partitionBy("gid").orderBy(*order)))
    first = (F.col("_r") == 1) & ~total
    agg = ranked.agg(
        _pick(total, "n").alias("total_txns"), _pick(total, "f").alias("fraud_txns"),
        _pick(total, "fraud_cents").alias("_fc"), _pick(total, "fraud_amounts").alias("_fa"),
        _pick(total, "amount_cents").alias("_ac"), _pick(total, "amounts").alias("_aa"),
        *[_pick(first & (F.col("gid") == g), c).alias(f"_best_{c}") for c, g in gids.items()],
    )
    return agg.select(
        "total_txns", "fraud_txns",
        round_ratio(F.col("fraud_txns"), F.col("total_txns"), 3, 100).alias("fraud_pct"),
        round_ratio(F.col("_fc"), F.col("_fa") * 100, 2).alias("avg_fraud_amount"),
        round_ratio(F.col("_ac"), F.col("_aa") * 100, 2).alias("avg_amount"),
        F.col("_best_merchant_category").alias("riskiest_category"),
        F.col("_best_channel").alias("riskiest_channel"),
        F.col("_best_txn_hour").cast("int").alias("riskiest_hour"),
        F.col("_best_pair").alias("riskiest_pair"),
    )


def reconcile_channel(tx: DataFrame) -> DataFrame:
    """Per channel: fraud counts of the SQL report, the pipeline summary and the dataflow cross-check.

    Sides are joined on channel with NULL matching NULL; a side lacking a
    channel gives NULL; ``passed`` compares the three counts NULL-safely.
    """
    q3 = (summaries.fraud_by_channel_presence(tx).groupBy("channel")
          .agg(F.sum("fraud_txns").alias("q3_fraud_txns")))
    pipe = summaries.channel_summary(tx).select("channel", F.col("fraud_txns").alias("summary_fraud_txns"))
    cross = summaries.channel_crosscheck(tx).select(
        "channel", F.col("fraud_txns").alias("crosscheck_fraud_txns"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("crosscheck_fraud_amount"))
    ab = q3.alias("a").join(pipe.alias("b"), F.col("a.channel").eqNullSafe(F.col("b.channel")), "full_outer").select(
        F.coalesce(F.col("a.channel"), F.col("b.channel")).alias("channel"), "q3_fraud_txns", "summary_fraud_txns")
    j = ab.alias("a").join(cross.alias("c"), F.col("a.channel").eqNullSafe(F.col("c.channel")), "full_outer")
    out = j.select(
        F.coalesce(F.col("a.channel"), F.col("c.channel")).alias("channel"),
        F.col("q3_fraud_txns").cast("long").alias("q3_fraud_txns"),
        F.col("summary_fraud_txns").cast("long").alias("summary_fraud_txns"),
        F.col("crosscheck_fraud_txns").cast("long").alias("crosscheck_fraud_txns"),
        "crosscheck_fraud_amount",
    )
    passed = (F.col("q3_fraud_txns").eqNullSafe(F.col("summary_fraud_txns"))
              & F.col("summary_fraud_txns").eqNullSafe(F.col("crosscheck_fraud_txns")))
    return out.withColumn("passed", passed)


#: Written tables whose totals ``reconcile_totals`` checks: three reports and three summaries.
RECONCILED_REPORTS = ("overall_fraud", "fraud_by_category", "fraud_by_month")
RECONCILED_SUMMARIES = ("channel_summary", "hour_summary", "time_split_stats")


def reconcile_totals(tx: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """Seven checks of the written reports and summaries against the totals of ``tx``: both values and ``passed``.

    ``written`` holds the tables named above as they were read back, so a file that was changed or lost rows fails its
    check. Rows without a time are on neither side of the split and are added to it. ``tx`` is read once.
    """
    totals = tx.agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("long").alias("frauds"),
                    F.count_if(F.col("transaction_ts").isNull()).alias("untimed"))

    def total(name: str, column: str) -> DataFrame:
        return written[name].agg(F.sum(column).cast("long").alias("value"))

    checks = [
        ("records_vs_q1_total", "rows", total("overall_fraud", "total_txns")),
        ("q2_txns_vs_total", "rows", total("fraud_by_category", "txns")),
        ("q2_fraud_vs_total_fraud", "frauds", total("fraud_by_category", "fraud_txns")),
        ("channel_fraud_vs_total_fraud", "frauds", total("channel_summary", "fraud_txns")),
        ("hour_txns_vs_total", "rows", total("hour_summary", "txns")),
        ("q6_txns_vs_total", "rows", total("fraud_by_month", "txns")),
        ("split_rows_vs_total", "rows", total("time_split_stats", "rows")),
    ]
    found = None
    for name, _, value in checks:
        row = value.select(F.lit(name).alias("check"), "value")
        found = row if found is None else found.unionByName(row)
    # Every table here has seven rows at most, so the totals can go to each of them.
    against = F.create_map(*[F.lit(x) for name, column, _ in checks for x in (name, column)])[F.col("check")]
    counted = against == "rows"
    value = F.when(counted, F.coalesce("value", F.lit(0))).otherwise(F.col("value")) + F.when(
        F.col("check") == "split_rows_vs_total", F.col("untimed")).otherwise(0)
    rows = found.join(F.broadcast(totals), F.lit(True)).select(
        "check", value.alias("written"), F.when(counted, F.col("rows")).otherwise(F.col("frauds")).alias("total"))
    first = F.col("check") == "records_vs_q1_total"
    return rows.select("check", F.when(first, F.col("total")).otherwise(F.col("written")).alias("value_a"),
                       F.when(first, F.col("written")).otherwise(F.col("total")).alias("value_b"),
                       F.col("written").eqNullSafe(F.col("total")).alias("passed"))


class ReconciliationError(AssertionError):
    """Raised when a reconciliation check fails and the caller asked for strict checking."""


def signal_failures(checks: DataFrame, strict: bool = False) -> list[str]:
    """Names of failed checks (seven rows at most are read); log them, or raise when ``strict``."""
    failed = [r["check"] for r in checks.filter(~F.col("passed")).select("check").collect()]
    if failed:
        message = "reconciliation checks failed: " + ", ".join(failed)
        if strict:
            raise ReconciliationError(message)
        log.warning(message)
    return failed
