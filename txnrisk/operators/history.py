"""Card-history features computed from the transaction log itself.

For every transaction: the card's transaction count in the preceding 24 hours
(``txn_count_24h``), minutes since the card's previous transaction
(``minutes_since_last_txn``) and the amount over the mean amount of the
card's earlier transactions (``amount_vs_card_avg``).

A plain ``Window.partitionBy("card_id")`` would sort each card's whole
history inside one task, and a fleet or test card can hold a large share of
all rows. Instead every card's timeline is cut into fixed time buckets (one
hour by default):

* row-level windows run per (card, bucket), so a hot card is spread over as
  many tasks as it has active hours;
* what a row needs from earlier buckets comes from a per-(card, bucket)
  summary table, whose per-card size is bounded by the number of buckets in
  the covered time span, not by the number of rows;
* for the 24-hour count, each row is also emitted once as a "shadow" shifted
  forward by 24 hours into the bucket it leaves the window from, so the
  partial first bucket of a window is counted exactly inside one partition.

All steps are built-in window and aggregate operators; results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import epoch_micros, high_velocity, rapid_repeat
from txnrisk.functions.measures import cents

MICROS_PER_SECOND = 1_000_000


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def _timeline(tx: DataFrame, bucket_micros: int) -> DataFrame:
    return tx.withColumns({
        "_m": epoch_micros("transaction_ts"),
    }).withColumn("_b", _floor_div(F.col("_m"), bucket_micros))


# Bucket widths tried, widest first; each divides a day.
BUCKET_CHOICES = (3_600, 900, 300, 60)

# Most rows one (card, bucket) window partition should hold.
MAX_BUCKET_ROWS = 2_000_000


def choose_bucket_seconds(tx: DataFrame, max_rows: int = MAX_BUCKET_ROWS,
                          choices: tuple[int, ...] = BUCKET_CHOICES) -> int:
    """The widest bucket whose busiest (card, bucket) holds at most ``max_rows`` rows.

    Widths are tried widest first, one small aggregate each (rows per card
    and bucket, then their maximum); usually the first width fits and only
    one aggregate runs. The narrowest width is used if even it is exceeded.
    """
    timed = tx.filter(F.col("transaction_ts").isNotNull()).select("card_id", epoch_micros("transaction_ts").alias("_m"))
    for c in choices:
        peak = (timed.groupBy("card_id", _floor_div(F.col("_m"), c * MICROS_PER_SECOND).alias("_b"))
                .agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0])
        if peak is None or peak <= max_rows:
            return c
    return choices[-1]


def card_history(
    tx: DataFrame,
    count_24h: bool = True,
    minutes_since_last: bool = True,
    amount_vs_avg: bool = True,
    window_seconds: int = 86_400,
    bucket_seconds: int | str = 3_600,
) -> DataFrame:
    """Adds the requested history features to every row of ``tx``.

    Rows of a card are ordered by time, then ``transaction_id`` and ``amount``
    (NULL first); remaining ties are identical rows. Rows with a NULL time get
    NULL features and never count for other rows.

    * ``txn_count_24h``: rows of the same card with time in (t - 24h, t],
      the row itself and all rows at the same instant included.
    * ``minutes_since_last_txn``: (t - previous row's time) / 60 seconds;
      NULL for the card's first row.
    * ``amount_vs_card_avg``: amount / mean of the non-NULL amounts of the
      card's strictly earlier rows; NULL when there is none or the mean is 0.

    ``bucket_seconds="auto"`` picks the width with ``choose_bucket_seconds``.
    """
    if bucket_seconds == "auto":
        bucket_seconds = choose_bucket_seconds(tx)
    if window_seconds % bucket_seconds:
        raise ValueError("window_seconds must be a multiple of bucket_seconds")
    bucket = bucket_seconds * MICROS_PER_SECOND
    span = window_seconds * MICROS_PER_SECOND
    k = window_seconds // bucket_seconds
    base_cols = list(tx.columns)

    timed = _timeline(tx.filter(F.col("transaction_ts").isNotNull()), bucket)
    untimed = tx.filter(F.col("transaction_ts").isNull())

    # Per (card, bucket) summary; windows over it run per card on at most
    # one row per bucket of the covered span.
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max("_m").alias("_max_m")]
    if amount_vs_avg:
        aggs += [F.sum(cents("amount")).alias("_cents"), F.count("amount").alias("_amounts")]
    summary = timed.groupBy("card_id", "_b").agg(*aggs)
    per_card = Window.partitionBy("card_id").orderBy("_b")
    carried = {}
    if count_24h:
        carried["_prior_rows"] = F.coalesce(
            F.sum("_rows").over(per_card.rangeBetween(-k, -1)), F.lit(0))
    if minutes_since_last:
        carried["_prev_bucket_max"] = F.lag("_max_m").over(per_card)
    if amount_vs_avg:
        earlier = per_card.rowsBetween(Window.unboundedPreceding, -1)
        carried["_prior_cents"] = F.coalesce(F.sum("_cents").over(earlier), F.lit(0))
        carried["_prior_amounts"] = F.coalesce(F.sum("_amounts").over(earlier), F.lit(0))
    summary = summary.select("card_id", "_b", *[v.alias(n) for n, v in carried.items()])

    rows = timed.withColumn("_real", F.lit(1))
    if count_24h:
        shadows = timed.select(
            "card_id",
            (F.col("_m") + span).alias("_m"),
            (F.col("_b") + k).alias("_b"),
            F.lit(0).alias("_real"),
        )
        rows = rows.unionByName(shadows, allowMissingColumns=True)

    in_bucket = Window.partitionBy("card_id", "_b")
    by_instant = in_bucket.orderBy("_m").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Partitioning on (card, bucket, _real) is satisfied by the (card, bucket)
    # hash partitioning above, so this ordering adds a sort but no shuffle.
    tie_break = [F.col("transaction_id").asc_nulls_first()]
    if "amount" in base_cols:
        tie_break.append(F.col("amount").asc_nulls_first())
    in_order = Window.partitionBy("card_id", "_b", "_real").orderBy("_m", *tie_break)
    computed = {}
    if count_24h:
        computed["_upto_now"] = F.sum("_real").over(by_instant)
        computed["_left_window"] = F.sum(1 - F.col("_real")).over(by_instant)
    if minutes_since_last:
        computed["_prev_m"] = F.lag("_m").over(in_order)
    if amount_vs_avg:
        before = in_order.rowsBetween(Window.unboundedPreceding, -1)
        computed["_bucket_cents"] = F.coalesce(F.sum(cents("amount")).over(before), F.lit(0))
        computed["_bucket_amounts"] = F.coalesce(F.count("amount").over(before), F.lit(0))
    rows = rows.withColumns(computed).filter(F.col("_real") == 1)

    joined = rows.join(summary, on=["card_id", "_b"], how="left")
    out = {}
    if count_24h:
        out["txn_count_24h"] = (F.col("_upto_now") + F.col("_prior_rows") - F.col("_left_window")).cast("long")
    if minutes_since_last:
        prev = F.coalesce(F.col("_prev_m"), F.col("_prev_bucket_max"))
        out["minutes_since_last_txn"] = (F.col("_m") - prev).cast("double") / F.lit(60.0 * MICROS_PER_SECOND)
    if amount_vs_avg:
        total_cents = F.col("_prior_cents") + F.col("_bucket_cents")
        total_amounts = F.col("_prior_amounts") + F.col("_bucket_amounts")
        mean = F.when((total_amounts > 0) & (total_cents != 0),
                      total_cents.cast("double") / F.lit(100.0) / total_amounts)
        out["amount_vs_card_avg"] = F.col("amount") / mean
    feature_names = list(out)
    kept = [c for c in base_cols if c not in feature_names]
    timed_out = joined.select(*kept, *[v.alias(n) for n, v in out.items()])
    untimed_out = untimed.select(*kept, *[F.lit(None).cast("long" if n == "txn_count_24h" else "double").alias(n)
                                          for n in feature_names])
    return timed_out.unionByName(untimed_out)


def card_txn_count_24h(tx: DataFrame, **kw) -> DataFrame:
    base = tx.select("transaction_id", "card_id", "transaction_ts")
    return card_history(base, True, False, False, **kw).select(
        "transaction_id", "card_id", "transaction_ts", "txn_count_24h")


def card_minutes_since_last(tx: DataFrame, **kw) -> DataFrame:
    base = tx.select("transaction_id", "card_id", "transaction_ts", "amount")
    return card_history(base, False, True, False, **kw).select(
        "transaction_id", "card_id", "transaction_ts", "minutes_since_last_txn")


def card_amount_vs_avg(tx: DataFrame, **kw) -> DataFrame:
    base = tx.select("transaction_id", "card_id", "transaction_ts", "amount")
    return card_history(base, False, False, True, **kw).select(
        "transaction_id", "card_id", "transaction_ts", "amount", "amount_vs_card_avg")


def card_history_features(tx: DataFrame, **kw) -> DataFrame:
    """All three history features recomputed from the log, with their flags."""
    base = tx.select("transaction_id", "card_id", "transaction_ts", "amount")
    feats = card_history(base, True, True, True, **kw)
    return feats.select(
        "transaction_id", "card_id", "transaction_ts", "amount",
        "txn_count_24h", "minutes_since_last_txn", "amount_vs_card_avg",
        high_velocity("txn_count_24h").alias("high_velocity"),
        rapid_repeat("minutes_since_last_txn").alias("rapid_repeat"),
    )
