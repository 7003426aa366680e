"""Bursts of payments in quick succession on one card, kept current by a stream whose rows may come late.

A store has two folders, each with one ``batch_id=<n>`` folder per micro-batch:

* ``payments``: the rows of the batch;
* ``bursts``: runs of payments, single ones included, that the batch made or changed. A run whose start is no longer
  one, because a late row joined it to an earlier run, is withdrawn by a row without an end.

A batch reads earlier batches only, so a replay after a stop gives the same folders. Of the stored payments it takes up
those in runs that a new row reaches, not the whole history of a card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.features import epoch_micros
from txnrisk.operators.before import HOUR_MICROS
from txnrisk.sources import zones
from txnrisk.streaming.feed import _write_batch

GAP_MICROS = 5 * 60 * 1_000_000
PAYMENT = ("card_id", "transaction_ts", "transaction_id", "merchant_id")
PAYMENTS_SCHEMA = "card_id string, transaction_ts timestamp_ntz, transaction_id string, merchant_id string"
RUNS_SCHEMA = "card_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, payments long, merchants long"


def payment_runs(payments: DataFrame) -> DataFrame:
    """Longest runs of each card's payments, each less than five minutes after the one before; a run may hold one payment.

    Repeated ids and merchants count once. Runs are found within each hour of a card first. Then those that go on over the
    full hour are joined, from one row per hour, so no window grows with a card's history.
    """
    in_hour = Window.partitionBy("card_id", "_hour").orderBy("transaction_ts")
    rows = payments.select(*PAYMENT, _hour(epoch_micros("transaction_ts")).alias("_hour"))
    rows = rows.withColumn("_before", F.lag("transaction_ts").over(in_hour))
    opens = F.col("_before").isNull() | (epoch_micros("transaction_ts") - epoch_micros("_before") >= GAP_MICROS)
    rows = rows.withColumn("_opens", F.when(opens, F.col("transaction_ts"))).drop("_before")
    rows = rows.withColumn("_own", F.max("_opens").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")
    carried = _carried_starts(rows)
    rows = rows.join(carried, ["card_id", "_hour"], "left")
    start = F.when(F.col("_own") == F.col("_first"), F.col("_carried"))
    rows = rows.select(*PAYMENT, F.coalesce(start, "_own").alias("burst_start"))
    # Dealt out by run once. Marking the first of equal values there counts them without moving the rows again.
    rows = rows.repartition("card_id", "burst_start").withColumns({f"_new_{c}": _is_new(c) for c in ("transaction_id", "merchant_id")})
    return rows.groupBy("card_id", "burst_start").agg(
        F.max("transaction_ts").alias("burst_end"), F.count_if("_new_transaction_id").alias("payments"), F.count_if("_new_merchant_id").alias("merchants"))


def _is_new(column: str) -> Column:
    """True for one row of each run and value of ``column``."""
    equal = Window.partitionBy("card_id", "burst_start", column).orderBy("transaction_ts")
    return F.col(column).isNotNull() & (F.row_number().over(equal) == 1)


def _carried_starts(rows: DataFrame) -> DataFrame:
    """For each card and hour whose first run began in an earlier hour: the start it has within the hour, and its real one."""
    hours = rows.groupBy("card_id", "_hour").agg(
        F.min("transaction_ts").alias("_first"), F.max("transaction_ts").alias("_end"), F.max("_own").alias("_last"))
    hours = hours.withColumns({"_from": epoch_micros("_first"), "_to": epoch_micros("_end")})
    # Only payments near a full hour can belong to a run that goes on over it.
    near = (F.col("_from") - F.col("_hour") * HOUR_MICROS < GAP_MICROS) | ((F.col("_hour") + 1) * HOUR_MICROS - F.col("_to") < GAP_MICROS)
    by_hour = Window.partitionBy("card_id").orderBy("_hour")
    goes_on = F.coalesce(F.col("_from") - F.lag("_to").over(by_hour) < GAP_MICROS, F.lit(False))
    hours = hours.filter(near).withColumn("_goes_on", goes_on)
    opened = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    hours = hours.withColumn("_open", F.max(opened).over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    return hours.withColumn("_carried", F.lag("_open").over(by_hour)).filter("_goes_on").select("card_id", "_hour", "_first", "_carried")


def _hour(micros: Column) -> Column:
    return F.floor(micros / HOUR_MICROS)


def _batches(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    zones.make_dirs(spark, path)
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).filter(F.col("batch_id") < before)


def _current_runs(runs: DataFrame) -> DataFrame:
    state = F.max_by(F.struct("burst_end", "payments", "merchants"), "batch_id").alias("run")
    return runs.groupBy("card_id", "burst_start").agg(state).select("card_id", "burst_start", "run.*").filter("burst_end is not null")


def reached_runs(runs: DataFrame, payments: DataFrame) -> DataFrame:
    """Runs with a payment less than five minutes from one of ``payments``, found by card and hour."""
    start, end = epoch_micros("burst_start"), epoch_micros("burst_end")
    wide = runs.select("card_id", "burst_start", "burst_end", F.explode(F.sequence(_hour(start - GAP_MICROS), _hour(end + GAP_MICROS))).alias("_hour"))
    new = payments.select(F.col("card_id").alias("_card"), epoch_micros("transaction_ts").alias("_at")).withColumn("_new_hour", _hour(F.col("_at")))
    near = (F.col("_at") > start - GAP_MICROS) & (F.col("_at") < end + GAP_MICROS)
    same_hour = (F.col("card_id") == F.col("_card")) & (F.col("_hour") == F.col("_new_hour"))
    return wide.join(new, same_hour & near, "left_semi").select("card_id", "burst_start", "burst_end").distinct()


def payments_of(runs: DataFrame, payments: DataFrame) -> DataFrame:
    """The payments that lie in ``runs``; runs of a card don't overlap, so each is found once."""
    hours = F.explode(F.sequence(_hour(epoch_micros("burst_start")), _hour(epoch_micros("burst_end"))))
    wide = runs.select("card_id", "burst_start", "burst_end", hours.alias("_hour"))
    stored = payments.withColumn("_hour", _hour(epoch_micros("transaction_ts")))
    inside = F.col("transaction_ts").between(F.col("burst_start"), F.col("burst_end"))
    return stored.join(wide, ["card_id", "_hour"]).filter(inside).select(*PAYMENT)


def start_bursts(spark: SparkSession, payments: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Keep the bursts of ``store`` current with a stream of transactions in any order.

    Rows without an id, a time or a card are left out. Every other row counts, however late.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_batch(batch.select(*PAYMENT).dropna(subset=list(PAYMENT[:3])), f"{store}/payments", batch_id)
        every = _batches(session, f"{store}/payments", PAYMENTS_SCHEMA, batch_id + 1)
        new = every.filter(F.col("batch_id") == batch_id)
        runs = _current_runs(_batches(session, f"{store}/bursts", RUNS_SCHEMA, batch_id))
        reached = reached_runs(runs, new).persist()
        earlier = payments_of(reached, every.filter(F.col("batch_id") < batch_id)).persist()
        try:
            made = payment_runs(earlier.unionByName(new.select(*PAYMENT)))
            changes = made.join(reached.select("card_id", "burst_start", F.lit(True).alias("_old")), ["card_id", "burst_start"], "full_outer")
            _write_batch(changes.drop("_old"), f"{store}/bursts", batch_id)
        finally:
            earlier.unpersist()
            reached.unpersist()

    return payments.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_bursts(spark: SparkSession, store: str) -> DataFrame:
    """The bursts of at least two payments, as all rows so far give them."""
    runs = spark.read.schema(f"{RUNS_SCHEMA}, batch_id long").parquet(f"{store}/bursts")
    return _current_runs(runs).filter(F.col("payments") >= 2)
