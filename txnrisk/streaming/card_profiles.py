"""Card risk profiles kept current by a stream of landed feed files.

A store has four folders, each with one ``batch_id=<n>`` folder per micro-batch:

* ``versions``: feed rows that were the latest delivered version of their transaction when they arrived;
* ``changes``: what a batch adds to and withdraws from each card's totals. A later version withdraws the one it
  replaces, or the stored rows with its id, also when these name another card;
* ``profiles``: the new profile of each card whose totals changed, and of no other;
* ``quarantine``: malformed lines and lines without an id.

Batch -1 holds the stored history. A batch reads earlier batches only, so a replay after a stop gives the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.profile_measures import MEASURES, card_measures, profiles_of
from txnrisk.schema import TRANSACTION_COLUMNS
from txnrisk.sources import zones
from txnrisk.sources.feed import arrival_date, parse_lines
from txnrisk.streaming.feed import INGEST_COLUMNS, STORE_SCHEMA, _write_batch, landed_lines, numbered_lines

VERSION = ("arrival_date", "file_name", "line_no")
COUNTED = ("card_id", "txn_count_24h", "is_fraud", "amount")
CHANGES_SCHEMA = "card_id string, txn_count_24h int, " + ", ".join(f"{c} long" for c in MEASURES)
PROFILES_SCHEMA = "card_id string, txns long, fraud_txns long, avg_amount double, max_txn_24h int, risk_flag string"


def _batches(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    zones.make_dirs(spark, path)
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).filter(F.col("batch_id") < before)


def create_store(tx: DataFrame, store: str) -> None:
    """Start a store with the profiles of all cards in ``tx``; a store that has them already stays as it is."""
    _write_batch(card_measures(tx.withColumn("sign", F.lit(1))), f"{store}/changes", -1)
    _write_batch(profiles_of(_batches(tx.sparkSession, f"{store}/changes", CHANGES_SCHEMA, 0)), f"{store}/profiles", -1)


def start_profile_refresh(spark: SparkSession, landing_glob: str, tx: DataFrame, store: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Bring the profiles of ``store`` up to date with landed files, in whatever order they arrive.

    ``tx`` is the stored history that ``create_store`` was given. The latest version of a transaction, by arrival date,
    file name and line, replaces all others.
    """

    def latest(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*INGEST_COLUMNS), F.struct(*VERSION)).alias("row")
        return rows.groupBy("transaction_id").agg(row).select("row.*")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good = ~F.col("malformed") & F.col("transaction_id").isNotNull()
        _write_batch(batch.filter(~good).select(
            "file_name", "line_no", F.coalesce("reason", F.lit("missing_transaction_id")).alias("reason"), "line"),
            f"{store}/quarantine", batch_id)
        arrived = latest(batch.filter(good).withColumn("arrival_date", arrival_date(F.col("file_name"))))
        known = _batches(session, f"{store}/versions", STORE_SCHEMA, batch_id).drop("batch_id")
        known = latest(known.join(arrived.select("transaction_id"), "transaction_id", "left_semi"))
        seen = known.select("transaction_id", F.struct(*VERSION).alias("_seen"))
        later = arrived.join(seen, "transaction_id", "left").filter(F.col("_seen").isNull() | (F.struct(*VERSION) > F.col("_seen")))
        _write_batch(later.select(*INGEST_COLUMNS), f"{store}/versions", batch_id)

        new = session.read.schema(STORE_SCHEMA).parquet(f"{store}/versions/batch_id={batch_id}")
        ids = new.select("transaction_id")
        replaced = known.join(ids, "transaction_id", "left_semi")
        first_replaced = (tx.select(*TRANSACTION_COLUMNS).join(ids, "transaction_id", "left_semi")
                          .join(known.select("transaction_id"), "transaction_id", "left_anti"))
        rows = new.select(*COUNTED, F.lit(1).alias("sign"))
        for gone in (replaced, first_replaced):
            rows = rows.unionByName(gone.select(*COUNTED, F.lit(-1).alias("sign")))
        changes = card_measures(rows).filter(" or ".join(f"{c} <> 0" for c in MEASURES))
        _write_batch(changes, f"{store}/changes", batch_id)

        every = _batches(session, f"{store}/changes", CHANGES_SCHEMA, batch_id + 1)
        cards = every.filter(F.col("batch_id") == batch_id).select(F.col("card_id").alias("_card")).distinct()
        touched = every.join(cards, F.col("card_id").eqNullSafe(F.col("_card")), "left_semi")
        _write_batch(profiles_of(touched), f"{store}/profiles", batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(numbered_lines(batch)).persist()
        try:
            refresh(parsed, batch_id)
        finally:
            parsed.unpersist()

    return (landed_lines(spark, landing_glob, files_per_batch).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The latest profile of each card that has transactions."""
    rows = spark.read.schema(f"{PROFILES_SCHEMA}, batch_id long").parquet(f"{store}/profiles")
    columns = ("txns", "fraud_txns", "avg_amount", "max_txn_24h", "risk_flag")
    latest = rows.groupBy("card_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("profile"))
    return latest.select("card_id", "profile.*").filter(F.col("txns") > 0)
