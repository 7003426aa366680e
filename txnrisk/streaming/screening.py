"""Screening of payments as they arrive: a risk score and the stored risk profile of the card, for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.features import scorecard_z
from txnrisk.sources import zones
from txnrisk.streaming.feed import STORE_SCHEMA, _write_batch, read_sink

VERSION = ("arrival_date", "file_name", "line_no")
SCREENED = ("transaction_id", "transaction_ts", "card_id", "amount", "risk_score", "card_fraud_txns", "card_risk_flag")


def start_screening(spark: SparkSession, store: str, profiles: str, out: str, checkpoint: str) -> StreamingQuery:
    """Screen each row that the feed ingest writes to ``store``; ``profiles`` is the path of a profile store.

    Every batch reads the profiles as they are stored then. A payment whose score can't be computed, or whose card has
    no profile, is written all the same. An earlier version of a payment that arrives late is screened too.
    """
    zones.make_dirs(spark, f"{store}/rows")
    payments = spark.readStream.schema(STORE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{store}/rows")

    def screen(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.parquet(profiles).select(
            F.col("row_key").alias("card_id"), F.col("fraud_txns").alias("card_fraud_txns"), F.col("risk_flag").alias("card_risk_flag"))
        scored = batch.withColumn("risk_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-scorecard_z())))
        _write_batch(scored.join(known, "card_id", "left").select(*SCREENED, *VERSION), out, batch_id)

    return (payments.writeStream.foreachBatch(screen).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def screened_payments(spark: SparkSession, out: str) -> DataFrame:
    """One row per payment, for the version of it that the ingest keeps: the first one delivered."""
    first = F.min_by(F.struct(*SCREENED[1:]), F.struct(*VERSION)).alias("row")
    return read_sink(spark, out).groupBy("transaction_id").agg(first).select("transaction_id", "row.*")
