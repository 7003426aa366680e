"""Writers of result tables, and read-back of what was written.

Result writes always overwrite their target, so a rerun replaces the earlier
output instead of failing or appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.quality import classify, reason_counts


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing everything under ``path``, and return it read back.

    The overwrite is static even when the session asks for dynamic partition
    overwrite, so partitions absent from ``df`` do not survive.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_validation(tx: DataFrame, path: str) -> DataFrame:
    """Classify ``tx``, write it once partitioned by status, and return the accepted rows.

    ``<path>/rows`` holds every input row with ``status`` accepted or
    quarantined and a ``reason``; ``<path>/reason_counts`` holds the
    quarantined rows per reason.
    """
    classified = classify(tx).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
    rows = write_parquet(classified, f"{path}/rows", ["status"])
    quarantine = rows.filter(F.col("status") == "quarantined")
    reason_counts(quarantine).coalesce(1).write.mode("overwrite").parquet(f"{path}/reason_counts")
    return rows.filter(F.col("status") == "accepted").drop("status", "reason")


#: Options that keep the spaces around a text in a CSV file, so that different keys stay different.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

CROSSCHECK_SCHEMA = "channel string, txns long, fraud_txns long, fraud_amount double"


def write_delimited(df: DataFrame, path: str, schema: str = CROSSCHECK_SCHEMA) -> DataFrame:
    """Write a small result as one headerless comma-delimited file and read it back typed.

    Only for results bounded by a fixed domain (here one row per channel), so
    a single output file is safe.
    """
    df.coalesce(1).write.mode("overwrite").options(header=False, **EXACT_TEXT).csv(path)
    return df.sparkSession.read.schema(schema).option("header", False).csv(path)


PROCESSED_COLUMNS = [
    "transaction_id", "transaction_ts", "card_id", "customer_age", "customer_state", "merchant_id",
    "merchant_category", "channel", "amount", "card_present", "distance_from_home_km", "txn_count_24h",
    "minutes_since_last_txn", "is_international", "amount_vs_card_avg", "is_fraud", "txn_hour", "txn_month",
    "txn_dow", "txn_date", "is_night", "high_velocity", "rapid_repeat", "amount_band",
]


def write_processed(enriched: DataFrame, path: str) -> DataFrame:
    """Enriched rows without ``log_amount`` as Parquet partitioned by ``txn_month``, replacing ``path``.

    Rows are dealt out by month in parts of bounded size: Spark sorts a task's
    rows by month before writing, which would take as much memory as the task
    read rows. A large month is split, so that many tasks write it in parallel.
    """
    rows = enriched.drop("log_amount").hint("rebalance", "txn_month")
    written = write_parquet(rows, path, ["txn_month"])
    return written.select(*PROCESSED_COLUMNS)
