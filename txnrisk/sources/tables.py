"""Readers for the stored tables of a dataset folder.

A dataset folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns the caller asks for so that Parquet column
pruning starts at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schema import STATE_REGIONS, TRANSACTION_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def card_txns(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The transactions table with its 16 declared columns in table order."""
    df = read_table(spark, base, "card_txns")
    df = df.withColumn("transaction_ts", F.col("transaction_ts").try_cast("timestamp_ntz"))
    return df.select(*(columns or TRANSACTION_COLUMNS))


def txn_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of the landed CSV files: ``file_name, line_no, line``."""
    return read_table(spark, base, "txn_lines", ["file_name", "line_no", "line"])


def profile_cells(spark: SparkSession, base: str) -> DataFrame:
    """Versioned cell writes to the card profile store."""
    return read_table(spark, base, "profile_cells", ["put_id", "row_key", "qualifier", "value", "put_ts"])


def txn_scores(spark: SparkSession, base: str) -> DataFrame:
    """Logged model scores."""
    return read_table(spark, base, "txn_scores", ["transaction_id", "model", "score", "scored_at"])


def state_regions(spark: SparkSession, base: str | None = None) -> DataFrame:
    """State to region lookup: the stored table when a folder is given, else the built-in rows."""
    if base is not None:
        return read_table(spark, base, "state_regions", ["customer_state", "region"])
    return spark.createDataFrame(STATE_REGIONS, "customer_state string, region string")


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core before a CPU-heavy row-wise stage.

    A table stored as few large row groups is read by few tasks; spreading it
    round-robin costs one shuffle and lets the heavy stage use every core. A
    table already split into at least as many partitions as cores is
    returned unchanged, so at scale this adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
