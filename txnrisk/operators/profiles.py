"""The per-card profile store: a keyed table of profile cells.

The store is a Parquet table with one row per key (``row_key`` or
``card_id``), written range-partitioned and sorted on the key so a reader
can prune files by key range. Cell writes are versioned by
``(put_ts, put_id)``; per key and qualifier the greatest version wins, which
makes applying writes idempotent and independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.schema import PROFILE_QUALIFIERS

STORE_COLUMNS = ["row_key"] + [c for _, c in PROFILE_QUALIFIERS]


def write_sorted_by_key(df: DataFrame, key: str, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``key`` (byte order), replacing ``path``; read it back."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(key).asc_nulls_first())
       .sortWithinPartitions(F.col(key).asc_nulls_first())
       .write.mode("overwrite").parquet(path))
    return df.sparkSession.read.parquet(path)


def apply_cells(cells: DataFrame) -> DataFrame:
    """Fold versioned cell writes into one row per key.

    Per (key, qualifier) the value of the write with the greatest ``put_ts``
    wins, ties by the greatest ``put_id``. Values stay text exactly as
    written. A key with other qualifiers only still has a row; a qualifier a key never
    had is NULL. A key with many writes is reduced map-side by the partial
    aggregate before the shuffle.
    """
    version = F.struct("put_ts", "put_id")
    picks = [
        F.max_by(F.col("value"), F.when(F.col("qualifier") == q, version)).alias(c)
        for q, c in PROFILE_QUALIFIERS
    ]
    return cells.groupBy("row_key").agg(*picks)


def upsert_cells(store_cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply new cell writes on top of earlier ones: latest version per cell, other cells survive."""
    cols = ["put_id", "row_key", "qualifier", "value", "put_ts"]
    return apply_cells(store_cells.select(*cols).unionByName(updates.select(*cols)))


def lookup(store: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Store rows whose key equals one of ``keys`` exactly (column ``key``); missing keys give no row."""
    wanted = keys.select(F.col(key)).filter(F.col(key).isNotNull())
    return store.join(wanted, on=key, how="left_semi")


def scan(store: DataFrame, limit: int = 5, key: str = "row_key") -> DataFrame:
    """The first ``limit`` rows in key byte order (a distributed top-k)."""
    return store.orderBy(F.col(key).asc()).limit(limit)


def filter_flag(store: DataFrame, value: str = "HIGH", column: str = "risk_flag", strict: bool = False) -> DataFrame:
    """Rows whose ``column`` equals ``value``; by default rows lacking the cell also pass.

    ``has_flag`` tells the two kinds apart, so a strict reader keeps only
    ``has_flag`` rows.
    """
    cond = F.col(column) == value
    if not strict:
        cond = cond | F.col(column).isNull()
    return store.filter(cond).withColumn("has_flag", F.col(column).isNotNull())


def count_keys(store: DataFrame, key: str = "row_key") -> DataFrame:
    """Number of distinct keys."""
    return store.select(key).distinct().agg(F.count(F.lit(1)).alias("keys"))
