"""Profile cell writes applied as a stream to the card profile store.

A streaming aggregation keeps, per row key, the latest version of each cell
(``max_by`` on ``(put_ts, put_id)``). That state is order-independent, so
writes may arrive in any batching and older writes may arrive after newer
ones. In update mode each micro-batch emits the full current row of every
key it touched; the sink keeps those rows per batch, and the store is the
latest emitted row per key. The checkpoint holds the aggregation state, so
a restart resumes with the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.profiles import STORE_COLUMNS
from txnrisk.schema import PROFILE_QUALIFIERS
from txnrisk.streaming.feed import _write_batch, batch_limit, read_sink

CELL_SCHEMA = "put_id long, row_key string, qualifier string, value string, put_ts timestamp_ntz"


def start_profile_updates(spark: SparkSession, cells_path: str, updates: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    cells = (spark.readStream.schema(CELL_SCHEMA).options(**batch_limit(files_per_batch))
             .parquet(cells_path))
    version = F.struct("put_ts", "put_id")
    rows = cells.groupBy("row_key").agg(*[
        F.max_by(F.col("value"), F.when(F.col("qualifier") == q, version)).alias(c) for q, c in PROFILE_QUALIFIERS
    ])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*STORE_COLUMNS), updates, batch_id)

    return (rows.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_store(spark: SparkSession, updates: str) -> DataFrame:
    """The store: for each key, the row emitted by the latest batch that touched it."""
    emitted = read_sink(spark, updates)
    latest = F.max_by(F.struct(*STORE_COLUMNS[1:]), "batch_id").alias("r")
    return emitted.groupBy("row_key").agg(latest).select("row_key", "r.*")
