"""Structured Streaming over the landed feed: ingest, late-line routing, hourly counts, velocity alerts.

The source is the landing folder itself: landed CSV files are read by line,
a large file by several tasks. Each micro-batch numbers its lines and parses
them with the same built-in expressions as the batch parser.

Sinks are ``foreachBatch`` writers that put each micro-batch's output in its
own ``batch_id=<n>`` folder. With the query's checkpoint this makes every
sink exactly-once: after a stop and restart, Spark replays the last
uncommitted batch with the same files and the same id; a folder that was
already committed is kept as it is, and an interrupted attempt left only
an unfinished folder, which readers ignore. Committed folders are
never rewritten, so streams reading a sink downstream never see a row twice.

The ingest store keeps the first version of each transaction by arrival
date, file name and line, whatever order files are processed in: an earlier
version arriving late is stored and the displaced one is recorded in a
``superseded`` sink. Hourly counts and velocity alerts read both as one
stream of changes (+1 stored, -1 displaced), so they follow the store exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.history import card_history
from txnrisk.sources import zones
from txnrisk.sources.feed import FEED_COLUMNS, arrival_date, parse_lines

INGEST_COLUMNS = FEED_COLUMNS + ["arrival_date"]


#: Bytes of the files that a micro-batch takes up together. Every batch has costs of its own, and later ones read what
#: earlier ones stored, so a backlog of many small files must not make as many batches.
BATCH_BYTES = 256 * 1024 * 1024


def batch_limit(files_per_batch: int | None = None) -> dict[str, int]:
    """Options of a file stream for batches of so many files, or of about ``BATCH_BYTES`` each."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def landed_lines(spark: SparkSession, landing_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``file_name, block, line`` from landed files, each file read by as many tasks as it has blocks.

    ``file_name`` is the path from its ``landing/`` folder on, ``block`` the
    place in the file where the task that read the line began. Nothing after
    the file's last newline is not a line.
    """
    return (spark.readStream.format("text").option("lineSep", "\n")
            .options(**batch_limit(files_per_batch)).load(landing_glob)
            .select(F.regexp_extract(F.col("_metadata.file_path"), r"(landing/.*)$", 1).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def numbered_lines(batch: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of a micro-batch of ``landed_lines``.

    Lines of a block keep their order in the task that read them, so a line's
    number is its place in the block plus the lines of the blocks before.
    Only the counts of blocks are shuffled.
    """
    lines = batch.withColumn("_at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_name", "block",
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (lines.join(shifts, on=["file_name", "block"])
            .select("file_name", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    if zones.exists(df.sparkSession, target):
        return
    # Readers skip names that start with an underscore, so they see all files of a batch or none.
    unfinished = f"{path.rstrip('/')}/_unfinished-{uuid.uuid4().hex}"
    df.write.parquet(unfinished)
    zones.move(df.sparkSession, unfinished, target)


def read_sink(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a batch-partitioned sink."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def start_ingest(spark: SparkSession, landing_glob: str, store: str, quarantine: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Ingest landed files: parse, keep the first version of each transaction id, quarantine malformed lines.

    "First" is by (arrival date, file name, line number), whatever order the
    files are processed in. Each batch takes its own first row per id and
    compares it with the id's current stored version (a semi join on the
    batch's ids, so only matching stored rows are read): a new id is
    inserted; an earlier version is inserted and the stored one is marked
    superseded in ``<store>/superseded``; a later copy adds nothing. Stored
    batches are never rewritten; ``ingested`` reads the current versions.
    """
    landed = landed_lines(spark, landing_glob, files_per_batch)
    key = F.struct("arrival_date", "file_name", "line_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for both sinks; the cached batch also keeps the filters
        # below from re-inlining every cell conversion.
        batch = parse_lines(numbered_lines(batch)).persist()
        try:
            _ingest_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _ingest_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bad = batch.filter(F.col("malformed")).select("file_name", "line_no", "reason", "line")
        _write_batch(bad, quarantine, batch_id)
        good = (batch.filter(~F.col("malformed") & F.col("transaction_id").isNotNull())
                .withColumn("arrival_date", arrival_date(F.col("file_name"))))
        first = (good.groupBy("transaction_id")
                 .agg(F.min_by(F.struct(*INGEST_COLUMNS), key).alias("r"))
                 .select("r.*"))
        rows = f"{store}/rows"
        current = _current_versions(session, store, batch_id)
        if current is None:
            _write_batch(first.select(*INGEST_COLUMNS), rows, batch_id)
            return
        stored = (current.join(first.select("transaction_id"), on="transaction_id", how="left_semi")
                  .select("transaction_id", key.alias("_old_key"), F.col("batch_id").alias("_old_batch"),
                          F.col("card_id").alias("_old_card"), F.col("transaction_ts").alias("_old_ts"),
                          F.col("is_fraud").alias("_old_fraud")))
        compared = first.join(stored, on="transaction_id", how="left")
        earlier = F.col("_old_key").isNull() | (key < F.col("_old_key"))
        keep = compared.filter(earlier)
        _write_batch(keep.filter(F.col("_old_batch").isNotNull()).select(
            "transaction_id", F.col("_old_batch").alias("batch_id_replaced"), F.col("_old_card").alias("card_id"),
            F.col("_old_ts").alias("transaction_ts"), F.col("_old_fraud").alias("is_fraud")),
            f"{store}/superseded", batch_id)
        _write_batch(keep.select(*INGEST_COLUMNS), rows, batch_id)

    writer = landed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current_versions(spark: SparkSession, store: str, before: int | None = None) -> DataFrame | None:
    """Stored rows not superseded, from batches before ``before`` (all batches when None)."""
    rows_path, gone_path = f"{store}/rows", f"{store}/superseded"
    if not zones.exists(spark, rows_path):
        return None
    rows = spark.read.schema(STORE_SCHEMA + ", batch_id long").parquet(rows_path)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    if zones.exists(spark, gone_path):
        gone = spark.read.schema(SUPERSEDED_SCHEMA + ", batch_id long").parquet(gone_path)
        if before is not None:
            gone = gone.filter(F.col("batch_id") < before)
        gone = gone.select("transaction_id", F.col("batch_id_replaced").alias("batch_id"))
        rows = rows.join(gone, on=["transaction_id", "batch_id"], how="left_anti")
    return rows


def ingested(spark: SparkSession, store: str) -> DataFrame:
    """The ingest result: one current row per transaction id."""
    current = _current_versions(spark, store)
    if current is None:
        raise FileNotFoundError(f"nothing ingested under {store}")
    return current.select(*INGEST_COLUMNS)


def start_late_router(spark: SparkSession, landing_glob: str, late: str, on_time: str, checkpoint: str,
                      files_per_batch: int | None = None, lateness_days: int = 2) -> StreamingQuery:
    """Route every parsed line timed before (arrival day - ``lateness_days``) to the late table; pass the rest on."""
    landed = landed_lines(spark, landing_glob, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = parse_lines(numbered_lines(batch)).persist()
        try:
            _route_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _route_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(~F.col("malformed") & F.col("transaction_ts").isNotNull())
                .withColumn("arrival_date", arrival_date(F.col("file_name"))))
        cutoff = F.date_sub("arrival_date", lateness_days).cast("timestamp_ntz")
        is_late = F.col("transaction_ts") < cutoff
        _write_batch(rows.filter(is_late).select(
            "file_name", "line_no", "transaction_id", "transaction_ts", "arrival_date",
            F.datediff("arrival_date", F.to_date("transaction_ts")).alias("lateness_days")), late, batch_id)
        _write_batch(rows.filter(~is_late).select(*INGEST_COLUMNS), on_time, batch_id)

    return (landed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


STORE_SCHEMA = (
    "file_name string, line_no int, transaction_id string, transaction_ts timestamp_ntz, card_id string, "
    "customer_age int, customer_state string, merchant_id string, merchant_category string, channel string, "
    "amount double, card_present int, distance_from_home_km double, txn_count_24h int, "
    "minutes_since_last_txn double, is_international int, amount_vs_card_avg double, is_fraud int, "
    "arrival_date date"
)


SUPERSEDED_SCHEMA = ("transaction_id string, batch_id_replaced long, card_id string, transaction_ts timestamp_ntz, "
                     "is_fraud int")


def _change_stream(spark: SparkSession, store: str) -> DataFrame:
    """Stored rows (+1) and displaced versions (-1) of an ingest store, as one stream."""
    for folder in ("rows", "superseded"):
        zones.make_dirs(spark, f"{store}/{folder}")
    added = (spark.readStream.schema(STORE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{store}/rows")
             .select("transaction_id", "card_id", "transaction_ts", "is_fraud", F.lit(1).alias("sign")))
    removed = (spark.readStream.schema(SUPERSEDED_SCHEMA).option("recursiveFileLookup", True)
               .parquet(f"{store}/superseded")
               .select("transaction_id", "card_id", "transaction_ts", "is_fraud", F.lit(-1).alias("sign")))
    return added.unionByName(removed)


def start_hourly_counts(spark: SparkSession, store: str, out: str, checkpoint: str) -> StreamingQuery:
    """Hourly tumbling-window rows and frauds over the ingested store, read as a stream of changes.

    No watermark: a row lands in its window however late its file arrived,
    and a displaced version is subtracted from its own window. The state
    holds one entry per hour with rows, so it is bounded by the covered time
    span; each batch rewrites the small result.
    """
    changes = _change_stream(spark, store).filter(F.col("transaction_ts").isNotNull())
    counts = changes.groupBy(F.window("transaction_ts", "1 hour").alias("w")).agg(
        F.sum("sign").alias("txns"), F.sum(F.when(F.col("is_fraud") == 1, F.col("sign"))).alias("fraud_txns"))
    result = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           F.col("txns").cast("long").alias("txns"),
                           F.coalesce(F.col("fraud_txns"), F.lit(0)).cast("long").alias("fraud_txns"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("txns") > 0).write.mode("overwrite").parquet(out)

    return (result.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_velocity_alerts(spark: SparkSession, store: str, alerts: str, checkpoint: str,
                          minimum: int = 5, window_seconds: int = 86_400) -> StreamingQuery:
    """Counts and alerts for stored rows whose card made ``minimum`` or more transactions in 24 hours.

    A change (a stored row, or a displaced version) can only alter counts of
    the same card's rows in [t, t + 24h). For every card a batch of changes
    touches, the affected span plus 24 hours of history before it is read
    from the store's current versions and counted with the bucketed history
    operator; the counts of the span are written for the batch. The latest
    count of each transaction is exact, so the final alert set does not
    depend on the order files arrived in.
    """
    changes = _change_stream(spark, store).filter(F.col("transaction_ts").isNotNull())
    span = F.expr(f"INTERVAL {window_seconds} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = batch.groupBy("card_id").agg(F.min("transaction_ts").alias("_lo"),
                                               F.max("transaction_ts").alias("_hi"))
        current = _current_versions(session, store)
        history = (current.filter(F.col("transaction_ts").isNotNull())
                   .join(touched, on="card_id", how="inner")
                   .filter((F.col("transaction_ts") > F.col("_lo") - span)
                           & (F.col("transaction_ts") < F.col("_hi") + span)))
        counted = card_history(history.select("transaction_id", "card_id", "transaction_ts", "_lo"),
                               True, False, False, window_seconds=window_seconds)
        recounted = (counted.filter(F.col("transaction_ts") >= F.col("_lo"))
                     .select("transaction_id", "card_id", "transaction_ts", "txn_count_24h",
                             (F.col("txn_count_24h") >= minimum).alias("alert")))
        # A row displaced by a version without a time is counted no more, so its alert is withdrawn.
        timed = current.filter(F.col("transaction_ts").isNotNull())
        withdrawn = (batch.filter(F.col("sign") == -1).join(timed, on="transaction_id", how="left_anti")
                     .select("transaction_id", "card_id", "transaction_ts",
                             F.lit(0).cast(recounted.schema["txn_count_24h"].dataType).alias("txn_count_24h"),
                             F.lit(False).alias("alert")))
        _write_batch(recounted.unionByName(withdrawn), alerts, batch_id)

    return (changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def final_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Transactions whose latest count, over all committed batches, reaches the alert level."""
    rows = read_sink(spark, alerts)
    latest = (rows.groupBy("transaction_id")
              .agg(F.max_by(F.struct("card_id", "transaction_ts", "txn_count_24h", "alert"), "batch_id").alias("a"))
              .select("transaction_id", "a.card_id", "a.transaction_ts", "a.txn_count_24h", "a.alert"))
    return latest.filter(F.col("alert")).drop("alert")
