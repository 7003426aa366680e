"""Writing an intermediate table once, so that later steps read it instead of computing it again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import scratch_path


def staged(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read back; a lost executor costs no rework."""
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def dealt(spark: SparkSession, frame: DataFrame, key: str, label: str) -> DataFrame:
    """The same rows, written in parts by ``key``, so that a later join on it moves the other side only."""
    parts, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{label}_{uuid.uuid4().hex}"
    written = frame.repartition(parts, key).write.option("path", scratch_path(spark, label))
    written.bucketBy(parts, key).saveAsTable(name)
    table = spark.table(name)
    # The files stay in the checkpoint folder; the frame needs no name in the catalogue.
    spark.sql(f"DROP TABLE {name}")
    return table
