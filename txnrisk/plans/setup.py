"""Namespace and table setup over landed CSV files, with a month-partitioned columnar copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import catalog


def setup_tables(spark: SparkSession, landed_csv: str, database: str = "fraud_analytics",
                 month_location: str | None = None) -> DataFrame:
    """Create the namespace, register the landed CSV as an external table and load the month table.

    Idempotent: tables are created only if absent, and the load replaces only
    the months present in the landed files, so a rerun yields the same
    partitions. The namespace is made current for the setup only; the
    caller's current database is restored afterwards. Returns the rows per
    month partition after the load.
    """
    previous = spark.catalog.currentDatabase()
    external = f"`{database}`.transactions_csv"
    by_month = f"`{database}`.transactions_by_month"
    try:
        catalog.create_database(spark, database)
        catalog.register_external_csv(spark, external, landed_csv)
        catalog.create_month_table(spark, by_month, location=month_location)
        catalog.load_by_month(spark.table(external), by_month)
        catalog.list_partitions(spark, by_month).collect()
        catalog.describe_table(spark, by_month).collect()
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return catalog.partition_rows(spark, by_month)
