"""Catalog tables: an analytics namespace, an external CSV table and a month-partitioned table.

These are data-source tables (``USING csv``, ``USING orc``), which work in
Spark's built-in catalog as well as a Hive metastore. Loading the
month-partitioned table overwrites only the months present in the input
(dynamic partition overwrite, set for that write alone), so reloading one
month leaves the others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

# Text layout of timestamps in landed CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _ddl_columns() -> str:
    return ", ".join(f"`{name}` {dtype.simpleString().upper()}" for name, dtype in TRANSACTION_FIELDS)


def create_database(spark: SparkSession, name: str, comment: str = "Card payment risk analytics") -> None:
    """Create the namespace if it is absent and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` COMMENT '{comment.replace(chr(39), '')}'")
    spark.catalog.setCurrentDatabase(name)


def register_external_csv(spark: SparkSession, table: str, location: str) -> None:
    """A table over a folder of header CSV files, columns declared by position.

    Dropping the table leaves the files in place. Unparsable cells read as NULL.
    An existing table is pointed at ``location`` if it named another folder.
    """
    if spark.catalog.tableExists(table.replace("`", "")):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table.replace("`", ""))
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}) USING csv "
        f"OPTIONS (header 'true', mode 'PERMISSIVE', timestampNTZFormat '{CSV_TIMESTAMP_FORMAT}') "
        f"LOCATION '{location}'"
    )


def create_month_table(spark: SparkSession, table: str, location: str | None = None, fmt: str = "orc") -> None:
    """The 16 transaction columns partitioned by ``txn_month``, created if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}, `txn_month` INT) USING {fmt} "
        f"PARTITIONED BY (txn_month){where}"
    )


def with_month(tx: DataFrame) -> DataFrame:
    """The 16 columns plus ``txn_month`` (calendar month of the time, years merged; NULL time gives NULL)."""
    return tx.select(*TRANSACTION_COLUMNS, F.month("transaction_ts").alias("txn_month"))


def load_by_month(tx: DataFrame, table: str) -> None:
    """Insert ``tx`` into the month table, replacing only the months present in ``tx``.

    Dynamic partition overwrite is switched on for this write alone and the
    session's own setting is restored afterwards.
    """
    spark = tx.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        with_month(tx).write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {table}")


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows per month partition of a month table."""
    return spark.table(table).groupBy("txn_month").agg(F.count(F.lit(1)).alias("rows"))


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Position (from 1), name and lower-case type of each column of a registered table.

    Built from catalog metadata on the driver: one row per column.
    """
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType.lower()) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with the declared 16 columns by position; unparsable cells become NULL."""
    return (spark.read.schema(TRANSACTION_SCHEMA)
            .option("header", True).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("recursiveFileLookup", True)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the cells (an extra pass over the data)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("recursiveFileLookup", True).csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text."""
    return spark.read.option("header", True).option("recursiveFileLookup", True).csv(path)


def read_back(spark: SparkSession, path: str, n: int = 5) -> tuple[int, int, DataFrame]:
    """Audit a landed CSV dataset read as text: (rows, columns, first ``n`` rows)."""
    data = read_csv_strings(spark, path)
    return data.count(), len(data.columns), data.limit(n)
