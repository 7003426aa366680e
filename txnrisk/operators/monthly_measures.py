"""Fraud summaries kept current by month: a merge recounts only the months it touched.

The measures behind each summary add up over months. They are stored once per month and group, which is a small table
however many transactions there are, and every summary is one more aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import age_group, amount_band
from txnrisk.operators.summaries import finish_summary, fraud_measures, with_region

WITHOUT_AMOUNT = ("age_summary", "region_summary")


def _month() -> Column:
    return F.trunc(F.to_date("transaction_ts"), "month")


def monthly_measures(tx: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows, labels and fraud amount per calendar month, summary and group; rows without a time form a NULL month.

    Each row is counted once for every summary inside the task that reads it, so only groups are shuffled.
    """
    groups = {
        "category_summary": F.col("merchant_category"),
        "channel_summary": F.col("channel"),
        "hour_summary": F.hour("transaction_ts").cast("string"),
        "state_summary": F.col("customer_state"),
        "amount_band_summary": amount_band("amount"),
        "month_summary": F.month("transaction_ts").cast("string"),
        "age_summary": age_group("customer_age"),
        "region_summary": F.col("region"),
    }
    group = F.inline(F.array(*[F.struct(F.lit(name).alias("summary"), key.alias("group_value")) for name, key in groups.items()]))
    rows = with_region(tx, regions).select(_month().alias("month"), "is_fraud", "amount", group)
    return rows.groupBy("month", "summary", "group_value").agg(*fraud_measures())


def touched_months(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The months in which a merge of ``latest`` (one row per id) adds, replaces or removes a row of ``stored``."""
    replaced = stored.join(latest.select("transaction_id"), "transaction_id", "left_semi")
    return latest.select(_month().alias("month")).unionByName(replaced.select(_month().alias("month"))).distinct()


def in_months(months: list) -> Column:
    """Whether a row's time lies in one of the months (None: rows without a time).

    The condition compares the time itself, so that Parquet row groups of other months are skipped. Adjoining months
    make one range.
    """
    found = F.lit(False)
    if None in months:
        found = found | F.col("transaction_ts").isNull()
    spans: list[list] = []
    for month in sorted(m for m in months if m is not None):
        after = month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)
        if spans and spans[-1][1] == month:
            spans[-1][1] = after
        else:
            spans.append([month, after])
    for start, end in spans:
        first, last = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (start, end))
        found = found | ((F.col("transaction_ts") >= first) & (F.col("transaction_ts") < last))
    return found


def refresh_measures(measures: DataFrame, merged: DataFrame, regions: DataFrame, months: list) -> DataFrame:
    """``measures`` with the given months counted again from the merged rows; all others stay as they are."""
    stale = F.lit(False)
    for month in months:
        stale = stale | F.col("month").eqNullSafe(F.lit(month).cast("date"))
    return measures.filter(~stale).unionByName(monthly_measures(merged.filter(in_months(months)), regions))


def summaries_from(measures: DataFrame) -> DataFrame:
    """All summaries in one table; ages and regions have no fraud amount."""
    total = measures.groupBy("summary", "group_value").agg(
        *[F.sum(c).cast("long").alias(c) for c in measures.columns if c not in ("month", "summary", "group_value")])
    rows = finish_summary(total, ["summary", "group_value"])
    return rows.withColumn("fraud_amount", F.when(~F.col("summary").isin(*WITHOUT_AMOUNT), F.col("fraud_amount")))
