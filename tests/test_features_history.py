import datetime as dt

import pytest

from tests.compare import assert_same
from txnrisk.operators import history_sql as sql
from txnrisk.plans import jobs

CASES = [
    ("quality_report", jobs.quality_report, sql.QUALITY_REPORT, False),
    ("null_counts", jobs.null_counts, sql.NULL_COUNTS, False),
    ("enrich_transactions", jobs.enrich_transactions, sql.ENRICH_TRANSACTIONS, False),
    ("scorecard", jobs.scorecard, sql.SCORECARD, False),
    ("time_split_stats", jobs.time_split_stats, sql.TIME_SPLIT_STATS, False),
    ("class_weights", jobs.class_weights, sql.CLASS_WEIGHTS, False),
    ("card_txn_count_24h", jobs.card_txn_count_24h, sql.CARD_TXN_COUNT_24H, False),
    ("card_minutes_since_last", jobs.card_minutes_since_last, sql.CARD_MINUTES_SINCE_LAST, False),
    ("card_amount_vs_avg", jobs.card_amount_vs_avg, sql.CARD_AMOUNT_VS_AVG, False),
    ("card_history_features", jobs.card_history_features, sql.CARD_HISTORY_FEATURES, False),
    ("channel_category_rank", jobs.channel_category_rank, sql.CHANNEL_CATEGORY_RANK, True),
    ("daily_trend", jobs.daily_trend, sql.DAILY_TREND, True),
    ("report_sample_by_label", jobs.report_sample_by_label, sql.REPORT_SAMPLE_BY_LABEL, False),
    ("validate_and_quarantine", jobs.validate_and_quarantine, sql.VALIDATE_AND_QUARANTINE, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, job, query, ordered):
    assert_same(job(spark, sf001), sf001, query, ordered=ordered)


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_on_odd_rows(spark, odd, name, job, query, ordered):
    assert_same(job(spark, odd), odd, query, ordered=ordered)


def test_bands_and_flags(spark):
    df = spark.createDataFrame([(499.99,), (500.0,), (1999.99,), (2000.0,), (5000.0,), (10000.0,), (None,)],
                               "amount double")
    from txnrisk.functions.features import age_group, amount_band
    assert [r[0] for r in df.select(amount_band("amount")).collect()] == [
        "1. <500", "2. 500-1999", "2. 500-1999", "3. 2000-4999", "4. 5000-9999", "5. 10000+", None]
    ages = spark.createDataFrame([(17,), (24,), (25,), (35,), (50,), (65,), (None,)], "customer_age int")
    assert [r[0] for r in ages.select(age_group()).collect()] == [
        "18-24", "18-24", "25-34", "35-49", "50-64", "65+", None]
