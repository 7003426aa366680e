import pytest

from tests.compare import assert_same
from txnrisk.operators import summaries_sql as sql
from txnrisk.plans import jobs

CASES = [
    ("overall_fraud", jobs.overall_fraud, sql.OVERALL_FRAUD, False),
    ("fraud_by_category", jobs.fraud_by_category, sql.FRAUD_BY_CATEGORY, False),
    ("fraud_by_channel_presence", jobs.fraud_by_channel_presence, sql.FRAUD_BY_CHANNEL_PRESENCE, False),
    ("fraud_by_hour", jobs.fraud_by_hour, sql.FRAUD_BY_HOUR, True),
    ("fraud_by_amount_band", jobs.fraud_by_amount_band, sql.FRAUD_BY_AMOUNT_BAND, True),
    ("fraud_by_month", jobs.fraud_by_month, sql.FRAUD_BY_MONTH, True),
    ("fraud_by_international_velocity", jobs.fraud_by_international_velocity,
     sql.FRAUD_BY_INTERNATIONAL_VELOCITY, False),
    ("riskiest_merchants", jobs.riskiest_merchants, sql.RISKIEST_MERCHANTS, True),
    ("category_summary", jobs.category_summary, sql.CATEGORY_SUMMARY, False),
    ("channel_summary", jobs.channel_summary, sql.CHANNEL_SUMMARY, False),
    ("hour_summary", jobs.hour_summary, sql.HOUR_SUMMARY, True),
    ("state_summary", jobs.state_summary, sql.STATE_SUMMARY, False),
    ("amount_band_summary", jobs.amount_band_summary, sql.AMOUNT_BAND_SUMMARY, True),
    ("month_summary", jobs.month_summary, sql.MONTH_SUMMARY, True),
    ("age_summary", jobs.age_summary, sql.AGE_SUMMARY, True),
    ("region_summary", jobs.region_summary, sql.REGION_SUMMARY, False),
    ("with_region", jobs.with_region, sql.WITH_REGION, False),
    ("card_risk_profile", jobs.card_risk_profile, sql.CARD_RISK_PROFILE, False),
    ("card_risk_distribution", jobs.card_risk_distribution, sql.CARD_RISK_DISTRIBUTION, False),
    ("distinct_cards", jobs.distinct_cards, sql.DISTINCT_CARDS, False),
    ("channel_category_rates", jobs.channel_category_rates, sql.CHANNEL_CATEGORY_RATES, False),
    ("daily_counts", jobs.daily_counts, sql.DAILY_COUNTS, True),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_summary_matches_duckdb_sql(spark, sf001, name, job, query, ordered):
    assert_same(job(spark, sf001), sf001, query, ordered=ordered)


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_summary_matches_on_odd_rows(spark, odd, name, job, query, ordered):
    assert_same(job(spark, odd), odd, query, ordered=ordered)


def test_shared_scan_summaries_equal_single_ones(spark, odd):
    from pyspark.sql import functions as F

    from txnrisk.functions.features import age_group
    from txnrisk.operators import summaries
    from txnrisk.sources import tables
    tx = tables.card_txns(spark, odd)
    segs = {"merchant_category": F.col("merchant_category"), "channel": F.col("channel"),
            "age_group": age_group("customer_age"), "txn_hour": F.hour("transaction_ts")}
    measures = summaries.segment_measures(tx, segs)
    pairs = [("merchant_category", summaries.category_summary(tx), True),
             ("channel", summaries.channel_summary(tx), True),
             ("age_group", summaries.age_summary(tx), False),
             ("txn_hour", summaries.hour_summary(tx), True)]
    for key, single, amount in pairs:
        shared = summaries.segment_summary(measures, list(segs), key, "labelled", amount)
        assert sorted(map(tuple, shared.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
