"""Merchant screening, score drift, chart series, and reports run from CSV files."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from txnrisk.operators import screening_sql as sql
from txnrisk.operators.insights import ReconciliationError
from txnrisk.plans import jobs

CASES = {
    "compromise_points": sql.COMPROMISE_POINTS,
    "merchant_history_features": sql.MERCHANT_HISTORY_FEATURES,
    "card_profile_before_payment": sql.CARD_PROFILE_BEFORE_PAYMENT,
    "double_charges": sql.DOUBLE_CHARGES,
    "score_drift": sql.SCORE_DRIFT,
    "chart_data": sql.CHART_DATA,
}


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, sf001, odd, name):
    assert assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])


def test_profile_reads_use_a_stored_table(spark, odd, scratch_dir):
    stored = jobs.card_profile_upsert(spark, odd)
    stored.write.parquet(f"{scratch_dir}/store")
    found = jobs.profile_lookup(spark, odd, f"{scratch_dir}/store")
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.profile_lookup(spark, odd).collect()))
    one = spark.read.parquet(f"{scratch_dir}/store").filter(F.col("row_key") == "C100001")
    assert "EqualTo(row_key,C100001)" in one._jdf.queryExecution().toString()
