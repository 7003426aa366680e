"""Whole jobs: the batch analysis and its metrics document, the SQL report job, land-then-analyse."""

import os

import pytest

from tests.compare import assert_same, duck
from txnrisk.operators import summaries
from txnrisk.operators import summaries_sql as sql
from txnrisk.plans import jobs, pipeline
from txnrisk.sources import tables

DATAFRAME_FORMS = {
    "overall_fraud": summaries.overall_fraud, "fraud_by_category": summaries.fraud_by_category,
    "fraud_by_channel_presence": summaries.fraud_by_channel_presence, "fraud_by_hour": summaries.fraud_by_hour,
    "fraud_by_amount_band": summaries.fraud_by_amount_band, "fraud_by_month": summaries.fraud_by_month,
    "fraud_by_international_velocity": summaries.fraud_by_international_velocity,
    "riskiest_merchants": summaries.riskiest_merchants,
}


@pytest.fixture(scope="module")
def metrics(spark, sf0001):
    return jobs.fraud_analysis_run(spark, sf0001).first().asDict(recursive=True)


def test_metrics_document_models(metrics):
    assert [m["model"] for m in metrics["models"]] == list(pipeline.MODEL_KINDS)
    for m in metrics["models"]:
        assert 0 <= m["auc_roc"] <= 1 and 0 <= m["auc_pr"] <= 1
        assert {q["fraction"] for q in m["queues"]} == {0.01, 0.05}
        assert sum(c["rows"] for c in m["confusion_top1"]) == m["test_rows"]
    assert {r["model"] for r in metrics["feature_importance"]} == {"random_forest", "gbt"}
    assert len(metrics["logistic_coefficients"]) == 12


def test_metrics_document_outputs_exist(metrics):
    for name, path in metrics["summaries"].items():
        local = path.replace("file:", "")
        assert os.path.isdir(local) and any(f.endswith(".csv") for f in os.listdir(local)), name
    assert set(metrics["timings_sec"]) >= {"read_and_count", "train_models", "evaluate"}


def test_segment_summaries_match_single_queries(spark, sf001):
    tx = tables.card_txns(spark, sf001)
    shared = pipeline.named_summaries(tx, tables.state_regions(spark, sf001), spark.conf.get("spark.checkpoint.dir"))
    assert_same(shared["category_summary"], sf001, sql.CATEGORY_SUMMARY)
    assert_same(shared["age_summary"], sf001, sql.AGE_SUMMARY, ordered=True)
    assert_same(shared["month_summary"], sf001, sql.MONTH_SUMMARY, ordered=True)


def test_land_and_analyse(spark, sf0001):
    row = jobs.land_and_analyse_run(spark, sf0001).first().asDict(recursive=True)
    files = duck(sf0001, "SELECT count(DISTINCT file_name) FROM txn_lines").iloc[0, 0]
    assert row["landing"]["inventory"]["files"] == files
    assert row["records"] > 0 and len(row["models"]) == 3
