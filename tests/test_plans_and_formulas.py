"""Physical-plan properties and the published figures the formulas must reproduce."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.measures import round_ratio
from txnrisk.plans import jobs
from txnrisk.sources import catalog, files, tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_summary_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.fraud_by_category(spark, sf001))
    assert "ReadSchema: struct<merchant_category:string,amount:double,is_fraud:int>" in text


def test_region_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.with_region(spark, sf001))


def test_top_k_is_planned_without_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.riskiest_merchants(spark, sf001))


def test_month_filter_prunes_partitions(spark, sf001, scratch_dir):
    from txnrisk.operators import features
    written = files.write_processed(features.enrich(tables.card_txns(spark, sf001)), scratch_dir + "/p")
    text = plan_text(written.filter(F.col("txn_month") == 3))
    assert "PartitionFilters: [isnotnull(txn_month" in text and "(txn_month#" in text


def test_a_month_is_written_by_no_more_tasks_than_its_size_needs(spark, sf001, scratch_dir):
    from txnrisk.operators import features
    rows = features.enrich(tables.card_txns(spark, sf001).repartition(6))
    written = files.write_processed(rows, scratch_dir + "/dealt")
    assert written.count() == rows.count()
    assert len(written.inputFiles()) == rows.select("txn_month").distinct().count()


def test_no_python_udf_in_query_plans(spark, sf001):
    for name in ["card_history_features", "parse_feed_lines", "model_auc", "headline_kpis",
                 "merge_feed_into_store", "card_profile_upsert", "scorecard", "validate_and_quarantine"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


@pytest.mark.parametrize("frauds,rows,expected", [(5290, 1_000_000, 0.529), (405, 19918, 2.033),
                                                 (199, 2686, 7.409)])
def test_published_rates(spark, frauds, rows, expected):
    df = spark.createDataFrame([(frauds, rows)], "f long, n long")
    assert df.select(round_ratio("f", "n", 3, 100)).first()[0] == expected


def test_history_never_shuffles_rows_by_card_alone(spark, sf001):
    import re

    from txnrisk.operators import history
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tx = tables.card_txns(spark, sf001).select("transaction_id", "card_id", "transaction_ts", "amount")
        text = plan_text(history.card_history(tx))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    exchanges = [b for b in blocks if re.match(r"\(\d+\) Exchange", b)]
    by_card_only = [b for b in exchanges if re.search(r"hashpartitioning\(card_id#\d+, \d+\)", b)]
    by_card_bucket = [b for b in exchanges if re.search(r"hashpartitioning\(card_id#\d+, _b#\d+L?, \d+\)", b)]
    assert by_card_bucket, "rows are shuffled by (card, bucket)"
    # The only card-wide shuffle moves the per-bucket summary, never transaction rows.
    assert len(by_card_only) == 1
    assert "transaction_id" not in by_card_only[0] and "amount#" not in by_card_only[0]


def test_score_curve_never_sorts_a_models_scores_in_one_task(spark, sf001):
    import re

    from txnrisk.operators import evaluation
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ev = evaluation.evaluation_set(tables.txn_scores(spark, sf001),
                                       tables.card_txns(spark, sf001, ["transaction_id", "amount", "is_fraud"]))
        text = plan_text(evaluation.score_curve(ev))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    by_model_only = [b for b in blocks if re.match(r"\(\d+\) Exchange", b)
                     and re.search(r"hashpartitioning\(model#\d+, \d+\)", b)]
    # Only the per-bucket totals (one row per coarse bucket) are shuffled by model alone.
    assert by_model_only and all("score#" not in b for b in by_model_only)
