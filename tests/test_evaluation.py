import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same, duck
from txnrisk.operators import evaluation
from txnrisk.operators import evaluation_sql as sql
from txnrisk.plans import jobs
from txnrisk.sources import broadcast

CASES = [
    ("model_auc", jobs.model_auc, sql.MODEL_AUC),
    ("review_queue", jobs.review_queue, sql.REVIEW_QUEUE),
    ("queue_metrics", jobs.queue_metrics, sql.QUEUE_METRICS),
    ("confusion_top1", jobs.confusion_top1, sql.CONFUSION_TOP1),
    ("compare_models", jobs.compare_models, sql.COMPARE_MODELS),
    ("scorecard_evaluation", jobs.scorecard_evaluation, sql.SCORECARD_EVALUATION),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_on_odd_rows(spark, odd, name, job, query):
    assert_same(job(spark, odd), odd, query)


def _set(spark, pairs, model="m"):
    return spark.createDataFrame([(model, f"t{i}", s, y, 10.0) for i, (y, s) in enumerate(pairs)],
                                 "model string, transaction_id string, score double, label int, amount double")


def test_curve_areas_example(spark):
    ev = _set(spark, [(1, .9), (0, .9), (1, .7), (0, .5), (1, .3), (0, .1)])
    row = evaluation.curve_areas(evaluation.score_curve(ev)).first()
    assert (row["auc_roc"], row["auc_pr"]) == (0.6111, 0.5444)


def test_curve_two_levels_agree_with_one(spark):
    ev = _set(spark, [(int(i % 3 == 0), (i * 37 % 101) / 100.0) for i in range(300)])
    fine = evaluation.curve_areas(evaluation.score_curve(ev, scale=1000)).first()
    coarse = evaluation.curve_areas(evaluation.score_curve(ev, scale=1)).first()
    assert fine.asDict() == coarse.asDict()


def test_all_equal_scores_flag_everything(spark):
    ev = _set(spark, [(i % 2, 0.5) for i in range(50)])
    stats = evaluation.queue_stats(evaluation.score_curve(ev), (0.01, 0.05)).collect()
    assert all(r["flagged"] == 50 for r in stats)


def test_confusion_always_four_cells(spark):
    ev = _set(spark, [(0, i / 100.0) for i in range(100)] + [(1, 0.001)])
    stats = evaluation.queue_stats(evaluation.score_curve(ev), (0.01,))
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in evaluation.confusion(stats).collect()}
    assert cells == {(1, 1): 0, (0, 1): 2, (1, 0): 1, (0, 0): 98}


def test_queue_counts_example_arithmetic(spark):
    stats = spark.createDataFrame([("m", 0.01, 0.9, 2602, 312, 0, 251659, 1322, 1)],
                                  "model string, fraction double, threshold double, flagged long, "
                                  "caught_fraud long, caught_cents long, rows long, frauds long, fraud_cents long")
    r = evaluation.queue_metrics_from_stats(stats).first()
    assert (r["recall_pct"], r["precision_pct"], r["lift"]) == (23.6, 11.99, 22.8)
    cells = {(c["actual"], c["predicted"]): c["rows"] for c in evaluation.confusion(stats).collect()}
    assert cells == {(1, 1): 312, (0, 1): 2290, (1, 0): 1010, (0, 0): 248047}


def test_a_stored_side_is_broadcast_only_while_small(spark):
    small = spark.range(5).withColumn("x", F.rand())
    for most, hinted in ((5, True), (4, False)):
        stored = broadcast.stored_broadcast(small, most)
        assert ("ResolvedHint" in stored._jdf.queryExecution().analyzed().toString()) == hinted
        assert stored.collect() == stored.collect() and stored.count() == 5


def test_review_queue_approx_within_rank_bound(spark, sf001):
    got = jobs.review_queue_approx(spark, sf001).toPandas()
    ev = duck(sf001, f"WITH {sql.EVALSET} SELECT model, score, label FROM ev")
    for _, r in got.iterrows():
        s = ev[ev.model == r.model]
        n = len(s)
        assert r.threshold in set(s.score)
        lo = (s.score < r.threshold).sum() + 1
        hi = (s.score <= r.threshold).sum()
        target = (1 - r.fraction) * n
        assert lo - 0.0005 * n - 1 <= target <= hi + 0.0005 * n + 1
        assert r.flagged == (s.score >= r.threshold).sum()
        assert r.caught_fraud == ((s.score >= r.threshold) & (s.label == 1)).sum()


def test_approx_distinct_cards_within_bounds(spark, sf001):
    got = jobs.approx_distinct_cards_by_merchant(spark, sf001).toPandas().set_index("merchant_id")
    exact = duck(sf001, "SELECT merchant_id, count(*) AS txns, count(DISTINCT card_id) AS cards "
                        "FROM card_txns GROUP BY ALL").set_index("merchant_id")
    assert len(got) == len(exact)
    for m, r in exact.iterrows():
        g = got.loc[m]
        assert g.txns == r.txns
        if r.cards >= 100:
            assert abs(g.approx_cards - r.cards) <= 0.15 * r.cards
        else:
            assert abs(g.approx_cards - r.cards) <= 3


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = jobs.approx_amount_quantiles(spark, sf001).toPandas()
    rows = duck(sf001, "SELECT merchant_category, amount FROM card_txns WHERE amount IS NOT NULL")
    for _, r in got.iterrows():
        grp = rows[rows.merchant_category.isna()] if r.merchant_category is None else \
            rows[rows.merchant_category == r.merchant_category]
        n = len(grp)
        assert r.txns == n
        tol = max(0.001 * n, 1)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = (grp.amount < v).sum() + 1
            hi = (grp.amount <= v).sum()
            assert lo - tol <= q * n <= hi + tol
