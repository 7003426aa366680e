import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from txnrisk.operators import evaluation
from txnrisk.plans import jobs

FEATURE_ROWS = """
SELECT count(*) FROM card_txns
WHERE transaction_ts IS NOT NULL AND amount > -1 AND card_present IS NOT NULL AND distance_from_home_km IS NOT NULL
  AND txn_count_24h IS NOT NULL AND minutes_since_last_txn IS NOT NULL AND is_international IS NOT NULL
  AND amount_vs_card_avg IS NOT NULL AND customer_age IS NOT NULL
"""

TEST_ROWS = FEATURE_ROWS + " AND transaction_ts >= TIMESTAMP '2025-10-01' AND is_fraud IN (0, 1)"


def _auc(scored):
    ev = scored.select(F.lit("m").alias("model"), F.col("p").alias("score"), F.col("is_fraud").alias("label"),
                       "amount")
    return evaluation.curve_areas(evaluation.score_curve(ev)).first()


@pytest.mark.parametrize("kind", ["logistic", "random_forest", "gbt"])
def test_trained_models_rank_fraud(spark, sf001, kind):
    job = {"logistic": jobs.train_logistic, "random_forest": jobs.train_random_forest, "gbt": jobs.train_gbt}[kind]
    scored = job(spark, sf001)
    assert scored.count() == duck(sf001, TEST_ROWS).iloc[0, 0]
    assert scored.filter((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0
    row = _auc(scored)
    if row["frauds"] >= 100:
        assert row["auc_roc"] >= 0.70
