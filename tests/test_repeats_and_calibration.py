"""Double charges and calibrated scores, on rows made up for the test."""

import datetime as dt
import random

import pytest

from txnrisk.operators.calibration import calibrated_scores
from txnrisk.operators.repeats import double_charges

START = dt.datetime(2025, 5, 1, 22)


def test_double_charges_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(f"T{i:03d}", rng.choice(["hot", "hot", "C1", None]), rng.choice(["M1", "M2", None]), START + dt.timedelta(minutes=rng.randrange(4000)),
             round(rng.choice([5, 100, 1000]) * rng.uniform(0.8, 1.2), 2)) for i in range(600)]
    rows += [("S1", "C9", "M1", START, 10.0), ("S2", "C9", "M1", START, 11.0), ("S3", "C9", "M1", START + dt.timedelta(hours=24), 11.0)]
    ordered, expected = sorted(rows, key=lambda r: (r[3], r[0].encode())), {}
    for k, b in enumerate(ordered):
        for a in ordered[:k]:
            if None not in (*a[1:3], *b[1:3]) and a[1:3] == b[1:3] and b[3] - a[3] < dt.timedelta(days=1):
                if 10 * abs(round(b[4] * 100) - round(a[4] * 100)) <= round(a[4] * 100):
                    expected[b[0]] = (a[0], (b[3] - a[3]).total_seconds() / 60)
    payments = spark.createDataFrame(rows, "transaction_id string, card_id string, merchant_id string, transaction_ts timestamp_ntz, amount double")
    found = double_charges(payments).collect()
    assert {r.transaction_id: (r.first_transaction_id, pytest.approx(r.minutes_apart)) for r in found} == expected
    assert len(found) == len(expected) and expected["S2"] == ("S1", 0) and "S3" not in expected


def calibrated(spark, learned, asked):
    november, december = dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 2)
    rows = [(f"L{i}", november, label, score) for i, (score, label) in enumerate(learned)]
    rows += [(f"A{i}", december, 1, score) for i, score in enumerate(asked)]
    tx = spark.createDataFrame([r[:3] for r in rows] + [("A0", None, 2), (None, november, 1)], "transaction_id string, transaction_ts timestamp_ntz, is_fraud int")
    scores = spark.createDataFrame([(r[0], "m", r[3]) for r in rows] + [("A0", "new", 0.5), ("L0", "m", None), ("gone", "m", 0.1)],
                                   "transaction_id string, model string, score double")
    return {(r.model, r.transaction_id): r.probability for r in calibrated_scores(scores, tx).collect()}


def test_probabilities_follow_the_earlier_labels(spark):
    found = calibrated(spark, [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], [0.0, 0.1, 0.15, 0.25, 0.35, 0.9])
    assert found.pop(("new", "A0")) is None
    assert [found["m", f"A{i}"] for i in range(6)] == pytest.approx([0, 0, 0.25, 0.5, 0.75, 1]) and len(found) == 6


def test_predicted_and_real_rates_agree(spark):
    rng = random.Random(3)

    def rows(n):
        return [(s, int(rng.random() < s**3)) for s in (round(rng.random(), 3) for _ in range(n))]

    asked = rows(3000)
    found = calibrated(spark, rows(8000), [s for s, _ in asked])
    for low in (0, 0.5, 0.8):
        band = [(found["m", f"A{i}"], label) for i, (s, label) in enumerate(asked) if low <= s < low + 0.2]
        assert abs(sum(p for p, _ in band) - sum(y for _, y in band)) / len(band) < 0.06


def test_scores_are_joined_once_for_all_models(spark):
    tx = spark.createDataFrame([(f"T{i}", dt.datetime(2025, 11 + i % 2, 1), i % 3 % 2) for i in range(12)],
                               "transaction_id string, transaction_ts timestamp_ntz, is_fraud int")
    scores = tx.selectExpr("transaction_id", "explode(array('a', 'b', 'c')) as model", "rand(1) as score")
    found = calibrated_scores(scores, tx)
    assert found.count() == 18 and "Join" not in found._jdf.queryExecution().executedPlan().toString()
