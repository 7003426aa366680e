"""Summaries by month, daily sketches and profile history: results that are kept and brought up to date. Rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from txnrisk.operators import daily_activity, monthly_measures, profile_history, profiles, store_sql
from txnrisk.plans import jobs
from txnrisk.sources import feed_sql

TX = "transaction_id string, transaction_ts timestamp_ntz, card_id string, merchant_category string, amount double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_summaries_equal_a_full_recount(spark, sf001, folder):
    base = os.path.join(os.path.dirname(sf001), folder)
    assert assert_same(jobs.refresh_summaries(spark, base), base, feed_sql.REFRESH_SUMMARIES) > 8


def test_months_are_ranges_of_time(spark):
    times = [None, "2024-12-31 23:59:59", "2025-01-01 00:00:00", "2025-02-28 23:59:59", "2025-03-01 00:00:00", "2025-05-31 12:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("transaction_ts"), "t")

    def found(*months):
        return [r.t for r in rows.filter(monthly_measures.in_months(list(months))).collect()]

    assert found(dt.date(2025, 1, 1), dt.date(2025, 2, 1)) == times[2:4]
    assert found(None, dt.date(2024, 12, 1)) == times[:2] and found() == []


def test_daily_sketches_answer_windows(spark, scratch_dir):
    rng = random.Random(5)
    start = dt.datetime(2025, 6, 1)
    rows = [(str(i), start + dt.timedelta(days=rng.choice([0, 1, 2, 3, 4, 9, 20]), minutes=rng.randrange(1440)), f"C{int(rng.random() ** 2 * 3000)}",
             rng.choice(["Fuel", "Fuel", "Fuel", None]), rng.choice([None, round(rng.lognormvariate(5, 1), 2)])) for i in range(20_000)]
    rows += [("n", start, "C1", "No amounts", None), ("t", None, "C1", "Fuel", 1.0), ("one", start, "C1", "One", 7.0)]
    daily_activity.daily_activity(spark.createDataFrame(rows, TX)).write.parquet(f"{scratch_dir}/daily")
    daily = spark.read.parquet(f"{scratch_dir}/daily")
    found = {(r.merchant_category, r.txn_date): r for r in daily_activity.rolling_activity(daily).collect()}
    days = {(r[3], r[1].date()) for r in rows if r[1]}
    assert set(found) == days

    def check(row, inside):
        cards, amounts = len({r[2] for r in inside}), sorted(r[4] for r in inside if r[4] is not None)
        assert row.txns == len(inside) and abs(row.approx_cards - cards) <= max(5, cards / 10)
        for value, share in ((row.p50, 0.5), (row.p99, 0.99)):
            if not amounts:
                assert value is None
                continue
            n, at = len(amounts), [i for i, a in enumerate(amounts, 1) if a == value]
            assert at[0] - max(1, 0.01 * n) <= share * n <= at[-1] + max(1, 0.01 * n)

    for (category, day), row in found.items():
        check(row, [r for r in rows if r[1] and r[3] == category and 0 <= (day - r[1].date()).days < 7])
    first, last = start.date(), start.date() + dt.timedelta(days=9)
    for row in daily_activity.activity_between(daily, first, last).collect():
        check(row, [r for r in rows if r[1] and r[3] == row.merchant_category and first <= r[1].date() <= last])


def writes(spark, rows):
    return spark.createDataFrame(rows, "put_id long, row_key string, qualifier string, value string, put_ts timestamp_ntz")


def random_writes(n, seed):
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    return [(i, rng.choice(["hot", "hot", "C1", "C2"]), rng.choice(["profile:txns", "profile:note", "profile:risk_flag", "other"]), rng.choice("ab"),
             start + dt.timedelta(minutes=20 * rng.randrange(n // 2))) for i in range(n)]


def test_history_holds_the_store_of_every_moment(spark):
    cells = writes(spark, random_writes(300, 1))
    history = profile_history.profile_history(cells).persist()
    assert history.filter("valid_to is null").drop("valid_from", "valid_to").exceptAll(profiles.apply_cells(cells)).isEmpty()
    for minutes in (0, 700, 1500, 2990, 90_000):
        moment = F.lit(str(dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes))).cast("timestamp_ntz")
        expected = profiles.apply_cells(cells.filter(F.col("put_ts") <= moment))
        assert sorted(map(str, profile_history.profiles_at(history, moment).collect())) == sorted(map(str, expected.collect()))
    spans = sorted((r.row_key, r.valid_from, r.valid_to, tuple(r)[3:]) for r in history.filter("valid_to is not null").collect())
    assert all(a[2] == b[1] and a[3] != b[3] for a, b in zip(spans, spans[1:]) if a[0] == b[0])


def test_a_later_write_changes_no_earlier_span(spark):
    rows = random_writes(100, 2)
    later = (1000, "hot", "profile:note", "new", dt.datetime(2026, 1, 1))
    old, new = ({(r.row_key, r.valid_from): tuple(r) for r in profile_history.profile_history(writes(spark, w)).collect()} for w in (rows, rows + [later]))
    changed = [key for key in old if old[key] != new[key]]
    assert len(changed) == 1 and old[changed[0]][2] is None and old[changed[0]][3:] == new[changed[0]][3:]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_stored_writes(spark, sf001, folder):
    base = os.path.join(os.path.dirname(sf001), folder)
    assert assert_same(jobs.profile_changes(spark, base), base, store_sql.PROFILE_HISTORY) > 0
