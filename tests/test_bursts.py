"""Bursts of payments from a stream, on rows made up for the test."""

import datetime as dt
import random

from txnrisk.streaming import bursts

START = dt.datetime(2025, 7, 1, 22, 50)


def expected(rows):
    cards, found = {}, set()
    for card, at, payment, merchant in rows:
        if None not in (card, at, payment):
            cards.setdefault(card, []).append((at, payment, merchant))
    for card, seen in cards.items():
        runs = []
        for row in sorted(seen, key=lambda r: r[0]):
            if runs and row[0] - runs[-1][-1][0] < dt.timedelta(minutes=5):
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            if len({r[1] for r in run}) >= 2:
                found.add((card, run[0][0], run[-1][0], len({r[1] for r in run}), len({r[2] for r in run} - {None})))
    return found


def stream(spark, folder, parts):
    """Land each part as one file and run the query anew for it, as after a stop."""
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, bursts.PAYMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landed")
        source = spark.readStream.schema(bursts.PAYMENTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landed")
        bursts.start_bursts(spark, source, f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
    return {tuple(r) for r in bursts.current_bursts(spark, f"{folder}/store").collect()}


def test_a_late_payment_joins_two_bursts(spark, scratch_dir):
    def at(minutes, name, merchant="M1"):
        return ("C1", START + dt.timedelta(minutes=minutes), name, merchant)

    apart = [at(0, "a"), at(2, "b"), at(8, "c", "M2"), at(10, "d"), at(15, "e"), at(300, "f")]
    found = stream(spark, f"{scratch_dir}/apart", [apart])
    assert {(r[1:4]) for r in found} == {(apart[0][1], apart[1][1], 2), (apart[2][1], apart[3][1], 2)}
    joined = stream(spark, f"{scratch_dir}/joined", [apart, [at(5, "late"), at(5, "late")]])
    assert joined == {("C1", apart[0][1], apart[3][1], 5, 2)}
    earlier = stream(spark, f"{scratch_dir}/earlier", [apart, [at(-4, "first")], [at(-4, "first")]])
    assert ("C1", START - dt.timedelta(minutes=4), apart[1][1], 3, 1) in earlier and len(earlier) == 2


def test_any_order_gives_the_same_bursts(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "C1", "C2", None]), rng.choice([None] + [START + dt.timedelta(seconds=30 * rng.randrange(2000))] * 30),
             rng.choice([None] + [f"T{rng.randrange(500)}"] * 30), rng.choice(["M1", "M2", None])) for _ in range(700)]
    want = expected(rows)
    assert stream(spark, f"{scratch_dir}/a", [rows[:300], rows[300:]]) == want and len(want) > 20
    rng.shuffle(rows)
    assert stream(spark, f"{scratch_dir}/b", [rows[:100], rows[100:500], rows[500:]]) == want


def test_runs_over_full_hours_and_few_shuffles(spark):
    def at(seconds):
        return START + dt.timedelta(seconds=seconds)

    # One run over four hours, one within the last of them, and payments around a full hour that stand apart.
    rows = [("C1", at(200 * i), f"a{i}", f"M{i % 3}") for i in range(50)] + [("C1", at(200 * 49 + 300), "b", None)]
    rows += [("C2", at(480), "c", "M1"), ("C2", at(780), "d", "M1"), ("C2", at(780), "d", "M1")]
    runs = bursts.payment_runs(spark.createDataFrame(rows, bursts.PAYMENTS_SCHEMA))
    assert {tuple(r) for r in runs.collect()} == {
        ("C1", at(0), at(9800), 50, 3), ("C1", at(10100), at(10100), 1, 0), ("C2", at(480), at(480), 1, 1), ("C2", at(780), at(780), 1, 1)}
    plan = bursts.payment_runs(spark.createDataFrame(rows, bursts.PAYMENTS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 6
