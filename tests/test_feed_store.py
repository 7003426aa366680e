import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from txnrisk.operators import  profiles, summaries
from txnrisk.operators import store_sql
from txnrisk.plans import jobs
from txnrisk.sources import feed_sql

CASES = [
    ("parse_feed_lines", jobs.parse_feed_lines, feed_sql.PARSE_FEED_LINES),
    ("read_back_counts", jobs.read_back_counts, feed_sql.READ_BACK_COUNTS),
    ("file_inventory", jobs.file_inventory, feed_sql.FILE_INVENTORY),
    ("ingest_raw", jobs.ingest_raw, feed_sql.INGEST_RAW),
    ("merge_feed_into_store", jobs.merge_feed_into_store, feed_sql.MERGE_FEED_INTO_STORE),
    ("incremental_profile_refresh", jobs.incremental_profile_refresh, feed_sql.INCREMENTAL_PROFILE_REFRESH),
    ("card_profile_load", jobs.card_profile_load, store_sql.CARD_PROFILE_LOAD),
    ("card_profile_upsert", jobs.card_profile_upsert, store_sql.CARD_PROFILE_UPSERT),
    ("profile_lookup", jobs.profile_lookup, store_sql.PROFILE_LOOKUP),
    ("profile_scan", jobs.profile_scan, store_sql.PROFILE_SCAN),
    ("high_risk_profiles", jobs.high_risk_profiles, store_sql.HIGH_RISK_PROFILES),
    ("profile_count", jobs.profile_count, store_sql.PROFILE_COUNT),
    ("segment_shares", jobs.segment_shares, store_sql.SEGMENT_SHARES),
    ("concentration_top3", jobs.concentration_top3, store_sql.CONCENTRATION_TOP3),
    ("night_vs_day", jobs.night_vs_day, store_sql.NIGHT_VS_DAY),
    ("rate_spread", jobs.rate_spread, store_sql.RATE_SPREAD),
    ("headline_kpis", jobs.headline_kpis, store_sql.HEADLINE_KPIS),
    ("reconcile_channel", jobs.reconcile_channel, store_sql.RECONCILE_CHANNEL),
    ("report_reconciliation", jobs.report_reconciliation, store_sql.REPORT_RECONCILIATION),
    ("write_processed_by_month", jobs.write_processed_by_month, store_sql.WRITE_PROCESSED_BY_MONTH),
    ("reload_months", jobs.reload_months, store_sql.RELOAD_MONTHS),
    ("merchant_daily_rates", jobs.merchant_daily_rates, store_sql.MERCHANT_DAILY_RATES),
    ("card_channel_mix", jobs.card_channel_mix, store_sql.CARD_CHANNEL_MIX),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_on_odd_rows(spark, odd, name, job, query):
    assert_same(job(spark, odd), odd, query)


def test_pig_crosscheck_round_trip(spark, sf001):
    from txnrisk.operators import summaries_sql
    assert_same(jobs.pig_channel_crosscheck(spark, sf001), sf001, summaries_sql.PIG_CHANNEL_CROSSCHECK)


def test_describe_lists_columns_in_order(spark, sf001):
    rows = jobs.describe_transactions(spark, sf001).orderBy("position").collect()
    assert [r["col_name"] for r in rows][:3] == ["transaction_id", "transaction_ts", "card_id"]
    assert rows[1]["data_type"] in ("timestamp", "timestamp_ntz")
    assert len(rows) == 16 and rows[-1]["data_type"] == "int"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


HEADER = ("transaction_id,transaction_ts,card_id,customer_age,customer_state,merchant_id,merchant_category,"
          "channel,amount,card_present,distance_from_home_km,txn_count_24h,minutes_since_last_txn,"
          "is_international,amount_vs_card_avg,is_fraud")


def test_cell_upsert_latest_wins_in_any_order(spark):
    t = dt.datetime(2026, 1, 1)
    cells = [(1, "K", "profile:txns", "3", t), (2, "K", "profile:risk_flag", "LOW", t),
             (3, "K", "profile:txns", "4", t + dt.timedelta(seconds=1)),
             (4, "K", "profile:txns", "5", t + dt.timedelta(seconds=1)),
             (5, "K ", "profile:txns", "1", t), (6, "K", "profile:other", "x", t)]
    schema = "put_id long, row_key string, qualifier string, value string, put_ts timestamp_ntz"
    a = profiles.apply_cells(spark.createDataFrame(cells, schema))
    b = profiles.apply_cells(spark.createDataFrame(list(reversed(cells)) + cells, schema))
    rows = {r["row_key"]: r for r in a.collect()}
    assert rows["K"]["txns"] == "5" and rows["K"]["risk_flag"] == "LOW" and rows["K"]["note"] is None
    assert rows["K "]["txns"] == "1"
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_filter_flag_default_and_strict(spark):
    store = spark.createDataFrame([("a", "HIGH", "2"), ("b", "high", "2"), ("c", None, "0")],
                                  "row_key string, risk_flag string, fraud_txns string")
    assert sorted(r["row_key"] for r in profiles.filter_flag(store).collect()) == ["a", "c"]
    assert [r["row_key"] for r in profiles.filter_flag(store, strict=True).collect()] == ["a"]


def test_reconciliation_of_an_empty_table(spark, odd, scratch_dir):
    from txnrisk.plans import pipeline
    from txnrisk.sources import tables
    checks = pipeline.check_reports(spark, tables.card_txns(spark, odd).filter("false"), scratch_dir).collect()
    assert len(checks) == 7 and all(r.passed for r in checks)


def test_a_whole_run_writes_where_it_is_told(spark, sf0001, scratch_dir, capsys):
    from txnrisk.__main__ import main
    out = os.path.join(scratch_dir, "run")
    main(["sql_report_run", sf0001, "--out", out])
    assert set(os.listdir(out)) == {"reports"} and "fraud_by_hour" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["distinct_cards", sf0001, "--out", out])


def test_profile_store_is_sorted_by_key_in_storage(spark, sf001, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from txnrisk.operators import summaries
    from txnrisk.sources import tables
    profile = summaries.card_risk_profile(tables.card_txns(spark, sf001))
    profiles.write_sorted_by_key(profile, "card_id", scratch_dir + "/store", partitions=4)
    parts = sorted(glob.glob(scratch_dir + "/store/part-*.parquet"))
    keys = [pq.read_table(p, columns=["card_id"]).column(0).to_pylist() for p in parts]
    keys = [k for k in keys if k]
    flat = [k for part in keys for k in part]
    assert flat == sorted(flat, key=lambda k: k.encode()) and len(flat) == len(set(flat))
    assert len(flat) == profile.count()


def test_processed_write_replaces_all_months(spark, scratch_dir):
    from txnrisk.sources import files
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        a = spark.createDataFrame([(1, "x"), (2, "y")], "txn_month int, v string")
        files.write_parquet(a, scratch_dir + "/t", ["txn_month"])
        b = spark.createDataFrame([(2, "z")], "txn_month int, v string")
        back = files.write_parquet(b, scratch_dir + "/t", ["txn_month"])
        assert [tuple(r) for r in back.collect()] == [("z", 2)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_upsert_keeps_other_cells_and_inserts_new_keys(spark):
    t = dt.datetime(2026, 1, 1, 2)
    schema = "put_id long, row_key string, qualifier string, value string, put_ts timestamp_ntz"
    # Made-up profile cells: a bulk-loaded row and two later writes.
    base = spark.createDataFrame([(1, "C777001", "profile:txns", "31", t), (2, "C777001", "profile:fraud_txns", "4", t),
                                  (3, "C777001", "profile:avg_amount", "962.75", t),
                                  (4, "C777001", "profile:max_txn_24h", "9", t),
                                  (5, "C777001", "profile:risk_flag", "HIGH", t)], schema)
    updates = spark.createDataFrame([(6, "C777001", "profile:txns", "32", t + dt.timedelta(hours=1)),
                                     (7, "C777002", "profile:risk_flag", "LOW", t + dt.timedelta(hours=1))], schema)
    rows = {r["row_key"]: r for r in profiles.upsert_cells(base, updates).collect()}
    assert rows["C777001"]["txns"] == "32" and rows["C777001"]["avg_amount"] == "962.75"
    assert rows["C777001"]["risk_flag"] == "HIGH"
    assert rows["C777002"]["risk_flag"] == "LOW" and rows["C777002"]["txns"] is None


def test_key_with_other_qualifiers_only_has_a_row(spark):
    schema = "put_id long, row_key string, qualifier string, value string, put_ts timestamp_ntz"
    cells = spark.createDataFrame([(1, "C777003", "profile:other", "made up", dt.datetime(2026, 1, 1))], schema)
    store = profiles.apply_cells(cells)
    assert [r.asDict() for r in store.collect()] == [dict.fromkeys(profiles.STORE_COLUMNS) | {"row_key": "C777003"}]
    assert profiles.count_keys(store).first()["keys"] == 1


def test_typed_csv_read_nulls_bad_cells(spark, scratch_dir):
    from txnrisk.sources import catalog
    path = scratch_dir + "/typed.csv"
    with open(path, "w") as fh:
        fh.write(HEADER + "\n")
        fh.write("T1,2025-01-02 03:04:05,C1,abc,DL,M1,Fuel,POS,10.5,1,2.0,3,4.0,0,1.1,1\n")
    row = catalog.read_csv_typed(spark, path).first()
    assert row["customer_age"] is None and row["amount"] == 10.5
    assert row["transaction_ts"] == dt.datetime(2025, 1, 2, 3, 4, 5)
