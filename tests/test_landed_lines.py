import os

from txnrisk.streaming import feed


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, scratch_dir):
    day = os.path.join(scratch_dir, "landing", "transactions", "2024-01-02")
    os.makedirs(day)
    texts = {"a.csv": [f"line {i}" if i % 7 else "" for i in range(1, 400)], "b.csv": ["only\r", "", "é"], "c.csv": []}
    for name, lines in texts.items():
        with open(os.path.join(day, name), "w", encoding="utf-8", newline="") as file:
            file.write("".join(f"{line}\n" for line in lines))
    seen, blocks = [], set()

    def take(batch, batch_id):
        blocks.update(tuple(r) for r in batch.select("file_name", "block").distinct().collect())
        seen.extend(tuple(r) for r in feed.numbered_lines(batch).collect())

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        stream = feed.landed_lines(spark, os.path.join(scratch_dir, "landing", "transactions", "*", "*.csv"), 3)
        (stream.writeStream.foreachBatch(take).option("checkpointLocation", os.path.join(scratch_dir, "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    folder = "landing/transactions/2024-01-02"
    assert sorted(seen) == sorted((f"{folder}/{name}", n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))
    assert len(blocks) > 3


def test_an_alert_is_withdrawn_when_a_version_without_a_time_displaces_its_row(spark, scratch_dir):
    """Made-up rows: five payments of one card, of which the last gives way to a version without a time."""
    store = os.path.join(scratch_dir, "store")

    def rows(batch, ids, time):
        columns = {"transaction_id": "id", "card_id": "'c'", "transaction_ts": time}
        fields = [field.strip().split() for field in feed.STORE_SCHEMA.split(",")]
        table = spark.createDataFrame([(i,) for i in ids], "id string")
        table.selectExpr(*[f"cast({columns.get(n, 'null')} as {t}) as {n}" for n, t in fields]).write.parquet(
            f"{store}/rows/batch_id={batch}")

    def alerts():
        feed.start_velocity_alerts(spark, store, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint").awaitTermination()
        return {r.transaction_id for r in feed.final_alerts(spark, f"{scratch_dir}/alerts").collect()}

    rows(0, "12345", "concat('2024-01-01 00:00:0', id)")
    assert alerts() == {"5"}
    spark.sql("select '5' transaction_id, 0L batch_id_replaced, 'c' card_id, timestamp_ntz'2024-01-01 00:00:05' transaction_ts,"
              " 0 is_fraud").write.parquet(f"{store}/superseded/batch_id=1")
    rows(1, "5", "null")
    assert alerts() == set()
