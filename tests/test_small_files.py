"""A backlog of many small files makes few micro-batches. The rows are made up for the test."""

import os
from txnrisk.streaming import  profiles


def batches(path):
    return sorted(name for name in os.listdir(path) if name.startswith("batch_id="))


def test_profile_updates_take_small_files_together(spark, scratch_dir):
    cells = spark.range(6).selectExpr("id put_id", "'C1' row_key", "'profile:risk_flag' qualifier", "concat('v', id) value",
                                      "timestamp_ntz'2025-01-01 00:00:00' put_ts")
    cells.repartition(6, "put_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch_dir}/cells")
    updates = f"{scratch_dir}/updates"
    profiles.start_profile_updates(spark, f"{scratch_dir}/cells", updates, f"{scratch_dir}/checkpoint").awaitTermination()
    assert batches(updates) == ["batch_id=0"]
    assert [r.risk_flag for r in profiles.current_store(spark, updates).collect()] == ["v5"]
