"""Review queues by arrival day, and history columns for the models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import arrival_queue
from txnrisk.sources import tables


def test_the_first_version_of_a_payment_counts(spark, sf0001):
    row = tables.card_txns(spark, sf0001).filter("transaction_id is not null").limit(1)
    one = row.withColumns({"file_name": F.lit("b"), "line_no": F.lit(2), "arrival_date": F.lit("2025-02-01").cast("date"), "amount": F.lit(1.0)})
    later = one.withColumns({"file_name": F.lit("a"), "arrival_date": F.lit("2025-02-02").cast("date"), "amount": F.lit(2.0)})
    (found,) = arrival_queue.first_versions(later.unionByName(one)).collect()
    assert found.amount == 1.0 and found.arrival_date == dt.date(2025, 2, 1)
