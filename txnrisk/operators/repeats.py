"""Suspected double charges: a card pays nearly the same amount at one merchant again within a day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import epoch_micros
from txnrisk.functions.measures import cents

DAY_MICROS = 86_400_000_000
_COLUMNS = ("transaction_id", "card_id", "merchant_id", "transaction_ts", "amount")


def latest_similar(micros: np.ndarray, hundredths: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For the payments at ``asked``, of all in order of time, the place of the latest one that each repeats, or -1.

    All open payments step back together, one place at a time, until they meet a similar amount or a day has passed. So
    a busy pair of card and merchant with like amounts is done after a few steps.
    """
    found = np.full(len(micros), -1)
    open_rows, step = asked, 1
    while len(open_rows):
        open_rows = open_rows[open_rows >= step]
        open_rows = open_rows[micros[open_rows] - micros[open_rows - step] < DAY_MICROS]
        first = hundredths[open_rows - step]
        similar = 10 * np.abs(hundredths[open_rows] - first) <= first
        found[open_rows[similar]] = open_rows[similar] - step
        open_rows, step = open_rows[~similar], step + 1
    return found


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    order = np.lexsort((rows["transaction_id"].str.encode("utf-8"), rows["_micros"]))
    rows = rows.iloc[order].reset_index(drop=True)
    first = latest_similar(rows["_micros"].to_numpy(), rows["_hundredths"].to_numpy(), np.flatnonzero(rows["_own"]))
    own = np.flatnonzero(first >= 0)
    again, before = rows.iloc[own].reset_index(drop=True), rows.iloc[first[own]].reset_index(drop=True)
    return pd.DataFrame({
        "transaction_id": again["transaction_id"], "first_transaction_id": before["transaction_id"], "card_id": again["card_id"],
        "merchant_id": again["merchant_id"], "transaction_ts": again["transaction_ts"], "amount": again["amount"], "first_amount": before["amount"],
        "minutes_apart": (again["_micros"] - before["_micros"]) / 60e6})


def double_charges(payments: DataFrame) -> DataFrame:
    """Each payment that repeats an earlier one, with the latest that it repeats.

    ``payments`` holds one row per transaction with an id, a time and a positive amount. A payment repeats one that comes
    before it by time and id, less than 24 hours earlier, at the same merchant with the same card, if the amounts differ
    by a tenth of the first at most. Rows without a card or merchant repeat nothing. Days are compared apart, each
    with the day before, so that a busy card's year is never in one task.
    """
    rows = payments.select(*_COLUMNS).filter("card_id is not null and merchant_id is not null").withColumns({
        "_micros": epoch_micros("transaction_ts"), "_hundredths": cents("amount")})
    day = F.floor(F.col("_micros") / DAY_MICROS)
    rows = rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = rows.withColumn("_day", F.when(F.col("_own"), day).otherwise(day + 1))
    # Most pairs of card and merchant have one payment in two days, and go no further.
    group = Window.partitionBy("card_id", "merchant_id", "_day")
    rows = rows.withColumns({"_n": F.count(F.lit(1)).over(group), "_today": F.max("_own").over(group)}).filter("_n > 1 and _today")
    return rows.drop("_n", "_today").groupBy("card_id", "merchant_id", "_day").applyInPandas(
        _repeats, "transaction_id string, first_transaction_id string, card_id string, merchant_id string, transaction_ts timestamp_ntz, "
                  "amount double, first_amount double, minutes_apart double")
