"""Row-level features of a transaction, as built-in Column expressions.

Everything here stays inside Spark's code generation: no Python runs per row.
Thresholds and bands are parameters whose defaults are the documented ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Amount bands: exclusive upper bounds and their labels.
AMOUNT_EDGES = [500, 2000, 5000, 10000]
AMOUNT_LABELS = ["1. <500", "2. 500-1999", "3. 2000-4999", "4. 5000-9999", "5. 10000+"]

# Age groups: exclusive upper bounds and their labels.
AGE_EDGES = [25, 35, 50, 65]
AGE_LABELS = ["18-24", "25-34", "35-49", "50-64", "65+"]



def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(c).try_cast("timestamp_ntz"))


def calendar_columns(ts: ColumnOrName = "transaction_ts") -> dict[str, Column]:
    """Hour 0-23, month 1-12, day of week (1 = Sunday) and date of a timestamp."""
    t = _col(ts)
    return {
        "txn_hour": F.hour(t),
        "txn_month": F.month(t),
        "txn_dow": F.dayofweek(t),
        "txn_date": F.to_date(t),
    }


def is_night(hour: ColumnOrName) -> Column:
    """1 from 23:00 to 04:59, else 0 (also for a NULL hour)."""
    h = _col(hour)
    return F.when((h <= 4) | (h == 23), 1).otherwise(0)


def high_velocity(count: ColumnOrName, minimum: int = 5) -> Column:
    """1 when the 24-hour transaction count reaches ``minimum``, else 0."""
    return F.when(_col(count) >= minimum, 1).otherwise(0)


def velocity_flag(count: ColumnOrName, minimum: int = 5) -> Column:
    """'HIGH_VELOCITY' when the 24-hour count reaches ``minimum``, else 'NORMAL'."""
    return F.when(_col(count) >= minimum, "HIGH_VELOCITY").otherwise("NORMAL")


def rapid_repeat(gap_minutes: ColumnOrName, under: float = 5) -> Column:
    """1 when the gap since the card's previous use is strictly under ``under`` minutes."""
    return F.when(_col(gap_minutes) < under, 1).otherwise(0)


def log_amount(amount: ColumnOrName) -> Column:
    """ln(1 + amount); NULL at or below -1."""
    return F.log1p(_col(amount))


def band(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value.

    ``labels`` has one more entry than ``edges``: the last is the open top band.
    A NULL input gives a NULL band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    v = _col(c)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < edge, label)
    return expr.otherwise(labels[-1])


def amount_band(amount: ColumnOrName = "amount") -> Column:
    return band(amount, AMOUNT_EDGES, AMOUNT_LABELS)


def age_group(age: ColumnOrName = "customer_age") -> Column:
    return band(age, AGE_EDGES, AGE_LABELS)


def risk_flag(fraud_txns: ColumnOrName = "fraud_txns", high: int = 2) -> Column:
    """'HIGH' at ``high`` or more frauds, 'MEDIUM' at one, else 'LOW' (NULL included)."""
    f = _col(fraud_txns)
    return F.when(f >= high, "HIGH").when(f == 1, "MEDIUM").otherwise("LOW")
