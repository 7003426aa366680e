"""Exact fraud measures.

Rates and money are rounded half up on their exact rational value, never on
a floating-point sum whose last bits depend on the order partitions were
combined in. Money is summed as integer cents; a ratio a/b is rounded to d
places as ``(2 * a * 10^d + b) div (2 * b)`` in 38-digit decimals, so a
result is the same on any cluster layout and in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_WIDE = "decimal(38,0)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integer division, truncating toward zero."""
    return F.call_function("div", a, b)


def cents(amount: ColumnOrName = "amount") -> Column:
    """Amount as whole cents (half up); exact for amounts given to 2 dp."""
    return F.floor(_col(amount) * 100 + F.lit(0.5)).cast("long")


def round_ratio(num: ColumnOrName, den: ColumnOrName, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up (away from zero) to ``digits`` places, as DOUBLE.

    ``num`` and ``den`` are integral. NULL when either is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE) * F.lit(2 * scale * 10 ** digits).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    q = _div(F.abs(n) + F.abs(d), F.abs(d) * 2)
    sign = F.signum(_col(num)) * F.signum(_col(den))
    value = (q * sign).cast("double") / F.lit(float(10 ** digits))
    return F.when(d != 0, value)


def fraud_cents(label: ColumnOrName = "is_fraud", amount: ColumnOrName = "amount") -> Column:
    """Cents of a fraud row (label 1), else NULL; sum it for the fraud amount."""
    return F.when(_col(label) == 1, cents(amount))


def fraud_amount(sum_cents: ColumnOrName) -> Column:
    """Summed fraud cents back to currency units; 0 when there was none."""
    return F.coalesce(_col(sum_cents), F.lit(0)).cast("double") / F.lit(100.0)
