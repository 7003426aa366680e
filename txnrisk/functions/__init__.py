"""Column -> Column helpers: features, bands, flags and exact rounding."""

from txnrisk.functions.features import (
    age_group,
    amount_band,
    band,
    calendar_columns,
    epoch_micros,
    high_velocity,
    is_night,
    log_amount,
    rapid_repeat,
    risk_flag,
    velocity_flag,
)
from txnrisk.functions.measures import (
    cents,
    fraud_amount,
    fraud_cents,
    round_ratio,
)

__all__ = [
    "age_group", "amount_band", "band", "calendar_columns", "epoch_micros",
    "high_velocity", "is_night", "log_amount", "rapid_repeat", "risk_flag",
    "velocity_flag", "cents", "fraud_amount", "fraud_cents", "round_ratio",
]
