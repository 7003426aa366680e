"""Expected results, as DuckDB SQL, of the fraud summaries.

Each constant states, over tables registered under their own names, what
the matching operator in ``summaries`` returns. Tests run both and compare.
"""

from __future__ import annotations


def exact_ratio(num: str, den: str, digits: int, scale: int = 1) -> str:
    """DuckDB text for ``scale * num / den`` rounded half up to ``digits`` places."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"CAST((abs(CAST({num} AS HUGEINT)) * {2 * scale * 10 ** digits} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {10 ** digits} END)"
    )


CENTS = "CAST(floor(amount * 100 + 0.5) AS BIGINT)"
FRAUD_CENTS = f"CASE WHEN is_fraud = 1 THEN {CENTS} END"
FRAUD_AMOUNT = f"CAST(coalesce(sum({FRAUD_CENTS}), 0) AS DOUBLE) / 100"
FRAUD_TXNS = "CAST(sum(is_fraud) AS BIGINT)"
RATE_ROWS = exact_ratio("sum(is_fraud)", "count(*)", 3, 100)
RATE_LABELLED = exact_ratio("sum(is_fraud)", "count(is_fraud)", 3, 100)
AMOUNT_BAND = """CASE WHEN amount IS NULL THEN NULL WHEN amount < 500 THEN '1. <500'
  WHEN amount < 2000 THEN '2. 500-1999' WHEN amount < 5000 THEN '3. 2000-4999'
  WHEN amount < 10000 THEN '4. 5000-9999' ELSE '5. 10000+' END"""
AGE_GROUP = """CASE WHEN customer_age IS NULL THEN NULL WHEN customer_age < 25 THEN '18-24'
  WHEN customer_age < 35 THEN '25-34' WHEN customer_age < 50 THEN '35-49'
  WHEN customer_age < 65 THEN '50-64' ELSE '65+' END"""


def _summary(key_exprs: str, key_names: str, rate: str, amount: bool, order: str) -> str:
    amount_col = f", {FRAUD_AMOUNT} AS fraud_amount" if amount else ""
    return (f"SELECT {key_exprs}, count(*) AS txns, {FRAUD_TXNS} AS fraud_txns, {rate} AS fraud_pct{amount_col} "
            f"FROM card_txns GROUP BY {key_names} ORDER BY {order}")


OVERALL_FRAUD = f"""
SELECT count(*) AS total_txns, {FRAUD_TXNS} AS fraud_txns, {RATE_ROWS} AS fraud_pct,
       {FRAUD_AMOUNT} AS fraud_amount,
       {exact_ratio(f"sum({CENTS})", "count(amount) * 100", 2)} AS avg_amount
FROM card_txns
"""

FRAUD_BY_CATEGORY = _summary("merchant_category", "ALL", RATE_ROWS, True, "fraud_pct DESC NULLS LAST")
FRAUD_BY_CHANNEL_PRESENCE = _summary("channel, card_present", "ALL", RATE_ROWS, False,
                                     "fraud_pct DESC NULLS LAST")
FRAUD_BY_HOUR = _summary("hour(transaction_ts) AS txn_hour", "ALL", RATE_ROWS, False, "txn_hour NULLS FIRST")
FRAUD_BY_AMOUNT_BAND = _summary(f"{AMOUNT_BAND} AS amount_band", "ALL", RATE_ROWS, False, "amount_band NULLS FIRST")
FRAUD_BY_MONTH = _summary("month(transaction_ts) AS txn_month", "ALL", RATE_ROWS, False, "txn_month NULLS FIRST")
FRAUD_BY_INTERNATIONAL_VELOCITY = _summary(
    "is_international, CASE WHEN txn_count_24h >= 5 THEN 'HIGH_VELOCITY' ELSE 'NORMAL' END AS velocity_flag",
    "ALL", RATE_ROWS, False, "fraud_pct DESC NULLS LAST")

RISKIEST_MERCHANTS = f"""
SELECT merchant_id, count(*) AS txns, {FRAUD_TXNS} AS fraud_txns, {RATE_ROWS} AS fraud_pct
FROM card_txns GROUP BY merchant_id HAVING count(*) >= 150
ORDER BY fraud_pct DESC NULLS LAST, fraud_txns DESC NULLS LAST, merchant_id
LIMIT 10
"""

CATEGORY_SUMMARY = _summary("merchant_category", "ALL", RATE_LABELLED, True, "fraud_pct DESC NULLS LAST")
CHANNEL_SUMMARY = _summary("channel", "ALL", RATE_LABELLED, True, "fraud_pct DESC NULLS LAST")
HOUR_SUMMARY = _summary("hour(transaction_ts) AS txn_hour", "ALL", RATE_LABELLED, True, "txn_hour NULLS FIRST")
STATE_SUMMARY = _summary("customer_state", "ALL", RATE_LABELLED, True, "fraud_pct DESC NULLS LAST")
AMOUNT_BAND_SUMMARY = _summary(f"{AMOUNT_BAND} AS amount_band", "ALL", RATE_LABELLED, True, "amount_band NULLS FIRST")
MONTH_SUMMARY = _summary("month(transaction_ts) AS txn_month", "ALL", RATE_LABELLED, True, "txn_month NULLS FIRST")
AGE_SUMMARY = _summary(f"{AGE_GROUP} AS age_group", "ALL", RATE_LABELLED, False, "age_group NULLS FIRST")

REGION_SUMMARY = f"""
SELECT r.region, count(*) AS txns, {FRAUD_TXNS} AS fraud_txns, {RATE_LABELLED} AS fraud_pct
FROM card_txns t LEFT JOIN state_regions r ON t.customer_state = r.customer_state
GROUP BY r.region ORDER BY fraud_pct DESC NULLS LAST
"""

WITH_REGION = """
SELECT t.transaction_id, t.customer_state, r.region
FROM card_txns t LEFT JOIN state_regions r ON t.customer_state = r.customer_state
"""

CARD_RISK_PROFILE = f"""
SELECT card_id, count(*) AS txns, {FRAUD_TXNS} AS fraud_txns,
       {exact_ratio(f"sum({CENTS})", "count(amount) * 100", 2)} AS avg_amount,
       CAST(max(txn_count_24h) AS INTEGER) AS max_txn_24h,
       CASE WHEN sum(is_fraud) >= 2 THEN 'HIGH' WHEN sum(is_fraud) = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM card_txns GROUP BY card_id
"""

CARD_RISK_DISTRIBUTION = f"""
SELECT risk_flag, count(*) AS cards FROM ({CARD_RISK_PROFILE}) GROUP BY risk_flag
"""

DISTINCT_CARDS = "SELECT count(*) AS cards FROM (SELECT DISTINCT card_id FROM card_txns)"

CHANNEL_CATEGORY_RATES = f"""
SELECT channel, merchant_category, count(*) AS txns, {RATE_LABELLED} AS fraud_pct
FROM card_txns GROUP BY ALL
"""

DAILY_COUNTS = f"""
SELECT CAST(transaction_ts AS DATE) AS txn_date, count(*) AS txns, {FRAUD_TXNS} AS fraud_txns
FROM card_txns GROUP BY ALL ORDER BY txn_date NULLS FIRST
"""

PIG_CHANNEL_CROSSCHECK = f"""
SELECT channel, count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
       CAST(sum({FRAUD_CENTS}) AS DOUBLE) / 100 AS fraud_amount
FROM card_txns WHERE transaction_id <> 'transaction_id'
GROUP BY channel ORDER BY fraud_txns DESC
"""
