"""Expected results, as DuckDB SQL, of card-history features, rankings and quality counters.

These state the results with plain per-card windows, which is fine for a
single-process check; the operators compute the same rows with bucketed,
skew-safe plans.
"""

from __future__ import annotations

from txnrisk.operators.summaries_sql import CENTS, RATE_LABELLED, exact_ratio

_MICROS = "epoch_us(transaction_ts)"
_ORDER = "ORDER BY transaction_ts, transaction_id NULLS FIRST, amount NULLS FIRST"
_PART = "PARTITION BY card_id, transaction_ts IS NULL"

_COUNT_24H = (f"CASE WHEN transaction_ts IS NULL THEN NULL ELSE count(*) OVER ({_PART} ORDER BY {_MICROS} "
              f"RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) END")
_MINUTES = (f"CASE WHEN transaction_ts IS NULL THEN NULL ELSE "
            f"CAST(epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER ({_PART} {_ORDER}) AS DOUBLE) "
            f"/ 60000000 END")
_PRIOR_AVG = f"avg(amount) OVER ({_PART} {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_AMOUNT_VS_AVG = (f"CASE WHEN transaction_ts IS NULL THEN NULL ELSE "
                  f"amount / nullif({_PRIOR_AVG}, 0) END")

CARD_TXN_COUNT_24H = f"""
SELECT transaction_id, card_id, transaction_ts, {_COUNT_24H} AS txn_count_24h FROM card_txns
"""

CARD_MINUTES_SINCE_LAST = f"""
SELECT transaction_id, card_id, transaction_ts, {_MINUTES} AS minutes_since_last_txn FROM card_txns
"""

CARD_AMOUNT_VS_AVG = f"""
SELECT transaction_id, card_id, transaction_ts, amount, {_AMOUNT_VS_AVG} AS amount_vs_card_avg FROM card_txns
"""

CARD_HISTORY_FEATURES = f"""
SELECT transaction_id, card_id, transaction_ts, amount, txn_count_24h, minutes_since_last_txn, amount_vs_card_avg,
       CASE WHEN txn_count_24h >= 5 THEN 1 ELSE 0 END AS high_velocity,
       CASE WHEN minutes_since_last_txn < 5 THEN 1 ELSE 0 END AS rapid_repeat
FROM (SELECT transaction_id, card_id, transaction_ts, amount, {_COUNT_24H} AS txn_count_24h,
             {_MINUTES} AS minutes_since_last_txn, {_AMOUNT_VS_AVG} AS amount_vs_card_avg
      FROM card_txns)
"""

CHANNEL_CATEGORY_RANK = f"""
SELECT channel, merchant_category, txns, fraud_pct, rank_in_channel FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY fraud_pct DESC NULLS LAST,
                                    merchant_category NULLS FIRST) AS INTEGER) AS rank_in_channel
  FROM (SELECT channel, merchant_category, count(*) AS txns, {RATE_LABELLED} AS fraud_pct
        FROM card_txns GROUP BY ALL))
WHERE rank_in_channel <= 3 ORDER BY channel NULLS FIRST, rank_in_channel
"""

DAILY_TREND = f"""
SELECT txn_date, txns, fraud_txns,
       {exact_ratio("sum(fraud_txns) OVER w", "count(fraud_txns) OVER w", 2)} AS fraud_7d_avg
FROM (SELECT CAST(transaction_ts AS DATE) AS txn_date, count(*) AS txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_txns
      FROM card_txns WHERE transaction_ts IS NOT NULL GROUP BY ALL)
WINDOW w AS (ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
ORDER BY txn_date
"""

REPORT_SAMPLE_BY_LABEL = """
SELECT transaction_id, transaction_ts, card_id, merchant_category, channel, amount, is_fraud FROM (
  SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY transaction_ts, transaction_id,
                               amount NULLS FIRST) AS rn
  FROM card_txns WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND is_fraud IN (0, 1))
WHERE (is_fraud = 0 AND rn <= 3) OR (is_fraud = 1 AND rn <= 2)
"""

QUALITY_REPORT = """
SELECT count(*) AS records,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_amounts,
       count(*) FILTER (WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)) AS invalid_labels,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM card_txns)) AS duplicate_ids
FROM card_txns
"""

NULL_COUNTS = """
UNPIVOT (SELECT
  count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
  count(*) FILTER (WHERE transaction_ts IS NULL) AS transaction_ts,
  count(*) FILTER (WHERE card_id IS NULL) AS card_id,
  count(*) FILTER (WHERE customer_age IS NULL) AS customer_age,
  count(*) FILTER (WHERE customer_state IS NULL) AS customer_state,
  count(*) FILTER (WHERE merchant_id IS NULL) AS merchant_id,
  count(*) FILTER (WHERE merchant_category IS NULL) AS merchant_category,
  count(*) FILTER (WHERE channel IS NULL) AS channel,
  count(*) FILTER (WHERE amount IS NULL) AS amount,
  count(*) FILTER (WHERE card_present IS NULL) AS card_present,
  count(*) FILTER (WHERE distance_from_home_km IS NULL) AS distance_from_home_km,
  count(*) FILTER (WHERE txn_count_24h IS NULL) AS txn_count_24h,
  count(*) FILTER (WHERE minutes_since_last_txn IS NULL) AS minutes_since_last_txn,
  count(*) FILTER (WHERE is_international IS NULL) AS is_international,
  count(*) FILTER (WHERE amount_vs_card_avg IS NULL) AS amount_vs_card_avg,
  count(*) FILTER (WHERE is_fraud IS NULL) AS is_fraud
FROM card_txns) ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

_VALID = ("transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount IS NOT NULL AND amount > 0 "
          "AND (is_fraud IS NULL OR is_fraud IN (0, 1))")

VALIDATE_AND_QUARANTINE = f"""
SELECT * EXCLUDE (versions) FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions
  FROM (SELECT DISTINCT * FROM card_txns WHERE {_VALID}))
WHERE versions = 1
"""

TIME_SPLIT_STATS = f"""
SELECT split, count(*) AS rows, {RATE_LABELLED} AS fraud_pct FROM (
  SELECT CASE WHEN transaction_ts < TIMESTAMP '2025-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split, is_fraud
  FROM card_txns WHERE transaction_ts IS NOT NULL) GROUP BY split
"""

CLASS_WEIGHTS = """
SELECT 0 AS is_fraud, 1.0 AS weight
UNION ALL
SELECT 1, CAST(count(*) - sum(is_fraud) AS DOUBLE) / sum(is_fraud)
FROM card_txns WHERE transaction_ts < TIMESTAMP '2025-10-01 00:00:00' AND is_fraud IN (0, 1)
"""

_NIGHT = "CASE WHEN hour(transaction_ts) <= 4 OR hour(transaction_ts) = 23 THEN 1 ELSE 0 END"

ENRICH_TRANSACTIONS = f"""
SELECT *, CASE WHEN txn_hour <= 4 OR txn_hour = 23 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN txn_count_24h >= 5 THEN 1 ELSE 0 END AS high_velocity,
       CASE WHEN minutes_since_last_txn < 5 THEN 1 ELSE 0 END AS rapid_repeat,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < 500 THEN '1. <500' WHEN amount < 2000 THEN '2. 500-1999'
            WHEN amount < 5000 THEN '3. 2000-4999' WHEN amount < 10000 THEN '4. 5000-9999' ELSE '5. 10000+' END
         AS amount_band
FROM (SELECT *, CAST(hour(transaction_ts) AS INTEGER) AS txn_hour, CAST(month(transaction_ts) AS INTEGER) AS txn_month,
             CAST(dayofweek(transaction_ts) + 1 AS INTEGER) AS txn_dow, CAST(transaction_ts AS DATE) AS txn_date
      FROM card_txns)
"""

_W = ("CASE merchant_category WHEN 'Grocery' THEN -0.6 WHEN 'Fuel' THEN -0.2 WHEN 'Restaurant' THEN -0.4 "
      "WHEN 'Utilities' THEN -0.8 WHEN 'Healthcare' THEN -0.7 WHEN 'Apparel' THEN 0.0 WHEN 'Travel' THEN 0.5 "
      "WHEN 'Electronics' THEN 0.9 WHEN 'Jewelry' THEN 1.2 WHEN 'Gift Cards' THEN 1.5 "
      "WHEN 'Entertainment' THEN 0.1 WHEN 'Online Services' THEN 0.4 END")

_Z = f"""(-8.3 + 0.9 * CAST(channel = 'Online' AS INTEGER) + 0.5 * CAST(channel = 'ATM' AS INTEGER)
  + {_W}
  + 0.9 * CAST(hour(transaction_ts) <= 4 OR hour(transaction_ts) = 23 AS INTEGER)
  + 1.3 * ln(1 + 2 * CASE WHEN amount_vs_card_avg > 1 THEN amount_vs_card_avg - 1
                          WHEN amount_vs_card_avg <= 1 THEN 0.0 END)
  + 0.45 * CASE WHEN amount / 1000 > -1 THEN ln(1 + amount / 1000) END
  + 0.012 * CASE WHEN distance_from_home_km < 250 THEN distance_from_home_km
                 WHEN distance_from_home_km >= 250 THEN 250.0 END
  + 1.4 * is_international
  + 0.55 * CASE WHEN txn_count_24h > 3 THEN txn_count_24h - 3 WHEN txn_count_24h <= 3 THEN 0 END
  + 1.1 * CAST(minutes_since_last_txn < 5 AS INTEGER))"""

SCORECARD = f"""
SELECT transaction_id, transaction_ts, card_id, amount, is_fraud, 1.0 / (1.0 + exp(-{_Z})) AS risk_score
FROM card_txns
"""
