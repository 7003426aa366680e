"""Expected results, as DuckDB SQL, of the profile store, insights and table writes."""

from __future__ import annotations

from txnrisk.operators.history_sql import ENRICH_TRANSACTIONS, VALIDATE_AND_QUARANTINE
from txnrisk.operators.summaries_sql import CARD_RISK_PROFILE, CENTS, FRAUD_CENTS, exact_ratio

_QUALIFIERS = [("profile:txns", "txns"), ("profile:fraud_txns", "fraud_txns"),
               ("profile:avg_amount", "avg_amount"), ("profile:max_txn_24h", "max_txn_24h"),
               ("profile:risk_flag", "risk_flag"), ("profile:note", "note")]

STORE = "SELECT row_key, " + ", ".join(
    f"arg_max(value, (put_ts, put_id)) FILTER (WHERE qualifier = '{q}') AS {c}" for q, c in _QUALIFIERS
) + " FROM profile_cells GROUP BY row_key"

CARD_PROFILE_UPSERT = STORE
CARD_PROFILE_LOAD = CARD_RISK_PROFILE

PROFILE_LOOKUP = f"""
SELECT * FROM ({STORE}) WHERE row_key IN (SELECT card_id FROM card_txns WHERE is_fraud = 1)
"""

PROFILE_SCAN = f"SELECT * FROM ({STORE}) ORDER BY row_key LIMIT 5"

HIGH_RISK_PROFILES = f"""
SELECT row_key, risk_flag, fraud_txns, risk_flag IS NOT NULL AS has_flag FROM ({STORE})
WHERE risk_flag = 'HIGH' OR risk_flag IS NULL
"""

PROFILE_COUNT = "SELECT count(DISTINCT row_key) AS keys FROM profile_cells"

SEGMENT_SHARES = f"""
SELECT channel, txns, fraud_txns,
       {exact_ratio("txns", "sum(txns) OVER ()", 1, 100)} AS volume_share_pct,
       {exact_ratio("fraud_txns", "sum(fraud_txns) OVER ()", 1, 100)} AS fraud_share_pct,
       {exact_ratio("fraud_txns * sum(txns) OVER ()", "txns * sum(fraud_txns) OVER ()", 2)} AS rate_vs_overall
FROM (SELECT channel, count(*) AS txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_txns FROM card_txns GROUP BY ALL)
"""

CONCENTRATION_TOP3 = f"""
WITH seg AS (
  SELECT merchant_category AS k, count(*) AS txns, sum(is_fraud) AS f, coalesce(sum({FRAUD_CENTS}), 0) AS c,
         {exact_ratio("sum(is_fraud)", "count(*)", 3, 100)} AS pct
  FROM card_txns GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY pct DESC NULLS LAST, k) AS r FROM seg WHERE k IS NOT NULL),
top AS (SELECT * FROM ranked WHERE r <= 3)
SELECT (SELECT list(k ORDER BY r) FROM top) AS segments,
       {exact_ratio("(SELECT coalesce(sum(txns), 0) FROM top)", "(SELECT sum(txns) FROM seg)", 1, 100)}
         AS volume_share_pct,
       {exact_ratio("(SELECT coalesce(sum(f), 0) FROM top)", "(SELECT sum(f) FROM seg)", 1, 100)} AS fraud_share_pct,
       {exact_ratio("(SELECT coalesce(sum(c), 0) FROM top)", "(SELECT sum(c) FROM seg)", 1, 100)}
         AS fraud_amount_share_pct
"""

_NIGHT = "(hour(transaction_ts) <= 4 OR hour(transaction_ts) = 23)"

NIGHT_VS_DAY = f"""
SELECT {exact_ratio("fn", "rn", 2, 100)} AS night_fraud_pct, {exact_ratio("fd", "rd", 2, 100)} AS day_fraud_pct,
       {exact_ratio("fn * rd", "rn * fd", 2)} AS night_to_day, {exact_ratio("rn", "rn + rd", 1, 100)} AS night_volume_pct
FROM (SELECT count(*) FILTER (WHERE {_NIGHT}) AS rn, sum(is_fraud) FILTER (WHERE {_NIGHT}) AS fn,
             count(*) FILTER (WHERE NOT {_NIGHT}) AS rd, sum(is_fraud) FILTER (WHERE NOT {_NIGHT}) AS fd
      FROM card_txns WHERE transaction_ts IS NOT NULL)
"""

RATE_SPREAD = f"""
WITH seg AS (SELECT channel, count(*) AS n, sum(is_fraud) AS f, CAST(sum(is_fraud) AS DOUBLE) / count(*) AS rate
             FROM card_txns WHERE channel IS NOT NULL GROUP BY channel),
lo AS (SELECT * FROM seg WHERE rate IS NOT NULL ORDER BY rate, channel LIMIT 1),
hi AS (SELECT * FROM seg WHERE rate IS NOT NULL ORDER BY rate DESC, channel LIMIT 1),
t AS (SELECT * FROM seg WHERE channel = 'Online'),
b AS (SELECT * FROM seg WHERE channel = 'POS')
SELECT (SELECT channel FROM lo) AS min_segment, {exact_ratio("(SELECT f FROM lo)", "(SELECT n FROM lo)", 3, 100)} AS min_rate,
       (SELECT channel FROM hi) AS max_segment, {exact_ratio("(SELECT f FROM hi)", "(SELECT n FROM hi)", 3, 100)} AS max_rate,
       {exact_ratio("(SELECT f FROM hi) * (SELECT n FROM lo)", "(SELECT n FROM hi) * (SELECT f FROM lo)", 2)} AS top_to_bottom,
       {exact_ratio("(SELECT f FROM t) * (SELECT n FROM b)", "(SELECT n FROM t) * (SELECT f FROM b)", 2)} AS online_to_pos
"""


def _riskiest(expr: str, order: str = "k") -> str:
    return (f"(SELECT k FROM (SELECT {expr} AS k, CAST(sum(is_fraud) AS DOUBLE) / count(*) AS r FROM card_txns "
            f"GROUP BY ALL) WHERE k IS NOT NULL ORDER BY r DESC NULLS LAST, {order} LIMIT 1)")


HEADLINE_KPIS = f"""
SELECT count(*) AS total_txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_txns,
       {exact_ratio("sum(is_fraud)", "count(*)", 3, 100)} AS fraud_pct,
       {exact_ratio(f"sum({FRAUD_CENTS})", "count(amount) FILTER (WHERE is_fraud = 1) * 100", 2)} AS avg_fraud_amount,
       {exact_ratio(f"sum({CENTS})", "count(amount) * 100", 2)} AS avg_amount,
       {_riskiest("merchant_category")} AS riskiest_category,
       {_riskiest("channel")} AS riskiest_channel,
       CAST({_riskiest("hour(transaction_ts)")} AS INTEGER) AS riskiest_hour,
       {_riskiest("channel || ' / ' || merchant_category")} AS riskiest_pair
FROM card_txns
"""

RECONCILE_CHANNEL = f"""
WITH q3 AS (SELECT channel, sum(f) AS q3_fraud_txns FROM (
              SELECT channel, card_present, sum(is_fraud) AS f FROM card_txns GROUP BY ALL) GROUP BY channel),
s AS (SELECT channel, sum(is_fraud) AS summary_fraud_txns FROM card_txns GROUP BY channel),
c AS (SELECT channel, count(*) FILTER (WHERE is_fraud = 1) AS crosscheck_fraud_txns,
             coalesce(CAST(sum({FRAUD_CENTS}) AS DOUBLE) / 100, 0.0) AS crosscheck_fraud_amount
      FROM card_txns WHERE transaction_id <> 'transaction_id' GROUP BY channel),
qs AS (SELECT coalesce(q3.channel, s.channel) AS channel, q3_fraud_txns, summary_fraud_txns
       FROM q3 FULL OUTER JOIN s ON q3.channel IS NOT DISTINCT FROM s.channel)
SELECT coalesce(qs.channel, c.channel) AS channel, CAST(q3_fraud_txns AS BIGINT) AS q3_fraud_txns,
       CAST(summary_fraud_txns AS BIGINT) AS summary_fraud_txns,
       CAST(crosscheck_fraud_txns AS BIGINT) AS crosscheck_fraud_txns, crosscheck_fraud_amount,
       (q3_fraud_txns IS NOT DISTINCT FROM summary_fraud_txns
        AND summary_fraud_txns IS NOT DISTINCT FROM crosscheck_fraud_txns) AS passed
FROM qs FULL OUTER JOIN c ON qs.channel IS NOT DISTINCT FROM c.channel
"""

REPORT_RECONCILIATION = """
WITH t AS (SELECT count(*) AS total, CAST(sum(is_fraud) AS BIGINT) AS fraud,
                  count(*) FILTER (WHERE transaction_ts < TIMESTAMP '2025-10-01')
                  + count(*) FILTER (WHERE transaction_ts >= TIMESTAMP '2025-10-01')
                  + count(*) FILTER (WHERE transaction_ts IS NULL) AS split_rows
           FROM card_txns),
v AS (
  SELECT 'records_vs_q1_total' AS "check", total AS value_a, total AS value_b FROM t
  UNION ALL SELECT 'q2_txns_vs_total', total, total FROM t
  UNION ALL SELECT 'q2_fraud_vs_total_fraud', fraud, fraud FROM t
  UNION ALL SELECT 'channel_fraud_vs_total_fraud', fraud, fraud FROM t
  UNION ALL SELECT 'hour_txns_vs_total', total, total FROM t
  UNION ALL SELECT 'q6_txns_vs_total', total, total FROM t
  UNION ALL SELECT 'split_rows_vs_total', split_rows, total FROM t)
SELECT "check", CAST(value_a AS BIGINT) AS value_a, CAST(value_b AS BIGINT) AS value_b,
       value_a IS NOT DISTINCT FROM value_b AS passed FROM v
"""

WRITE_PROCESSED_BY_MONTH = f"SELECT * EXCLUDE (log_amount) FROM ({ENRICH_TRANSACTIONS})"

RELOAD_MONTHS = f"""
SELECT txn_month, count(*) AS rows FROM (
  SELECT CAST(month(transaction_ts) AS INTEGER) AS txn_month FROM card_txns
  WHERE transaction_ts IS NULL OR month(transaction_ts) <> 1
  UNION ALL
  SELECT 1 FROM ({VALIDATE_AND_QUARANTINE}) WHERE month(transaction_ts) = 1)
GROUP BY txn_month
"""

MERCHANT_DAILY_RATES = f"""
SELECT merchant_id, txn_date, txns, fraud_txns,
       {exact_ratio("sum(fraud_txns) OVER w", "sum(txns) OVER w", 3, 100)} AS fraud_pct_7d
FROM (SELECT merchant_id, CAST(transaction_ts AS DATE) AS txn_date, count(*) AS txns,
             CAST(sum(is_fraud) AS BIGINT) AS fraud_txns
      FROM card_txns WHERE transaction_ts IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY merchant_id ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

CARD_CHANNEL_MIX = f"""
SELECT card_id, channel, card_present, txns, {exact_ratio("txns", "sum(txns) OVER (PARTITION BY card_id)", 1, 100)}
       AS share_pct
FROM (SELECT card_id, channel, card_present, count(*) AS txns FROM card_txns GROUP BY ALL)
"""

_STATES = ", ".join(
    f"(SELECT arg_max(value, (put_ts, put_id)) FROM profile_cells c WHERE c.row_key = k.row_key AND c.put_ts <= k.put_ts AND qualifier = '{q}') AS {c}"
    for q, c in _QUALIFIERS)
_STATE = "(" + ", ".join(c for _, c in _QUALIFIERS) + ")"

PROFILE_HISTORY = f"""
WITH states AS (SELECT row_key, put_ts, {_STATES} FROM (SELECT DISTINCT row_key, put_ts FROM profile_cells) k),
changes AS (SELECT * FROM states
  WINDOW w AS (PARTITION BY row_key ORDER BY put_ts)
  QUALIFY row_number() OVER w = 1 OR lag(row{_STATE}) OVER w IS DISTINCT FROM row{_STATE})
SELECT row_key, put_ts AS valid_from, lead(put_ts) OVER (PARTITION BY row_key ORDER BY put_ts) AS valid_to,
       {_STATE[1:-1]} FROM changes
"""
