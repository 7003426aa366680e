"""Expected results of the screening, drift and chart queries, as DuckDB SQL over the stored tables."""

from txnrisk.operators.evaluation_sql import QUEUE_METRICS
from txnrisk.operators.history_sql import VALIDATE_AND_QUARANTINE
from txnrisk.operators.summaries_sql import (
    FRAUD_BY_CATEGORY,
    FRAUD_BY_CHANNEL_PRESENCE,
    FRAUD_BY_HOUR,
    OVERALL_FRAUD,
    exact_ratio,
)

COMPROMISE_POINTS = f"""
WITH first_use AS (SELECT merchant_id, card_id, min(transaction_ts) AS ts FROM card_txns
                   WHERE transaction_ts IS NOT NULL GROUP BY ALL),
fraud AS (SELECT DISTINCT card_id, merchant_id, transaction_ts AS ts FROM card_txns WHERE is_fraud = 1),
leaks AS (SELECT DISTINCT f.merchant_id, f.card_id FROM first_use f JOIN fraud x
          ON x.card_id = f.card_id AND x.merchant_id IS DISTINCT FROM f.merchant_id AND x.ts > f.ts),
n AS (SELECT f.merchant_id, count(f.card_id) AS cards, count(l.card_id) AS later_fraud_cards
      FROM first_use f LEFT JOIN leaks l ON l.card_id = f.card_id AND l.merchant_id IS NOT DISTINCT FROM f.merchant_id
      GROUP BY 1)
SELECT merchant_id, cards, later_fraud_cards, {exact_ratio("later_fraud_cards", "cards", 3, 100)} AS later_fraud_pct FROM n
"""

MERCHANT_HISTORY_FEATURES = """
SELECT transaction_id, merchant_id, transaction_ts,
       CASE WHEN transaction_ts IS NOT NULL THEN count(*) OVER w END AS merchant_txns,
       CASE WHEN transaction_ts IS NOT NULL THEN count(*) FILTER (WHERE is_fraud = 1) OVER w END AS merchant_frauds,
       CASE WHEN transaction_ts IS NOT NULL THEN avg(is_fraud) FILTER (WHERE is_fraud IN (0, 1)) OVER w END
       AS merchant_fraud_rate,
       CASE WHEN transaction_ts IS NOT NULL
            THEN CAST(sum(CAST(amount AS DECIMAL(38,6))) OVER w AS DOUBLE) / nullif(count(amount) OVER w, 0) END AS merchant_avg_amount
FROM card_txns
WINDOW w AS (PARTITION BY merchant_id, transaction_ts IS NULL ORDER BY transaction_ts
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

DOUBLE_CHARGES = f"""
WITH p AS (SELECT *, CAST(floor(amount * 100 + 0.5) AS BIGINT) AS c FROM ({VALIDATE_AND_QUARANTINE})),
pairs AS (SELECT b.transaction_id, arg_max(a, (a.transaction_ts, encode(a.transaction_id))) AS f, any_value(b) AS b
  FROM p a JOIN p b ON a.card_id = b.card_id AND a.merchant_id = b.merchant_id
    AND (a.transaction_ts, encode(a.transaction_id)) < (b.transaction_ts, encode(b.transaction_id))
    AND b.transaction_ts < a.transaction_ts + INTERVAL 24 HOUR AND 10 * abs(b.c - a.c) <= a.c
  GROUP BY 1)
SELECT transaction_id, f.transaction_id AS first_transaction_id, b.card_id AS card_id, b.merchant_id AS merchant_id,
       b.transaction_ts AS transaction_ts, b.amount AS amount, f.amount AS first_amount,
       (epoch_us(b.transaction_ts) - epoch_us(f.transaction_ts)) / 60e6 AS minutes_apart FROM pairs
"""

CARD_PROFILE_BEFORE_PAYMENT = """
SELECT transaction_id, card_id, transaction_ts, nullif(n, 0) AS txns, fraud_txns, avg_amount, max_txn_24h,
       CASE WHEN n = 0 OR n IS NULL THEN NULL WHEN fraud_txns >= 2 THEN 'HIGH' WHEN fraud_txns = 1 THEN 'MEDIUM' ELSE 'LOW' END
       AS risk_flag
FROM (SELECT transaction_id, card_id, transaction_ts, CASE WHEN timed THEN count(*) OVER w END AS n,
             CASE WHEN timed THEN CAST(sum(is_fraud) OVER w AS BIGINT) END AS fraud_txns,
             CASE WHEN timed THEN CAST(sum(CAST(amount AS DECIMAL(38,6))) OVER w AS DOUBLE) / nullif(count(amount) OVER w, 0) END AS avg_amount,
             CASE WHEN timed THEN max(txn_count_24h) OVER w END AS max_txn_24h
      FROM (SELECT *, transaction_ts IS NOT NULL AS timed FROM card_txns)
      WINDOW w AS (PARTITION BY card_id, timed ORDER BY transaction_ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
"""

SCORE_DRIFT = """
WITH s AS (
  SELECT 'train' AS side, model, transaction_id, max(score) AS score FROM train_scores
  WHERE score IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'test', model, transaction_id, max(score) FROM txn_scores
  WHERE score IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT DISTINCT model, score, count(*) OVER (PARTITION BY model ORDER BY score) AS upto,
              count(*) OVER (PARTITION BY model) AS total FROM s WHERE side = 'train'),
cuts AS (SELECT model, k, min(score) AS cut FROM ranked, range(1, 10) r(k) WHERE 10 * upto >= k * total GROUP BY ALL),
labels AS (SELECT transaction_id, max(is_fraud) AS label FROM card_txns WHERE is_fraud IN (0, 1) GROUP BY ALL),
banded AS (SELECT s.*, label, 1 + (SELECT count(*) FROM cuts c WHERE c.model = s.model AND c.cut < s.score) AS band
           FROM s LEFT JOIN labels USING (transaction_id)),
b AS (SELECT model, CAST(band AS INTEGER) AS band,
             count(*) FILTER (WHERE side = 'train') AS train_rows, count(*) FILTER (WHERE side = 'test') AS test_rows,
             avg(score) FILTER (WHERE side = 'train') AS train_avg_score,
             avg(score) FILTER (WHERE side = 'test') AS test_avg_score,
             100 * avg(label) FILTER (WHERE side = 'train') AS train_fraud_pct,
             100 * avg(label) FILTER (WHERE side = 'test') AS test_fraud_pct
      FROM banded GROUP BY ALL),
q AS (SELECT *, train_rows / sum(train_rows) OVER m AS p, test_rows / sum(test_rows) OVER m AS q,
             sum(train_rows) OVER m AS a, sum(test_rows) OVER m AS z FROM b WINDOW m AS (PARTITION BY model))
SELECT * EXCLUDE (p, q, a, z), CASE WHEN train_rows > 0 AND test_rows > 0 THEN (q - p) * ln(q / p) END AS drift
FROM q WHERE a > 0 AND z > 0
"""

CHART_DATA = f"""
WITH points AS (
  SELECT 'category' AS chart, 'fraud_pct' AS series, merchant_category AS label, fraud_pct AS value, fraud_pct AS o
  FROM ({FRAUD_BY_CATEGORY})
  UNION ALL SELECT 'hour', 'fraud_pct', CAST(txn_hour AS VARCHAR), fraud_pct, txn_hour FROM ({FRAUD_BY_HOUR})
  UNION ALL SELECT 'channel', 'fraud_pct', channel || CASE card_present WHEN 1 THEN ' (card present)'
                   WHEN 0 THEN ' (card not present)' END, fraud_pct, fraud_pct FROM ({FRAUD_BY_CHANNEL_PRESENCE})
  UNION ALL SELECT 'models', CASE fraction WHEN 0.01 THEN 'top1' ELSE 'top5' END, model, recall_pct, 0
            FROM ({QUEUE_METRICS}))
SELECT chart, series, CAST(row_number() OVER (PARTITION BY chart, series
         ORDER BY o NULLS LAST, label NULLS LAST, value NULLS LAST) AS INTEGER) AS position, label, value,
       CASE WHEN chart <> 'models' THEN (SELECT fraud_pct FROM ({OVERALL_FRAUD})) END AS baseline
FROM points
"""
