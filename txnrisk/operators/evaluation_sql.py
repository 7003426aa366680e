"""Expected results, as DuckDB SQL, of score evaluation and sketches.

The ROC area is stated by brute force over all (fraud, genuine) pairs; the
PR area, thresholds and queues with single-process windows.
"""

from __future__ import annotations

from txnrisk.operators.summaries_sql import CENTS, exact_ratio

EVALSET = f"""
labels AS (
  SELECT transaction_id, max(CASE WHEN is_fraud IN (0, 1) THEN is_fraud END) AS label, max(amount) AS amount
  FROM card_txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
best AS (
  SELECT model, transaction_id, max(score) AS score FROM txn_scores
  WHERE score IS NOT NULL AND transaction_id IS NOT NULL GROUP BY model, transaction_id),
ev AS (
  SELECT b.model, b.transaction_id, b.score, l.label, l.amount,
         CASE WHEN l.label = 1 THEN {CENTS.replace("amount", "l.amount")} END AS fcents
  FROM best b JOIN labels l ON b.transaction_id = l.transaction_id WHERE l.label IS NOT NULL)
"""

SCORECARD_EVALSET_TEMPLATE = """
ev AS (
  SELECT 'scorecard' AS model, NULL AS transaction_id, round(risk_score, 6) AS score, is_fraud AS label, amount,
         CASE WHEN is_fraud = 1 THEN CAST(floor(amount * 100 + 0.5) AS BIGINT) END AS fcents
  FROM ({scorecard}) WHERE transaction_ts >= TIMESTAMP '2025-10-01 00:00:00' AND is_fraud IN (0, 1)
    AND risk_score IS NOT NULL)
"""

_AREAS = f"""
tot AS (SELECT model, count(*) AS rows, CAST(sum(label) AS BIGINT) AS frauds FROM ev GROUP BY model),
pairs AS (
  SELECT p.model, sum(CASE WHEN p.score > n.score THEN 2 WHEN p.score = n.score THEN 1 ELSE 0 END) AS twice
  FROM ev p JOIN ev n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model),
pts AS (
  SELECT model, score, sum(label) AS pos, count(*) AS n FROM ev GROUP BY model, score),
cum AS (
  SELECT model, score, pos,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(n) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS seen
  FROM pts),
prc AS (
  SELECT model, pos, CAST(tp AS DOUBLE) / seen AS prec,
         lag(CAST(tp AS DOUBLE) / seen) OVER (PARTITION BY model ORDER BY score DESC) AS prev
  FROM cum),
pr AS (
  SELECT prc.model, sum(CAST(pos AS DOUBLE) / t.frauds * (prec + coalesce(prev, prec)) / 2) AS area
  FROM prc JOIN tot t ON prc.model = t.model GROUP BY prc.model),
areas AS (
  SELECT t.model, t.rows, t.frauds,
         CASE WHEN t.frauds > 0 AND t.rows > t.frauds
              THEN {exact_ratio("coalesce(pairs.twice, 0)", "2 * t.frauds * (t.rows - t.frauds)", 4)} END AS auc_roc,
         CASE WHEN t.frauds > 0 AND t.rows > t.frauds THEN round(pr.area, 4) END AS auc_pr
  FROM tot t LEFT JOIN pairs ON t.model = pairs.model LEFT JOIN pr ON t.model = pr.model)
"""

_QUEUES = f"""
fr AS (SELECT * FROM (VALUES (0.01, 99), (0.05, 95)) v(fraction, keep)),
le AS (
  SELECT model, score, count(*) OVER (PARTITION BY model ORDER BY score RANGE UNBOUNDED PRECEDING) AS at_or_below,
         count(*) OVER (PARTITION BY model) AS total
  FROM ev),
thr AS (
  SELECT le.model, fr.fraction, min(le.score) AS threshold
  FROM le, fr WHERE le.at_or_below * 100 >= fr.keep * le.total GROUP BY le.model, fr.fraction),
q AS (
  SELECT thr.model, thr.fraction, thr.threshold,
         count(*) FILTER (WHERE ev.score >= thr.threshold) AS flagged,
         count(*) FILTER (WHERE ev.score >= thr.threshold AND ev.label = 1) AS caught_fraud,
         coalesce(sum(ev.fcents) FILTER (WHERE ev.score >= thr.threshold), 0) AS caught_cents,
         count(*) AS rows, count(*) FILTER (WHERE ev.label = 1) AS frauds, coalesce(sum(ev.fcents), 0) AS fraud_cents
  FROM thr JOIN ev ON thr.model = ev.model GROUP BY thr.model, thr.fraction, thr.threshold),
qm AS (
  SELECT model, fraction, flagged, caught_fraud,
         {exact_ratio("caught_fraud", "frauds", 2, 100)} AS recall_pct,
         {exact_ratio("caught_fraud", "flagged", 2, 100)} AS precision_pct,
         {exact_ratio("caught_fraud * rows", "flagged * frauds", 1)} AS lift,
         {exact_ratio("caught_cents", "fraud_cents", 2, 100)} AS fraud_amount_caught_pct,
         threshold, rows, frauds
  FROM q)
"""

MODEL_AUC = f"WITH {EVALSET}, {_AREAS} SELECT model, rows, frauds, auc_roc, auc_pr FROM areas"

REVIEW_QUEUE = f"""
WITH {EVALSET}, {_QUEUES}
SELECT ev.model, CAST(thr.fraction AS DOUBLE) AS fraction, ev.transaction_id, ev.score,
       CAST(ev.label AS INTEGER) AS is_fraud, thr.threshold
FROM ev JOIN thr ON ev.model = thr.model WHERE ev.score >= thr.threshold
"""

QUEUE_METRICS = f"""
WITH {EVALSET}, {_QUEUES}
SELECT model, CAST(fraction AS DOUBLE) AS fraction, flagged, caught_fraud, recall_pct, precision_pct, lift,
       fraud_amount_caught_pct
FROM qm
"""

CONFUSION_TOP1 = f"""
WITH {EVALSET}, {_QUEUES}
SELECT model, actual, predicted, rows FROM (
  SELECT model, 1 AS actual, 1 AS predicted, caught_fraud AS rows FROM qm WHERE fraction = 0.01
  UNION ALL SELECT model, 0, 1, flagged - caught_fraud FROM qm WHERE fraction = 0.01
  UNION ALL SELECT model, 1, 0, frauds - caught_fraud FROM qm WHERE fraction = 0.01
  UNION ALL SELECT model, 0, 0, rows - frauds - (flagged - caught_fraud) FROM qm WHERE fraction = 0.01)
"""

COMPARE_MODELS = f"""
WITH {EVALSET}, {_AREAS}, {_QUEUES}
SELECT a.model, a.auc_roc, a.auc_pr, CAST(a.frauds AS DOUBLE) / a.rows AS base_rate,
       round(a.auc_pr / (CAST(a.frauds AS DOUBLE) / a.rows), 2) AS auc_pr_lift,
       max(qm.recall_pct) FILTER (WHERE qm.fraction = 0.01) AS recall_top1_pct,
       max(qm.recall_pct) FILTER (WHERE qm.fraction = 0.05) AS recall_top5_pct,
       row_number() OVER (ORDER BY a.auc_roc DESC NULLS LAST, a.model) = 1 AS is_best
FROM areas a LEFT JOIN qm ON a.model = qm.model
GROUP BY a.model, a.auc_roc, a.auc_pr, a.frauds, a.rows
"""


def _scorecard_evaluation() -> str:
    from txnrisk.operators.history_sql import SCORECARD
    ev = SCORECARD_EVALSET_TEMPLATE.format(scorecard=SCORECARD)
    return f"""
WITH {ev}, {_AREAS}, {_QUEUES}
SELECT CAST(qm.fraction AS DOUBLE) AS fraction, a.auc_roc, a.auc_pr, qm.threshold, qm.flagged, qm.caught_fraud,
       qm.recall_pct, qm.precision_pct, qm.lift
FROM qm JOIN areas a ON qm.model = a.model ORDER BY fraction
"""


SCORECARD_EVALUATION = _scorecard_evaluation()
