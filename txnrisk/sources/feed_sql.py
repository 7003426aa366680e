"""Expected results, as DuckDB SQL, of the landed feed: parsing, audit counts and the merge."""

from __future__ import annotations

from txnrisk.schema import TRANSACTION_FIELDS, TRANSACTION_HEADER

_CLEAN = "regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '')"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cell(i: int) -> str:
    raw = f"trim(f[{i + 1}])"
    return (f"(CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 "
            f"THEN trim(substring({raw}, 2, length({raw}) - 2)) ELSE {raw} END)")


def _typed(i: int, dtype: str) -> tuple[str, str]:
    c = f"c{i}"
    missing = f"({c} IS NULL OR {c} IN ('', 'N/A', 'null', '-'))"
    if dtype == "string":
        return f"CASE WHEN NOT {missing} THEN {c} END", "false"
    if dtype == "timestamp_ntz":
        v = f"CASE WHEN NOT {missing} AND regexp_full_match({c}, '{_TS}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    elif dtype == "double":
        v = f"CASE WHEN NOT {missing} AND regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END"
    else:
        d = f"CASE WHEN NOT {missing} AND regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END"
        v = f"CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"
    return v, f"(NOT {missing} AND ({v}) IS NULL)"


def _parsed() -> str:
    cells = ", ".join(f"{_cell(i)} AS c{i}" for i in range(len(TRANSACTION_FIELDS)))
    typed, fails = [], []
    for i, (name, dtype) in enumerate(TRANSACTION_FIELDS):
        v, failed = _typed(i, dtype.simpleString())
        typed.append(f"{v} AS {name}")
        fails.append(failed)
    return f"""
SELECT file_name, line_no, {", ".join(typed)},
       (n_fields <> 16 OR {" OR ".join(fails)}) AS malformed, line
FROM (SELECT file_name, line_no, line, len(f) AS n_fields, {cells}
      FROM (SELECT *, string_split(t, ',') AS f
            FROM (SELECT *, {_CLEAN} AS t FROM txn_lines)
            WHERE t <> '' AND t <> '{TRANSACTION_HEADER}'))
"""


PARSED = _parsed()
_COLS = ", ".join(n for n, _ in TRANSACTION_FIELDS)

PARSE_FEED_LINES = f"SELECT file_name, line_no, {_COLS} FROM ({PARSED})"

READ_BACK_COUNTS = f"""
SELECT count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> '') AS records,
       CAST(max(CASE WHEN line_no = 1 THEN len(string_split({_CLEAN}, ',')) END) AS INTEGER) AS columns
FROM txn_lines
"""

FILE_INVENTORY = """
SELECT file_name, CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS arrival_date,
       count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines
FROM txn_lines GROUP BY file_name
"""

INGEST_RAW = "SELECT file_name, line_no, line FROM txn_lines"

_LATEST = f"""
latest AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
             CAST(regexp_extract(file_name, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) DESC,
             file_name DESC, line_no DESC) AS rn
    FROM ({PARSED}) WHERE NOT malformed AND transaction_id IS NOT NULL)
  WHERE rn = 1),
merged AS (
  SELECT {_COLS} FROM card_txns t
  WHERE t.transaction_id IS NULL OR t.transaction_id NOT IN (SELECT transaction_id FROM latest)
  UNION ALL SELECT {_COLS} FROM latest)
"""

MERGE_FEED_INTO_STORE = f"WITH {_LATEST} SELECT * FROM merged"


def _incremental() -> str:
    from txnrisk.operators.summaries_sql import CARD_RISK_PROFILE
    return f"WITH {_LATEST} {CARD_RISK_PROFILE.replace('FROM card_txns', 'FROM merged')}"


INCREMENTAL_PROFILE_REFRESH = _incremental()


def _refreshed() -> str:
    from txnrisk.operators import summaries_sql as sql
    parts = {
        "category_summary": (sql.CATEGORY_SUMMARY, "merchant_category"), "channel_summary": (sql.CHANNEL_SUMMARY, "channel"),
        "hour_summary": (sql.HOUR_SUMMARY, "txn_hour"), "state_summary": (sql.STATE_SUMMARY, "customer_state"),
        "amount_band_summary": (sql.AMOUNT_BAND_SUMMARY, "amount_band"), "month_summary": (sql.MONTH_SUMMARY, "txn_month"),
        "age_summary": (sql.AGE_SUMMARY, "age_group"), "region_summary": (sql.REGION_SUMMARY, "region"),
    }
    return f"WITH {_LATEST} " + " UNION ALL ".join(
        f"SELECT '{name}' AS summary, CAST({key} AS VARCHAR) AS group_value, txns, fraud_txns, fraud_pct, "
        f"{'CAST(NULL AS DOUBLE)' if name in ('age_summary', 'region_summary') else 'fraud_amount'} AS fraud_amount "
        f"FROM ({text.replace('FROM card_txns', 'FROM merged')})" for name, (text, key) in parts.items())


REFRESH_SUMMARIES = _refreshed()
