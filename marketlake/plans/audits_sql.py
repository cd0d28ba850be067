"""Reference SQL (DuckDB dialect) for the audit, key-assignment and provider jobs in ``audits.py``."""

from marketlake.operators.integrity import (
    ALLOWED,
    MAX_LENGTH,
    NOT_NULL,
    RANGES,
    REFERENCES,
    ROW_KEY_COLUMNS,
    UNIQUE_KEYS,
    load_order,
)
from marketlake.plans.ingest_sql import STORE_CTES
from marketlake.plans.prices_sql import CLEANING_CTES

_FIRST_COLUMNS = {
    "managers": ["manager_id"], "portfolios": ["portfolio_id"], "assets": ["asset_id"],
    "portfolio_holdings": ["portfolio_id", "asset_id"], "dividends": ["dividend_id"],
    "portfolio_targets": ["portfolio_id", "asset_class"],
}


def _row_key(table: str) -> str:
    cols = _FIRST_COLUMNS[table][: ROW_KEY_COLUMNS.get(table, 1)]
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def _rules() -> list[tuple[str, str, str, str]]:
    """(table, column, rule, condition of a breach) for every rule."""
    out = []

    def emit(table: str, column: str, rule: str, failed: str) -> None:
        out.append((table, column, rule, f"coalesce({failed}, false)"))

    for table, cols in NOT_NULL.items():
        for c in cols:
            emit(table, c, "not_null", f"{c} IS NULL")
    for table, limits in MAX_LENGTH.items():
        for c, n in limits.items():
            emit(table, c, "max_length", f"length({c}) > {n}")
    for table, ranges in RANGES.items():
        for c, (low, high) in ranges.items():
            parts = ([f"{c} < {low}"] if low is not None else []) + ([f"{c} > {high}"] if high is not None else [])
            emit(table, c, "range", " OR ".join(parts))
    for table, allowed in ALLOWED.items():
        for c, values in allowed.items():
            listed = ", ".join(f"'{v}'" for v in values)
            emit(table, c, "allowed_values", f"{c} NOT IN ({listed})")
    return out


ROW_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_row_key(table)} AS row_key, '{column}' AS column_name, '{rule}' AS rule "
    f"FROM {table} WHERE {failed}" for table, column, rule, failed in _rules()
)
UNIQUE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
    + " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    + f" AS key_value, count(*) AS row_count FROM {table} WHERE "
    + " AND ".join(f"{k} IS NOT NULL" for k in keys)
    + f" GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for table, keys in UNIQUE_KEYS
)
FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{r.child}' AS child_table, '{r.column}' AS child_column, CAST({r.column} AS BIGINT) AS missing_id, "
    f"count(*) AS rows FROM {r.child} c WHERE {r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}) GROUP BY {r.column}"
    for r in REFERENCES if r.child in _FIRST_COLUMNS
)


def _checked_table(name: str) -> str:
    """CTEs for a table's distinct rows with the reasons to refuse them, and for those without any."""
    same_key = " OR ".join(
        "(SELECT count(*) FROM {0}_given o WHERE {1}) > 1".format(name, " AND ".join(f"o.{k} = g.{k}" for k in keys))
        for table, keys in UNIQUE_KEYS if table == name)
    orphan = " OR ".join(
        f"(g.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent}_kept p WHERE p.{r.parent_column} = g.{r.column}))"
        for r in REFERENCES if r.child == name) or "false"
    broken = " OR ".join(failed for table, _, _, failed in _rules() if table == name)
    return (
        f"{name}_given AS (SELECT DISTINCT * FROM {name}), "
        f"{name}_checked AS (SELECT *, list_filter([CASE WHEN {orphan} THEN 'missing_parent' END, "
        f"CASE WHEN {same_key} THEN 'repeated_key' END, CASE WHEN {broken} THEN 'row_rule' END], lambda x: x IS NOT NULL) "
        f"AS reasons FROM {name}_given g), {name}_kept AS (SELECT * FROM {name}_checked WHERE len(reasons) = 0)"
    )


SCHEMA_ENFORCED_LOAD_SQL = "WITH " + ", ".join(_checked_table(name) for name in load_order()) + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_row_key(name)} AS row_key, reasons FROM {name}_checked WHERE len(reasons) > 0"
    for name in load_order()
)
NEW_ASSETS = (
    "fresh AS (SELECT DISTINCT ticker FROM valid v WHERE ticker IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM assets a WHERE a.ticker = v.ticker)), "
    "new_assets AS (SELECT (SELECT coalesce(max(asset_id), 0) FROM assets) + row_number() OVER (ORDER BY ticker) AS asset_id, "
    "ticker FROM fresh)"
)
ASSIGN_KEYS_SQL = (
    f"WITH {CLEANING_CTES}, {NEW_ASSETS} SELECT asset_id, ticker, false AS is_new FROM assets UNION ALL "
    "SELECT asset_id, ticker, true AS is_new FROM new_assets"
)

_BAR_JSON = '[{"t": "VARCHAR", "o": "VARCHAR", "h": "VARCHAR", "l": "VARCHAR", "c": "VARCHAR", "v": "VARCHAR"}]'
_SCAN = (
    "scan AS (SELECT request_id, ticker, fetched_at, TRY_CAST(b.t AS DATE) AS date, TRY_CAST(b.o AS DOUBLE) AS open, "
    "TRY_CAST(b.h AS DOUBLE) AS high, TRY_CAST(b.l AS DOUBLE) AS low, TRY_CAST(b.c AS DOUBLE) AS close, "
    "TRY_CAST(b.v AS DOUBLE) AS volume FROM (SELECT request_id, ticker, fetched_at, start_date, end_date, "
    f"unnest(from_json(json_extract(body, '$.bars'), '{_BAR_JSON}')) AS b FROM api_responses "
    "WHERE status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.bars') = 'ARRAY') "
    "WHERE TRY_CAST(b.t AS DATE) BETWEEN start_date AND end_date)"
)
API_PAYLOAD_SCAN_SQL = (
    f"WITH {_SCAN} SELECT request_id, ticker, date, open, high, low, close, volume FROM scan"
)
API_FETCH_FAILURES_SQL = (
    f"WITH {_SCAN} SELECT * FROM (SELECT request_id, ticker, status_code, CASE "
    "WHEN status_code IS NULL THEN 'no_response' "
    "WHEN status_code <> 200 THEN 'http_' || CAST(status_code AS VARCHAR) "
    "WHEN NOT coalesce(json_valid(body), false) OR coalesce(json_type(body, '$.bars'), '') <> 'ARRAY' "
    "THEN 'malformed' "
    "WHEN request_id NOT IN (SELECT request_id FROM scan) THEN 'no_data' END AS reason FROM api_responses) "
    "WHERE reason IS NOT NULL"
)
_TRIM_UPPER = r"upper(regexp_replace(s.ticker, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g'))"
_API_MAPPED = (
    f"mapped AS (SELECT s.*, a.asset_id FROM scan s JOIN assets a ON {_TRIM_UPPER} = a.ticker)"
)
PROVIDER_CTES = f"{_SCAN}, {_API_MAPPED}"
KEPT_PROVIDER_BARS = (
    "close IS NOT NULL AND coalesce(high >= low AND high >= open AND high >= close AND low <= open AND low <= close AND open > 0 "
    "AND high > 0 AND low > 0 AND close > 0 AND coalesce(volume, 0) >= 0, false)"
)
API_PRICE_INGEST_SQL = (
    f"WITH {_SCAN}, {_API_MAPPED} SELECT asset_id, price_date, open, high, low, close, volume FROM ("
    "SELECT asset_id, date AS price_date, CAST(open AS DECIMAL(18,6)) AS open, CAST(high AS DECIMAL(18,6)) AS high, "
    "CAST(low AS DECIMAL(18,6)) AS low, CAST(close AS DECIMAL(18,6)) AS close, "
    "CAST(round(coalesce(volume, 0)) AS BIGINT) AS volume, row_number() OVER (PARTITION BY asset_id, date "
    f"ORDER BY fetched_at DESC, request_id DESC) AS rn FROM mapped WHERE {KEPT_PROVIDER_BARS}) WHERE rn = 1"
)
API_FEED_RECONCILIATION_SQL = (
    f"WITH {STORE_CTES}, {_SCAN}, {_API_MAPPED} SELECT DISTINCT m.asset_id, m.date, m.close AS api_close, "
    "CAST(s.close AS DOUBLE) AS stored_close FROM mapped m JOIN store s ON m.asset_id = s.asset_id "
    "AND m.date = s.price_date WHERE m.close IS NOT NULL AND abs(m.close - CAST(s.close AS DOUBLE)) > 0.01"
)
