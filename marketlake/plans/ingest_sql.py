"""Reference SQL (DuckDB dialect) for the ingest and data-quality jobs in ``ingest.py``."""

from marketlake.plans.prices_sql import CLEANING_CTES, OUTLIER_CTES, VALID_RULE, cleaning_ctes


def store_ctes(feed: str = "price_feed") -> str:
    """Cleaning CTEs plus ``store``: the last arrival per (asset_id, price_date) of mapped, dated bars."""
    return cleaning_ctes(feed) + (
        ", store AS (SELECT asset_id, price_date, open, high, low, close, volume FROM ("
        "SELECT a.asset_id, CAST(v.date AS DATE) AS price_date, CAST(v.open AS DECIMAL(18,6)) AS open, "
        "CAST(v.high AS DECIMAL(18,6)) AS high, CAST(v.low AS DECIMAL(18,6)) AS low, "
        "CAST(v.close AS DECIMAL(18,6)) AS close, CAST(round(v.volume) AS BIGINT) AS volume, "
        "row_number() OVER (PARTITION BY a.asset_id, CAST(v.date AS DATE) "
        "ORDER BY v.received_at DESC, v.source_file DESC, v.line_no DESC) AS rn "
        "FROM valid v JOIN assets a ON v.ticker = a.ticker WHERE v.date IS NOT NULL) WHERE rn = 1)"
    )


STORE_CTES = store_ctes()

_CLASSIFIED = (
    "classified AS (SELECT t.*, m.matches, CASE WHEN no_close THEN 'no_close' WHEN any_bad THEN 'quarantined' "
    f"WHEN NOT {VALID_RULE} THEN 'invalid' WHEN m.matches IS NULL THEN 'unmapped' "
    "WHEN date IS NULL THEN 'undated' ELSE 'loadable' END AS bucket FROM typed t "
    "LEFT JOIN (SELECT ticker, count(*) AS matches FROM assets GROUP BY ticker) m ON t.ticker = m.ticker)"
)

RESOLVE_ASSET_IDS_SQL = f"WITH {CLEANING_CTES} SELECT v.*, a.asset_id FROM valid v JOIN assets a ON v.ticker = a.ticker"
UNMAPPED_TICKERS_SQL = (
    f"WITH {CLEANING_CTES} SELECT DISTINCT ticker FROM valid v "
    "WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.ticker = v.ticker)"
)
LOAD_PROJECTION_SQL = (
    f"WITH {CLEANING_CTES} SELECT a.asset_id, CAST(v.date AS DATE) AS price_date, "
    "CAST(v.open AS DECIMAL(18,6)) AS open, CAST(v.high AS DECIMAL(18,6)) AS high, "
    "CAST(v.low AS DECIMAL(18,6)) AS low, CAST(v.close AS DECIMAL(18,6)) AS close, "
    "CAST(round(v.volume) AS BIGINT) AS volume FROM valid v JOIN assets a ON v.ticker = a.ticker"
)
PRICE_BATCH_INGEST_SQL = f"WITH {STORE_CTES} SELECT * FROM store"
# Every batch row arrived after every target row, so the merged table equals a load of everything.
UPSERT_PRICES_SQL = PRICE_BATCH_INGEST_SQL
PRICE_STORE_AS_OF_SQL = (
    "WITH " + store_ctes("(SELECT * FROM price_feed WHERE received_at <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00')")
    + " SELECT * FROM store"
)
SOURCE_QUALITY_REPORT_SQL = (
    f"WITH {CLEANING_CTES}, {_CLASSIFIED} SELECT source_file, count(*) AS rows, "
    + ", ".join(
        f"count(*) FILTER (WHERE bucket = '{b}') AS {b}"
        for b in ["no_close", "quarantined", "invalid", "unmapped", "undated", "loadable"]
    )
    + ", min(received_at) AS first_received_at FROM classified GROUP BY source_file"
)
RUN_SUMMARY_SQL = (
    f"WITH {OUTLIER_CTES}, {_CLASSIFIED} SELECT "
    "(SELECT count(*) FROM classified) AS extracted, "
    "(SELECT count(*) FROM clean) AS after_cleaning, "
    "(SELECT count(*) FROM classified WHERE bucket = 'quarantined') AS quarantined, "
    "(SELECT count(*) FROM classified WHERE bucket = 'invalid') AS invalid, "
    "(SELECT count(*) FROM outliers WHERE is_outlier) AS outliers_flagged, "
    "(SELECT count(*) FROM (SELECT DISTINCT ticker FROM valid v "
    "WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.ticker = v.ticker))) AS unmapped_tickers, "
    "(SELECT count(*) FROM valid v JOIN assets a ON v.ticker = a.ticker WHERE v.date IS NOT NULL) AS upserted, "
    "CAST(0 AS BIGINT) AS source_failures"
)
DUPLICATE_BAR_CONFLICTS_SQL = (
    f"WITH {CLEANING_CTES} SELECT ticker, CAST(date AS DATE) AS date, count(*) AS deliveries, "
    "count(DISTINCT close) AS distinct_closes, min(close) AS min_close, max(close) AS max_close, "
    "count(DISTINCT source_file) AS sources FROM valid WHERE ticker IS NOT NULL AND date IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(*) > 1 AND count(DISTINCT close) > 1"
)
LATE_BAR_ARRIVALS_SQL = (
    f"WITH {CLEANING_CTES} SELECT * FROM (SELECT source_file, line_no, ticker, CAST(date AS DATE) AS date, "
    "received_at, CAST(CAST(received_at AS DATE) - CAST(date AS DATE) AS INTEGER) AS days_late "
    "FROM valid WHERE date IS NOT NULL) WHERE days_late > 5"
)
APPROX_DAILY_TICKER_COVERAGE_SQL = (
    f"WITH {CLEANING_CTES} SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows, "
    "count(DISTINCT ticker) AS tickers FROM clean WHERE ticker IS NOT NULL GROUP BY 1"
)
