"""Reference SQL (DuckDB dialect) for the jobs in ``loads.py``."""

from marketlake.plans.audits_sql import KEPT_PROVIDER_BARS, NEW_ASSETS, PROVIDER_CTES
from marketlake.plans.prices_sql import CLEANING_CTES

_FILE_BARS = (
    "SELECT a.asset_id, CAST(v.date AS DATE) AS price_date, v.open, v.high, v.low, v.close, v.volume, v.received_at AS arrived, "
    "v.source_file, v.line_no AS place, '{source}' AS source FROM valid v JOIN {assets} a ON v.ticker = a.ticker WHERE v.date IS NOT NULL"
)
_STORED = (
    "asset_id, price_date, CAST(open AS DECIMAL(18,6)) AS open, CAST(high AS DECIMAL(18,6)) AS high, CAST(low AS DECIMAL(18,6)) AS low, "
    "CAST(close AS DECIMAL(18,6)) AS close, CAST(round(volume) AS BIGINT) AS volume"
)
_LAST = "row_number() OVER (PARTITION BY asset_id, price_date ORDER BY arrived DESC, source, source_file DESC, place DESC) = 1"

ALL_SOURCE_PRICE_LOAD_SQL = (
    f"WITH {CLEANING_CTES}, {PROVIDER_CTES}, bar AS ({_FILE_BARS.format(source='file', assets='assets')} UNION ALL "
    "SELECT asset_id, date, open, high, low, close, coalesce(volume, 0), fetched_at, NULL, request_id, 'provider' "
    f"FROM mapped WHERE {KEPT_PROVIDER_BARS}) SELECT {_STORED}, source FROM bar QUALIFY {_LAST}"
)
NEW_ASSET_BACKFILL_SQL = (
    f"WITH {CLEANING_CTES}, {NEW_ASSETS}, bar AS ({_FILE_BARS.format(source='file', assets='new_assets')} AND a.ticker <> '') "
    f"SELECT {_STORED} FROM bar QUALIFY {_LAST}"
)
