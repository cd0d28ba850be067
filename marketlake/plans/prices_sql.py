"""Reference SQL (DuckDB dialect) for the price-feed jobs, over tables registered under their names.

Each constant computes the same rows as the job of the same name in ``prices.py``; the tests run
both and compare. The fragments spell out the cleaning and validation rules a second time, in
plain SQL, so a mistake in one formulation shows up as a difference.
"""

# RE2 character class of the Unicode White_Space characters.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MISSING = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_FIELDS = ["date", "open", "high", "low", "close", "volume"]


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN {_MISSING})"


def _parsed(col: str) -> str:
    if col == "date":
        return f"(CASE WHEN regexp_full_match({col}, '{_DATE}') THEN TRY_CAST({col} AS TIMESTAMP) END)"
    return f"(CASE WHEN regexp_full_match({col}, '{_NUMBER}') THEN TRY_CAST({col} AS DOUBLE) END)"


def _bad(col: str) -> str:
    return f"(NOT {_missing(col)} AND {_parsed(col)} IS NULL)"


_TRIMMED = (
    "SELECT source_file, line_no, received_at, upper(" + _trim("ticker") + ") AS ticker, "
    + ", ".join(f"{_trim(c)} AS {c}" for c in _FIELDS)
    + " FROM {feed}"
)
_STATUS = (
    "SELECT *, " + _missing("close") + " AS no_close, ("
    + " OR ".join(_bad(c) for c in _FIELDS) + ") AS any_bad, "
    + "list_filter([" + ", ".join(f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in _FIELDS)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM trimmed"
)
_TYPED = (
    "SELECT source_file, line_no, received_at, ticker, "
    + f"{_parsed('date')} AS date, "
    + ", ".join(f"{_parsed(c)} AS {c}" for c in ["open", "high", "low", "close"])
    + f", CASE WHEN {_missing('volume')} THEN 0.0 ELSE {_parsed('volume')} END AS volume, no_close, any_bad"
    + " FROM status"
)
_CLEAN = (
    "SELECT source_file, line_no, received_at, ticker, date, open, high, low, close, volume "
    "FROM typed WHERE NOT no_close AND NOT any_bad"
)
_VALID_RULE = (
    "coalesce(high >= low AND high >= open AND high >= close AND low <= open AND low <= close "
    "AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0, false)"
)
_VALID = f"SELECT * FROM clean WHERE {_VALID_RULE}"

VALID_RULE = _VALID_RULE


def cleaning_ctes(feed: str = "price_feed") -> str:
    """CTEs trimmed, status, typed, clean and valid over ``feed`` (a table name or subquery)."""
    return (
        f"trimmed AS ({_TRIMMED.replace('{feed}', feed)}), status AS ({_STATUS}), typed AS ({_TYPED}), "
        f"clean AS ({_CLEAN}), valid AS ({_VALID})"
    )


CLEANING_CTES = cleaning_ctes()

_SERIES = "PARTITION BY ticker ORDER BY date ASC NULLS LAST, received_at, source_file, line_no"
_RETURNS = (
    "SELECT *, CASE WHEN isfinite(r) THEN r END AS daily_return FROM ("
    f"SELECT *, close / nullif(lag(close) OVER ({_SERIES}), 0) - 1 AS r FROM valid)"
)
_FRAME = f"({_SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"
_OUTLIERS = (
    "SELECT source_file, line_no, received_at, ticker, date, open, high, low, close, volume, daily_return, "
    "coalesce(daily_return IS NOT NULL AND n >= 5 AND sd > 0 AND abs(daily_return - m) / nullif(sd, 0) > 3.0, false) "
    "AS is_outlier FROM ("
    f"SELECT *, count(daily_return) OVER {_FRAME} AS n, avg(daily_return) OVER {_FRAME} AS m, "
    f"stddev_samp(daily_return) OVER {_FRAME} AS sd FROM returns)"
)
OUTLIER_CTES = f"{CLEANING_CTES}, returns AS ({_RETURNS}), outliers AS ({_OUTLIERS})"

RAW_BAR_SCAN_SQL = (
    "SELECT source_file, line_no, received_at, ticker, date, open, high, low, close, volume FROM price_feed"
)
TICKER_LOOKUP_SQL = "SELECT asset_id, ticker FROM assets"
CLEAN_PRICES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM clean"
QUARANTINED_ROWS_SQL = (
    f"WITH {CLEANING_CTES} SELECT source_file, line_no, bad_columns FROM status WHERE NOT no_close AND any_bad"
)
VALIDATE_OHLCV_SQL = f"WITH {CLEANING_CTES} SELECT * FROM valid"
INVALID_BAR_REPORT_SQL = (
    f"WITH {CLEANING_CTES} SELECT source_file, line_no, ticker, date, list_sort(list_filter(["
    "CASE WHEN high < low THEN 'high_below_low' END, CASE WHEN high < open THEN 'high_below_open' END, "
    "CASE WHEN high < close THEN 'high_below_close' END, CASE WHEN low > open THEN 'low_above_open' END, "
    "CASE WHEN low > close THEN 'low_above_close' END, "
    "CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END, "
    "CASE WHEN volume < 0 THEN 'negative_volume' END, "
    "CASE WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'missing_value' END], lambda x: x IS NOT NULL)) AS reasons "
    f"FROM clean WHERE NOT {_VALID_RULE}"
)
DAILY_RETURNS_SQL = (
    f"WITH {CLEANING_CTES}, returns AS ({_RETURNS}) SELECT source_file, line_no, received_at, ticker, date, "
    "open, high, low, close, volume, daily_return FROM returns"
)
PRICE_OUTLIERS_SQL = f"WITH {OUTLIER_CTES} SELECT * FROM outliers"
ABNORMAL_PRICE_MOVES_SQL = (
    f"WITH {OUTLIER_CTES} SELECT source_file, line_no, ticker, date, close, daily_return FROM outliers WHERE is_outlier"
)
RECENT_OUTLIER_REFRESH_SQL = (
    f"WITH {OUTLIER_CTES} SELECT * FROM outliers WHERE date >= TIMESTAMP '2026-07-01 00:00:00'"
)
MARKET_TIMEZONE_SQL = (
    "SELECT source_file, line_no, received_at, "
    "timezone('Africa/Johannesburg', received_at) AS received_local FROM price_feed"
)
