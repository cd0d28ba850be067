"""Fixed table schemas. Raw landed data is read with these instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_TEXT_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
# The order in which landed rows are applied: later rows win.
ARRIVAL_ORDER = ["received_at", "source_file", "line_no"]

PRICE_FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in BAR_TEXT_COLUMNS]
)

CLEAN_BARS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)

# The landed text of each price, carried to the store so that no digit is lost on the way.
PRICE_TEXTS = {c: f"{c}_text" for c in PRICE_COLUMNS}

_PRICE_DECIMAL = T.DecimalType(18, 6)

# The stored price table as readers see it: one row per (asset_id, price_date).
STORED_PRICES = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("price_date", T.DateType()),
    ]
    + [T.StructField(c, _PRICE_DECIMAL) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType())]
)
STORED_PRICE_COLUMNS = [f.name for f in STORED_PRICES.fields]

# Lineage kept next to each stored row: the landed row it came from. An incremental load uses
# it to apply a bar only when it arrived later than the stored one.
LINEAGE_COLUMNS = ["src_received_at", "src_file", "src_line_no"]
PRICE_STORE = T.StructType(
    STORED_PRICES.fields
    + [
        T.StructField("src_received_at", T.TimestampType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line_no", T.LongType()),
        T.StructField("price_month", T.IntegerType()),
        T.StructField("asset_range", T.IntegerType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Provider payload: {"meta": {...}, "bars": [{"t", "o", "h", "l", "c", "v"}, ...]}.
# Bar fields are read as text so that numbers and quoted numbers both survive.
API_BODY = T.StructType(
    [
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "bars",
            T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in "tohlcv"])),
        ),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
