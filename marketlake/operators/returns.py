"""Close-to-close returns and rolling z-score outlier flags on validated bar series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import finite_or_null
from marketlake.operators.series import DEFAULT_CHUNK_ROWS, over_bar_series, series_window

OUTLIER_FRAME_ROWS = 20
OUTLIER_MIN_RETURNS = 5
OUTLIER_THRESHOLD = 3.0


def _add_return(rows: DataFrame, w: Window) -> DataFrame:
    previous = F.lag("close").over(w)
    return rows.withColumn("daily_return", finite_or_null(F.try_divide(F.col("close"), previous) - 1))


def _add_outlier_flag(rows: DataFrame, w: Window, threshold: float, frame_rows: int,
                      min_returns: int) -> DataFrame:
    frame = w.rowsBetween(-(frame_rows - 1), 0)
    r = F.col("daily_return")
    n = F.count(r).over(frame)
    mean = F.avg(r).over(frame)
    sd = F.stddev_samp(r).over(frame)
    z = F.try_divide(F.abs(r - mean), sd)
    flag = r.isNotNull() & (n >= min_returns) & (sd > 0) & (z > threshold)
    return rows.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))


def daily_returns(valid: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """close / previous close - 1 per ticker series; NULL for a series' first row or a non-finite result.

    "Previous" is the previous surviving row of the series, not the previous calendar day.
    """
    return over_bar_series(valid, lambda rows: _add_return(rows, series_window()), lookback=1,
                           chunk_rows=chunk_rows)


def price_outliers(
    valid: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    frame_rows: int = OUTLIER_FRAME_ROWS,
    min_returns: int = OUTLIER_MIN_RETURNS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    from_date: _dt.date | None = None,
    keep_undated: bool = False,
) -> DataFrame:
    """Adds daily_return and is_outlier: |return - mean| / sample sd > threshold over the row and
    the ``frame_rows - 1`` rows before it, given at least ``min_returns`` non-NULL returns.

    is_outlier is never NULL. The row is part of its own frame. With ``from_date`` only bars dated
    on or after it (plus undated bars with ``keep_undated``) are returned, computed over their
    full history.
    """

    def compute(rows: DataFrame) -> DataFrame:
        w = series_window()
        return _add_outlier_flag(_add_return(rows, w), w, threshold, frame_rows, min_returns)

    out = over_bar_series(valid, compute, lookback=frame_rows, chunk_rows=chunk_rows, from_date=from_date,
                          keep_undated=keep_undated)
    if from_date is not None:
        recent = F.col("date") >= F.lit(from_date.isoformat()).cast("timestamp_ntz")
        out = out.filter(recent | F.col("date").isNull()) if keep_undated else out.filter(recent)
    return out


def abnormal_price_moves(outliers: DataFrame) -> DataFrame:
    """The flagged bars, ready for review."""
    return outliers.filter("is_outlier").select(
        "source_file", "line_no", "ticker", "date", "close", "daily_return"
    )
