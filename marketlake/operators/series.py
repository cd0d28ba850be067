"""Row-ordered windows over per-ticker bar series that stay balanced when one ticker is huge.

A plain ``Window.partitionBy("ticker")`` sends a ticker's whole history to one task. The platform's
benchmark ticker alone is a tenth of all landed rows, and any ticker may grow to a third, so the
series with more than ``chunk_rows`` rows are cut into chunks of that size instead:

1. Rows are grouped into buckets of (ticker, bar date, arrival day) and ranked inside them. The bucket order matches the
   series order (date, NULL dates last, then arrival time), and a bucket holds one day's
   deliveries of one ticker, so it stays small however big the ticker is.
2. A count per bucket, read off the same ranked rows, gives a small table (bounded by tickers x
   calendar days). A running sum over it yields each bucket's first position in its series.
3. Each row's exact position is its bucket offset plus its rank inside the bucket.
4. Rows are assigned to chunks of ``chunk_rows`` positions. A row is also copied, as look-back
   context, into the following chunks that need it (at most ``lookback`` rows back), so a
   window computed per (ticker, chunk) sees the same preceding rows as one computed per ticker.
5. Context copies are dropped after the window functions run.

All shorter series, which are most, are windowed whole: their rows are shuffled once, and none of the steps
above is needed. Only the number of rows per series is counted before.

Every step is a built-in aggregate, join or window, so the work is spread over the cluster and
the result is exactly that of the unchunked window.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import utc_date

DEFAULT_CHUNK_ROWS = 20_000

# The series' name comes first, as sorting is fastest where the first column tells most rows apart.
_SERIES = ["_k", "_k_null"]
_BUCKET = [*_SERIES, "_d_null", "_d", "_rday"]
_ARRIVAL = ["received_at", "source_file", "line_no"]
_HELPERS = _BUCKET + ["_pos", "_chunk", "_home", "_off", "_cnt", "_from"]


def series_window() -> Window:
    """The window that the compute callback of ``over_bar_series`` must use."""
    return Window.partitionBy(*_SERIES, "_chunk").orderBy("_d_null", "_d", *_ARRIVAL, "_pos")


def over_bar_series(
    bars: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    lookback: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    from_date: _dt.date | None = None,
    series_col: str = "ticker",
    keep_undated: bool = False,
) -> DataFrame:
    """Apply row-ordered window functions per bar series, chunked for balance.

    A series is all rows with the same ``series_col`` value (NULL forms one series), ordered by
    date (NULL dates last), received_at, source_file, line_no. ``compute`` receives the chunked
    rows and must add its columns using ``series_window()``, looking back at most ``lookback``
    rows. With ``from_date``, only rows dated on or after it (and, with ``keep_undated``, rows
    without a date, which sort last) are returned, and only those rows and their look-back
    context are windowed.
    """
    if chunk_rows < 1 or lookback < 0:
        raise ValueError("chunk_rows must be positive and lookback non-negative")
    keyed = bars.select(
        "*",
        F.col(series_col).isNull().alias("_k_null"),
        F.coalesce(F.col(series_col), F.lit("")).alias("_k"),
        F.col("date").isNull().alias("_d_null"),
        F.coalesce(F.col("date"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("_d"),
        utc_date(F.col("received_at")).alias("_rday"),
    )

    within = Window.partitionBy(*_BUCKET).orderBy(*_ARRIVAL)
    running = Window.partitionBy(*_SERIES).orderBy("_d_null", "_d", "_rday")

    def with_offsets(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "_off",
            F.coalesce(F.sum("_cnt").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )

    short = None
    if from_date is None:
        # At most one series in ``chunk_rows`` rows is long, so their names are few.
        long = F.broadcast(keyed.groupBy(*_SERIES).agg(F.count(F.lit(1)).alias("_cnt")).filter(
            F.col("_cnt") > chunk_rows).select(*_SERIES))
        whole = {c: F.lit(0).cast("long") for c in ("_pos", "_from", "_home", "_chunk")}
        short = keyed.join(long, _SERIES, "left_anti").withColumns(whole)
        keyed = keyed.join(long, _SERIES, "left_semi")
        # Rank rows inside their bucket first; the bucket counts are then read off the same
        # shuffled rows, so Spark reuses that exchange and the input is scanned and parsed once.
        ranked = keyed.withColumn("_rn", F.row_number().over(within) - 1)
        offsets = with_offsets(ranked.groupBy(*_BUCKET).agg(F.count(F.lit(1)).alias("_cnt")))
        offsets = offsets.withColumn("_from", F.lit(0).cast("long"))
        positioned = ranked.join(offsets, _BUCKET)
    else:
        # Only recent rows and their look-back are windowed: count all buckets with a cheap
        # aggregate, keep the buckets that reach the recent part, and rank rows in those alone.
        start = F.lit(from_date.isoformat()).cast("timestamp_ntz")
        recent = F.col("_d") >= start
        if keep_undated:
            recent = recent | F.col("_d_null")
        else:
            recent = recent & ~F.col("_d_null")
        offsets = with_offsets(keyed.groupBy(*_BUCKET).agg(F.count(F.lit(1)).alias("_cnt")))
        offsets = offsets.withColumn(
            "_from", F.min(F.when(recent, F.col("_off"))).over(Window.partitionBy(*_SERIES))
        ).filter(F.col("_off") + F.col("_cnt") > F.col("_from") - lookback)
        positioned = keyed.join(offsets, _BUCKET).withColumn("_rn", F.row_number().over(within) - 1)
    positioned = (
        positioned.withColumn("_pos", F.col("_off") + F.col("_rn"))
        .filter(F.col("_pos") >= F.col("_from") - lookback)
        .drop("_rn")
    )
    home = F.floor(F.col("_pos") / chunk_rows)
    chunked = positioned.withColumn("_home", home).withColumn(
        "_chunk", F.explode(F.sequence(home, F.floor((F.col("_pos") + lookback) / chunk_rows)))
    )
    if short is not None:
        chunked = short.unionByName(chunked.select(*short.columns))
    result = compute(chunked)
    return result.filter((F.col("_chunk") == F.col("_home")) & (F.col("_pos") >= F.col("_from"))).drop(
        *_HELPERS
    )
