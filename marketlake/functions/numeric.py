"""Arithmetic that never raises under ANSI mode and maps undefined results to NULL."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and +/-infinity, the value otherwise."""
    return F.when(F.abs(col) < F.lit(_INF), col)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL for a zero or NULL denominator and for non-finite results."""
    return finite_or_null(F.try_divide(numerator, denominator))


def share_of_total(value: Column, partition_cols: list[str]) -> Column:
    """100 x value / sum(value) over the partition; 0.0 when that sum is 0, NULLs adding nothing.

    Used on already aggregated rows (one per group), so the window holds a bounded number of
    rows per partition.
    """
    total = F.coalesce(F.sum(value).over(Window.partitionBy(*partition_cols)), F.lit(0.0))
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.try_divide(value, total))
