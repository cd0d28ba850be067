"""Joins that stay balanced when one key is shared by very many rows.

The platform's benchmark asset is held by almost every portfolio, so joining holdings to an
asset's daily prices produces (portfolios holding it) x (days) rows for that single key. A plain
shuffle join would build all of them in one task. Here each key gets a salt count sized to how
many rows the many-side holds for it; those rows are spread over the salts and the other side is
copied once per salt. Keys with few rows get one salt and join exactly as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SALT = 2_000


def salted_join(many: DataFrame, other: DataFrame, key: str, spread_by: list[str],
                rows_per_salt: int = DEFAULT_ROWS_PER_SALT, how: str = "inner") -> DataFrame:
    """``many.join(other, key, how)`` with hot keys spread over several tasks.

    ``many`` may hold many rows per key (their count sets the salts); ``spread_by`` columns of
    ``many`` choose a row's salt deterministically. ``other`` is replicated once per salt of its
    key, so the result is exactly that of the plain join.
    """
    salts = many.groupBy(key).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_salt))).cast("int").alias("_salts")
    )
    salted_many = many.join(salts, key, "inner").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.col("_salts")).cast("int")
    )
    salted_other = other.join(salts, key, "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_many.join(salted_other.drop("_salts"), [key, "_salt"], how).drop("_salt", "_salts")


def join_by_day(many: DataFrame, daily: DataFrame, key: str, owner: str, date: str = "date",
                rows_per_salt: int = DEFAULT_ROWS_PER_SALT) -> DataFrame:
    """``many`` joined to the daily rows of its keys, for sums per ``owner`` and day.

    A plain join followed by a sum keeps a total for nearly every owner and day in every task, as each task
    holds some assets of all owners. Here the daily rows are joined a quarter at a time, as arrays, and dealt by owner
    and quarter before they are unpacked. Group the result by ``owner``, ``quarter`` and ``date``: those
    sums need no further shuffle and hold only the days of the owners at hand.
    """
    values = [c for c in daily.columns if c not in (key, date)]
    quarters = daily.groupBy(key, F.trunc(date, "quarter").alias("quarter")).agg(
        F.collect_list(F.struct(date, *values)).alias("_days"))
    packed = quarters.select(key, "quarter", *[F.col(f"_days.{c}").alias(f"_{c}") for c in (date, *values)])
    joined = salted_join(many, packed, key, [owner], rows_per_salt).repartition(owner, "quarter")
    days = joined.select("*", F.posexplode(f"_{date}").alias("_day", date))
    return days.select(*many.columns, "quarter", date, *[F.get(f"_{c}", F.col("_day")).alias(c) for c in values])
