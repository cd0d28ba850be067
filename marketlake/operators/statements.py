"""Statements to clients: restated quarter-end values and yearly tax figures of dated positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_date
from marketlake.operators.adjusted import price_up_to, with_split_factor
from marketlake.operators.positions import position_changes
from marketlake.operators.skew import salted_join

REPORTED_AFTER_DAYS = 5


def _quarter(date: Column) -> Column:
    """Calendar quarters numbered one after the other."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_end_prices(bars: DataFrame, splits: DataFrame, after_days: int = REPORTED_AFTER_DAYS) -> DataFrame:
    """(asset_id, quarter, reported, current): adjusted prices at each quarter's end, as then known and as known now.

    ``bars`` are stored rows with lineage, before deduplication. A bar counts from the quarter in which both its
    date lies and it had arrived ``after_days`` after the quarter's end. Of a quarter's bars and all earlier
    ones, that of the latest date and arrival gives the price, so one aggregate covers every quarter's view.
    """
    arrived = _quarter(F.date_sub(utc_date(F.col("src_received_at")), after_days))
    latest = F.struct("price_date", *schemas.LINEAGE_COLUMNS, F.col("close").cast("double").alias("close"))
    views = F.array(F.struct(F.lit("current").alias("view"), _quarter(F.col("price_date")).alias("quarter")),
                    F.struct(F.lit("reported").alias("view"), F.greatest(_quarter(F.col("price_date")), arrived).alias("quarter")))
    seen = bars.filter(F.col("close").isNotNull()).select("asset_id", latest.alias("bar"), F.inline(views)).groupBy(
        "asset_id", "view", "quarter").agg(F.max("bar").alias("bar"))
    last = bars.agg(F.max(_quarter(F.col("price_date")))).first()[0]
    by_quarter = Window.partitionBy("asset_id", "view").orderBy("quarter")
    spans = seen.withColumn("bar", F.max("bar").over(by_quarter)).withColumn(
        "end", F.coalesce(F.lead("quarter").over(by_quarter) - 1, F.lit(last)))
    prices = with_split_factor(spans.select("asset_id", "view", "quarter", "end", "bar.price_date", "bar.close"), "price_date", splits)
    # Each view's quarters follow on from each other, so a quarter has one row per view.
    quarters = prices.filter(F.col("quarter") <= F.col("end")).select(
        "asset_id", "view", (F.col("close") / F.col("split_factor")).alias("price"),
        F.explode(F.sequence("quarter", "end")).alias("quarter"))
    return quarters.groupBy("asset_id", "quarter").agg(
        *[F.max(F.when(F.col("view") == view, F.col("price"))).alias(view) for view in ("reported", "current")])


def quarter_end_restatements(changes: DataFrame, bars: DataFrame, splits: DataFrame,
                             tolerance: float = 0.01) -> DataFrame:
    """Portfolios and quarters whose value at quarter end differs between the prices known then and now."""
    priced_quarters = bars.select(_quarter(F.col("price_date")).alias("quarter")).distinct()
    first, last = bars.agg(F.min(_quarter(F.col("price_date"))), F.max(_quarter(F.col("price_date")))).first()
    following = Window.partitionBy("portfolio_id", "asset_id").orderBy("effective_date")
    held = (
        position_changes(changes)
        .withColumn("until", F.coalesce(_quarter(F.lead("effective_date").over(following)) - 1, F.lit(last)))
        .withColumns({"since": F.greatest(_quarter(F.col("effective_date")), F.lit(first)), "until": F.least("until", F.lit(last))})
        .filter("quantity <> 0 AND since <= until")
        .select("portfolio_id", "asset_id", "quantity", F.explode(F.sequence("since", "until")).alias("quarter"))
        .join(F.broadcast(priced_quarters), "quarter")  # one row per calendar quarter
    )
    key = F.struct("asset_id", "quarter")
    prices = quarter_end_prices(bars, splits).select(key.alias("at"), "reported", "current")
    values = salted_join(held.withColumn("at", key), prices, "at", ["portfolio_id"]).groupBy("portfolio_id", "quarter").agg(
        *[F.coalesce(F.sum(F.col("quantity") * F.col(view)), F.lit(0.0)).alias(f"{view}_value") for view in ("reported", "current")])
    return values.filter(F.abs(F.col("reported_value") - F.col("current_value")) > tolerance).select(
        "portfolio_id", F.floor(F.col("quarter") / 4).cast("int").alias("year"), (F.col("quarter") % 4 + 1).cast("int").alias("quarter"),
        "reported_value", "current_value")


def _after_trade(state: Column, trade: Column) -> Column:
    """A position after a trade: its size, its average cost and the gains realised so far."""
    held, size, price, cost = state["held"], trade["quantity"], trade["price"], state["cost"]
    grows = (held * size >= 0) & (F.abs(size) > F.abs(held))
    flips = held * size < 0
    closed = F.when(flips, F.abs(held)).otherwise(F.abs(held) - F.abs(size))
    gain = closed * (price - cost) * F.signum(held)
    new_cost = F.when(grows, (F.abs(held) * cost + (F.abs(size) - F.abs(held)) * price) / F.abs(size)).when(flips, price).otherwise(cost)
    sale = F.array(F.struct(trade["date"].alias("date"), gain.alias("gain")))
    return F.struct(size.alias("held"), new_cost.alias("cost"),
                    F.when(grows, state["sales"]).otherwise(F.concat(state["sales"], sale)).alias("sales"))


def realized_gains(changes: DataFrame, prices: DataFrame) -> DataFrame:
    """(portfolio_id, date, gain) of every trade that reduces a position, measured against its average cost.

    A trade's price is the asset's latest one up to its date, else its first; assets without prices are left
    out. A position's trades are replayed in one array, which holds at most one size per day.
    """
    sizes = position_changes(changes).withColumn("date", F.col("effective_date"))
    before = F.lag("quantity", 1, 0.0).over(Window.partitionBy("portfolio_id", "asset_id").orderBy("date"))
    trades = sizes.withColumn("before", before).filter("quantity <> before")
    first = prices.groupBy("asset_id").agg(F.min_by("adjusted_close", "price_date").alias("first_price"))
    priced = trades.join(price_up_to(prices, trades), ["asset_id", "date"]).join(first, "asset_id")
    trade = F.struct("date", "quantity", F.coalesce("adjusted_close", "first_price").alias("price"))
    none = F.array().cast("array<struct<date:date,gain:double>>")
    start = F.struct(F.lit(0.0).alias("held"), F.lit(0.0).alias("cost"), none.alias("sales"))
    replayed = priced.groupBy("portfolio_id", "asset_id").agg(F.sort_array(F.collect_list(trade)).alias("trades")).select(
        "portfolio_id", F.aggregate("trades", start, _after_trade)["sales"].alias("sales"))
    return replayed.select("portfolio_id", F.inline("sales"))


def dividend_income(changes: DataFrame, dividends: DataFrame, splits: DataFrame) -> DataFrame:
    """(portfolio_id, date, income) of every dividend paid on a position that was held; short positions pay it."""
    paid = dividends.select("asset_id", F.col("payment_date").alias("date"), F.col("dividend_amount").cast("double").alias("amount"))
    payments = with_split_factor(paid, "date", splits).groupBy("asset_id").agg(
        F.collect_list(F.struct("date", (F.col("amount") / F.col("split_factor")).alias("amount"))).alias("payments"))
    following = Window.partitionBy("portfolio_id", "asset_id").orderBy("effective_date")
    held = position_changes(changes).withColumn("until", F.lead("effective_date").over(following)).filter("quantity <> 0")
    # An asset's payments travel as one array, so positions are not multiplied by payments they didn't get.
    received = F.filter("payments", lambda p: (p["date"] >= F.col("effective_date")) & (F.col("until").isNull() | (p["date"] < F.col("until"))))
    return salted_join(held, payments, "asset_id", ["portfolio_id"]).select(
        "portfolio_id", "quantity", F.inline(received)).select("portfolio_id", "date", (F.col("quantity") * F.col("amount")).alias("income"))


def annual_tax_statement(changes: DataFrame, prices: DataFrame, dividends: DataFrame, splits: DataFrame) -> DataFrame:
    """Per portfolio and calendar year: reducing trades, the gain they realised and the dividends received."""
    events = realized_gains(changes, prices).withColumn("disposal", F.lit(1)).unionByName(
        dividend_income(changes, dividends, splits), allowMissingColumns=True)
    return events.groupBy("portfolio_id", F.year("date").alias("year")).agg(
        F.count("disposal").alias("disposals"),
        F.round(F.coalesce(F.sum("gain"), F.lit(0.0)), 6).alias("realized_gain"),
        F.round(F.coalesce(F.sum("income"), F.lit(0.0)), 6).alias("dividend_income"))
