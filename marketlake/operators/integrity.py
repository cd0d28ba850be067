"""Table integrity: the schema's row rules, keys, references and cascading deletes as DataFrame jobs.

Parquet tables do not enforce CHECK, PRIMARY KEY or FOREIGN KEY constraints, so the audits return
the violating rows instead, and ``enforce_schema`` splits rows into those a store may hold and those it
must refuse.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import shared_dir

ASSET_CLASSES = ("Equities", "Fixed Income", "Cash")
SECTORS = ("Consumer Electronics", "Energy", "Entertainment", "Financials", "Healthcare", "Technology")

# Required columns per table.
NOT_NULL = {
    "managers": ["firm_name", "strategy_type", "created_at"],
    "portfolios": ["manager_id", "allocation_pct", "created_at"],
    "assets": ["ticker", "asset_class", "created_at"],
    "portfolio_holdings": ["portfolio_id", "asset_id", "weight_pct"],
    "dividends": ["asset_id", "dividend_amount", "payment_date"],
    "portfolio_targets": ["portfolio_id", "asset_class", "target_pct"],
}
# Longest text allowed per column, in characters.
MAX_LENGTH = {
    "managers": {"firm_name": 255, "strategy_type": 100},
    "portfolios": {"benchmark": 100},
    "assets": {"ticker": 20, "asset_class": 50},
    "portfolio_targets": {"asset_class": 50},
}
# Inclusive numeric ranges; None leaves that end open.
RANGES = {
    "portfolios": {"allocation_pct": (0, 100)},
    "portfolio_holdings": {"weight_pct": (0, 100)},
    "portfolio_targets": {"target_pct": (0, 100)},
    "dividends": {"dividend_amount": (0, None)},
}
ALLOWED = {"assets": {"asset_class": ASSET_CLASSES, "sector": SECTORS}}
# Tables keyed by two columns report both, joined with '|'.
ROW_KEY_COLUMNS = {"portfolio_holdings": 2, "portfolio_targets": 2}

UNIQUE_KEYS = [
    ("managers", ["manager_id"]),
    ("portfolios", ["portfolio_id"]),
    ("assets", ["asset_id"]),
    ("assets", ["ticker"]),
    ("portfolio_holdings", ["portfolio_id", "asset_id"]),
    ("dividends", ["dividend_id"]),
    ("portfolio_targets", ["portfolio_id", "asset_class"]),
]


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    parent_column: str


REFERENCES = [
    Reference("portfolios", "manager_id", "managers", "manager_id"),
    Reference("portfolio_holdings", "portfolio_id", "portfolios", "portfolio_id"),
    Reference("portfolio_holdings", "asset_id", "assets", "asset_id"),
    Reference("dividends", "asset_id", "assets", "asset_id"),
    Reference("portfolio_targets", "portfolio_id", "portfolios", "portfolio_id"),
    Reference("market_prices", "asset_id", "assets", "asset_id"),
]


def _row_key(df: DataFrame, table: str) -> Column:
    cols = df.columns[: ROW_KEY_COLUMNS.get(table, 1)]
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _failures(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, failed) for every rule of a table; a rule other than not_null passes on NULL."""
    out = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    out += [(c, "max_length", F.length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    for c, (low, high) in RANGES.get(table, {}).items():
        failed = F.lit(False)
        if low is not None:
            failed = failed | (F.col(c) < low)
        if high is not None:
            failed = failed | (F.col(c) > high)
        out.append((c, "range", failed))
    out += [(c, "allowed_values", ~F.col(c).isin(*values)) for c, values in ALLOWED.get(table, {}).items()]
    return out


def row_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, broken rule): table_name, row_key, column_name, rule. One pass per table."""
    parts = []
    for name, df in tables.items():
        rules = _failures(name)
        if not rules:
            continue
        hits = F.array(*[
            F.when(F.coalesce(failed, F.lit(False)), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, failed in rules
        ])
        parts.append(
            df.select(_row_key(df, name).alias("row_key"), F.explode(hits).alias("_hit"))
            .filter(F.col("_hit").isNotNull())
            .select(F.lit(name).alias("table_name"), "row_key", "_hit.column_name", "_hit.rule")
        )
    return reduce(DataFrame.unionByName, parts)


def unique_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row; keys with a NULL part are skipped."""
    parts = []
    for name, keys in UNIQUE_KEYS:
        df = tables[name]
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        parts.append(
            df.filter(complete)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference, each non-NULL child value with no parent row and how many child rows hold it.

    References of tables that aren't given are passed over.
    """
    parts = []
    for ref in REFERENCES:
        if ref.child not in tables:
            continue
        parents = tables[ref.parent].select(F.col(ref.parent_column).alias("_id")).distinct()
        parts.append(
            tables[ref.child]
            .select(F.col(ref.column).alias("_id"))
            .filter(F.col("_id").isNotNull())
            .groupBy("_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(parents, "_id", "left_anti")
            .select(
                F.lit(ref.child).alias("child_table"), F.lit(ref.column).alias("child_column"),
                F.col("_id").cast("long").alias("missing_id"), "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


class SchemaViolation(ValueError):
    """Tables about to be published break the schema's rules."""


def parents_first(names: Iterable[str], references: list[Reference] = REFERENCES) -> list[str]:
    """The tables, parents before the children that refer to them. Raises ``ValueError`` if they refer in a circle."""
    order, left = [], list(dict.fromkeys(names))
    while left:
        ready = [n for n in left if not any(r.parent in left for r in references if r.child == n)]
        if not ready:
            raise ValueError(f"tables refer to each other in a circle: {', '.join(left)}")
        order += ready
        left = [n for n in left if n not in ready]
    return order


def load_order() -> list[str]:
    """The schema's dimension and fact tables, parents first."""
    return parents_first(name for name, _ in UNIQUE_KEYS)


def _repeated_key(rows: DataFrame, name: str) -> DataFrame:
    """Add ``repeated_key``: whether the row shares a complete key with another row."""
    rows = rows.withColumn("repeated_key", F.lit(False))
    for table, keys in UNIQUE_KEYS:
        if table == name:
            # Only keys that repeat are joined, so a key held by very many rows costs one row here.
            repeated = rows.dropna(subset=keys).groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias("_repeats")).filter("_repeats")
            rows = rows.join(repeated, keys, "left").withColumn(
                "repeated_key", F.col("repeated_key") | F.col("_repeats").isNotNull()).drop("_repeats")
    return rows


def enforce_schema(tables: dict[str, DataFrame], staging: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows that keep all of the schema's rules, per table, and those refused: (table_name, row_key, reasons).

    Rows equal in all columns count once. A row is refused for ``row_rule`` (it breaks one of its table's
    rules), ``repeated_key`` (another row has the same key; all of them go, as nothing says which is right) and
    ``missing_parent`` (a row that it refers to isn't kept). Tables are written to ``staging``, parents first, so
    that a child is checked against the rows that are really kept.
    """
    spark = next(iter(tables.values())).sparkSession
    kept, refused = {}, []
    for name in load_order():
        columns = tables[name].columns
        failed = [F.coalesce(f, F.lit(False)) for _, _, f in _failures(name)]
        rows = _repeated_key(tables[name].distinct(), name).withColumn("row_rule", reduce(lambda a, b: a | b, failed))
        missing = F.lit(False)
        for i, ref in enumerate(r for r in REFERENCES if r.child == name):
            parents = kept[ref.parent].select(F.col(ref.parent_column).alias(ref.column), F.lit(True).alias(f"_found{i}"))
            rows = rows.join(parents, ref.column, "left")
            missing = missing | (F.col(ref.column).isNotNull() & F.col(f"_found{i}").isNull())
        reasons = F.array_compact(F.array(F.when(missing, F.lit("missing_parent")), F.when(F.col("repeated_key"), F.lit("repeated_key")),
                                          F.when(F.col("row_rule"), F.lit("row_rule"))))
        rows.select(*columns, reasons.alias("reasons")).write.parquet(f"{staging}/{name}")
        checked = spark.read.parquet(f"{staging}/{name}")
        kept[name] = checked.filter(F.size("reasons") == 0).select(*columns)
        refused.append(checked.filter(F.size("reasons") > 0).select(
            F.lit(name).alias("table_name"), _row_key(tables[name], name).alias("row_key"), "reasons"))
    return kept, reduce(DataFrame.unionByName, refused)


def require_valid(tables: dict[str, DataFrame]) -> None:
    """Raise ``SchemaViolation`` unless all three audits find nothing."""
    for audit in (row_constraint_audit, unique_key_audit, foreign_key_audit):
        found = audit(tables).limit(3).collect()
        if found:
            raise SchemaViolation(f"{audit.__name__}: {found}")


def cascade_delete(tables: dict[str, DataFrame], requested: dict[str, DataFrame],
                   references: list[Reference] = REFERENCES) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete rows and everything that depends on them, as cascading keys would: (removed, surviving) rows per table.

    ``requested`` maps a table to the keys to delete from it, in one column named as the table's own. A row goes
    if its key is requested or a row that it refers to goes, whatever the depth; ``references`` lists who refers
    to whom. Unknown and null keys delete nothing. No table is collected.
    """
    removed, surviving = {}, {}
    for name in parents_first(tables, references):
        keys = [(requested[name].columns[0], requested[name])] if name in requested else []
        keys += [(r.column, removed[r.parent].select(F.col(r.parent_column).alias(r.column)))
                 for r in references if r.child == name and r.parent in removed]
        rows, goes = tables[name], F.lit(False)
        for i, (column, gone) in enumerate(keys):
            rows = rows.join(gone.select(column).distinct().withColumn(f"_gone{i}", F.lit(True)), column, "left")
            goes = goes | F.col(f"_gone{i}").isNotNull()
        columns = tables[name].columns
        removed[name], surviving[name] = rows.filter(goes).select(*columns), rows.filter(~goes).select(*columns)
    return removed, surviving


def removed_keys(removed: dict[str, DataFrame]) -> DataFrame:
    """One row per removed row: table_name, id (the row's first column) and detail (the rest of its key, or null)."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("long").alias("id"),
                    (F.col(rows.columns[1]) if ROW_KEY_COLUMNS.get(name, 1) > 1 else F.lit(None)).cast("string").alias("detail"))
        for name, rows in removed.items()])


def assign_keys(new_tickers: DataFrame, assets: DataFrame) -> DataFrame:
    """Existing assets (is_new false) plus one new asset per new ticker (is_new true).

    New tickers are numbered after the largest existing asset_id in ascending code-point order
    (Spark compares strings by their UTF-8 bytes, which orders by code point). Ranges of tickers are
    numbered in parallel; one count per range gives each its first number.
    """
    known = assets.select("ticker").distinct()
    fresh = new_tickers.filter(F.col("ticker").isNotNull()).select("ticker").distinct().join(known, "ticker", "left_anti")
    base = assets.select(F.coalesce(F.max("asset_id"), F.lit(0))).scalar()
    shared_dir(assets.sparkSession)
    # Materialised, so that the counts and the numbering see the same ranges.
    ranges = fresh.repartitionByRange("ticker").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("ticker"))
    numbered = ranges.withColumn("number", within).join(F.broadcast(firsts), "part").withColumn(
        "asset_id", (base + F.col("earlier") + F.col("number")).cast("long"))
    return assets.select(F.col("asset_id").cast("long"), "ticker", F.lit(False).alias("is_new")).unionByName(
        numbered.select("asset_id", "ticker", F.lit(True).alias("is_new"))
    )


def extended_dimension(extended: DataFrame, assets: DataFrame) -> DataFrame:
    """``assign_keys``'s rows with the attributes of known assets; new ones are created now."""
    known = assets.select("asset_id", "asset_class", "sector", "created_at")
    return extended.join(known, "asset_id", "left").withColumn("created_at", F.coalesce("created_at", F.current_timestamp()))
