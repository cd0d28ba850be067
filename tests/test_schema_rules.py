"""Planted violations: what the audits find, what a load refuses, and what stays when one fails."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from marketlake.operators import integrity, publishing

T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
LONG = "x" * 21


def _tables(spark) -> dict:
    """Made-up tables; each breach has a comment."""
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "managers": frame([(1, "Ada", "value", T0), (1, "Ada", "value", T0),  # the same row twice counts once
                           (2, "Ben", None, T0),  # no strategy
                           (3, "Cy", "a", T0), (3, "Cy", "b", T0)],  # one id, two rows
                          "manager_id long, firm_name string, strategy_type string, created_at timestamp"),
        "portfolios": frame([(10, 1, None, 40.0, T0), (11, 1, None, 120.0, T0),  # over 100
                             (12, 2, None, 5.0, T0), (13, 3, None, 5.0, T0), (14, 9, None, -1.0, T0)],  # refused or unknown parents
                            "portfolio_id long, manager_id long, benchmark string, allocation_pct double, created_at timestamp"),
        "assets": frame([(5, "AA", "Cash", "Energy", T0), (6, LONG, "Cash", None, T0),  # ticker too long
                         (7, "BB", "Gold", None, T0), (8, "CC", "Cash", None, T0), (9, "CC", "Cash", None, T0)],  # class; same ticker
                        "asset_id long, ticker string, asset_class string, sector string, created_at timestamp"),
        "portfolio_holdings": frame([(10, 5, 1.0), (11, 5, 1.0), (10, 7, 1.0), (10, 5, 2.0), (None, 5, 1.0)],
                                    "portfolio_id long, asset_id long, weight_pct double"),
        "dividends": frame([(1, 5, 0.5, T0.date()), (2, 5, -0.5, T0.date()), (3, 8, 0.5, None)],
                           "dividend_id long, asset_id long, dividend_amount double, payment_date date"),
        "portfolio_targets": frame([(10, "Cash", 60.0), (13, "Cash", 60.0)], "portfolio_id long, asset_class string, target_pct double"),
    }


def test_audits_find_planted_violations(spark):
    tables = _tables(spark)
    rules = {tuple(r) for r in integrity.row_constraint_audit(tables).collect()}
    assert rules == {("managers", "2", "strategy_type", "not_null"), ("portfolios", "11", "allocation_pct", "range"),
                     ("portfolios", "14", "allocation_pct", "range"), ("assets", "6", "ticker", "max_length"),
                     ("assets", "7", "asset_class", "allowed_values"), ("portfolio_holdings", "5", "portfolio_id", "not_null"),
                     ("dividends", "2", "dividend_amount", "range"), ("dividends", "3", "payment_date", "not_null")}
    keys = {tuple(r) for r in integrity.unique_key_audit(tables).collect()}
    assert keys == {("managers", "manager_id", "1", 2), ("managers", "manager_id", "3", 2), ("assets", "ticker", "CC", 2),
                    ("portfolio_holdings", "portfolio_id,asset_id", "10|5", 2)}
    assert [tuple(r) for r in integrity.foreign_key_audit(tables).collect()] == [("portfolios", "manager_id", 9, 1)]


def test_rows_are_refused_with_all_reasons_and_down_to_the_children(spark):
    kept, refused = integrity.enforce_schema(_tables(spark), tempfile.mkdtemp(prefix="staging-") + "/new")
    assert sorted((r["table_name"], r["row_key"], *r["reasons"]) for r in refused.collect()) == [
        ("assets", "6", "row_rule"), ("assets", "7", "row_rule"), ("assets", "8", "repeated_key"), ("assets", "9", "repeated_key"),
        ("dividends", "2", "row_rule"), ("dividends", "3", "missing_parent", "row_rule"),
        ("managers", "2", "row_rule"), ("managers", "3", "repeated_key"), ("managers", "3", "repeated_key"),
        ("portfolio_holdings", "10|5", "repeated_key"), ("portfolio_holdings", "10|5", "repeated_key"),
        ("portfolio_holdings", "10|7", "missing_parent"), ("portfolio_holdings", "11|5", "missing_parent"),
        ("portfolio_holdings", "5", "row_rule"), ("portfolio_targets", "13|Cash", "missing_parent"),
        ("portfolios", "11", "row_rule"), ("portfolios", "12", "missing_parent"), ("portfolios", "13", "missing_parent"),
        ("portfolios", "14", "missing_parent", "row_rule")]
    assert {name: rows.count() for name, rows in kept.items()} == {
        "managers": 1, "portfolios": 1, "assets": 1, "portfolio_holdings": 0, "dividends": 1, "portfolio_targets": 1}
    integrity.require_valid(kept)


def test_a_refused_version_leaves_the_published_one(spark):
    root = tempfile.mkdtemp(prefix="published-")
    assert publishing.published_path(spark, root) is None
    good = {name: rows.limit(0) for name, rows in _tables(spark).items()}
    first = publishing.publish_tables(good, root, integrity.require_valid)
    with pytest.raises(integrity.SchemaViolation):
        publishing.publish_tables(_tables(spark), root, integrity.require_valid)
    assert publishing.published_path(spark, root) == first
    second = publishing.publish_tables(good, root, integrity.require_valid)
    assert publishing.published_path(spark, root) == second != first


def test_deletes_cascade_along_the_references(spark):
    tables = _tables(spark)
    # A made-up table two steps below managers, known by its reference alone.
    tables["fees"] = spark.createDataFrame([(100, 10), (101, 12), (102, None)], "fee_id long, portfolio_id long")
    references = [*integrity.REFERENCES, integrity.Reference("fees", "portfolio_id", "portfolios", "portfolio_id")]
    requested = {"managers": spark.createDataFrame([(1,), (1,), (77,), (None,)], "manager_id long"),
                 "assets": spark.createDataFrame([(8,)], "asset_id long")}
    removed, surviving = integrity.cascade_delete(tables, requested, references)
    gone = sorted(tuple(r) for r in integrity.removed_keys(removed).fillna("-").collect())
    assert gone == sorted([
        ("managers", 1, "-"), ("managers", 1, "-"), ("portfolios", 10, "-"), ("portfolios", 11, "-"), ("assets", 8, "-"),
        ("portfolio_holdings", 10, "5"), ("portfolio_holdings", 10, "5"), ("portfolio_holdings", 10, "7"),
        ("portfolio_holdings", 11, "5"), ("dividends", 3, "-"), ("portfolio_targets", 10, "Cash"), ("fees", 100, "-")])
    assert sorted(r["fee_id"] for r in surviving["fees"].collect()) == [101, 102]
    for name, rows in tables.items():
        assert surviving[name].columns == rows.columns
        assert surviving[name].count() + removed[name].count() == rows.count()


def test_tables_that_refer_in_a_circle_are_refused():
    circle = [integrity.Reference("a", "b_id", "b", "b_id"), integrity.Reference("b", "a_id", "a", "a_id")]
    with pytest.raises(ValueError, match="circle"):
        integrity.parents_first(["a", "b"], circle)
