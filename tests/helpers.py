"""Comparison helpers: Spark results against DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _significant(value: float) -> float:
    return float(value) + 0.0


def _sort_key(row: tuple) -> tuple:
    exact = tuple((v is None, str(v)) for v in row if not isinstance(v, float))
    coarse = tuple((v is None, f"{v:.3g}") for v in row if isinstance(v, float))
    return exact + coarse


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _normalise(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return _significant(value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        return _significant(value)
    try:
        from decimal import Decimal

        if isinstance(value, Decimal):
            return _significant(float(value))
    except ImportError:
        pass
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise(v) for v in record))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    out = []
    for row in df.select(*columns).collect():
        out.append(tuple(_normalise(row[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    expected_frame = duckdb_frame(tables_dir, sql)
    columns = list(df.columns)
    assert list(expected_frame.columns) == columns, (list(expected_frame.columns), columns)
    date_positions = [i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "date"]

    def dates_as_days(rows):
        fixed = []
        for r in rows:
            r = list(r)
            for i in date_positions:
                if isinstance(r[i], str):
                    r[i] = r[i][:10]
            fixed.append(tuple(r))
        return sorted(fixed, key=_sort_key)

    got = dates_as_days(spark_rows(df, columns))
    expected = dates_as_days(rows_of(expected_frame, columns))
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not mismatches, mismatches[:5]
