"""Holdings, income and performance jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.plans import portfolio, portfolio_sql
from tests.helpers import assert_same_rows

JOBS = [n[: -len("_SQL")].lower() for n in dir(portfolio_sql) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(portfolio, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(portfolio_sql, name.upper() + "_SQL"))
