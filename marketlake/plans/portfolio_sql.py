"""Reference SQL (DuckDB dialect) for the holdings, income and performance jobs in ``portfolio.py``.

The forward fill is written here as an as-of join, a different formulation from the job's, so
the two check each other.
"""

from marketlake.plans.ingest_sql import STORE_CTES

_LATEST = (
    "latest AS (SELECT asset_id, price_date, CAST(close AS DOUBLE) AS close FROM ("
    "SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY price_date DESC) AS rn FROM store "
    "WHERE close IS NOT NULL) WHERE rn = 1)"
)
_PRICED = (
    "priced AS (SELECT h.portfolio_id, h.asset_id, CAST(h.weight_pct AS DOUBLE) AS weight_pct, "
    "CAST(h.quantity AS DOUBLE) AS quantity, CAST(h.cost_basis AS DOUBLE) AS cost_basis, "
    "l.close AS current_price FROM portfolio_holdings h LEFT JOIN latest l ON h.asset_id = l.asset_id)"
)
_VALUES = (
    "mv AS (SELECT portfolio_id, asset_id, quantity, current_price, quantity * current_price AS market_value "
    "FROM priced)"
)
_UGL = (
    "ugl AS (SELECT portfolio_id, asset_id, quantity, cost_basis, current_price, "
    "(current_price - cost_basis) * quantity AS unrealized_gain_loss, "
    "(current_price - cost_basis) / nullif(cost_basis, 0) AS unrealized_gain_loss_pct FROM priced)"
)
_TRAILING = (
    "recent_dividends AS (SELECT * FROM dividends WHERE payment_date > (SELECT max(payment_date) FROM dividends) - 365 "
    "AND payment_date <= (SELECT max(payment_date) FROM dividends))"
)
HOLDINGS_CTES = f"{STORE_CTES}, {_LATEST}, {_PRICED}, {_VALUES}, {_UGL}"


def _shares(owner_sql: str, owner: str, group_expr: str, group: str) -> str:
    return (
        f"grp AS (SELECT {owner}, {group_expr} AS {group}, coalesce(sum(market_value), 0) AS v FROM {owner_sql} "
        "GROUP BY 1, 2), "
        f"shares AS (SELECT {owner}, {group}, v, CASE WHEN coalesce(sum(v) OVER (PARTITION BY {owner}), 0) = 0 "
        f"THEN 0.0 ELSE 100.0 * v / sum(v) OVER (PARTITION BY {owner}) END AS pct FROM grp)"
    )


_MV_ASSETS = "(SELECT mv.*, a.asset_class, a.sector FROM mv LEFT JOIN assets a ON mv.asset_id = a.asset_id)"
_MV_MANAGERS = (
    "(SELECT mv.*, p.manager_id, a.sector FROM mv JOIN portfolios p ON mv.portfolio_id = p.portfolio_id "
    "LEFT JOIN assets a ON mv.asset_id = a.asset_id)"
)

LATEST_CLOSE_SQL = f"WITH {STORE_CTES}, {_LATEST} SELECT asset_id, price_date, close FROM latest"
MARKET_VALUE_SQL = f"WITH {HOLDINGS_CTES} SELECT * FROM mv"
UNREALIZED_GAIN_LOSS_SQL = f"WITH {HOLDINGS_CTES} SELECT * FROM ugl"
UNPRICED_HOLDINGS_SQL = (
    f"WITH {HOLDINGS_CTES} SELECT portfolio_id, asset_id, quantity, cost_basis FROM priced p "
    "WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.asset_id = p.asset_id)"
)
ATTACH_ASSET_ATTRIBUTES_SQL = (
    "SELECT h.portfolio_id, h.asset_id, h.weight_pct, h.quantity, h.cost_basis, a.asset_class, a.sector "
    "FROM portfolio_holdings h LEFT JOIN assets a ON h.asset_id = a.asset_id"
)
TRAILING_DIVIDENDS_SQL = f"WITH {_TRAILING} SELECT dividend_id, asset_id, dividend_amount, payment_date FROM recent_dividends"
SECTOR_DIVIDENDS_VS_GAINS_SQL = (
    f"WITH {HOLDINGS_CTES}, {_TRAILING}, "
    "inc AS (SELECT a.sector, sum(CAST(d.dividend_amount AS DOUBLE)) AS d FROM recent_dividends d "
    "JOIN assets a ON d.asset_id = a.asset_id WHERE a.sector IS NOT NULL GROUP BY 1), "
    "gain AS (SELECT a.sector, coalesce(sum(g.unrealized_gain_loss), 0) AS g FROM ugl g "
    "JOIN assets a ON g.asset_id = a.asset_id WHERE a.sector IS NOT NULL GROUP BY 1) "
    "SELECT coalesce(i.sector, g.sector) AS sector, coalesce(i.d, 0.0) AS annual_dividends, "
    "coalesce(g.g, 0.0) AS total_unrealized_gain_loss, "
    "coalesce(i.d, 0.0) / nullif(coalesce(g.g, 0.0), 0) AS dividend_to_gain_ratio "
    "FROM inc i FULL JOIN gain g ON i.sector = g.sector"
)
SECTOR_EXPOSURE_SQL = (
    f"WITH {HOLDINGS_CTES}, {_shares(_MV_ASSETS, 'portfolio_id', "coalesce(sector, 'Unclassified')", 'sector')} "
    "SELECT portfolio_id, sector, pct AS sector_pct FROM shares"
)
_ALLOCATION = _shares(_MV_ASSETS, "portfolio_id", "coalesce(asset_class, 'Unclassified')", "asset_class")
ASSET_ALLOCATION_SQL = (
    f"WITH {HOLDINGS_CTES}, {_ALLOCATION} SELECT portfolio_id, asset_class, v AS market_value, pct AS actual_pct "
    "FROM shares"
)
ALLOCATION_DRIFT_SQL = (
    f"WITH {HOLDINGS_CTES}, {_ALLOCATION}, "
    "tgt AS (SELECT portfolio_id, asset_class, max(CAST(target_pct AS DOUBLE)) AS t FROM portfolio_targets "
    "GROUP BY 1, 2) "
    "SELECT coalesce(s.portfolio_id, t.portfolio_id) AS portfolio_id, coalesce(s.asset_class, t.asset_class) "
    "AS asset_class, coalesce(s.pct, 0.0) AS actual_pct, coalesce(t.t, 0.0) AS target_pct, "
    "coalesce(s.pct, 0.0) - coalesce(t.t, 0.0) AS drift_pct FROM shares s FULL JOIN tgt t "
    "ON s.portfolio_id = t.portfolio_id AND s.asset_class = t.asset_class"
)
DERIVED_WEIGHTS_SQL = (
    f"WITH {HOLDINGS_CTES} SELECT portfolio_id, asset_id, weight_pct AS stored_weight_pct, "
    "quantity * current_price AS market_value, CASE WHEN quantity * current_price IS NULL THEN NULL "
    "WHEN coalesce(sum(quantity * current_price) OVER (PARTITION BY portfolio_id), 0) = 0 THEN 0.0 "
    "ELSE 100.0 * quantity * current_price / sum(quantity * current_price) OVER (PARTITION BY portfolio_id) END "
    "AS derived_weight_pct FROM priced"
)
MANAGER_AUM_SQL = (
    f"WITH {HOLDINGS_CTES} SELECT m.manager_id, m.firm_name, "
    "(SELECT count(*) FROM portfolios p WHERE p.manager_id = m.manager_id) AS portfolios, "
    "(SELECT count(*) FROM mv JOIN portfolios p ON mv.portfolio_id = p.portfolio_id "
    "WHERE p.manager_id = m.manager_id) AS holdings, "
    "coalesce((SELECT sum(market_value) FROM mv JOIN portfolios p ON mv.portfolio_id = p.portfolio_id "
    "WHERE p.manager_id = m.manager_id), 0.0) AS market_value FROM managers m"
)
MANAGER_SECTOR_EXPOSURE_SQL = (
    f"WITH {HOLDINGS_CTES}, {_shares(_MV_MANAGERS, 'manager_id', "coalesce(sector, 'Unclassified')", 'sector')} "
    "SELECT manager_id, sector, pct AS sector_pct FROM shares"
)

_FILL = (
    "cal AS (SELECT DISTINCT price_date AS date FROM store), "
    "firsts AS (SELECT asset_id, min(price_date) AS first_date FROM store GROUP BY 1), "
    "grid AS (SELECT f.asset_id, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date), "
    "ffill AS (SELECT g.asset_id, g.date, CAST(s.close AS DOUBLE) AS close, s.price_date = g.date AS is_observed "
    "FROM grid g ASOF JOIN store s ON g.asset_id = s.asset_id AND g.date >= s.price_date)"
)


def _valuation(carry: bool) -> str:
    value = "q * f.close" if carry else "CASE WHEN f.is_observed THEN q * f.close END"
    return (
        "pos AS (SELECT portfolio_id, asset_id, CAST(quantity AS DOUBLE) AS q FROM portfolio_holdings), "
        f"val AS (SELECT p.portfolio_id, f.date, coalesce(sum({value}), 0.0) AS portfolio_value FROM pos p "
        "JOIN ffill f ON p.asset_id = f.asset_id GROUP BY 1, 2 HAVING bool_or(f.is_observed))"
    )


_DRAWDOWN = (
    "dd AS (SELECT portfolio_id, date, portfolio_value, running_peak, "
    "(portfolio_value - running_peak) / nullif(running_peak, 0) AS drawdown_pct FROM ("
    "SELECT *, max(portfolio_value) OVER (PARTITION BY portfolio_id ORDER BY date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak FROM val))"
)
_RETURNS = (
    "rets AS (SELECT asset_id, price_date, close, CASE WHEN isfinite(r) THEN r END AS daily_return FROM ("
    "SELECT asset_id, price_date, CAST(close AS DOUBLE) AS close, CAST(close AS DOUBLE) / "
    "nullif(CAST(lag(close) OVER (PARTITION BY asset_id ORDER BY price_date) AS DOUBLE), 0) - 1 AS r FROM store))"
)
_PORTFOLIO_RETURNS = (
    "pr AS (SELECT h.portfolio_id, r.price_date AS date, sum(CAST(h.weight_pct AS DOUBLE) * r.daily_return) / "
    "nullif(sum(CAST(h.weight_pct AS DOUBLE)), 0) AS daily_return FROM portfolio_holdings h "
    "JOIN rets r ON h.asset_id = r.asset_id WHERE r.daily_return IS NOT NULL GROUP BY 1, 2)"
)
_MANAGER_RETURNS = (
    "mr AS (SELECT p.manager_id, pr.date, sum(CAST(p.allocation_pct AS DOUBLE) * pr.daily_return) / "
    "nullif(sum(CAST(p.allocation_pct AS DOUBLE)), 0) AS daily_return FROM pr JOIN portfolios p "
    "ON pr.portfolio_id = p.portfolio_id WHERE pr.daily_return IS NOT NULL GROUP BY 1, 2)"
)


def _quarterly(source: str, owner: str) -> str:
    return (
        f"SELECT {owner}, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, "
        f"product(1 + coalesce(daily_return, 0)) - 1 AS quarterly_return FROM {source} GROUP BY 1, 2, 3"
    )


_RANKED = (
    f"q AS ({_quarterly('mr', 'manager_id')}), ranked AS (SELECT *, CAST(CASE WHEN quarterly_return IS NOT NULL "
    "THEN rank() OVER (PARTITION BY year, quarter, quarterly_return IS NULL ORDER BY round(quarterly_return, 10) "
    "DESC) END AS INTEGER) AS rank FROM q)"
)
PERFORMANCE_CTES = f"{STORE_CTES}, {_FILL}"
RETURNS_CTES = f"{STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS}"

PRICE_FORWARD_FILL_SQL = f"WITH {PERFORMANCE_CTES} SELECT * FROM ffill"
PORTFOLIO_VALUATION_SQL = f"WITH {PERFORMANCE_CTES}, {_valuation(True)} SELECT * FROM val"
PORTFOLIO_VALUATION_EXCLUDING_GAPS_SQL = f"WITH {PERFORMANCE_CTES}, {_valuation(False)} SELECT * FROM val"
DAILY_DRAWDOWN_SQL = f"WITH {PERFORMANCE_CTES}, {_valuation(True)}, {_DRAWDOWN} SELECT * FROM dd"
MAX_DRAWDOWN_SQL = (
    f"WITH {PERFORMANCE_CTES}, {_valuation(True)}, {_DRAWDOWN} SELECT portfolio_id, drawdown_pct AS "
    "max_drawdown_pct, date AS trough_date, running_peak AS peak_value, portfolio_value AS trough_value FROM ("
    "SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY drawdown_pct, date) AS rn FROM dd "
    "WHERE drawdown_pct IS NOT NULL) WHERE rn = 1"
)
STORED_PRICE_RETURNS_SQL = f"WITH {STORE_CTES}, {_RETURNS} SELECT * FROM rets"
PORTFOLIO_WEIGHTED_RETURN_SQL = f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS} SELECT * FROM pr"
PORTFOLIO_QUARTERLY_RETURNS_SQL = (
    f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS} {_quarterly('pr', 'portfolio_id')}"
)
MANAGER_DAILY_RETURNS_SQL = f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS}, {_MANAGER_RETURNS} SELECT * FROM mr"
MANAGER_DAILY_RETURNS_EQUAL_WEIGHT_SQL = (
    f"WITH {STORE_CTES}, {_RETURNS}, "
    "pe AS (SELECT h.portfolio_id, r.price_date AS date, avg(r.daily_return) AS daily_return "
    "FROM portfolio_holdings h JOIN rets r ON h.asset_id = r.asset_id WHERE r.daily_return IS NOT NULL "
    "GROUP BY 1, 2) "
    "SELECT p.manager_id, pe.date, avg(pe.daily_return) AS daily_return FROM pe JOIN portfolios p "
    "ON pe.portfolio_id = p.portfolio_id GROUP BY 1, 2"
)
QUARTERLY_RETURNS_SQL = (
    f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS}, {_MANAGER_RETURNS} {_quarterly('mr', 'manager_id')}"
)
MANAGER_RANK_SQL = (
    f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS}, {_MANAGER_RETURNS}, {_RANKED} SELECT * FROM ranked"
)
TOP_MANAGERS_SQL = (
    f"WITH {STORE_CTES}, {_RETURNS}, {_PORTFOLIO_RETURNS}, {_MANAGER_RETURNS}, {_RANKED} "
    "SELECT r.year, r.quarter, r.rank, r.manager_id, m.firm_name, m.strategy_type, r.quarterly_return "
    "FROM ranked r JOIN managers m ON r.manager_id = m.manager_id WHERE r.rank <= 3"
)
PRICE_COVERAGE_GAPS_SQL = (
    f"WITH {STORE_CTES}, cal AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM "
    "(SELECT DISTINCT price_date AS date FROM store)) "
    "SELECT s.asset_id, min(s.price_date) AS first_date, max(s.price_date) AS last_date, count(*) AS observed, "
    "max(c.i) - min(c.i) + 1 - count(*) AS missing FROM store s JOIN cal c ON s.price_date = c.date GROUP BY 1"
)
