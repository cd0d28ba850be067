"""Reference SQL (DuckDB dialect) for the jobs in ``reports.py``.

Positions are valued here through a grid of all assets and market days, once per day and once more for
the day after, where the jobs unfold price arrays.
"""

from marketlake.plans.ingest_sql import STORE_CTES
from marketlake.plans.portfolio_sql import HOLDINGS_CTES, RETURNS_CTES

_ADJUSTED = (
    "split AS (SELECT asset_id, effective_date, CAST(arg_max(ratio, split_id) AS DOUBLE) AS ratio FROM stock_splits "
    "WHERE ratio > 0 GROUP BY 1, 2), "
    "adj AS (SELECT asset_id, price_date, CAST(close AS DOUBLE) AS close, CAST(close AS DOUBLE) / coalesce((SELECT "
    "product(ratio) FROM split p WHERE p.asset_id = s.asset_id AND p.effective_date > s.price_date), 1) "
    "AS adjusted_close FROM store s)"
)
_HISTORY = (
    "payment AS (SELECT asset_id, payment_date, CAST(dividend_amount AS DOUBLE) / coalesce((SELECT product(ratio) "
    "FROM split p WHERE p.asset_id = d.asset_id AND p.effective_date > d.payment_date), 1) AS amount FROM dividends d), "
    "steps AS (SELECT *, lag(price_date) OVER w AS before, lag(adjusted_close) OVER w AS base FROM adj "
    "WINDOW w AS (PARTITION BY asset_id ORDER BY price_date)), "
    "total AS (SELECT asset_id, price_date, close, adjusted_close, round((adjusted_close + coalesce((SELECT sum(amount) "
    "FROM payment p WHERE p.asset_id = s.asset_id AND p.payment_date > s.before AND p.payment_date <= s.price_date), 0)) "
    "/ nullif(base, 0) - 1, 10) AS total_return FROM steps s)"
)
_POSITIONS = (
    "pos AS (SELECT portfolio_id, asset_id, effective_date, CAST(arg_max(quantity, change_id) AS DOUBLE) AS q "
    "FROM holding_changes WHERE quantity IS NOT NULL GROUP BY 1, 2, 3), "
    "span AS (SELECT *, coalesce(lead(effective_date) OVER w, DATE '9999-01-01') AS until, coalesce(lag(q) OVER w, 0) "
    "AS earlier FROM pos WINDOW w AS (PARTITION BY portfolio_id, asset_id ORDER BY effective_date))"
)
_TURNOVER = (
    "turnover AS (SELECT portfolio_id, CAST(year(effective_date) AS INTEGER) AS year, "
    "CAST(quarter(effective_date) AS INTEGER) AS quarter, count(*) AS trades, "
    "count(*) FILTER (adjusted_close IS NULL) AS unpriced_trades, "
    "coalesce(sum(abs(q - earlier) * adjusted_close), 0) AS traded_value FROM (SELECT * FROM span WHERE q <> earlier) t "
    "ASOF LEFT JOIN adj a ON t.asset_id = a.asset_id AND t.effective_date >= a.price_date GROUP BY 1, 2, 3)"
)
_PERFORMANCE = (
    "cal AS (SELECT price_date AS date, lag(price_date) OVER (ORDER BY price_date) AS before FROM "
    "(SELECT DISTINCT price_date FROM adj)), "
    "grid AS (SELECT g.asset_id, g.date, g.before, a.adjusted_close AS price FROM (SELECT asset_id, date, before FROM cal, "
    "(SELECT DISTINCT asset_id FROM adj)) g ASOF JOIN adj a ON g.asset_id = a.asset_id AND g.date >= a.price_date), "
    "worth AS (SELECT portfolio_id, date, sum(q * price) AS v, bool_or(q <> 0) AS holds FROM span s JOIN grid g "
    "ON s.asset_id = g.asset_id AND date >= effective_date AND date < until GROUP BY 1, 2), "
    "moved AS (SELECT portfolio_id, g.date, sum(q * g.price) AS now, sum(q * b.price) AS base FROM span s JOIN grid b "
    "ON s.asset_id = b.asset_id AND b.date >= effective_date AND b.date < until JOIN grid g ON g.asset_id = b.asset_id "
    "AND g.before = b.date GROUP BY 1, 2), "
    "opened AS (SELECT portfolio_id, min(date) AS first_date FROM worth WHERE holds GROUP BY 1), "
    "perf AS (SELECT o.portfolio_id, c.date, coalesce(w.v, 0) AS portfolio_value, CASE WHEN c.date > first_date "
    "AND m.base > 0 THEN round(m.now / m.base - 1, 10) END AS daily_return FROM opened o JOIN cal c "
    "ON c.date >= o.first_date LEFT JOIN worth w ON w.portfolio_id = o.portfolio_id AND w.date = c.date "
    "LEFT JOIN moved m ON m.portfolio_id = o.portfolio_id AND m.date = c.date)"
)
_BENCHMARKS = (
    "bench AS (SELECT p.portfolio_id, min(a.asset_id) AS asset_id FROM portfolios p JOIN assets a "
    "ON a.ticker = p.benchmark GROUP BY 1)"
)

ADJUSTED_PRICE_HISTORY_SQL = f"WITH {STORE_CTES}, {_ADJUSTED}, {_HISTORY} SELECT * FROM total"
PORTFOLIO_TURNOVER_SQL = f"WITH {STORE_CTES}, {_ADJUSTED}, {_POSITIONS}, {_TURNOVER} SELECT * FROM turnover"
PORTFOLIO_PERFORMANCE_HISTORY_SQL = f"WITH {STORE_CTES}, {_ADJUSTED}, {_POSITIONS}, {_PERFORMANCE} SELECT * FROM perf"
BENCHMARK_RELATIVE_RETURN_SQL = (
    f"WITH {RETURNS_CTES}, {_BENCHMARKS} SELECT pr.portfolio_id, pr.date, pr.daily_return, "
    "r.daily_return AS benchmark_return, round(pr.daily_return - r.daily_return, 10) AS relative_return FROM pr "
    "JOIN bench b ON pr.portfolio_id = b.portfolio_id LEFT JOIN rets r ON r.asset_id = b.asset_id AND r.price_date = pr.date"
)
PORTFOLIO_VALUE_AT_RISK_SQL = (
    f"WITH {HOLDINGS_CTES}, {_ADJUSTED}, {_HISTORY}, "
    "profit AS (SELECT portfolio_id, price_date, sum(market_value * total_return) AS p FROM mv JOIN total t "
    "ON mv.asset_id = t.asset_id WHERE market_value IS NOT NULL AND total_return IS NOT NULL GROUP BY 1, 2), "
    "placed AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY p) AS place, "
    "count(*) OVER (PARTITION BY portfolio_id) AS n FROM profit) "
    "SELECT portfolio_id, (SELECT sum(market_value) FROM mv WHERE mv.portfolio_id = placed.portfolio_id) AS market_value, "
    "count(*) AS scenarios, -max(p) FILTER (place <= ceil(n / 20)) AS var_95, "
    "-max(p) FILTER (place <= ceil(n / 100)) AS var_99, -avg(p) FILTER (place <= ceil(n / 20)) AS expected_shortfall_95 "
    "FROM placed GROUP BY 1"
)
MANAGER_RISK_CONTRIBUTIONS_SQL = (
    f"WITH {HOLDINGS_CTES}, {_ADJUSTED}, {_HISTORY}, "
    "worth AS (SELECT manager_id, asset_id, market_value FROM mv JOIN portfolios p ON mv.portfolio_id = p.portfolio_id "
    "WHERE market_value IS NOT NULL), "
    "days AS (SELECT DISTINCT price_date FROM total WHERE total_return IS NOT NULL AND asset_id IN (SELECT asset_id FROM worth)), "
    "own AS (SELECT manager_id, price_date, sum(market_value * total_return) AS p FROM worth w JOIN total t "
    "ON w.asset_id = t.asset_id WHERE total_return IS NOT NULL GROUP BY 1, 2), "
    "grid AS (SELECT m.manager_id, d.price_date, coalesce(o.p, 0) AS p FROM (SELECT DISTINCT manager_id FROM worth) m, days d "
    "LEFT JOIN own o ON o.manager_id = m.manager_id AND o.price_date = d.price_date), "
    "both_sides AS (SELECT *, sum(p) OVER (PARTITION BY price_date) AS whole FROM grid), "
    "risk AS (SELECT manager_id, stddev_samp(p) AS standalone_risk, covar_samp(p, whole) / nullif(stddev_samp(whole), 0) "
    "AS risk_contribution FROM both_sides GROUP BY 1) "
    "SELECT w.manager_id, sum(market_value) AS market_value, any_value(standalone_risk) AS standalone_risk, "
    "any_value(risk_contribution) AS risk_contribution FROM worth w LEFT JOIN risk r ON w.manager_id = r.manager_id GROUP BY 1"
)
QUARTER_END_RESTATEMENTS_SQL = (
    f"WITH {STORE_CTES}, {_ADJUSTED}, {_POSITIONS}, "
    "bar AS (SELECT a.asset_id, CAST(v.date AS DATE) AS price_date, v.close, v.received_at, v.source_file, v.line_no "
    "FROM valid v JOIN assets a ON v.ticker = a.ticker WHERE v.date IS NOT NULL), "
    "ends AS (SELECT DISTINCT last_day(make_date(CAST(year(price_date) AS INTEGER), CAST(3 * quarter(price_date) AS INTEGER), 1)) "
    "AS on_date FROM store), "
    "known AS (SELECT asset_id, on_date, arg_max(close, (price_date, received_at, source_file, line_no)) AS close, "
    "max(price_date) AS price_date FROM bar, ends WHERE price_date <= on_date "
    "AND CAST(received_at AS DATE) <= on_date + 5 GROUP BY 1, 2), "
    "reported AS (SELECT asset_id, on_date, close / coalesce((SELECT product(ratio) FROM split p "
    "WHERE p.asset_id = k.asset_id AND p.effective_date > k.price_date), 1) AS price FROM known k), "
    "current AS (SELECT asset_id, on_date, arg_max(adjusted_close, price_date) AS price FROM adj, ends "
    "WHERE price_date <= on_date GROUP BY 1, 2), "
    "worth AS (SELECT portfolio_id, e.on_date, coalesce(sum(q * r.price), 0) AS reported_value, "
    "coalesce(sum(q * c.price), 0) AS current_value FROM span s JOIN ends e ON e.on_date >= effective_date AND e.on_date < until "
    "LEFT JOIN reported r ON r.asset_id = s.asset_id AND r.on_date = e.on_date "
    "LEFT JOIN current c ON c.asset_id = s.asset_id AND c.on_date = e.on_date GROUP BY 1, 2) "
    "SELECT portfolio_id, CAST(year(on_date) AS INTEGER) AS year, CAST(quarter(on_date) AS INTEGER) AS quarter, "
    "reported_value, current_value FROM worth WHERE abs(reported_value - current_value) > 0.01"
)
PORTFOLIO_QUARTER_REPORT_SQL = (
    f"WITH {STORE_CTES}, {_ADJUSTED}, {_POSITIONS}, {_TURNOVER}, {_PERFORMANCE}, {_BENCHMARKS}, "
    "quarters AS (SELECT portfolio_id, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, "
    "arg_max(portfolio_value, date) AS closing_value, round(product(1 + coalesce(daily_return, 0)) - 1, 10) "
    "AS quarterly_return, min(date) AS first_date, max(date) AS last_date FROM perf GROUP BY 1, 2, 3), "
    "ends AS (SELECT q.*, b.asset_id, coalesce((SELECT max(date) FROM perf p WHERE p.portfolio_id = q.portfolio_id "
    "AND p.date < q.first_date), first_date) AS from_date FROM quarters q LEFT JOIN bench b "
    "ON b.portfolio_id = q.portfolio_id), "
    "opening AS (SELECT e.*, a.adjusted_close AS opening FROM ends e ASOF LEFT JOIN adj a ON e.asset_id = a.asset_id "
    "AND e.from_date >= a.price_date), "
    "closing AS (SELECT o.*, a.adjusted_close AS closing FROM opening o ASOF LEFT JOIN adj a ON o.asset_id = a.asset_id "
    "AND o.last_date >= a.price_date) "
    "SELECT c.portfolio_id, c.year, c.quarter, p.manager_id, m.firm_name, closing_value, quarterly_return, "
    "round(closing / nullif(opening, 0) - 1, 10) AS benchmark_return, coalesce(t.traded_value, 0) AS traded_value "
    "FROM closing c LEFT JOIN portfolios p ON c.portfolio_id = p.portfolio_id LEFT JOIN managers m "
    "ON p.manager_id = m.manager_id LEFT JOIN turnover t ON t.portfolio_id = c.portfolio_id AND t.year = c.year "
    "AND t.quarter = c.quarter"
)
