"""Laws the jobs must satisfy, and plan shape checks."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import cleaning, holdings, performance, returns, store, validation
from marketlake.plans import ingest, portfolio, prices
from marketlake.sources import Tables
from tests.helpers import spark_rows

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _stored(spark, rows):
    """Stored rows with lineage: (asset_id, day, close or None, arrival minute)."""
    data = [
        (a, dt.date(2024, 1, d), None if c is None else float(c), None if c is None else float(c),
         None if c is None else float(c), None if c is None else float(c), 10,
         dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(minutes=m), "f", m)
        for a, d, c, m in rows
    ]
    df = spark.createDataFrame(
        data,
        "asset_id long, price_date date, open double, high double, low double, close double, volume long, "
        "src_received_at timestamp, src_file string, src_line_no long",
    )
    return df.select(
        "asset_id", "price_date", *[F.col(c).cast("decimal(18,6)").alias(c) for c in schemas.PRICE_COLUMNS],
        "volume", *schemas.LINEAGE_COLUMNS,
    )


def test_upsert_is_idempotent_and_nulls_overwrite(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/prices"
    store.write_store(_stored(spark, [(1, 2, 10.0, 0), (1, 3, 11.0, 1), (2, 2, 5.0, 2)]), path)
    # Made-up correction batch: a key twice (the later one wins), a NULL close, a new key.
    batch = _stored(spark, [(1, 2, 12.0, 5), (1, 2, 13.0, 6), (2, 2, None, 7), (3, 4, 1.0, 8)])
    store.merge_into_store(spark, path, batch, later_wins=False)
    once = spark_rows(store.stored_prices(store.read_store(spark, path)))
    store.merge_into_store(spark, path, batch, later_wins=False)
    twice = spark_rows(store.stored_prices(store.read_store(spark, path)))
    assert once == twice
    closes = {(r[0], r[1]): r[5] for r in once}
    assert closes == {(1, "2024-01-02"): 13.0, (1, "2024-01-03"): 11.0, (2, "2024-01-02"): None,
                      (3, "2024-01-04"): 1.0}
    assert store.merge_into_store(spark, path, batch.limit(0), later_wins=False) == 0


def test_a_correction_rewrites_only_its_part_of_the_month(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/prices"
    far = 3 * store.ASSETS_PER_RANGE
    first = _stored(spark, [(1, 2, 10.0, 0), (far, 2, 20.0, 0), (far + 1, 3, 30.0, 0)])
    assert store.merge_into_store(spark, path, first, later_wins=True) == 2
    files = lambda: {f for f in glob.glob(f"{path}/*/*/*.parquet")}
    before = files()
    assert store.merge_into_store(spark, path, _stored(spark, [(far, 2, 21.0, 9)]), later_wins=True) == 1
    assert {f.split("/")[-2] for f in before - files()} == {"asset_range=3"}
    assert {f for f in before if "asset_range=0" in f} <= files()
    closes = {r["asset_id"]: float(r["close"]) for r in store.read_store(spark, path).collect()}
    assert closes == {1: 10.0, far: 21.0, far + 1: 30.0}


text = st.one_of(st.none(), st.sampled_from(["", "NA", "nan", "abc", "1.2.3", " 7 ", "-1", "0", "12.5", "1e2"]))


@SETTINGS
@given(st.lists(st.tuples(text, text, text, text, text), min_size=1, max_size=12))
def test_clean_quarantine_and_rejects_partition_the_feed(spark, rows):
    landed = [
        (f"f{i}", i, dt.datetime(2024, 1, 2, tzinfo=UTC), "x", "2024-01-02", o, h, l_, c, v)
        for i, (o, h, l_, c, v) in enumerate(rows)
    ]
    feed = spark.createDataFrame(landed, schemas.PRICE_FEED)
    clean = cleaning.clean_prices(feed)
    no_close = feed.filter(cleaning.close_missing_raw()).count()
    assert clean.count() + cleaning.quarantined_rows(feed).count() + no_close == len(rows)
    assert validation.validate_ohlcv(clean).count() + validation.invalid_bar_report(clean).count() == clean.count()


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4),
                          st.one_of(st.none(), st.floats(-1e4, 1e4, allow_nan=False))), min_size=1, max_size=15))
def test_sector_shares_sum_to_100_unless_the_total_is_zero(spark, rows):
    values = spark.createDataFrame([(p, a, v) for p, a, v in rows],
                                   "portfolio_id long, asset_id long, market_value double")
    assets = spark.createDataFrame([(1, "Energy", "Equities"), (2, "Technology", "Equities"), (3, None, "Cash")],
                                   "asset_id long, sector string, asset_class string")
    shares = holdings.sector_exposure(values, assets)
    sums = values.groupBy("portfolio_id").agg(F.sum("market_value"), F.sum(F.abs("market_value")))
    totals = {r[0]: (r[1] or 0.0, r[2] or 0.0) for r in sums.collect()}
    for pid, pct in shares.groupBy("portfolio_id").agg(F.sum("sector_pct")).collect():
        total, size = totals[pid]
        if total == 0.0:
            assert pct == 0.0
        elif abs(total) > 1e-6 * size:
            assert abs(pct - 100.0) < 1e-6 * max(1.0, abs(pct))


@SETTINGS
@given(st.lists(st.floats(0.01, 1e6, allow_nan=False), min_size=1, max_size=20))
def test_drawdown_is_never_positive_for_positive_values(spark, values):
    val = spark.createDataFrame([(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                "portfolio_id long, date date, portfolio_value double")
    for r in performance.daily_drawdown(val).collect():
        assert r["drawdown_pct"] <= 0.0
        assert (r["drawdown_pct"] == 0.0) == (r["portfolio_value"] == r["running_peak"])


def test_no_python_functions_in_job_plans(spark, sf0001):
    for module in (prices, ingest, portfolio):
        for name in ("abnormal_price_moves", "clean_prices", "stored_price_returns", "sector_exposure",
                     "portfolio_valuation", "top_managers", "run_summary"):
            job = getattr(module, name, None)
            if job is None:
                continue
            plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_repartitioned_input_changes_nothing(spark, sf0001):
    feed = Tables(spark, sf0001).price_feed()
    valid = validation.validate_ohlcv(cleaning.clean_prices(feed))
    from marketlake.operators import returns

    a = spark_rows(returns.abnormal_price_moves(returns.price_outliers(valid)))
    b = spark_rows(returns.abnormal_price_moves(returns.price_outliers(valid.repartition(13, "line_no"),
                                                                        chunk_rows=50)))
    assert a == b


def test_rows_are_shuffled_once_on_their_way_to_the_store(spark):
    rows = _stored(spark, [(1, 2, 10.0, 0), (1, 2, 11.0, 1), (2, 2, 5.0, 2)])
    ready = store.latest_arrivals(rows, by_part=True).sortWithinPartitions(*store.PARTS, *store.KEY)
    plan = spark._jvm.PythonSQLUtils.explainString(ready._jdf.queryExecution(), "simple")
    assert plan.count("Exchange ") == 1
    assert sorted((r.asset_id, float(r.close)) for r in ready.collect()) == [(1, 11.0), (2, 5.0)]


def test_series_that_fit_in_one_chunk_need_no_positions(spark):
    bars = spark.sql("""SELECT 'f' AS source_file, id AS line_no, TIMESTAMP '2024-02-01' AS received_at, concat('T', id % 3) AS ticker,
        TIMESTAMP_NTZ '2024-01-01' + make_interval(0, 0, 0, CAST(id AS INT)) AS date, 1.0D + id AS close FROM range(30)""")
    found = returns.daily_returns(bars)
    assert sorted(found.collect()) == sorted(returns.daily_returns(bars, chunk_rows=4).collect())
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("Window [") == 1
