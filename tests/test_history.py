"""Stored histories and the backtest of forecasts, on rows built here."""

import datetime
import glob
import os
import random

import pytest
from salesmart.operators.forecast import backtest, forecast_next_month
from salesmart.operators.history import sales_known_at, sales_versions
from salesmart.plans import history, jobs
from salesmart.sources.schemas import PRODUCT_EXTRACT_SCHEMA, REGION_EXTRACT_SCHEMA
from tests.test_maintenance import ERP, MARKET, PRODUCTS, REGIONS

day = datetime.date
at = lambda d: datetime.datetime(2020, 1, d)


def written(store):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/**/*.parquet", recursive=True)}


def test_products_that_change_go_and_return(spark, scratch):
    tea, mint, gone = (1, "Regular", "Tea Mint", None, "Molino Dorado"), (2, None, None, "", None), (3, "Light", "x", "y", "z")
    deliveries = [(day(2020, 1, 1), [tea, mint, gone]), (day(2020, 2, 1), [tea, (2, None, "", "", None)]), (day(2020, 3, 1), [tea, mint, gone]), (day(2020, 4, 1), [tea, mint, gone])]
    for delivered, rows in deliveries:
        history.record_products(spark, spark.createDataFrame(rows, PRODUCT_EXTRACT_SCHEMA), delivered, scratch)
    files = written(scratch)
    history.record_products(spark, spark.createDataFrame(deliveries[-1][1], PRODUCT_EXTRACT_SCHEMA), deliveries[-1][0], scratch)
    assert written(scratch) == files
    found = history.stored_product_history(spark, scratch)
    for delivered, rows in deliveries:
        valid = [tuple(r)[:5] for r in found.collect() if r.valid_from <= delivered and (r.valid_to is None or r.valid_to > delivered)]
        assert sorted(valid, key=str) == sorted(rows, key=str)
    assert sorted((r.product_id, r.valid_from.month, r.valid_to and r.valid_to.month) for r in found.collect()) == [(1, 1, None), (2, 1, 2), (2, 2, 3), (2, 3, None), (3, 1, 2), (3, 3, None)]
    assert {r.flavor for r in found.collect() if r.product_id == 1} == {"Mint"}
    with pytest.raises(ValueError, match="not later"):
        history.record_products(spark, spark.createDataFrame([tea], PRODUCT_EXTRACT_SCHEMA), day(2020, 2, 15), scratch)
    with pytest.raises(ValueError, match="twice"):
        history.record_products(spark, spark.createDataFrame([mint, mint, (4, "a", "b", "c", "d")], PRODUCT_EXTRACT_SCHEMA), day(2021, 1, 1), scratch)


def test_past_sales_equal_a_load_of_that_time(spark, scratch):
    rng = random.Random(4)
    amount = lambda: rng.choice([None, float("nan"), 0.0, 1.5, -2.0, 10.0])
    erp = [(2018, "Jan", c, "Regular", f, r, None, "Tea", amount(), "e", at(rng.randrange(1, 6))) for c, r in (("A", None), ("B", "North"), ("C", None)) for f in ("Mint", "Lime") for _ in range(6)]
    market = [(2018, rng.choice(["Jan", "Feb", "jan"]), amount(), rng.choice([10, 11, None]), 3, "m", at(rng.randrange(1, 6))) for _ in range(20)]
    erp, market = spark.createDataFrame(erp, ERP), spark.createDataFrame(market, MARKET)
    dims = jobs.dimensions(spark, spark.createDataFrame(PRODUCTS, PRODUCT_EXTRACT_SCHEMA), spark.createDataFrame(REGIONS, REGION_EXTRACT_SCHEMA))
    until = lambda rows, d: rows.where(f"landed_at <= timestamp_ntz'{at(d)}'")
    for d in (2, 3, 5, 5):
        history.record_landed_sales(spark, until(erp, d), until(market, d), dims, scratch)
    log = history.sales_log(spark, scratch)
    versions = sales_versions(log).collect()
    for d in range(1, 7):
        expected = {(r.region_id, r.product_id, r.month_id): r.sales for r in jobs.sales_fact(until(erp, d), until(market, d), dims).collect()}
        assert {(r.region_id, r.product_id, r.month_id): r.sales for r in sales_known_at(log, at(d)).collect()} == expected
        assert {(r.region_id, r.product_id, r.month_id): r.sales for r in versions if r.known_from <= at(d) and (r.known_to is None or r.known_to > at(d))} == expected


def test_backtest_tells_what_each_forecast_would_have_been(spark):
    rng = random.Random(5)
    rows = [(region, 1, m, float(rng.randrange(100)) if rng.random() < 0.97 else float("inf")) for region in range(6) for m in range(1, 61) if rng.random() < (0.9, 0.5, 0.06)[region % 3]]
    fact = spark.createDataFrame(rows, "region_id long, product_id long, month_id long, sales double").cache()
    got = {(r.region_id, r.month_id): r for r in backtest(fact, 49, 60).collect()}
    series = {region: sorted((m, s) for r, _, m, s in rows if r == region) for region in range(6)}
    assert set(got) == {(region, m) for region, own in series.items() for i, (m, _) in enumerate(own) if i and m >= 49}
    assert all(r.naive == [s for m, s in series[region] if m < month][-1] and abs(r.forecast) < float("inf") for (region, month), r in got.items())
    for month in (49, 55, 60):
        told = {r.region_id: r.forecast_sales for r in forecast_next_month(fact.where(f"month_id < {month} and sales < double('inf')")).collect()}
        last_finite = {region: [s for m, s in own if m < month][-1:] != [float("inf")] for region, own in series.items()}
        assert all(got[region, month].forecast == told[region] for region in range(6) if (region, month) in got and last_finite[region])


def test_backtest_beats_the_latest_month(spark, data_dir):
    from salesmart.plans.queries import forecast_backtest

    error = forecast_backtest(spark, os.path.join(data_dir, "sf0.01")).selectExpr("sum(abs(sales - forecast)) a", "sum(abs(sales - naive)) b", "count(*) n").first()
    assert error.n >= 1000 and error.a < error.b
