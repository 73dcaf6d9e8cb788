"""Lookups, totals and the YTD / MoM metrics on rows built here."""

from pyspark.sql import functions as F

from salesmart.operators import metrics, resolve
from salesmart.operators.aggregate import attach_month_id, monthly_totals
from salesmart.operators.dimensions import dim_product, dim_region, month_calendar

ERP = ("year int, month_name string, country string, category string, flavor string, region string, "
       "flavor_code string, base_name string, sales double")


def products(spark):
    extract = spark.createDataFrame([
        (1, "Regular", "Tea Mint", "Tea Mint", "Own"),
        (2, "Light", "Tea Mint", "Tea Mint", "Own"),       # same name in two categories
        (3, "Regular", "Cola", "Cola", "Other"),
        (4, "Regular", "Soda", "Soda", None),
    ], "product_id long, category string, product string, brand string, producer string")
    return dim_product(extract, "Own")


def regions(spark):
    extract = spark.createDataFrame([(10, "A", None), (11, "A", "North"), (12, "B", "")],
                                    "region_id long, country string, region string")
    return dim_region(extract)


def test_lookups_match_null_to_null_and_multiply_on_shared_keys(spark):
    erp = spark.createDataFrame([
        (2019, "Jan", "A", "Regular", "Mint", None, "MINT", "Tea", 5.0),
        (2019, "Jan", "A", "Regular", "Mint", "", "MINT", "Tea", 6.0),     # empty region = null
        (2019, "Jan", "B", "Regular", None, None, None, None, 7.0),       # matches every third-party product
        (2019, "Jan", "C", "Regular", "Lime", "X", "LIME", "Tea", 8.0),   # no match anywhere
    ], ERP)
    resolved = resolve.resolve_erp(erp, products(spark), regions(spark))
    got = sorted((r.sales, r.region_id, r.product_id) for r in resolved.collect())
    assert got == [(5.0, 10, 1), (5.0, 10, 2), (6.0, 10, 1), (6.0, 10, 2),
                   (7.0, 12, 3), (7.0, 12, 4), (8.0, None, None)]


def test_monthly_totals_skip_nan_and_keep_repeats(spark):
    rows = spark.createDataFrame([
        (2019, "Jan", 3.0, 1, 1), (2019, "Jan", 4.0, 1, 1), (2019, "Jan", float("nan"), 1, 1),
        (2019, "Jan", 3.0, 1, 1),                      # a repeated row adds again
        (2019, "Feb", None, 1, 1), (2019, "Feb", float("nan"), 1, 1),   # nothing to add: 0
        (2019, "Mar", -1.0, 1, 1),                     # the placeholder adds like any value
        (2019, "Apr", 9.0, None, 1),                   # a missing key drops the row
    ], "year int, month_name string, sales double, region_id long, product_id long")
    got = {r.month_name: r.sales for r in monthly_totals(rows).collect()}
    assert got == {"Jan": 10.0, "Feb": 0.0, "Mar": -1.0}


def test_calendar_join_is_exact(spark):
    totals = spark.createDataFrame(
        [(2019, "Jan", 1, 1, 1.0), (2019, "jan", 1, 1, 2.0), (2022, "Jan", 1, 1, 3.0)],
        "year int, month_name string, region_id long, product_id long, sales double")
    got = attach_month_id(totals, month_calendar(spark, 2017, 2021)).collect()
    assert [(r.month_id, r.sales) for r in got] == [(25, 1.0)]


def series(spark, months_and_sales, year=2019):
    rows = [(1, 1, year, m, (year - 2017) * 12 + m, s) for m, s in months_and_sales]
    return spark.createDataFrame(rows, "region_id long, product_id long, year int, month_num int, "
                                       "month_id long, sales double")


def test_ytd_and_mom_over_a_gap(spark):
    df = metrics.with_metrics(series(spark, [(1, 5.75), (3, 6.06), (4, 8.29)]))
    got = [(r.month_num, r.ytd_sales, r.mom_pct) for r in df.orderBy("month_num").collect()]
    assert got == [(1, 5.75, None), (3, None, None), (4, None, 37.0)]


def test_late_start_keeps_ytd_null_all_year(spark):
    df = metrics.with_metrics(series(spark, [(2, 885.05), (3, 13.74), (4, 6.75)]))
    got = [(r.ytd_sales, r.mom_pct) for r in df.orderBy("month_num").collect()]
    assert got == [(None, None), (None, -98.0), (None, -51.0)]


def test_january_restarts_both_metrics(spark):
    dec = series(spark, [(12, 10.0)], year=2019)
    jan = series(spark, [(1, 20.0)], year=2020)
    df = metrics.with_metrics(dec.unionByName(jan))
    got = {r.month_id: (r.ytd_sales, r.mom_pct) for r in df.collect()}
    assert got[37] == (20.0, None)


def test_gaps_zero_is_a_plain_running_total(spark):
    df = metrics.with_ytd(series(spark, [(1, 1.0), (3, 2.0)]), gaps="zero")
    assert [r.ytd_sales for r in df.orderBy("month_num").collect()] == [1.0, 3.0]


def test_advance_metrics_equals_window_metrics(spark):
    full = series(spark, [(1, 4.0), (2, 5.0), (3, 7.0)])
    windowed = {r.month_id: (r.ytd_sales, r.mom_pct) for r in metrics.with_metrics(full).collect()}
    stored = metrics.with_metrics(full.where(F.col("month_num") <= 2)).select(
        "region_id", "product_id", "sales", "month_id", "ytd_sales", "mom_pct")
    current = full.where(F.col("month_num") == 3)
    rolled = metrics.advance_metrics(current, stored).first()
    assert (rolled.ytd_sales, rolled.mom_pct) == windowed[27]


def test_join_previous_month_takes_exactly_the_month_before(spark):
    stored = spark.createDataFrame([(1, 1, 5.0, 24, 5.0, None)],
                                   "region_id long, product_id long, sales double, month_id long, "
                                   "ytd_sales double, mom_pct double")
    current = series(spark, [(2, 3.0)])      # month 26; month 25 is absent
    row = metrics.join_previous_month(current, stored).first()
    assert (row.prev_sales, row.prev_ytd_sales) == (None, None)


def test_series_gaps(spark):
    got = metrics.series_gaps(series(spark, [(1, 1.0), (2, 1.0), (5, 1.0)])).first()
    assert (got.first_month, got.last_month, got.months_present, got.missing_inside,
            got.ytd_complete_through) == (1, 5, 3, 2, 2)
