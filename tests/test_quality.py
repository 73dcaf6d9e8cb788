"""Quality views on rows built here."""

from salesmart.operators import quality
from salesmart.operators.dimensions import dim_product, dim_region, month_calendar

ERP = ("year int, month_name string, country string, category string, flavor string, region string, "
       "flavor_code string, base_name string, sales double, source_file string")


def test_period_grid_lists_empty_pairs(spark):
    rows = spark.createDataFrame([(2019, "Dec"), (2020, "jan"), (2020, "Jan"), (None, "Feb")],
                                 "year int, month_name string")
    got = sorted(tuple(r) for r in quality.period_grid({"erp": rows}).collect())
    assert got == [("erp", 2019, 1, 0), ("erp", 2019, 2, 0), ("erp", 2019, 12, 1),
                   ("erp", 2020, 1, 2), ("erp", 2020, 2, 0), ("erp", 2020, 12, 0)]


def test_reject_reasons_take_the_first_that_applies(spark):
    products = dim_product(spark.createDataFrame(
        [(1, "Regular", "Tea Mint", "Tea Mint", "Own"), (2, "Light", "Tea Mint", "Tea Mint", "Own")],
        "product_id long, category string, product string, brand string, producer string"), "Own")
    regions = dim_region(spark.createDataFrame([(10, "A", None)], "region_id long, country string, region string"))
    erp = spark.createDataFrame([
        (None, "Jan", "A", "Regular", "Lime", None, "L", "Tea", 1.0, "f"),     # no_period wins
        (2019, "Jan", "A", "Regular", "Lime", None, "L", "Tea", 2.0, "f"),     # no_product
        (2019, "Jan", "B", "Regular", "Mint", None, "M", "Tea", 3.0, "f"),     # no_region
        (2019, "jan", "A", "Regular", "Mint", "", "M", "Tea", 4.0, "f"),       # outside_calendar
        (2019, "Jan", "A", "Regular", "Mint", None, "M", "Tea", 5.0, "f"),     # two products: kept
    ], ERP)
    got = sorted((r.sales, r.reason) for r in
                 quality.erp_rejects(erp, products, regions, month_calendar(spark, 2017, 2021)).collect())
    assert got == [(1.0, "no_period"), (2.0, "no_product"), (3.0, "no_region"), (4.0, "outside_calendar")]


def test_resent_files_need_equal_multisets(spark):
    rows = spark.createDataFrame([
        ("a.csv", "2019-01-01 00:00:00", 2019, "Jan", 1.0), ("a.csv", "2019-01-01 00:00:00", 2019, "Jan", float("nan")),
        ("b.csv", "2019-02-01 00:00:00", 2019, "Jan", float("nan")), ("b.csv", "2019-02-01 00:00:00", 2019, "Jan", 1.0),
        ("c.csv", "2019-03-01 00:00:00", 2019, "Jan", 1.0), ("c.csv", "2019-03-01 00:00:00", 2019, "Jan", 1.0),
    ], "source_file string, landed_at string, year int, month_name string, sales double")
    rows = rows.withColumn("landed_at", rows.landed_at.cast("timestamp_ntz"))
    got = [tuple(r) for r in quality.resent_files({"erp": rows}).collect()]
    assert got == [("erp", "a.csv", "b.csv", 2)]


def test_duplicate_rows_treat_nan_and_null_as_equal_to_themselves(spark):
    rows = spark.createDataFrame([(2019, None, 1.0), (2019, None, 1.0), (2019, "Jan", float("nan")),
                                  (2019, "Jan", float("nan")), (2019, "Jan", 2.0)],
                                 "year int, month_name string, sales double")
    got = quality.duplicate_rows_report({"market": rows}).first()
    assert (got.rows, got.distinct_rows, got.repeated_rows, got.repeated_sales) == (5, 3, 2, 1.0)


def test_duplicates_tell_nulls_in_different_columns_apart(spark):
    rows = spark.createDataFrame([("a", None, 1.0), (None, "a", 1.0), (None, None, 0.0),
                                  (None, None, -0.0)], "x string, y string, sales double")
    got = quality.duplicate_rows_report({"erp": rows}).first()
    assert (got.rows, got.distinct_rows) == (4, 3)
