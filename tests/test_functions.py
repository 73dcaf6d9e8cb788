"""Column functions and small operators on rows built here."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.functions import (
    month_name,
    month_number,
    pct_change,
    period_key,
    previous_period,
    product_base_name,
    product_flavor,
)
from salesmart.operators.dimensions import dim_region, month_calendar


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("cur,prev,expected", [
    (9.0, 8.0, 12.0), (11.0, 8.0, 38.0), (7.0, 8.0, -12.0),     # halves round to even
    (1.0, -1.0, -200.0), (997.0, 1000.0, 0.0),                   # sign of the base; no -0
    (5.0, 0.0, math.inf), (-5.0, 0.0, -math.inf), (0.0, 0.0, None), (5.0, None, None),
])
def test_pct_change(spark, cur, prev, expected):
    got = one_col(spark, [(cur, prev)], "c double, p double", pct_change("c", "p"))[0]
    assert got == expected
    if expected == 0.0:
        assert math.copysign(1.0, got) == 1.0


def test_month_number_any_case_and_null(spark):
    got = one_col(spark, [("JAN",), ("jan",), ("Dec",), (None,)], "m string", month_number("m"))
    assert got == [1, 1, 12, None]


def test_month_number_rejects_unknown_names(spark):
    with pytest.raises(PySparkException):
        one_col(spark, [("Ene",)], "m string", month_number("m"))
    with pytest.raises(PySparkException):
        one_col(spark, [(" Jan",)], "m string", month_number("m"))


def test_month_name(spark):
    assert one_col(spark, [(9,), (None,)], "n int", month_name("n")) == ["Sep", None]
    with pytest.raises(PySparkException):
        one_col(spark, [(13,)], "n int", month_name("n"))


def test_previous_period(spark):
    got = one_col(spark, [("202001",), ("202003",), (None,)], "p string", previous_period("p"))
    assert got == ["201912", "202002", None]
    with pytest.raises(PySparkException):
        one_col(spark, [("202013",)], "p string", previous_period("p"))


def test_period_key_never_partial(spark):
    got = one_col(spark, [(2019, "jan"), (2019, None), (None, "Jan")], "y int, m string",
                  period_key("y", "m"))
    assert got == ["201901", None, None]


@pytest.mark.parametrize("product,producer,flavor,base", [
    ("red redwood red", "Own", "red", "wood"),
    ("Tea - Mint", "Own", "Mint", "Tea -"),
    ("Tea -Mint", "Own", "Mint", "Tea"),
    ("Solo", "Own", "Solo", ""),
    ("Tea Mint ", "Own", "", "Tea Mint"),
    ("\tTea Mint", "Own", "\tTea Mint", ""),
    ("", "Own", "nan", ""),
    (None, "Own", "nan", ""),
    ("Tea Mint", "own", None, None),         # look-alike producer
    ("Tea Mint", "Own ", None, None),
    ("Tea Mint", None, None, None),
])
def test_product_flavor_and_base_name(spark, product, producer, flavor, base):
    df = spark.createDataFrame([(product, producer)], "product string, producer string")
    row = df.select(product_flavor("product", "producer", "Own"),
                    product_base_name("product", "producer", "Own")).first()
    assert (row[0], row[1]) == (flavor, base)


def test_base_name_strips_unicode_whitespace(spark):
    df = spark.createDataFrame([("　Pan\t Fresa",)], "product string")
    row = df.select(product_base_name("product", F.lit("Own"), "Own")).first()
    assert row[0] == "Pan"


def test_month_calendar(spark):
    cal = month_calendar(spark, 2017, 2021).collect()
    assert len(cal) == 60
    jan_2019 = [r for r in cal if r.year == 2019 and r.month_name == "Jan"][0]
    assert jan_2019.month_id == 25 and jan_2019.month_num == 1
    assert month_calendar(spark, 2021, 2019).count() == 0


def test_dim_region_empty_region_is_null(spark):
    extract = spark.createDataFrame([(1, "A", ""), (2, "A", "North"), (3, "B", None)],
                                    "region_id long, country string, region string")
    assert [r.region for r in dim_region(extract).orderBy("region_id").collect()] == [None, "North", None]
