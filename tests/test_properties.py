"""Properties of the fact build on random small feeds (Hypothesis)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators import metrics, resolve
from salesmart.plans import jobs
from salesmart.plans.settings import Settings
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA, MARKET_EXPORT_SCHEMA

SETTINGS = Settings(in_house="Own", first_year=2019, last_year=2020)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "Dec", "jan"]
amounts = st.one_of(st.none(), st.just(float("nan")), st.just(-1.0),
                    st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))
market_rows = st.lists(st.tuples(st.sampled_from([2019, 2020, None]), st.sampled_from(MONTHS), amounts,
                                 st.sampled_from([10, 11, None]), st.sampled_from([1, 2, 3])), max_size=40)
erp_rows = st.lists(st.tuples(st.sampled_from([2019, 2020]), st.sampled_from(MONTHS),
                              st.sampled_from(["A", "B"]), st.sampled_from([None, "North"]),
                              st.sampled_from([("Mint", "Tea"), ("Lime", "Tea"), (None, None)]), amounts),
                    max_size=40)
PROPERTY = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def dims(spark):
    product = spark.createDataFrame([(1, "Regular", "Tea Mint", "Tea Mint", "Own"),
                                     (2, "Regular", "Tea Lime", "Tea Lime", "Own"),
                                     (3, "Regular", "Cola", "Cola", "Other")],
                                    "product_id long, category string, product string, brand string, "
                                    "producer string")
    region = spark.createDataFrame([(10, "A", None), (11, "A", "North")],
                                   "region_id long, country string, region string")
    return jobs.dimensions(spark, product, region, SETTINGS)


def feeds(spark, erp, market):
    erp_df = spark.createDataFrame(
        [(y, m, c, "Regular", fb[0], r, None, fb[1], s) for y, m, c, r, fb, s in erp], ERP_EXPORT_SCHEMA)
    return erp_df, spark.createDataFrame(market, MARKET_EXPORT_SCHEMA)


def rows(df):
    def canon(v):
        return round(v, 6) if isinstance(v, float) and math.isfinite(v) else v
    return sorted(tuple(canon(v) for v in r) for r in df.collect())


@PROPERTY
@given(erp=erp_rows, market=market_rows)
def test_partitioning_does_not_change_the_fact(spark, erp, market):
    d = dims(spark)
    erp_df, market_df = feeds(spark, erp, market)
    one = jobs.sales_fact(erp_df.coalesce(1), market_df.coalesce(1), d)
    many = jobs.sales_fact(erp_df.repartition(3), market_df.repartition(5), d)
    assert rows(one) == rows(many)


@PROPERTY
@given(erp=erp_rows, market=market_rows)
def test_rolling_forward_month_by_month_equals_the_backfill(spark, erp, market):
    d = dims(spark)
    erp_df, market_df = feeds(spark, erp, market)
    monthly = jobs.monthly_sales(erp_df, market_df, d)
    backfill = metrics.project_fact(metrics.with_metrics(monthly))
    # Each month rolled forward from the previous month's stored rows.
    rolled = metrics.project_fact(metrics.advance_metrics(monthly, backfill))
    assert rows(rolled) == rows(backfill)


@PROPERTY
@given(erp=erp_rows, market=market_rows)
def test_fact_plus_rejects_equals_input_with_unique_keys(spark, erp, market):
    d = dims(spark)
    erp_df, market_df = feeds(spark, erp, market)
    erp_df = erp_df.where(F.col("flavor").isNotNull())     # (null, null) matches several products
    fact_total = sum(r.sales for r in jobs.sales_fact(erp_df, market_df, d).collect())
    union = resolve.feed_rows(resolve.resolve_erp(erp_df, d.product, d.region), market_df)
    in_calendar = union.join(d.month.select("year", "month_name"), ["year", "month_name"])
    amounts_in = [(r.sales, r.region_id is None or r.product_id is None) for r in in_calendar.collect()
                  if r.sales is not None and not math.isnan(r.sales)]
    kept = sum(s for s, rejected in amounts_in if not rejected)
    assert math.isclose(fact_total, kept, rel_tol=1e-9, abs_tol=1e-6)
