"""Named queries over the sales tables stored as parquet under one root.

Each function takes a session and the folder holding the tables
(``erp_feed``, ``market_feed``, ``product_extract``, ``region_extract``,
``landed_files``) and returns a DataFrame. Jobs that must store what they
build (dimensions, the fact table, quarantine) write into a new folder under
the session's checkpoint folder and return the stored rows, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.metrics import pct_change
from salesmart.functions.months import (
    MONTH_ABBREVIATIONS,
    month_index,
    month_name,
    month_number,
    period_key,
    previous_period,
)
from salesmart.functions.products import product_base_name, product_flavor
from salesmart.operators import approx, forecast, likeness, matching, metrics, patterns, quality, reports, resolve, summaries
from salesmart.operators.aggregate import monthly_totals, sum_sales
from salesmart.operators.dimensions import dim_product, dim_region
from salesmart.operators.history import sales_versions
from salesmart.operators.restatement import restated_sales as restated
from salesmart.plans import history, jobs
from salesmart.plans.settings import DEFAULT_SETTINGS as SETTINGS
from salesmart.plans.settings import Settings
from salesmart.session import scratch_path
from salesmart.sources import tables
from salesmart.sources.warehouse import read_fact, read_fact_month, read_table, replace_table

SERIES = ("region_id", "product_id")


# ------------------------------------------------------------------ inputs

def _erp(spark: SparkSession, root: str, with_files: bool = False) -> DataFrame:
    return tables.erp_feed(spark, root, with_files=with_files)


def _market(spark: SparkSession, root: str, with_files: bool = False) -> DataFrame:
    return tables.market_feed(spark, root, with_files=with_files)


def _feeds(spark: SparkSession, root: str, with_files: bool = True) -> dict[str, DataFrame]:
    return {"erp": _erp(spark, root, with_files), "market": _market(spark, root, with_files)}


def _dims(spark: SparkSession, root: str) -> jobs.Dimensions:
    return jobs.dimensions(spark, tables.product_extract(spark, root),
                           tables.region_extract(spark, root), SETTINGS)


def _resolved(spark: SparkSession, root: str, dims: jobs.Dimensions) -> DataFrame:
    return resolve.resolve_erp(_erp(spark, root), dims.product, dims.region)


def _union(spark: SparkSession, root: str, dims: jobs.Dimensions) -> DataFrame:
    return resolve.feed_rows(_resolved(spark, root, dims), _market(spark, root))


def _monthly(spark: SparkSession, root: str, dims: jobs.Dimensions | None = None) -> DataFrame:
    return jobs.monthly_sales(_erp(spark, root), _market(spark, root), dims or _dims(spark, root))


def stored_backfill(spark: SparkSession, root: str, label: str = "warehouse") -> tuple[str, DataFrame]:
    """Build the dimensions and the whole fact table in a new store; return
    the store path and the stored fact table."""
    store = scratch_path(spark, label)
    fact = jobs.backfill(spark, _erp(spark, root), _market(spark, root),
                         tables.product_extract(spark, root), tables.region_extract(spark, root),
                         store, SETTINGS)
    return store, fact


# ------------------------------------------------------------- dimensions

def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored product dimension and return it."""
    store = scratch_path(spark, "dimensions")
    replace_table(dim_product(tables.product_extract(spark, root), SETTINGS.in_house), store,
                  jobs.DIM_PRODUCT)
    return read_table(spark, store, jobs.DIM_PRODUCT)


def build_dim_region(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored region dimension and return it."""
    store = scratch_path(spark, "dimensions")
    replace_table(dim_region(tables.region_extract(spark, root)), store, jobs.DIM_REGION)
    return read_table(spark, store, jobs.DIM_REGION)


def product_flavors(spark: SparkSession, root: str) -> DataFrame:
    p = tables.product_extract(spark, root)
    return p.select("product_id", product_flavor("product", "producer", SETTINGS.in_house).alias("flavor"))


def product_base_names(spark: SparkSession, root: str) -> DataFrame:
    p = tables.product_extract(spark, root)
    return p.select("product_id",
                    product_base_name("product", "producer", SETTINGS.in_house).alias("base_name"))


def lookup_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.lookup_key_collisions(_dims(spark, root).product)


# -------------------------------------------------------- month functions

def _both_feeds(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _erp(spark, root).select(*cols).unionByName(_market(spark, root).select(*cols))


def _year_month_pairs(spark: SparkSession, root: str) -> DataFrame:
    return (_both_feeds(spark, root, "year", "month_name")
            .where(F.col("year").isNotNull() & F.col("month_name").isNotNull()).distinct())


def month_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct month name of either feed with its month number."""
    names = _both_feeds(spark, root, "month_name").where(F.col("month_name").isNotNull()).distinct()
    return names.select("month_name", month_number("month_name").alias("month_num"))


def month_names(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar month number of the landing times with its abbreviation."""
    nums = (tables.landed_files(spark, root).select(F.month("landed_at").cast("int").alias("month_num"))
            .where(F.col("month_num").isNotNull()).distinct())
    return nums.select("month_num", month_name("month_num").alias("month_name"))


def period_keys(spark: SparkSession, root: str) -> DataFrame:
    return _year_month_pairs(spark, root).select(
        "year", "month_name", period_key("year", "month_name").alias("period"))


def previous_periods(spark: SparkSession, root: str) -> DataFrame:
    periods = _year_month_pairs(spark, root).select(
        period_key("year", "month_name").alias("period")).distinct()
    return periods.select("period", previous_period("period").alias("previous"))


def regional_market_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of each region's market total on its previous calendar month."""
    market = _market(spark, root).where(
        F.col("region_id").isNotNull() & F.col("year").isNotNull()
        & F.col("month_name").isin(*MONTH_ABBREVIATIONS))
    totals = (market.groupBy("region_id", "year", "month_name").agg(sum_sales().alias("cur"))
              .withColumn("_idx", month_index("year", month_number("month_name"))))
    prev = totals.select("region_id", (F.col("_idx") + 1).alias("_idx"), F.col("cur").alias("prev"))
    return (totals.join(prev, ["region_id", "_idx"])
            .select("region_id", "year", "month_name", "cur", "prev", pct_change("cur", "prev").alias("pct")))


# ------------------------------------------------------- lookups and union

def lookup_product(spark: SparkSession, root: str) -> DataFrame:
    return resolve.lookup_product(_erp(spark, root), _dims(spark, root).product)


def lookup_region(spark: SparkSession, root: str) -> DataFrame:
    return resolve.lookup_region(_erp(spark, root), _dims(spark, root).region)


def resolve_erp_feed(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root, _dims(spark, root))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return _union(spark, root, _dims(spark, root))


def drop_unresolved(spark: SparkSession, root: str) -> DataFrame:
    return resolve.split_unresolved(_union(spark, root, _dims(spark, root)))


def filter_month(spark: SparkSession, root: str, year: int = 2019, month: str = "Mar") -> DataFrame:
    """The ERP rows of one (year, month name), compared exactly, as landing splits them."""
    erp = tables.read_table(spark, root, "erp_feed")
    return erp.where((F.col("year") == F.lit(year)) & (F.col("month_name") == F.lit(month)))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    totals = monthly_totals(_union(spark, root, _dims(spark, root)))
    return totals.select("year", "month_name", "region_id", "product_id", "sales")


def attach_month_id(spark: SparkSession, root: str) -> DataFrame:
    return _monthly(spark, root).select("region_id", "product_id", "year", "month_name", "month_id", "sales")


# ------------------------------------------------------------- the fact

def sales_fact_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact table: dimensions built and stored first, fact written
    partitioned by month, read back."""
    return stored_backfill(spark, root)[1]


def ytd_sales(spark: SparkSession, root: str) -> DataFrame:
    return metrics.with_ytd(_monthly(spark, root)).select(*SERIES, "month_id", "sales", "ytd_sales")


def running_total_gaps_zero(spark: SparkSession, root: str) -> DataFrame:
    return metrics.with_ytd(_monthly(spark, root), gaps="zero").select(
        *SERIES, "month_id", "sales", "ytd_sales")


def mom_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.with_mom_pct(_monthly(spark, root)).select(*SERIES, "month_id", "sales", "mom_pct")


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return metrics.series_gaps(_monthly(spark, root))


def _one_month_with_stored_previous(spark: SparkSession, root: str, year: int, month: int
                                    ) -> tuple[DataFrame, DataFrame]:
    store, _ = stored_backfill(spark, root)
    month_id = SETTINGS.month_id(year, month)
    dims = jobs.stored_dimensions(spark, store)
    own = (F.col("year") == year) & (F.col("month_name") == MONTH_ABBREVIATIONS[month - 1])
    current = jobs.monthly_sales(_erp(spark, root).where(own), _market(spark, root).where(own), dims)
    return current, read_fact_month(spark, store, month_id - 1)


def join_previous_month(spark: SparkSession, root: str) -> DataFrame:
    """March 2019's totals with February's stored sales and YTD."""
    current, stored = _one_month_with_stored_previous(spark, root, 2019, 3)
    return metrics.join_previous_month(current, stored).select(
        *SERIES, "month_id", "sales", "prev_sales", "prev_ytd_sales")


def advance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """March 2019's fact rows rolled forward from February's stored rows."""
    current, stored = _one_month_with_stored_previous(spark, root, 2019, 3)
    return metrics.advance_metrics(current, stored).select(
        "region_id", "product_id", "sales", "month_id", "ytd_sales", "mom_pct")


def scan_fact_month(spark: SparkSession, root: str, month_id: int = 26) -> DataFrame:
    """One month of the stored fact table, read by partition pruning."""
    store, _ = stored_backfill(spark, root)
    return read_fact_month(spark, store, month_id)


def repair_year_after_late_file(spark: SparkSession, root: str,
                                cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Store the fact table as of ``cutoff``, then repair only the years that
    rows landing after it touch."""
    erp, market = _erp(spark, root, True), _market(spark, root, True)
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    store = scratch_path(spark, "warehouse")
    jobs.backfill(spark, erp.where(before), market.where(before), tables.product_extract(spark, root),
                  tables.region_extract(spark, root), store, SETTINGS)
    late = (erp.where(~before).select("year", "month_name")
            .unionByName(market.where(~before).select("year", "month_name")))
    years = jobs.years_touched(late, SETTINGS)
    return jobs.repair_years(spark, erp, market, store, years, SETTINGS)


def sales_fact_versions(spark: SparkSession, root: str, first_intake: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """Every version of each monthly sales figure, stored in two runs: what landed before ``first_intake``, then the rest."""
    store, dims = scratch_path(spark, "warehouse"), _dims(spark, root)
    erp, market = _erp(spark, root, True), _market(spark, root, True)
    early = F.col("landed_at") < F.lit(first_intake).cast("timestamp_ntz")
    history.record_landed_sales(spark, erp.where(early), market.where(early), dims, store)
    history.record_landed_sales(spark, erp, market, dims, store)
    return sales_versions(history.sales_log(spark, store))


# -------------------------------------------------------------- reports

#: Reports that need nothing but a stored fact table and its dimensions.
STORE_REPORTS: dict[str, Callable[[DataFrame, jobs.Dimensions, Settings], DataFrame]] = {
    "regional_monthly_totals": lambda fact, dims, _: reports.regional_monthly_totals(fact, dims.region),
    "category_monthly_totals": lambda fact, dims, _: reports.category_monthly_totals(fact, dims.product),
    "producer_share": lambda fact, dims, settings: reports.producer_share(fact, dims.product, settings.in_house),
    "top_products_by_region_month": lambda fact, *_: reports.top_products(fact, 3),
    "year_over_year_change": lambda fact, *_: reports.year_over_year(fact),
    "rolling_three_month_sales": lambda fact, *_: reports.rolling_sales(fact, 3),
    "quarterly_sales": lambda fact, dims, _: reports.quarterly_sales(fact, dims.month),
    "annual_product_ranking": lambda fact, dims, _: reports.annual_product_ranking(fact, dims.month),
    "country_rollup": lambda fact, dims, _: reports.country_rollup(fact, dims.region),
    "product_lifecycle": lambda fact, *_: reports.product_lifecycle(fact),
    "forecast_monthly_sales": lambda fact, *_: forecast.forecast_next_month(fact),
    "forecast_backtest": lambda fact, _, settings: forecast.backtest(fact, settings.month_id(settings.last_year, 1), settings.month_id(settings.last_year, 12)),
    "sales_anomaly_flags": lambda fact, *_: forecast.anomaly_flags(fact),
    "sales_level_shifts": lambda fact, *_: patterns.level_shifts(fact),
    "similar_sales_series": lambda fact, _, settings: likeness.similar_series(fact, settings.month_id(settings.last_year, 12)),
    "seasonally_adjusted_sales": lambda fact, _, settings: patterns.seasonally_adjusted(fact, settings.month_id(settings.last_year, 12)),
}


def stored_report(spark: SparkSession, store: str, name: str, settings: Settings = SETTINGS) -> DataFrame:
    """One of ``STORE_REPORTS`` on the warehouse that loads have written to ``store``."""
    return STORE_REPORTS[name](read_fact(spark, store), jobs.stored_dimensions(spark, store), settings)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return stored_backfill(spark, root)[1]


def _report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stored_report(spark, stored_backfill(spark, root)[0], name)


def regional_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "regional_monthly_totals")


def category_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "category_monthly_totals")


def producer_share(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "producer_share")


def top_products_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "top_products_by_region_month")


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "year_over_year_change")


def rolling_three_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "rolling_three_month_sales")


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "quarterly_sales")


def annual_product_ranking(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "annual_product_ranking")


def country_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "country_rollup")


def product_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "product_lifecycle")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "forecast_backtest")


def forecast_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "forecast_monthly_sales")


def sales_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "sales_anomaly_flags")


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "sales_level_shifts")


def seasonally_adjusted_sales(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "seasonally_adjusted_sales")


def similar_sales_series(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "similar_sales_series")


def stored_sales_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct products and quartiles of sales of every period, from stored monthly summaries alone."""
    store, _ = stored_backfill(spark, root)
    return summaries.every_period(summaries.store_summaries(spark, store), SETTINGS.month_id(SETTINGS.last_year, 12))


def restated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales that changed through rows landing after their month was published."""
    dims = _dims(spark, root)
    return restated(_erp(spark, root, True), _market(spark, root, True), dims.product, dims.region, dims.month)


# -------------------------------------------------------------- quality

def erp_rejects(spark: SparkSession, root: str) -> DataFrame:
    """ERP rows that cannot reach the fact table, from the quarantine table the
    fact load writes beside the fact table."""
    store = scratch_path(spark, "warehouse")
    jobs.backfill(spark, _erp(spark, root, True), _market(spark, root), tables.product_extract(spark, root),
                  tables.region_extract(spark, root), store, SETTINGS, quarantine=True)
    return read_table(spark, store, jobs.QUARANTINE)


def unresolved_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    dims = _dims(spark, root)
    erp_rejected = quality.erp_rejects(_erp(spark, root, True), dims.product, dims.region, dims.month)
    market_rejected = quality.market_rejects(_market(spark, root), dims.month)
    return quality.unresolved_sales_by_month(erp_rejected, market_rejected)


def validate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    dims = _dims(spark, root)
    return quality.validate_feed_rows(
        _erp(spark, root), _market(spark, root), dims.product, dims.region,
        tables.product_extract(spark, root), tables.region_extract(spark, root),
        SETTINGS.first_year, SETTINGS.last_year)


def misfiled_rows(spark: SparkSession, root: str) -> DataFrame:
    feeds = _feeds(spark, root)
    return quality.misfiled_rows(feeds["erp"], feeds["market"])


def period_grid(spark: SparkSession, root: str) -> DataFrame:
    return quality.period_grid(_feeds(spark, root, with_files=False))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_frequencies(_feeds(spark, root, with_files=False))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_report(_feeds(spark, root, with_files=False))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.resent_files(_feeds(spark, root))


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    feeds = _feeds(spark, root)
    return quality.landing_inventory(tables.landed_files(spark, root), list(feeds.values()))


def late_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_lag(_feeds(spark, root))


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_completeness(_feeds(spark, root))


def late_file_alerts(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_file_alerts(_feeds(spark, root))


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    dims = _dims(spark, root)
    return quality.feed_overlap(_resolved(spark, root, dims), _market(spark, root), dims.month)


def sales_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    store, fact = stored_backfill(spark, root)
    dims = jobs.stored_dimensions(spark, store)
    matches = quality.with_match_counts(_erp(spark, root), dims.product, dims.region)
    return quality.sales_conservation(_union(spark, root, dims), fact, matches, dims.month)


def match_unresolved_products(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_unresolved_products(_erp(spark, root), _dims(spark, root).product)


# ---------------------------------------------------------- approximations

def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_products(_monthly(spark, root))


def approx_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sales_quantiles(_fact(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    kept = resolve.drop_unresolved(_union(spark, root, _dims(spark, root)))
    return approx.heavy_hitters(kept, "product_id", share=0.01)


def sampled_sales_estimate(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    dims = _dims(spark, root)
    rows = resolve.drop_unresolved(_union(spark, root, dims))
    return approx.sampled_monthly_totals(rows, dims.month, fraction=0.01, seed=seed)
