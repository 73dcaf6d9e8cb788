"""Monthly sales as they were published and as they are known now."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.metrics import missing_as_null
from salesmart.functions.months import month_number
from salesmart.operators.aggregate import attach_month_id
from salesmart.operators.resolve import ERP_NAME_KEYS, GROUP_KEYS, PERIOD_KEYS, drop_unresolved, lookup_product, lookup_region

MEASURES = ("in_time_sales", "in_time_rows", "late_sales", "rows", "last_landed_at")


def is_late(months_after: int = 2) -> Column:
    """Whether a row landed at or after midnight of the first day of the ``months_after``-th month after its own."""
    published = F.add_months(F.make_date("year", month_number("month_name"), F.lit(1)), months_after)
    return F.col("landed_at") >= published.cast("timestamp_ntz")


def _first_sums(rows: DataFrame, keys: Sequence[str], late: Column) -> DataFrame:
    """Sums per key and late file; rows in time share one group, so files are never collected."""
    amount = missing_as_null("sales")
    rows = rows.withColumn("late_file", F.when(late, F.col("source_file")))
    on_time = F.col("late_file").isNull()
    return rows.groupBy(*keys, "late_file").agg(
        F.coalesce(F.sum(F.when(on_time, amount)), F.lit(0.0)).alias("in_time_sales"), F.sum(F.when(on_time, 1).otherwise(0)).alias("in_time_rows"),
        F.coalesce(F.sum(F.when(~on_time, amount)), F.lit(0.0)).alias("late_sales"), F.count("*").alias("rows"), F.max("landed_at").alias("last_landed_at"))


def restated_sales(erp: DataFrame, market: DataFrame, dim_product: DataFrame, dim_region: DataFrame, calendar: DataFrame, months_after: int = 2) -> DataFrame:
    """Every fact row to which a row came late, with its sales as published and now.

    A month is published on the first day of the ``months_after``-th month after
    it. ``published_sales`` is null if nothing had landed by then. ERP rows are
    summed by name before the lookups, and both feeds once more by their ids.
    """
    months = F.broadcast(calendar.select("year", "month_name"))
    late = is_late(months_after)
    erp = _first_sums(erp.join(months, list(PERIOD_KEYS), "left_semi"), (*PERIOD_KEYS, *ERP_NAME_KEYS), late)
    resolved = lookup_region(lookup_product(erp, dim_product), dim_region)
    market = _first_sums(market.join(months, list(PERIOD_KEYS), "left_semi"), GROUP_KEYS, late)
    columns = [*GROUP_KEYS, "late_file", *MEASURES]
    both = drop_unresolved(resolved.select(columns).unionByName(market.select(columns)))
    total = lambda c: F.sum(c).alias(c)
    by_file = both.groupBy(*GROUP_KEYS, "late_file").agg(*map(total, MEASURES[:-1]), F.max("last_landed_at").alias("last_landed_at"))
    late_only = lambda c: F.when(F.col("late_file").isNotNull(), F.col(c))
    found = by_file.groupBy(*GROUP_KEYS).agg(
        *map(total, MEASURES[:3]), F.sum(late_only("rows")).alias("late_rows"), F.count("late_file").alias("late_files"),
        F.max(late_only("last_landed_at")).alias("last_landed_at")).where("late_files > 0")
    return attach_month_id(found, calendar).select(
        "region_id", "product_id", "month_id", F.when(F.col("in_time_rows") > 0, F.col("in_time_sales")).alias("published_sales"),
        (F.col("in_time_sales") + F.col("late_sales")).alias("sales"), "late_rows", "late_files", "last_landed_at")
