"""Sales figures and product rows as they were known at earlier times.

Both histories are logs to which rows are only ever added. The time spans in
which a row was current follow from the log when it is read, so taking in
something new never rewrites what is stored.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.aggregate import attach_month_id, monthly_totals
from salesmart.operators.resolve import ERP_NAME_KEYS, GROUP_KEYS, PERIOD_KEYS, lookup_product, lookup_region

FACT_KEYS = ("region_id", "product_id", "month_id")
PRODUCT_COLUMNS = ("category", "product", "brand", "producer", "flavor", "base_name")


def landed_sales(erp: DataFrame, market: DataFrame, dim_product: DataFrame, dim_region: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each moment of landing added to each fact row: ``known_from`` and ``amount``.

    ERP rows are summed by name before the lookups. Missing amounts add 0, so a
    landing without any amount still shows.
    """
    named = monthly_totals(erp, PERIOD_KEYS, within=(*ERP_NAME_KEYS, "landed_at"))
    columns = [*GROUP_KEYS, "landed_at", "sales"]
    rows = lookup_region(lookup_product(named, dim_product), dim_region).select(columns).unionByName(market.select(columns))
    totals = attach_month_id(monthly_totals(rows, within=["landed_at"]), calendar)
    return totals.select(*FACT_KEYS, F.col("landed_at").alias("known_from"), F.col("sales").alias("amount"))


def sales_versions(log: DataFrame) -> DataFrame:
    """Every version of each fact row's sales, with the time from which and until which it was current."""
    by_time = Window.partitionBy(*FACT_KEYS).orderBy("known_from")
    landings = log.groupBy(*FACT_KEYS, "known_from").agg(F.sum("amount").alias("amount"))
    return landings.select(*FACT_KEYS, "known_from", F.lead("known_from").over(by_time).alias("known_to"),
                           F.sum("amount").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("sales"))


def sales_known_at(log: DataFrame, moment: datetime) -> DataFrame:
    """The sales of every fact row as they were known at ``moment``, rows that landed just then included."""
    known = log.where(F.col("known_from") <= F.lit(moment).cast("timestamp_ntz"))
    return known.groupBy(*FACT_KEYS).agg(F.sum("amount").alias("sales"))


def product_changes(log: DataFrame, products: DataFrame, delivered: date) -> DataFrame:
    """Log rows for products that are new, changed or gone in a delivery of the whole dimension.

    ``held`` tells whether the delivery holds the product; a row for one that is
    gone has no other values. Null equals null, text is compared exactly.
    """
    values = F.struct(*PRODUCT_COLUMNS)
    latest = log.groupBy("product_id").agg(F.max_by(F.struct("held", values.alias("old")), "delivered").alias("last"))
    old = latest.where("last.held").select("product_id", "last.old")
    both = old.join(products.where("product_id is not null").select("product_id", values.alias("new")), "product_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "product_id", *(F.col(f"new.{c}").alias(c) for c in PRODUCT_COLUMNS), F.col("new").isNotNull().alias("held"), F.lit(delivered).alias("delivered"))


def product_history(log: DataFrame) -> DataFrame:
    """Every state of each product with its first day and the day on which it ended, null if it is current."""
    ended = F.lead("delivered").over(Window.partitionBy("product_id").orderBy("delivered"))
    return log.withColumn("valid_to", ended).where("held").select(
        "product_id", *PRODUCT_COLUMNS, F.col("delivered").alias("valid_from"), "valid_to")
