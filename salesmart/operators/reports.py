"""Reports over the fact table: totals by region, category and quarter,
rankings, year-over-year and rolling sums, and a country rollup.

The fact table has one row per (region, product, month), so its size is
bounded by the dimensions, not by the raw feeds; every report here reads it
and joins only small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.metrics import pct_change
from salesmart.operators.sizing import broadcast_if_small

SERIES = ("region_id", "product_id")

# Sales are ordered at a hundredth of a cent: double sums taken in different
# orders may differ in their last bits, and that must not split a true tie
# (two products sharing a lookup key carry exactly the same sales).
ORDER_DECIMALS = 4


def _sales_order():
    return F.round("sales", ORDER_DECIMALS)


def regional_monthly_totals(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Sales and product count per (region, month), with the region's names."""
    totals = fact.groupBy("region_id", "month_id").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("products"))
    names = broadcast_if_small(dim_region.select("region_id", "country", "region"))
    return totals.join(names, "region_id", "left").select(
        "region_id", "country", "region", "month_id", "sales", "products")


def category_monthly_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and fact rows per (product category, month); unknown ids form a null category."""
    categories = broadcast_if_small(products.select("product_id", "category"))
    return (fact.join(categories, "product_id", "left")
            .groupBy("category", "month_id")
            .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("rows")))


def producer_share(fact: DataFrame, products: DataFrame, in_house: str) -> DataFrame:
    """The in-house producer's share of each region's monthly sales."""
    own_ids = broadcast_if_small(
        products.where(F.col("producer") == F.lit(in_house)).select("product_id").distinct()
        .withColumn("_own", F.lit(True)))
    flagged = fact.join(own_ids, "product_id", "left")
    totals = flagged.groupBy("region_id", "month_id").agg(
        F.sum(F.when(F.col("_own"), F.col("sales")).otherwise(F.lit(0.0))).alias("own_sales"),
        F.sum("sales").alias("total_sales"))
    return totals.withColumn(
        "share", F.when(F.col("total_sales") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("own_sales") / F.col("total_sales")))


def top_products(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products per (region, month), ties by product id.

    A row-number filter over a window lets Spark apply the limit per group
    before the shuffle completes (window group limit).
    """
    w = Window.partitionBy("region_id", "month_id").orderBy(_sales_order().desc(), F.asc("product_id"))
    return (fact.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
            .select("region_id", "month_id", F.col("pos").cast("int"), "product_id", "sales"))


def year_over_year(fact: DataFrame) -> DataFrame:
    """Each fact row with the same series' row twelve months earlier."""
    last_year = fact.select(*SERIES, (F.col("month_id") + 12).alias("month_id"),
                            F.col("sales").alias("last_year_sales"))
    return (fact.select(*SERIES, "month_id", "sales")
            .join(last_year, [*SERIES, "month_id"], "inner")
            .withColumn("yoy_pct", pct_change("sales", "last_year_sales")))


def rolling_sales(fact: DataFrame, months: int = 3) -> DataFrame:
    """Sum over the current and previous ``months - 1`` month ids of a series.

    A range frame on ``month_id`` skips missing months naturally and runs
    across year ends.
    """
    w = Window.partitionBy(*SERIES).orderBy("month_id").rangeBetween(-(months - 1), 0)
    return fact.select(
        *SERIES, "month_id",
        F.sum("sales").over(w).alias("rolling_sales"),
        F.count(F.lit(1)).over(w).cast("int").alias("months"))


def quarterly_sales(fact: DataFrame, dim_month: DataFrame) -> DataFrame:
    months = F.broadcast(dim_month.select("month_id", "year", "month_num"))
    return (fact.join(months, "month_id")
            .withColumn("quarter", (F.floor((F.col("month_num") - 1) / 3) + 1).cast("int"))
            .groupBy(*SERIES, "year", "quarter")
            .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).cast("int").alias("months")))


def annual_product_ranking(fact: DataFrame, dim_month: DataFrame) -> DataFrame:
    """Products ranked by yearly sales over all regions; ties share a rank.

    The window holds one row per product and year, bounded by the product
    dimension.
    """
    months = F.broadcast(dim_month.select("month_id", "year"))
    yearly = (fact.join(months, "month_id").groupBy("year", "product_id")
              .agg(F.sum("sales").alias("sales")))
    w = Window.partitionBy("year").orderBy(_sales_order().desc())
    return yearly.withColumn("rank", F.rank().over(w).cast("int"))


def country_rollup(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Per month: each region, each country's subtotal and the grand total."""
    countries = broadcast_if_small(dim_region.select("region_id", "country"))
    rolled = (fact.join(countries, "region_id", "left")
              .rollup("month_id", "country", "region_id")
              .agg(F.sum("sales").alias("sales"), F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, "region").when(F.col("_level") == 1, "country")
             .when(F.col("_level") == 3, "all"))
    return (rolled.where(F.col("_level") != 7)
            .select("month_id", level.alias("level"), "country", "region_id", "sales"))


def product_lifecycle(fact: DataFrame) -> DataFrame:
    """Per product: first and last fact month, months and regions sold, total sales.

    The product extract carries no dates, so launches and discontinued
    products show only here.
    """
    return fact.groupBy("product_id").agg(
        F.min("month_id").alias("first_month_id"), F.max("month_id").alias("last_month_id"),
        F.countDistinct("month_id").alias("months_sold"), F.countDistinct("region_id").alias("regions"),
        F.sum("sales").alias("sales"))


def sales_mart(fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact row with its month and all names of its region and product, null where a dimension lacks the id."""
    return (fact.join(F.broadcast(calendar.select("month_id", "year", "month_name")), "month_id", "left")
            .join(broadcast_if_small(dim_region), "region_id", "left")
            .join(broadcast_if_small(dim_product), "product_id", "left")
            .select(*fact.columns, "year", "month_name", "country", "region", "category", "product", "brand", "producer", "flavor", "base_name"))
