"""Product, region and month dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.months import month_name
from salesmart.functions.products import product_base_name, product_flavor
from salesmart.functions.text import blank_as_null

PRODUCT_EXTRACT_COLUMNS = ("product_id", "category", "product", "brand", "producer")


def dim_product(extract: DataFrame, in_house: str) -> DataFrame:
    """The product extract plus ``flavor`` and ``base_name`` for in-house products.

    The two derived columns are the ERP feed's lookup key: the ERP names
    products by flavor and base name, never by id.
    """
    return extract.select(
        *[F.col(c) for c in PRODUCT_EXTRACT_COLUMNS],
        product_flavor("product", "producer", in_house).alias("flavor"),
        product_base_name("product", "producer", in_house).alias("base_name"),
    )


def dim_region(extract: DataFrame) -> DataFrame:
    """The region extract with an empty region text read as null.

    A null region is a country's unnamed region; ERP rows without a region
    resolve to it.
    """
    return extract.select("region_id", "country", blank_as_null("region").alias("region"))


def month_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Twelve rows per year from ``first_year`` to ``last_year``, both included.

    ``month_id`` counts months from 1 in January of ``first_year``; a reversed
    range gives no rows. The table has exactly 12 rows per year, so it is
    always small enough to broadcast.
    """
    months = max(0, (last_year - first_year + 1) * 12)
    ids = spark.range(1, months + 1, numPartitions=1)
    return ids.select(
        F.col("id").alias("month_id"),
        (F.lit(first_year) + F.floor((F.col("id") - 1) / 12)).cast("int").alias("year"),
        ((F.col("id") - 1) % 12 + 1).cast("int").alias("month_num"),
    ).withColumn("month_name", month_name("month_num")).select(
        "month_id", "year", "month_num", "month_name")
