"""Readers for the feed and extract tables stored as parquet.

Each reader declares the columns it returns, so Catalyst prunes the scan to
those columns and pushes any later filter down to the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ERP_EXPORT_COLUMNS = ("year", "month_name", "country", "category", "flavor", "region",
                      "flavor_code", "base_name", "sales")
MARKET_EXPORT_COLUMNS = ("year", "month_name", "sales", "region_id", "product_id")
PRODUCT_EXTRACT_COLUMNS = ("product_id", "category", "product", "brand", "producer")
REGION_EXTRACT_COLUMNS = ("region_id", "country", "region")
FILE_COLUMNS = ("source_file", "landed_at")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def erp_feed(spark: SparkSession, root: str, with_files: bool = True) -> DataFrame:
    cols = ERP_EXPORT_COLUMNS + (FILE_COLUMNS if with_files else ())
    return read_table(spark, root, "erp_feed").select(*cols)


def market_feed(spark: SparkSession, root: str, with_files: bool = True) -> DataFrame:
    cols = MARKET_EXPORT_COLUMNS + (FILE_COLUMNS if with_files else ())
    return read_table(spark, root, "market_feed").select(*cols)


def product_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_extract").select(*PRODUCT_EXTRACT_COLUMNS)


def region_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_extract").select(*REGION_EXTRACT_COLUMNS)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files").select(
        "file_id", "file_path", "feed", "size_bytes", "landed_at")
