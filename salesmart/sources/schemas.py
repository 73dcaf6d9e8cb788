"""Declared schemas of the raw exports, the lake and the warehouse tables.

Declaring them saves an inference pass over every file and stops one odd file
from changing a column's type for the whole scan.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ERP_EXPORT_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month_name", StringType()),
    StructField("country", StringType()),
    StructField("category", StringType()),
    StructField("flavor", StringType()),
    StructField("region", StringType()),
    StructField("flavor_code", StringType()),
    StructField("base_name", StringType()),
    StructField("sales", DoubleType()),
])

MARKET_EXPORT_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month_name", StringType()),
    StructField("sales", DoubleType()),
    StructField("region_id", LongType()),
    StructField("product_id", LongType()),
])

PRODUCT_EXTRACT_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
    StructField("product", StringType()),
    StructField("brand", StringType()),
    StructField("producer", StringType()),
])

REGION_EXTRACT_SCHEMA = StructType([
    StructField("region_id", LongType()),
    StructField("country", StringType()),
    StructField("region", StringType()),
])

FACT_SCHEMA = StructType([
    StructField("region_id", LongType()),
    StructField("product_id", LongType()),
    StructField("sales", DoubleType()),
    StructField("month_id", LongType()),
    StructField("ytd_sales", DoubleType()),
    StructField("mom_pct", DoubleType()),
])

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
