"""Stored histories: sales figures by landing time, and the product dimension by delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import history
from salesmart.operators.dimensions import dim_product
from salesmart.plans import jobs
from salesmart.plans.settings import DEFAULT_SETTINGS, Settings
from salesmart.session import checkpoint_root
from salesmart.sources.warehouse import read_table, table_exists, table_path

SALES_LOG, PRODUCT_LOG = "sales_landings", "product_changes"
_PRODUCT_LOG_SCHEMA = "product_id long, " + ", ".join(f"{c} string" for c in history.PRODUCT_COLUMNS) + ", held boolean, delivered date"


def record_landed_sales(spark: SparkSession, erp: DataFrame, market: DataFrame, dims: jobs.Dimensions, store: str) -> None:
    """Add what landed after the latest stored landing to the log of sales.

    Files that land at the same moment have to be taken in together. A run
    without new files adds nothing. The names of ERP rows are resolved by the
    dimensions as they are when the rows are taken in.
    """
    path = table_path(store, SALES_LOG)
    if table_exists(spark, path):
        latest = read_table(spark, store, SALES_LOG).agg(F.max("known_from")).first()[0]
        if latest is not None:
            new = F.col("landed_at") > F.lit(latest).cast("timestamp_ntz")
            erp, market = erp.where(new), market.where(new)
    landed = history.landed_sales(erp, market, dims.product, dims.region, dims.month)
    landed.hint("rebalance", "month_id").write.mode("append").partitionBy("month_id").parquet(path)


def sales_log(spark: SparkSession, store: str) -> DataFrame:
    """The stored log, for ``sales_versions`` and ``sales_known_at``."""
    return read_table(spark, store, SALES_LOG).withColumn("month_id", F.col("month_id").cast("long"))


def record_products(spark: SparkSession, extract: DataFrame, delivered: date, store: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Take one delivery of the whole product extract into the stored history.

    Only products that are new, changed or gone are written, so a delivery that
    comes again changes nothing. Deliveries have to come in order of their dates:
    one with changes that is not later than the last stored change is an error,
    and so is one that holds a product twice. Rows without an id are left out.
    """
    checkpoint_root(spark)
    path = table_path(store, PRODUCT_LOG)
    log = read_table(spark, store, PRODUCT_LOG) if table_exists(spark, path) else spark.createDataFrame([], _PRODUCT_LOG_SCHEMA)
    changes = history.product_changes(log, dim_product(extract, settings.in_house), delivered).checkpoint()
    if changes.isEmpty():
        return
    if not extract.where("product_id is not null").groupBy("product_id").count().where("count > 1").isEmpty():
        raise ValueError(f"the delivery of {delivered} holds a product twice")
    latest = log.agg(F.max("delivered")).first()[0]
    if latest is not None and latest >= delivered:
        raise ValueError(f"the delivery of {delivered} is not later than the stored one of {latest}")
    changes.write.mode("append").parquet(path)


def stored_product_history(spark: SparkSession, store: str) -> DataFrame:
    """Every state of each product and the days between which it was current."""
    return history.product_history(read_table(spark, store, PRODUCT_LOG))
