"""Small summaries of each month's sales that answer questions about any period.

A month's summary holds its number of fact rows, a HyperLogLog sketch of its
products and a KLL sketch of its sales, some 30 KB together however many rows the
month has. Summaries of several months merge into that of the period.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.warehouse import read_fact, read_fact_months, table_path

SUMMARIES = "month_summaries"
SCHEMA = "rows long, products binary, sales binary, month_id long"
#: Sketch sizes: distinct counts err by 0.8% (one standard deviation), ranks by about 0.4%.
HLL_SIZE, KLL_SIZE = 14, 800


def summarize_months(fact: DataFrame) -> DataFrame:
    """One summary per month; sketches are built where the rows are and merged by month."""
    return fact.groupBy("month_id").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("product_id", F.lit(HLL_SIZE)).alias("products"),
        F.kll_sketch_agg_double("sales", F.lit(KLL_SIZE)).alias("sales")).select("rows", "products", "sales", F.col("month_id").cast("long"))


def store_summaries(spark: SparkSession, store: str, months: Iterable[int] | None = None) -> DataFrame:
    """Renew the stored summaries of ``months`` (all if not given) and return all of them.

    Run it with the months that a load has replaced; other months are neither read nor written.
    """
    fact = read_fact(spark, store) if months is None else read_fact_months(spark, store, months)
    (summarize_months(fact).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if months is not None else "static")
     .partitionBy("month_id").parquet(table_path(store, SUMMARIES)))
    return spark.read.schema(SCHEMA).parquet(table_path(store, SUMMARIES))


def every_period(summaries: DataFrame, last_month_id: int) -> DataFrame:
    """For each pair of months with sales between them: rows, distinct products and quartiles of sales.

    Reads one row per month. ``products_est`` and the quartiles are estimates.
    """
    month = F.col("month_id")
    spread = (summaries.where(month.between(1, last_month_id))
              .withColumn("first_month_id", F.explode(F.sequence(F.lit(1).cast("long"), month)))
              .withColumn("last_month_id", F.explode(F.sequence(month, F.lit(last_month_id).cast("long")))))
    merged = spread.groupBy("first_month_id", "last_month_id").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("products_est"),
        F.kll_merge_agg_double("sales").alias("sales"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sales", F.lit(q))
    return merged.select("first_month_id", "last_month_id", "rows", "products_est", quantile(0.25).alias("q25"), quantile(0.5).alias("q50"), quantile(0.75).alias("q75"))
