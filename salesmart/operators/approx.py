"""Approximate aggregates for quick answers at scale: distinct counts,
quantiles, heavy hitters and a sampled estimate of monthly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.metrics import missing_as_null


def approx_distinct_products(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per (region, month)."""
    return monthly.groupBy("region_id", "month_id").agg(
        F.approx_count_distinct("product_id", rsd=rsd).cast("double").alias("products_est"))


def approx_sales_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of sales per month from a bounded-size quantile summary.

    The rank error is at most ``1 / accuracy`` of the month's row count.
    """
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    return fact.groupBy("month_id").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "month_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "rows")


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.01, slack: float = 0.05,
                  counters: int = 10_000) -> DataFrame:
    """Items holding at least ``share`` of the rows, in one bounded-memory pass.

    A frequent-items sketch of ``counters`` entries and the number of rows come
    from a single aggregate. Items whose estimated count reaches
    ``share * (1 - slack)`` of all rows are reported.
    """
    most = int(1 / (share * (1 - slack))) + 1
    items = rows.where(F.col(column).isNotNull())
    summary = items.agg(F.call_function("approx_top_k", F.col(column), F.lit(min(most, counters)), F.lit(counters)).alias("top"), F.count("*").alias("rows"))
    return (summary.select("rows", F.explode("top").alias("hit"))
            .where(F.col("hit.count") >= F.col("rows") * (share * (1 - slack)))
            .select(F.col("hit.item").alias(column), F.col("hit.count").cast("double").alias("rows_est")))


def sampled_monthly_totals(rows: DataFrame, calendar: DataFrame, fraction: float = 0.01,
                           seed: int | None = None) -> DataFrame:
    """Monthly sales estimated from an independent ``fraction`` sample of rows.

    The sample is a Bernoulli flag on each row inside the same aggregation, so
    months whose rows were all skipped still appear, with an estimate of 0.
    """
    months = F.broadcast(calendar.select("year", "month_name", "month_id"))
    draw = F.rand(seed) if seed is not None else F.rand()
    kept = F.col("_kept")
    return (rows.join(months, ["year", "month_name"])
            .withColumn("_kept", draw < F.lit(fraction))
            .groupBy("month_id")
            .agg((F.coalesce(F.sum(F.when(kept, missing_as_null("sales"))), F.lit(0.0))
                  / F.lit(fraction)).alias("sales_est"),
                 F.sum(F.when(kept, 1).otherwise(0)).cast("bigint").alias("sampled_rows")))
