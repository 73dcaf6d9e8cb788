"""Year-to-date and month-over-month metrics per (region, product) series.

A series is one (region, product) within one year: both metrics restart each
January. Each series holds at most twelve rows, so its window partition can
never skew, however hot a product is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.metrics import pct_change

SERIES_KEYS = ("region_id", "product_id")
FACT_COLUMNS = ("region_id", "product_id", "sales", "month_id", "ytd_sales", "mom_pct")


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "year").orderBy("month_num")


def with_ytd(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "sales",
             gaps: str = "null", name: str = "ytd_sales") -> DataFrame:
    """Add the running total of ``value`` from January.

    ``gaps='null'`` follows the monthly load: a month can only add to the
    previous month's stored total, so once a month is missing the total is
    null for the rest of the year. Months 1..m are all present exactly when
    the row is the m-th of its series. ``gaps='zero'`` gives a plain running
    total that treats missing months as zero.
    """
    w = _series_window(keys)
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if gaps == "zero":
        return df.withColumn(name, running)
    if gaps != "null":
        raise ValueError(f"unknown gaps rule: {gaps!r}")
    return df.withColumn(name, F.when(F.row_number().over(w) == F.col("month_num"), running))


def with_mom_pct(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "sales",
                 name: str = "mom_pct") -> DataFrame:
    """Add the percent change on the immediately preceding month of the series.

    Null in January and right after a missing month.
    """
    w = _series_window(keys)
    adjacent = F.lag("month_num").over(w) == F.col("month_num") - 1
    return df.withColumn(name, F.when(adjacent, pct_change(F.col(value), F.lag(value).over(w))))


def with_metrics(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "sales") -> DataFrame:
    """YTD and MoM together; both share one window, so one sort serves both."""
    return with_mom_pct(with_ytd(df, keys, value), keys, value)


def join_previous_month(current: DataFrame, stored: DataFrame,
                        keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Attach the stored sales and YTD of exactly the previous ``month_id``.

    Stored rows are shifted forward one month and equi-joined, so an older
    month can never stand in for a missing one.
    """
    prev = stored.select(
        *keys,
        (F.col("month_id") + 1).alias("month_id"),
        F.col("sales").alias("prev_sales"),
        F.col("ytd_sales").alias("prev_ytd_sales"),
    )
    return current.join(prev, [*keys, "month_id"], "left")


def advance_metrics(current: DataFrame, stored: DataFrame,
                    keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Roll YTD and MoM forward one month from the stored previous month.

    ``current`` holds one month's totals with ``month_num`` and ``month_id``.
    In January both metrics restart; otherwise YTD adds the stored YTD (null
    without it) and MoM compares with the stored sales.
    """
    joined = join_previous_month(current, stored, keys)
    january = F.col("month_num") == 1
    return joined.select(
        *current.columns,
        F.when(january, F.col("sales")).otherwise(F.col("sales") + F.col("prev_ytd_sales")).alias("ytd_sales"),
        F.when(january, F.lit(None).cast("double"))
        .otherwise(pct_change(F.col("sales"), F.col("prev_sales"))).alias("mom_pct"),
    )


def series_gaps(monthly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: first and last month, months present, holes inside, and the
    last month through which every month from January is present."""
    months = F.col("month_num")
    w = _series_window(keys)
    complete = monthly.withColumn(
        "_complete", F.when(F.row_number().over(w) == months, months).otherwise(F.lit(0)))
    return complete.groupBy(*keys, "year").agg(
        F.min(months).cast("int").alias("first_month"),
        F.max(months).cast("int").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months_present"),
        F.max("_complete").cast("int").alias("ytd_complete_through"),
    ).withColumn(
        "missing_inside",
        (F.col("last_month") - F.col("first_month") + 1 - F.col("months_present")).cast("int"),
    ).select(*keys, "year", "first_month", "last_month", "months_present", "missing_inside",
             "ytd_complete_through")


def project_fact(df: DataFrame) -> DataFrame:
    """Keep the six fact columns, in the fact table's order."""
    return df.select(*FACT_COLUMNS)
