"""Next-month forecasts and anomaly flags per (region, product) series.

Both work on the fact table, whose series hold at most one row per month, so
per-series statistics are bounded aggregates over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("region_id", "product_id")


def forecast_next_month(fact: DataFrame, history: int = 12) -> DataFrame:
    """Forecast each series' sales for the month after its last fact month.

    The forecast is the median of the series' sales over the months present
    among its last ``history`` months. Monthly sales per region and product
    are noisy around a stable level with occasional spikes; on held-out
    months the median beat the last value, short means, a least-squares
    trend and a seasonal naive forecast, and it is not moved by one spike.
    Each series holds at most ``history`` values here, so the exact median
    is a small bounded aggregate.
    """
    last = fact.groupBy(*SERIES).agg(F.max("month_id").alias("_last"))
    recent = (fact.join(last, list(SERIES))
              .where(F.col("month_id") > F.col("_last") - history))
    return recent.groupBy(*SERIES, "_last").agg(
        F.median("sales").alias("forecast_sales"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
    ).select(*SERIES, (F.col("_last") + 1).alias("month_id"), "forecast_sales", "history_months",
             F.lit(f"median_of_last_{history}_months").alias("method"))


def backtest(fact: DataFrame, first_month_id: int, last_month_id: int, history: int = 12) -> DataFrame:
    """Sales of past months beside what :func:`forecast_next_month` would have said from earlier months alone.

    After each fact month the forecast is the median of the series' last
    ``history`` months; it holds until the series' next fact month. ``naive`` is
    the sales of the latest earlier month. A series' first month has neither and
    is left out. Infinite sales are no part of a forecast, which is 0 if nothing
    else is known.
    """
    by_month = Window.partitionBy(*SERIES).orderBy("month_id")
    finite = F.when(F.abs("sales") < float("inf"), F.col("sales"))
    rows = fact.where(F.col("month_id") <= last_month_id).select(
        *SERIES, "month_id", "sales", F.percentile(finite, F.lit(0.5)).over(by_month.rangeBetween(1 - history, 0)).alias("_next"))
    told = rows.select(*SERIES, "month_id", "sales", F.lag("month_id").over(by_month).alias("_earlier"), F.lag("sales").over(by_month).alias("naive"),
                       F.coalesce(F.lag("_next").over(by_month), F.lit(0.0)).alias("forecast"))
    return told.where((F.col("month_id") >= first_month_id) & F.col("_earlier").isNotNull()).drop("_earlier")


def anomaly_flags(fact: DataFrame, threshold: float = 3.5, min_history: int = 6) -> DataFrame:
    """Robust z-score of each month against its own series.

    The baseline is the series' median and the spread its median absolute
    deviation (scaled by 1.4826 to match a standard deviation under normal
    noise), so the outliers being looked for do not distort the baseline. A
    month is flagged when its score exceeds ``threshold`` and the series has
    at least ``min_history`` months; series with no spread flag any month
    that differs from the median.
    """
    med = fact.groupBy(*SERIES).agg(F.median("sales").alias("baseline"),
                                    F.count(F.lit(1)).alias("history_months"))
    with_med = fact.join(med, list(SERIES))
    mad = (with_med.groupBy(*SERIES)
           .agg(F.median(F.abs(F.col("sales") - F.col("baseline"))).alias("_mad")))
    scored = with_med.join(mad, list(SERIES))
    spread = F.col("_mad") * F.lit(1.4826)
    deviation = F.col("sales") - F.col("baseline")
    score = (F.when(spread > 0, deviation / spread)
             .when(deviation == 0, F.lit(0.0))
             .when(deviation > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
    return scored.select(
        *SERIES, "month_id", "sales", "baseline", score.alias("score"),
        ((F.abs(score) > threshold) & (F.col("history_months") >= min_history)).alias("is_anomaly"))
