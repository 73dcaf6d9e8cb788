"""Patterns in the monthly sales of regions and products: lasting levels and the yearly season."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fact rows that a level has at least.
LEAST_LEVEL = 6


def level_cuts(sales: np.ndarray, least: int = LEAST_LEVEL) -> tuple[int, ...]:
    """Where a series falls into levels: the first row of each level but the first.

    The best division has the least sum of squared distances to the levels' means
    plus 2 ln(n) mean squared distances of the whole series for each cut; then the
    fewest and the earliest cuts. Costs are compared in units of the series' own
    variance, so its scale does not matter.
    """
    n = len(sales)
    spread = sales - sales.mean()
    largest = np.abs(spread).max() if n else 0.0
    if n < 2 * least or largest <= 1e-12 * np.abs(sales).max():
        return ()
    z = spread / largest
    z /= np.sqrt((z ** 2).mean())
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (z, z ** 2))
    best: list[tuple[float, int, tuple[int, ...]] | None] = [None] * (n + 1)
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        costs = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        found = (round(float(costs[0]), 9), 0, ())
        for start in range(least, end - least + 1):
            cost, count, cuts = best[start]
            total = round(cost + float(costs[start]) + 2 * np.log(n), 9)
            if total <= found[0]:
                found = min(found, (total, count + 1, (*cuts, start)))
        best[end] = found
    return best[n][2]


def level_shifts(fact: DataFrame) -> DataFrame:
    """Months in which the sales of a region and product moved to a lastingly higher or lower level.

    ``month_id`` is the first month of the new level; the means of both levels stand
    beside it. A series has one row a month, so it always fits into one task.
    """
    series = fact.groupBy("region_id", "product_id").agg(F.sort_array(F.collect_list(F.struct("month_id", "sales"))).alias("rows")).where(F.size("rows") >= 2 * LEAST_LEVEL)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for region, product, months, values in batch.itertuples(index=False):
                sales = np.asarray(values, float)
                cuts = [0, *level_cuts(sales), len(sales)]
                means = [sales[a:b].mean() for a, b in zip(cuts, cuts[1:])]
                found += [(region, product, int(months[cut]), means[i], means[i + 1]) for i, cut in enumerate(cuts[1:-1])]
            yield pd.DataFrame(found, columns=["region_id", "product_id", "month_id", "level_before", "level_after"])

    return series.select("region_id", "product_id", "rows.month_id", "rows.sales").mapInPandas(
        find, "region_id long, product_id long, month_id long, level_before double, level_after double")


def seasonally_adjusted(fact: DataFrame, last_month_id: int) -> DataFrame:
    """Each region's monthly sales from month 1 to ``last_month_id`` without their yearly pattern.

    ``trend`` is a centred mean of twelve months, ``season`` what a calendar month
    usually adds to it; the twelve seasons of a region sum to zero.
    """
    months = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(last_month_id).cast("long"))).alias("month_id")
    totals = fact.groupBy("region_id", "month_id").agg(F.sum("sales").alias("sales"))
    # At most one row per region and month from here on.
    grid = totals.select("region_id").distinct().select("region_id", months).join(totals, ["region_id", "month_id"], "left").fillna(0.0, ["sales"])
    order = Window.partitionBy("region_id").orderBy("month_id")
    over = lambda first, last: F.sum("sales").over(order.rowsBetween(first, last))
    trend = F.when(F.col("month_id").between(7, last_month_id - 6), (over(-6, 5) + over(-5, 6)) / 24)
    month = (F.col("month_id") - 1) % 12
    with_trend = grid.withColumns({"trend": trend, "month": month})
    usual = with_trend.groupBy("region_id", "month").agg(F.avg(F.col("sales") - F.col("trend")).alias("usual"))
    season = usual.select("region_id", "month", (F.col("usual") - F.avg("usual").over(Window.partitionBy("region_id"))).alias("season"))
    return with_trend.join(season, ["region_id", "month"]).select("region_id", "month_id", "sales", "trend", "season", (F.col("sales") - F.col("season")).alias("adjusted_sales"))
