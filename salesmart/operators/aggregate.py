"""Monthly totals and the calendar join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.metrics import missing_as_null
from salesmart.operators.resolve import GROUP_KEYS, drop_unresolved


def sum_sales(value: str = "sales"):
    """Sum of non-missing amounts (NaN counting as missing), 0 when none."""
    return F.coalesce(F.sum(missing_as_null(value)), F.lit(0.0))


def monthly_totals(rows: DataFrame, keys: Sequence[str] = GROUP_KEYS, value: str = "sales",
                   within: Sequence[str] = ()) -> DataFrame:
    """Sum ``value`` per key, after dropping rows with a missing key.

    Columns ``within`` split the groups further and may be missing.
    Repeats and overlaps between feeds add up; nothing is deduplicated. The
    aggregate combines map-side before its shuffle, so a hot key ships one
    partial sum per task rather than its rows.
    """
    return (drop_unresolved(rows, keys)
            .groupBy(*keys, *within)
            .agg(sum_sales(value).alias(value)))


def attach_month_id(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Give each (year, month_name) its calendar ``month_id`` and ``month_num``.

    An inner join: a month name in another letter case or a year outside the
    calendar has no id and is dropped. The calendar has 12 rows per year, so
    it is broadcast.
    """
    cal = F.broadcast(calendar.select("year", "month_name", "month_id", "month_num"))
    return totals.join(cal, ["year", "month_name"], "inner")
