"""Percent change and missing-value handling for sales amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.months import _col


def missing_as_null(value: Column | str) -> Column:
    """Treat NaN like null, so sums skip it instead of turning NaN."""
    value = _col(value)
    return F.nanvl(value, F.lit(None).cast("double"))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Whole-number percent change of ``current`` on ``previous``.

    ``(current - previous) / previous * 100`` rounded half to even, with a
    negative zero given as zero. A zero ``previous`` gives +infinity or
    -infinity by the sign of ``current``, and null when both are zero; a null
    on either side gives null. The zero branch keeps the division out of ANSI
    mode's divide-by-zero error.
    """
    current, previous = _col(current).cast("double"), _col(previous).cast("double")
    ratio = (current - previous) / previous * F.lit(100.0)
    return (
        F.when(current.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(previous == 0,
              F.when(current > 0, F.lit(float("inf")))
              .when(current < 0, F.lit(float("-inf"))))
        .otherwise(F.rint(ratio) + F.lit(0.0))
    )
