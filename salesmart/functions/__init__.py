"""Column expressions: month names and periods, product names, percent change."""

from salesmart.functions.months import (
    MONTH_ABBREVIATIONS,
    month_name,
    month_number,
    period_key,
    previous_period,
)
from salesmart.functions.metrics import missing_as_null, pct_change
from salesmart.functions.products import product_base_name, product_flavor
from salesmart.functions.text import blank_as_null

__all__ = [
    "MONTH_ABBREVIATIONS",
    "blank_as_null",
    "missing_as_null",
    "month_name",
    "month_number",
    "pct_change",
    "period_key",
    "previous_period",
    "product_base_name",
    "product_flavor",
]
