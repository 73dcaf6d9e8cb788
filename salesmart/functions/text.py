"""Text normalisation shared by the lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.months import _col

# Leading or trailing runs of Unicode whitespace, plus the four ASCII
# separator controls that Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def blank_as_null(text: Column | str) -> Column:
    """An empty text counts as missing, as an empty CSV field does."""
    return F.nullif(_col(text), F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, tabs included."""
    return F.regexp_replace(_col(text), _EDGE_WHITESPACE, "")
