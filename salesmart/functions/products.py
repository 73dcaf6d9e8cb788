"""Flavor and base name of in-house products, derived from the product name.

In-house product names end with the flavor, as in ``Concha Suave Fresa``. The
flavor is the text after the last space (hyphens dropped); the base name is the
name with that token removed. Other producers' names carry no flavor, so both
columns are null for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.months import _col
from salesmart.functions.text import strip_whitespace


def _name_and_token(product: Column) -> tuple[Column, Column]:
    # A missing in-house name is read as the text 'nan', as the loads have always done.
    name = F.coalesce(F.nullif(product, F.lit("")), F.lit("nan"))
    return name, F.substring_index(name, " ", -1)


def product_flavor(product: Column | str, producer: Column | str, in_house: str) -> Column:
    """Text after the last U+0020 space, hyphens removed; null unless in-house."""
    _, token = _name_and_token(_col(product))
    return F.when(_col(producer) == F.lit(in_house), F.translate(token, "-", ""))


def product_base_name(product: Column | str, producer: Column | str, in_house: str) -> Column:
    """Name with every occurrence of its last token removed, then stripped.

    Removal also cuts the token out of other words (``red redwood red`` gives
    ``wood``); an empty token removes nothing. Null unless in-house.
    """
    name, token = _name_and_token(_col(product))
    without = F.when(token == F.lit(""), name).otherwise(F.replace(name, token, F.lit("")))
    return F.when(_col(producer) == F.lit(in_house), strip_whitespace(without))
