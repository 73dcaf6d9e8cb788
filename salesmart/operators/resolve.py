"""Resolving ERP rows to dimension ids and merging the two feeds.

The ERP export names products by (flavor, base name) and regions by
(country, region); the market feed already carries ids. Lookups are left
equi-joins on null-safe keys, so a missing region matches a country's unnamed
region. Dimensions are broadcast when small, so the large feed is never
shuffled for a lookup and a hot product key cannot skew a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import blank_as_null
from salesmart.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

ERP_EXPORT_COLUMNS = ("year", "month_name", "country", "category", "flavor", "region",
                      "flavor_code", "base_name", "sales")
FEED_COLUMNS = ("year", "month_name", "sales", "region_id", "product_id")
PERIOD_KEYS = ("year", "month_name")
GROUP_KEYS = (*PERIOD_KEYS, "region_id", "product_id")
# The texts by which the ERP names a region and a product; each may be missing.
ERP_NAME_KEYS = ("country", "region", "flavor", "base_name")


def _lookup(rows: DataFrame, dim: DataFrame, on: Sequence[str], id_column: str,
            blank_dim_keys: bool, null_safe: bool, broadcast_rows: int) -> DataFrame:
    keys = dim.select(
        F.col(id_column).alias(f"_{id_column}"),
        *[(blank_as_null(k) if blank_dim_keys else F.col(k)).alias(f"_dim_{k}") for k in on],
    )
    keys = broadcast_if_small(keys, broadcast_rows)
    conditions: list[Column] = []
    for k in on:
        left, right = blank_as_null(rows[k]), keys[f"_dim_{k}"]
        conditions.append(left.eqNullSafe(right) if null_safe else left == right)
    joined = rows.join(keys, reduce(lambda a, b: a & b, conditions), "left")
    return joined.drop(*[f"_dim_{k}" for k in on]).withColumnRenamed(f"_{id_column}", id_column)


def lookup_product(erp: DataFrame, dim_product: DataFrame, on: Sequence[str] = ("flavor", "base_name"),
                   null_safe: bool = True, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``product_id`` by (flavor, base name): exact text, null matching null.

    An empty feed text counts as null. Every matching product gives a row, so
    a key shared by two products counts the sale under both; no match gives
    one row with a null id.
    """
    return _lookup(erp, dim_product, on, "product_id", False, null_safe, broadcast_rows)


def lookup_region(erp: DataFrame, dim_region: DataFrame, on: Sequence[str] = ("country", "region"),
                  null_safe: bool = True, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``region_id`` by (country, region): exact text, null matching null,
    empty text counting as null on both sides."""
    return _lookup(erp, dim_region, on, "region_id", True, null_safe, broadcast_rows)


def conform(resolved: DataFrame) -> DataFrame:
    """Narrow resolved ERP rows to the market feed's five columns."""
    return resolved.select(
        "year", blank_as_null("month_name").alias("month_name"), "sales", "region_id", "product_id")


def resolve_erp(erp: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """ERP rows with product and region ids, in the market feed's columns."""
    with_product = lookup_product(erp, dim_product, broadcast_rows=broadcast_rows)
    return conform(lookup_region(with_product, dim_region, broadcast_rows=broadcast_rows))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name; a column absent on one side is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def feed_rows(resolved_erp: DataFrame, market: DataFrame) -> DataFrame:
    """The union of resolved ERP rows and market rows in the five feed columns."""
    return union_feeds(resolved_erp.select(*FEED_COLUMNS), market.select(*FEED_COLUMNS))


def keys_present(keys: Sequence[str] = GROUP_KEYS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def split_unresolved(rows: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Flag each row ``kept`` when every grouping key is present.

    Grouping would silently drop the others; the flag keeps them visible. A
    missing sales amount does not make a row a reject.
    """
    return rows.withColumn("kept", keys_present(keys))


def drop_unresolved(rows: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    return rows.where(keys_present(keys))
