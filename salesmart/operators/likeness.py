"""Regions and products whose sales rise and fall together, found without comparing all pairs.

A series is reduced to its changes from month to month, centred and scaled to
length one, so the product of two such vectors is their correlation. Random planes
cut the space of vectors into buckets, several times over; only series that share a
bucket are compared, and exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

#: Planes that make a bucket, and how many times the space is cut. Two series with a
#: correlation of 0.9 share no bucket with odds of (1 - 0.856 ** 12) ** 32, 1 in 200.
PLANES, TABLES = 12, 32
#: Months with sales that a series needs.
LEAST_MONTHS = 24


def change_vectors(sales: np.ndarray) -> np.ndarray:
    """Each row's changes, centred and of length one; zeros if all changes are equal."""
    changes = np.diff(sales, axis=1)
    # Scaled first, so that very large and very small amounts keep their digits.
    changes = changes / np.maximum(np.abs(changes).max(axis=1, keepdims=True, initial=0), 1e-300)
    changes -= changes.mean(axis=1, keepdims=True)
    size = np.sqrt((changes ** 2).sum(axis=1, keepdims=True))
    return np.where(size > 1e-9, changes / np.maximum(size, 1e-300), 0.0)


def _bucketed(fact: DataFrame, last_month_id: int) -> DataFrame:
    """One row per series of enough months: ids, vector and one bucket per table."""
    series = (fact.where(F.col("month_id").between(1, last_month_id)).groupBy("region_id", "product_id")
              .agg(F.collect_list("month_id").alias("months"), F.collect_list("sales").alias("sales")).where(F.size("months") >= LEAST_MONTHS))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(7).normal(size=(last_month_id - 1, PLANES * TABLES))
        for batch in batches:
            sales = np.zeros((len(batch), last_month_id))
            for row, months, amounts in zip(sales, batch["months"], batch["sales"], strict=True):
                row[np.asarray(months, int) - 1] = amounts
            unit = change_vectors(sales)
            sides = (unit @ planes > 0).reshape(len(batch), TABLES, PLANES) @ (1 << np.arange(PLANES)) + (np.arange(TABLES) << PLANES)
            moving = unit.any(axis=1)
            yield pd.DataFrame({"region_id": batch["region_id"], "product_id": batch["product_id"], "unit": list(unit), "buckets": list(sides)})[moving]

    return series.mapInPandas(vectors, "region_id long, product_id long, unit array<double>, buckets array<long>")


def similar_series(fact: DataFrame, last_month_id: int, least: float = 0.9) -> DataFrame:
    """Pairs of series whose monthly changes correlate with at least ``least``, and their correlation.

    Months without a row count as 0. ``likeness`` is exact; a pair at the very
    limit is missed with odds of 1 in 200, closer ones less often. Pairs are the
    result itself, so products that sell exactly alike all pair up.
    """
    checkpoint_root(fact.sparkSession)
    series = _bucketed(fact, last_month_id).checkpoint()
    of = lambda side, *more: [F.col("region_id").alias(f"region_id_{side}"), F.col("product_id").alias(f"product_id_{side}"), *more]
    members = lambda side: series.select(*of(side, F.explode("buckets").alias("bucket")))
    first = F.struct("region_id_a", "product_id_a") < F.struct("region_id_b", "product_id_b")
    ids = ["region_id_a", "product_id_a", "region_id_b", "product_id_b"]
    met = members("a").join(members("b"), "bucket").where(first).select(ids).distinct()
    both = met.join(series.select(*of("a", F.col("unit").alias("a"))), ids[:2]).join(series.select(*of("b", F.col("unit").alias("b"))), ids[2:])

    @F.pandas_udf("double")
    def product(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", np.stack(a), np.stack(b)) if len(a) else [], dtype=float)

    return both.select(*ids, product("a", "b").alias("likeness")).where(F.col("likeness") >= least)
