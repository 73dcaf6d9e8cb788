"""Suggestions for ERP product names that miss the exact lookup.

Misses are mostly case and spacing variants of a dimension name. Each distinct
unresolved key is compared with the dimension on a normalised key (lower case,
whitespace runs collapsed, ends trimmed, hyphens dropped from the flavor);
keys still unmatched are compared by edit distance with products of the same
normalised flavor only, so no key is ever compared with the whole dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import blank_as_null, strip_whitespace
from salesmart.operators.sizing import broadcast_if_small


def normalised(text: Column) -> Column:
    return F.lower(strip_whitespace(F.regexp_replace(text, r"(?U)\s+", " ")))


def match_unresolved_products(erp: DataFrame, dim_product: DataFrame, max_distance: int = 2) -> DataFrame:
    """One row per unresolved ERP (flavor, base_name) and suggested product."""
    erp_keys = erp.select(blank_as_null("flavor").alias("erp_flavor"),
                          blank_as_null("base_name").alias("erp_base_name"))
    dim_keys = dim_product.where(F.col("flavor").isNotNull() | F.col("base_name").isNotNull())
    exact = broadcast_if_small(dim_keys.select(F.col("flavor").alias("_f"), F.col("base_name").alias("_b"))
                               .distinct())
    unresolved = (erp_keys.join(exact, F.col("erp_flavor").eqNullSafe(F.col("_f"))
                                & F.col("erp_base_name").eqNullSafe(F.col("_b")), "left_anti")
                  .where(F.col("erp_flavor").isNotNull() | F.col("erp_base_name").isNotNull())
                  .groupBy("erp_flavor", "erp_base_name").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("_nf", F.translate(normalised(F.col("erp_flavor")), "-", ""))
                  .withColumn("_nb", normalised(F.col("erp_base_name"))))
    candidates = broadcast_if_small(dim_keys.select(
        "product_id", F.col("flavor").alias("dim_flavor"), F.col("base_name").alias("dim_base_name"),
        F.translate(normalised(F.col("flavor")), "-", "").alias("_df"),
        normalised(F.col("base_name")).alias("_db")))
    blocked = unresolved.join(candidates, unresolved["_nf"] == candidates["_df"])
    distance = F.levenshtein(F.col("_nb"), F.col("_db"))
    scored = blocked.withColumn("distance", distance).where(F.col("distance") <= max_distance)
    best = Window.partitionBy("erp_flavor", "erp_base_name")
    return (scored.withColumn("_best", F.min("distance").over(best))
            .where(F.col("distance") == F.col("_best"))
            .select("erp_flavor", "erp_base_name", "rows", "product_id", "dim_flavor", "dim_base_name",
                    F.col("distance").cast("int"),
                    F.when(F.col("distance") == 0, "normalised").otherwise("edit_distance").alias("rule")))
