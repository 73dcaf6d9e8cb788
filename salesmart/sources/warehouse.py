"""The warehouse: dimension tables and the month-partitioned fact table.

Tables are parquet folders under a store root. Dimensions are replaced whole.
The fact table is partitioned by ``month_id``, so a load replaces exactly the
months it writes and a read of one month touches only that month's folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import FACT_COLUMNS, FACT_SCHEMA

FACT_TABLE = "fact_sales"


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def replace_table(df: DataFrame, store: str, name: str) -> None:
    """Replace a table's schema and rows."""
    df.write.mode("overwrite").parquet(table_path(store, name))


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(store, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # Spark reports a missing or empty path as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    """The whole fact table, or no rows when it has not been created yet."""
    path = table_path(store, FACT_TABLE)
    if not table_exists(spark, path):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_fact_month(spark: SparkSession, store: str, month_id: int) -> DataFrame:
    """Stored fact rows of one month; partition pruning reads only its folder."""
    return read_fact(spark, store).where(F.col("month_id") == F.lit(month_id))


def read_fact_months(spark: SparkSession, store: str, month_ids: Iterable[int]) -> DataFrame:
    ids = sorted(set(int(m) for m in month_ids))
    return read_fact(spark, store).where(F.col("month_id").isin(ids))


def write_fact(
    df: DataFrame,
    store: str,
    mode: str = "replace_months",
    clear_months: Iterable[int] = (),
) -> None:
    """Add fact rows to the fact table, creating it when absent.

    ``replace_months`` (the default) replaces every month present in ``df`` and
    keeps all others, so writing the same rows twice changes nothing.
    ``clear_months`` lists further months to empty: months whose new content is
    empty are not present in ``df`` and would otherwise keep stale rows.
    ``append`` adds the rows beside any stored ones.
    """
    path = table_path(store, FACT_TABLE)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])
    clear_months = sorted(set(int(m) for m in clear_months))
    written = Observation()
    if clear_months and mode != "append":
        # The write itself reports its months, so nothing is computed twice.
        rows = rows.observe(written, F.collect_set("month_id").alias("months"))
    writer = rows.hint("rebalance", "month_id").write.partitionBy("month_id")
    if mode == "append":
        writer.mode("append").parquet(path)
        return
    if mode != "replace_months":
        raise ValueError(f"unknown fact write mode: {mode!r}")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    if clear_months:
        _clear_months(df.sparkSession, path, set(clear_months) - set(written.get["months"]))


def _clear_months(spark: SparkSession, path: str, months: Iterable[int]) -> None:
    """Empty those of ``months`` that hold stored rows."""
    stale = read_months_present(spark, path, months)
    if not stale:
        return
    # A static-partition overwrite with no rows empties a month. It needs the
    # folder registered as a (temporary, external) catalog table.
    name = f"salesmart_fact_{uuid.uuid4().hex[:12]}"
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in FACT_SCHEMA.fields if f.name != "month_id")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for month in stale:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (month_id = {month}) "
                      f"SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_months_present(spark: SparkSession, path: str, months: Iterable[int]) -> list[int]:
    """Which of ``months`` currently hold stored rows (a partition-pruned scan)."""
    if not table_exists(spark, path):
        return []
    ids = sorted(set(int(m) for m in months))
    return sorted(r.month_id for r in spark.read.parquet(path).where(F.col("month_id").isin(ids))
                  .select("month_id").distinct().collect())
