"""Intermediate tables kept on shared storage, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
