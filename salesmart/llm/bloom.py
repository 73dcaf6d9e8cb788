"""Blocked Bloom filters that Spark builds and every task can hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers that choose one bit in each of the eight words of a block.
_SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)
#: A filter has at most this many blocks of 32 bytes, whatever the number of keys.
MAX_BLOCKS = 1 << 20


def _bits(hashes: np.ndarray) -> np.ndarray:
    low = hashes.astype(np.uint64).astype(np.uint32)
    return np.uint32(1) << ((low[:, None] * _SALTS) >> np.uint32(27))


def _blocks(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hashes.astype(np.uint64) >> np.uint64(32)).astype(np.int64) % n


def bloom_filter(keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """A blocked Bloom filter, ``blocks x 8`` words, of the column ``key``.

    Spark builds it block by block; only the finished blocks, at most
    ``max_blocks``, reach the driver. Longer lists raise the share of false
    positives instead of the filter's size.
    """
    n = int(min(max(keys.count() // 16, 1), max_blocks))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column(0).to_numpy()
            words = _bits(h)
            columns = [pa.array(_blocks(h, n))] + [pa.array(words[:, i].astype(np.int64)) for i in range(8)]
            yield pa.RecordBatch.from_arrays(columns, ["block", *(f"w{i}" for i in range(8))])

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(8))
    rows = (keys.select(F.xxhash64("key").alias("h")).mapInArrow(partial, schema)
            .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8))).toPandas())
    table = np.zeros((n, 8), np.uint32)
    table[rows["block"].to_numpy()] = rows.iloc[:, 1:].to_numpy().astype(np.uint32)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the keys with these hashes, by ``xxhash64``, the filter may hold."""
    bits = _bits(hashes)
    return ((table[_blocks(hashes, len(table))] & bits) == bits).all(axis=1)


def possible_keys(keys: DataFrame) -> Callable[[str], Column]:
    """A condition on a column that holds for all values of ``keys.key`` and few others.

    Both columns must have the same type.
    """
    table = keys.sparkSession.sparkContext.broadcast(bloom_filter(keys))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table.value, hashes.to_numpy()))

    return lambda column: possible(F.xxhash64(column))
