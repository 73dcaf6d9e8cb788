"""Draw the documents whose words are distributed most like those of a target collection.

Words and runs of consecutive words are counted in hash buckets, once over all
documents and once over the target. A bucket's gain says how much likelier the
target is to bring it, and a document weighs what its features gain. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement, with odds that follow their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import text_blocks

#: Hash buckets of the features.
BUCKETS = 10_000
#: Distinct features a task counts before it adds them to its buckets.
COUNTED = 1 << 20

#: What each byte of a text becomes: letters A-Z lower-cased, other ASCII characters but digits and letters a space.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes, longest: int) -> tuple[int, list[int]]:
    """Number of words, and CRC-32 of every run of 1 to ``longest`` words joined by one space."""
    words = text.translate(TABLE).split()
    runs = list(map(crc32, words))
    sums = runs
    for n in range(2, longest + 1):
        # The checksum of a run, carried on over a space and the next word, is that of the longer run.
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[n - 1:])]
        sums = sums + runs
    return len(words), sums


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    """Rows of a batch in blocks, with their texts in UTF-8."""
    for first, end, data, offsets in text_blocks(batch.column("text")):
        raw = data.tobytes()
        yield first, end, [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, met = np.zeros(buckets, np.int64), Counter()

        def add() -> None:
            np.add.at(total, np.fromiter(met.keys(), np.int64, len(met)) % buckets, np.fromiter(met.values(), np.int64, len(met)))
            met.clear()

        for batch in batches:
            for _, _, block in _texts(batch):
                for text in block:
                    met.update(features(text, longest)[1])
                if len(met) > COUNTED:
                    add()
        add()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # At most one row per bucket reaches the driver.
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for first, end, block in _texts(batch):
                found = [features(text, longest) for text in block]
                sizes = np.array([len(sums) for _, sums in found], np.int64)
                values = gains[np.concatenate([np.array(sums, np.int64) for _, sums in found]) % len(gains)]
                sums = np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(sizes)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes), pa.array(np.diff(sums))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, longest: int = 1, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` in a hundred of the documents with at least ``least_words`` words.

    ``target`` has a column ``text``. Returns ``doc_id, n_features, weight, score``
    and ``rank`` for every row of ``docs``; the drawn ones are ranked from 1 by
    falling score, then by id, null first, the others have no rank. Reruns agree:
    the noise depends on ``seed`` and the id alone. Null and empty texts have no
    features and weigh 0. Repeated rows count and rank each for themselves.
    Without target text all weights follow from the documents alone; without
    documents there are no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel), "weighed-documents")
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    # One global order over all tasks: places within a task's stretch, then the sizes of the stretches before it.
    order = [F.when(fit, F.col("score")).desc_nulls_last(), F.col("doc_id").asc_nulls_first()]
    place = F.monotonically_increasing_id()
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
                    .select("*", F.shiftright("place", 33).alias("part"), (F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("within")), "ranked-documents")
    sizes = placed.groupBy("part").agg(F.max("within").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per task that wrote, so this side stays small.
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    rank = F.col("before") + F.col("within")
    return placed.join(offsets, "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
