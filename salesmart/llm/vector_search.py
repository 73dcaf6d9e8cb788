"""Nearest neighbours by inner product, found with multi-index hashing.

Learned rotations turn each vector into a binary code, which is cut into
64-bit substrings. A block of vectors indexes the distinct values of every
substring. If a code lies within Hamming radius r of a query's, at least one of
its m substrings lies within r / m of the query's: probing each index with that
smaller radius misses no code. The codes found are ranked by the vectors
themselves. The radius comes from true neighbours within a sample.

Queries and vectors meet block by block, so no task holds more than one block
of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Bits of a code, made by as many rotations as the vectors' length needs.
BITS = 256
#: Vectors of which rotations and radius are learned, and queries among them.
SAMPLE, SAMPLE_QUERIES = 8192, 256
#: Share of the sample's true neighbours that the radius covers.
COVERED = 0.985
#: Vectors, and queries, of a block.
BLOCK = 16384


@dataclass(frozen=True)
class Codes:
    """Rotations side by side, and the Hamming radius to search."""

    rotations: np.ndarray
    radius: int

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Signs of the rotated vectors as 64-bit words."""
        return np.packbits(x @ self.rotations > 0, axis=1).view(np.uint64)


def _direct(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Rotations that bring the sample's directions close to the corners of a cube, each from its own start."""
    x, rng = _direct(sample), np.random.default_rng(0)
    d = x.shape[1]
    rotations = []
    for _ in range(-(-BITS // d)):
        r = np.linalg.qr(rng.normal(size=(d, d)))[0]
        for _ in range(10):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ r))
            r = u @ v
        rotations.append(r)
    codes = Codes(np.hstack(rotations)[:, :BITS], 0)
    own = codes.encode(sample)
    queries = rng.permutation(len(x))[:SAMPLE_QUERIES]
    near = sample[queries] @ sample.T
    near[np.arange(len(queries)), queries] = -np.inf
    top = np.argsort(-near, axis=1)[:, :max(min(k, len(x) - 1), 1)]
    distance = np.bitwise_count(own[queries][:, None] ^ own[top]).sum(axis=-1)
    return Codes(codes.rotations, int(np.quantile(distance, COVERED)))


def _within(index: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and code at most ``radius`` apart."""
    found = np.zeros((len(queries), len(codes)), bool)
    for s, (values, place) in enumerate(index):
        hit = np.bitwise_count(values ^ queries[:, s, None]) <= radius // len(index)
        found |= hit[:, place]
    q, c = np.nonzero(found)
    close = np.bitwise_count(queries[q] ^ codes[c]).sum(axis=1) <= radius
    return q[close], c[close]


def search_block(queries: np.ndarray, query_ids: np.ndarray, query_codes: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of a block for each query: query ids, ids and inner products.

    Where the radius holds fewer than ``k`` codes it grows until it does.
    """
    index = [np.unique(codes[:, s], return_inverse=True) for s in range(codes.shape[1])]
    out = []
    for at in range(0, len(queries), 128):
        todo, reach = np.arange(at, min(at + 128, len(queries))), radius
        while len(todo):
            q, c = _within(index, codes, query_codes[todo], reach)
            other = ids[c] != query_ids[todo[q]]
            q, c = q[other], c[other]
            enough = (np.bincount(q, minlength=len(todo)) >= k) | (reach >= BITS)
            done = enough[q]
            rows, c = todo[q[done]], c[done]
            scores = np.concatenate([(queries[rows[i:i + BLOCK]] * vectors[c[i:i + BLOCK]]).sum(axis=1) for i in range(0, len(rows), BLOCK)] or [np.empty(0)])
            order = np.lexsort((ids[c], -scores, rows))
            rows, own, scores = rows[order], ids[c[order]], scores[order]
            # An id with several vectors counts once, by its nearest.
            first = np.sort(np.unique(np.stack([rows, own]), axis=1, return_index=True)[1])
            rows, own, scores = rows[first], own[first], scores[first]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            out.append((query_ids[rows[rank < k]], own[rank < k], scores[rank < k]))
            todo, reach = todo[~enough], reach + BITS // 16
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (ids[:0], ids[:0], np.empty(0))


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    it. ``score`` is the inner product in double precision, ties go to the
    smaller id, and a query's own id is left out. Rows without id, and vectors
    that are null, zero, hold null or non-finite values or are not as long as
    most others, take no part. Of an id with several vectors the nearest counts.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>"), is_query.alias("asks"))
                  .where(F.col("vec_id").isNotNull() & usable).distinct().withColumn("size", F.size("embedding")), "vectors")
    lengths = rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.col("size") == lengths["size"])
    sample = rows.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    codes = spark.sparkContext.broadcast(learn_codes(sample.column(0).combine_chunks().flatten().to_numpy().reshape(-1, lengths["size"]), k))
    blocks, turns = -(-lengths["n"] // BLOCK), max(-(-lengths["asking"] // BLOCK), 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                code = codes.value.encode(_matrix(batch.column("embedding"), len(batch)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in code], pa.binary())], [*batch.schema.names, "code"])

    coded = stored(rows.select("vec_id", "embedding", "asks").mapInArrow(encode, "vec_id long, embedding array<double>, asks boolean, code binary"), "vector-codes")
    # Every block of vectors meets every block of queries once.
    held = coded.withColumns({"asks": F.lit(False), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "turn": F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))})
    asked = coded.where("asks").withColumns({"turn": F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        x = _matrix(table.column("embedding").combine_chunks(), len(table))
        code = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint64).reshape(len(table), -1)
        ids = table.column("vec_id").to_numpy()
        found = search_block(x[asks], ids[asks], code[asks], x[~asks], ids[~asks], code[~asks], codes.value.radius, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = held.unionByName(asked).groupBy("block", "turn").applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(n, -1)
