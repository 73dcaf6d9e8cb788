"""Documents as token ids in Parquet files made for selective reads.

Each row holds a document's ids as a list column beside its metadata. Rows are
ordered by document id over all files; row groups are small, ids are stored by
dictionary, positions as deltas, and every column has a page index. A reader
that wants some documents, or only their lengths, reads just those pages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.words import text_blocks

#: Writer settings: row groups of 32 MB, pages of 256 KB, delta encoding where no dictionary pays.
FILE_OPTIONS = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.writer.version": "PARQUET_2_0",
                "parquet.enable.dictionary": "true", "compression": "zstd"}
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens int, tokens array<int>"

#: A byte-level BPE never joins a space that a visible character follows to what stands before it.
#: These bytes begin such characters in UTF-8: visible ASCII ones and the letters from À to ɿ.
_VISIBLE = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xCA)])
#: Nor does it join a sign to a letter or digit before. The bar is left out, as it follows a letter within a special token.
_ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
_SIGN = np.isin(np.arange(256), [*range(33, 127)]) & ~_ALNUM & (np.arange(256) != ord("|"))
#: Pieces of one word: a single space, the first character, before a visible one.
_WORD = "(?s)^ [!-~À-ɿ][^ ]*$"
#: Bytes of text that are encoded together: repeated pieces are looked up once.
BLOCK_BYTES = 1 << 20
#: Pieces whose ids each worker remembers, and their greatest length.
CACHED_PIECES, CACHED_LENGTH = 100_000, 40


def _strings(texts: pa.Array) -> list[str]:
    """The values as Python strings, made at once; ``to_pylist`` makes them one by one."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class PieceEncoder:
    """Token ids of whole texts, encoded piece by piece with a memory of frequent ones.

    Works for byte-level BPE tokenizers that split before single spaces and
    between words and signs, where pieces and whole text give the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.met = bytearray(1 << 23)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spaced = np.array([t is not None and t.startswith("Ġ") for t in tokens])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _fresh(self, pieces: pa.Array) -> dict[str, bytes]:
        """Ids of pieces that are not remembered, which are remembered from their second call on."""
        is_word = pc.match_substring_regex(pieces, _WORD)
        words, others = _strings(pieces.filter(is_word)), _strings(pieces.filter(pc.invert(is_word)))
        fresh = {}
        if words:
            # Words are encoded as one text: their first tokens show where they begin.
            ids = np.array(self._ids(["".join(words)])[0], "<i4")
            raw, cuts = ids.tobytes(), [*(np.flatnonzero(self.spaced[ids]) * 4).tolist(), 4 * len(ids)]
            fresh = {p: raw[a:b] for p, a, b in zip(words, cuts[:-1], cuts[1:], strict=True)}
        for piece, ids in zip(others, self._ids(others), strict=True):
            fresh[piece] = np.array(ids, "<i4").tobytes()
        # Most pieces never return, so only those met in an earlier call too are kept.
        known, met = self.known, self.met
        for piece, ids in fresh.items() if len(known) < CACHED_PIECES else ():
            if met[at := hash(piece) & (len(met) - 1)] and len(piece) <= CACHED_LENGTH:
                known[piece] = ids
            met[at] = 1
        return fresh

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data``, in order, and the position in them where each text begins and the last ends."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[:len(data) - 1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        begins[1:len(data)] |= _ALNUM[data[:-1]] & _SIGN[data[1:]]
        begins[offsets[offsets > 0] - 1] = False  # What follows a text's last space is another text.
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        distinct = _strings(pieces.dictionary)
        ids = list(map(self.known.get, distinct))
        new = [i for i, x in enumerate(ids) if x is None]
        if new:
            fresh = self._fresh(pieces.dictionary.take(pa.array(new)))
            for i in new:
                ids[i] = fresh[distinct[i]]
        ends = np.cumsum(np.fromiter(map(len, [b"", *ids]), np.int64)) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        found = lists.take(pieces.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(cuts, offsets)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        raw = [t.encode() for t in texts]
        ids, bounds = self.encode_block(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        return [ids[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, loaded once; it runs in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document's whole text and write the files to ``path``.

    Each document ends with ``end_id``; null text counts as empty and gives that
    id alone. Documents stand in ascending order of ``doc_id``, null first, and
    equal ids in order of a hash of their texts. ``part`` numbers the stretches
    of that order which single tasks write; ``part_start`` counts the ids before
    a document within its part. Other columns of ``docs`` are not stored.
    ``tokenizer`` is a file that every executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, stop, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, ends = encoder(tokenizer).encode_block(data, offsets)
                bounds = ends + np.arange(len(ends))  # Each document before adds an end id.
                sizes = np.diff(bounds)
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.insert(ids, ends[1:], end_id)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first), pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array(start + bounds[:-1]), pa.array(sizes.astype(np.int32)), tokens],
                    ["doc_id", "part", "part_start", "n_tokens", "tokens"])
                start += int(bounds[-1])
        # The worker stays for later tasks, also of other jobs, which need the memory of these blocks.
        pa.default_memory_pool().release_unused()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, with ``start``: the number of ids of all documents before."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per part, from the position columns alone.
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    # A part is the work of one task, so this side has at most as many rows as tasks wrote.
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "tokens"))


def token_digests(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored rows, taken from their ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
