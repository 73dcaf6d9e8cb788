"""Groups of near-duplicate documents, found with SetSketches.

A document is its set of word shingles. Its sketch keeps, for each of many
hash functions, the smallest value over the set, rounded down on an
exponential scale. Equal registers are as likely as shared shingles, so
documents that agree in all registers of some band are compared: the registers
first, by the joint likelihood of their similarity, and what this cannot rule
out by the full sets.

Equal sets are one node of the graph of links. The nodes of a band's bucket
form a group around one centre and are compared with it. Only where this leaves
a group in several pieces are nodes outside the centre's piece compared with
the others that share some of their rarest shingles. So neither large groups of
copies nor pages that share a template are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.bloom import bloom_filter, may_hold
from salesmart.llm.components import connected_components
from salesmart.llm.storage import stored
from salesmart.llm.words import SPACED, hash_words, mix, text_blocks

#: Registers of a sketch and of a band. At similarity 0.8 two documents share
#: no band with odds of (1 - 0.8 ** 4) ** 24, 3 in a million.
REGISTERS, BAND = 96, 4
#: Base of the exponential scale, rate of the hash values and greatest register.
BASE, RATE, LIMIT = 1.001, 20.0, (1 << 16) - 1
#: Log-likelihood ratio beyond which registers rule out a similarity; about one link in a million exceeds it.
MARGIN = 12.0
#: Shingles of a group's members that a task holds at a time, on either side.
BLOCK = 1 << 20
#: Up to so many nodes of a group's smaller side are compared with all others; more look up those that share rare shingles.
DIRECT = 8

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)).reshape(2, -1)
_SEEDS[1] |= np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, and where each text begins.

    A text of fewer words is a single shingle, one without words has none.
    """
    hashes, bounds, _, _ = hash_words(data, offsets, SPACED)
    counts = np.diff(bounds)
    joined = hashes.copy()
    for i in range(1, width):
        whole = max(len(hashes) - i, 0)
        joined[:whole] = mix(joined[:whole]) + hashes[i:]
    out = []
    for i, n in enumerate(counts.tolist()):
        at = bounds[i]
        if n >= width:
            own = np.sort(joined[at:at + n - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            value = hashes[at:at + 1]
            for j in range(1, n):
                value = mix(value) + hashes[at + j:at + j + 1]
            out.append(mix(value + np.uint64(n)))
        else:
            out.append(hashes[:0])
    return np.concatenate(out), np.concatenate(([0], np.cumsum([len(x) for x in out])))


def sketches(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of the non-empty sets that begin at ``starts``."""
    least = np.empty((len(starts), REGISTERS), np.uint64)
    for j in range(REGISTERS):
        least[:, j] = np.minimum.reduceat((values ^ _SEEDS[0, j]) * _SEEDS[1, j], starts)
    smallest = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def possible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches ``a`` and ``b`` allow at least ``similarity``, given the sizes of the sets.

    Compares the likelihood of the registers' order at the best similarity of
    all with that at the best one allowed.
    """
    greater, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    u = size_a / (size_a + size_b)
    chance = lambda x: np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)
    equal = REGISTERS - greater - less
    best, allowed = np.full(len(u), -np.inf), np.full(len(u), -np.inf)
    for j in np.concatenate((np.arange(0.0, similarity, 0.04), np.linspace(similarity, 1, 6))):
        up, down = chance(u - (1 - u) * j), chance(1 - u - u * j)
        value = greater * np.log(up) + less * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))
        best = np.maximum(best, value)
        if j >= similarity:
            allowed = np.maximum(allowed, value)
    close = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b) - 1e-6
    return close & (best - allowed <= MARGIN)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: set size, hash of the set, registers and band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                values, bounds = shingles(data, offsets, width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                node, registers = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), REGISTERS), np.uint16)
                bands = np.zeros((len(sizes), REGISTERS // BAND), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    node[full] = mix(np.add.reduceat(mix(values), starts) + sizes[full].astype(np.uint64)).view(np.int64)
                    registers[full] = sketches(values, starts)
                    bands[:] = mix(registers.reshape(len(sizes), -1, BAND).view(np.uint64)[:, :, 0] + _SEEDS[0, :bands.shape[1]])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), pa.array(sizes.astype(np.int64)), pa.array(node),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "node", "registers", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, node long, registers binary, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle sets as ``doc_id``, ``node`` and ``shingles``, of documents whose id is a ``key`` of ``wanted`` and few others."""
    ids = docs.sparkSession.sparkContext.broadcast(bloom_filter(wanted))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(ids.value, batch.column("hash").to_numpy())))
            for first, end, data, offsets in text_blocks(batch.column("text")):
                values, bounds = shingles(data, offsets, width)
                sizes = np.diff(bounds)
                node = np.zeros(len(sizes), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    node[full] = mix(np.add.reduceat(mix(values), bounds[:-1][full]) + sizes[full].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(node.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))], ["doc_id", "node", "shingles"])

    return docs.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(collect, "doc_id long, node long, shingles array<long>")


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The rows ``centre, node`` of ``pairs`` whose sketches allow the similarity."""

    @F.pandas_udf("boolean")
    def allowed(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        registers = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
        return pd.Series(possible(*registers, size_a.to_numpy(float), size_b.to_numpy(float), similarity))

    of = lambda name, i: nodes.select(F.col("node").alias(name), F.col("registers").alias(f"r{i}"), F.col("n_shingles").alias(f"n{i}"))
    return pairs.join(of("centre", 0), "centre").join(of("node", 1), "node").where(allowed("r0", "r1", "n0", "n1")).select("centre", "node")


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join different pieces of each group, checked on the full sets.

    ``members`` has ``centre`` (the group), ``node``, ``root`` (its piece so far)
    and ``few``, which marks the smaller side: no link with one of these nodes
    is missed. Both sides are dealt into blocks by size, and each pair of
    blocks meets in one task, so a large group with a small side costs no more
    than its size. A task reports one link for any two pieces that it joins.
    """
    members = members.join(sets, "node")
    size = lambda side: F.ceil(F.coalesce(F.sum(F.when(side, F.size("shingles") + 100)), F.lit(0)) / BLOCK).cast("int")
    blocks = stored(members.groupBy("centre").agg(size(~F.col("few")).alias("others"), size(F.col("few")).alias("fews")), "group-blocks")
    last = F.col("others") + F.col("fews") - 1
    own = F.when(F.col("few"), F.col("others") + F.pmod("node", "fews")).otherwise(F.pmod("node", "others")).cast("int")
    dealt = (members.join(blocks, "centre").withColumn("own", own)
             .withColumn("met", F.explode(F.sequence(F.when(F.col("few"), 0).otherwise(F.col("others")), last)))
             .select("centre", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "node", "root", "few", "registers", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            shared = batch.column("shingles")
            bounds, values = shared.offsets.to_numpy(), shared.values.to_numpy().view(np.uint64)
            columns = [batch.column(c).to_pylist() for c in ("centre", "low", "high", "own", "node", "root", "few", "registers")]
            for i, (*key, block, node, root, few, registers) in enumerate(zip(*columns, strict=True)):
                if held and held[0]["key"] != key:
                    yield _links_of(held, percent)
                    held = []
                held.append({"key": key, "own": block, "node": node, "root": root, "few": few, "registers": registers, "set": values[bounds[i]:bounds[i + 1]].copy()})
        if held:
            yield _links_of(held, percent)

    keys = ["centre", "low", "high"]
    return stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"), "links-found")


def _sharing(sets: list[np.ndarray], percent: int) -> Callable[[int], np.ndarray]:
    """A function that gives, for a place in ``sets``, the earlier ones that can be similar enough.

    ``sets`` are in order of size. Shingles are numbered from the rarest. Two sets
    that share enough of them also share one among the first few of each, so the
    others never meet, however much of a common template they hold.
    """
    sizes = np.array([len(x) for x in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(counts), np.int64)
    number[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    numbered = np.split(number[place], np.cumsum(sizes)[:-1])
    # The greater set must share ``percent`` of its own shingles, the smaller one more, as the union exceeds it.
    listed = sizes + 1 + -2 * percent * sizes // (100 + percent)
    asked = sizes + 1 + -percent * sizes // 100
    first = lambda x, n: np.partition(x, n - 1)[:n]
    entries = np.concatenate([first(x, n) for x, n in zip(numbered, listed, strict=True)])
    holders = np.repeat(np.arange(len(sets)), listed)[np.argsort(entries, kind="stable")]
    begin = np.concatenate(([0], np.cumsum(np.bincount(entries, minlength=len(counts)))))

    def before(i: int) -> np.ndarray:
        wanted = first(numbered[i], asked[i])
        low, n = begin[wanted], begin[wanted + 1] - begin[wanted]
        if n.sum() > 4 * i:
            return np.arange(i)
        found = np.unique(holders[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return found[found < i]

    return before


def _links_of(rows: list[dict], percent: int) -> pa.RecordBatch:
    """Links between the pieces of one task's group, at most one for any two."""
    rows.sort(key=lambda r: (len(r["set"]), r["node"]))
    registers = np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(-1, REGISTERS)
    node, root, own = (np.array([r[c] for r in rows], np.int64) for c in ("node", "root", "own"))
    few, sizes = np.array([r["few"] for r in rows]), np.array([len(r["set"]) for r in rows])
    within = rows[0]["key"][1] == rows[0]["key"][2]
    links, fews = [], np.flatnonzero(few)
    if len(fews) > DIRECT:
        before = _sharing([r["set"] for r in rows], percent)
        turns = ((i, before(i)) for i in range(1, len(rows)))
    else:
        turns = ((i, np.flatnonzero(~few | (np.arange(len(rows)) > i))) for i in fews)
    for i, others in turns:
        others = others[(root[others] != root[i]) & (few[i] | few[others]) & (within | (own[others] != own[i]))]
        if len(others):
            others = others[possible(registers[i], registers[others], np.full(len(others), float(sizes[i])), sizes[others].astype(float), percent / 100)]
        for at in range(0, len(others), 64):
            part = others[at:at + 64]
            part = part[root[part] != root[i]]
            if not len(part):
                continue
            joined = np.concatenate([rows[j]["set"] for j in part])
            slot = np.minimum(np.searchsorted(rows[i]["set"], joined), sizes[i] - 1)
            shared = np.add.reduceat((rows[i]["set"][slot] == joined).astype(np.int64), np.concatenate(([0], np.cumsum(sizes[part])[:-1])))
            for j in part[100 * shared >= percent * (sizes[i] + sizes[part] - shared)]:
                if root[j] != root[i]:
                    links.append((node[i], node[j]))
                    root[root == root[j]] = root[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document its set size, its group and whether the group keeps it.

    Words are what white space separates, letters A-Z in lower case. Two
    documents link if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union; groups are all documents that links
    connect. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id of the group) and ``kept`` (whether this is the document's own). Documents
    without words link with nothing, nor do those without an id, whose group is
    null and which are kept. Rows that repeat an id are kept or dropped together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(_sketched(docs, width), "sketches")
    nodes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("registers").alias("registers"), F.any_value("bands").alias("bands")), "sketched-sets")
    in_bucket = nodes.select("node", F.explode("bands").alias("bucket"))
    centres = stored(in_bucket.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1"), "bucket-centres")
    shared = stored(in_bucket.join(centres, "bucket"), "shared-buckets")
    met = stored(shared.where("node <> centre").select("centre", "node").distinct(), "met-centres")
    wanted = nodes.join(met.select("node").union(met.select("centre")).distinct(), "node").select(F.col("doc_id").alias("key"))
    sets = stored(_sets(docs, stored(wanted, "compared-ids"), width).join(nodes.select("node", "doc_id", "registers"), ["node", "doc_id"])
                  .select("node", "registers", "shingles"), "shingle-sets")

    # First every node with its centres, then what this left apart.
    likely = stored(_likely(met, nodes, percent / 100), "likely-pairs")
    centres = likely.select("centre", F.col("centre").alias("node"), F.lit(True).alias("few")).distinct()
    links = _linked(likely.withColumn("few", F.lit(False)).union(centres).withColumn("root", F.col("node")), sets, percent)
    pieces = connected_components(links)
    placed = met.union(met.select("centre", F.col("centre").alias("node")).distinct()).join(pieces, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = F.max(F.when(F.col("node") == F.col("centre"), F.col("root"))).alias("main")
    split = stored(placed.groupBy("centre").agg(main, F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("n > 2 and low <> high").select("centre", "main"), "split-groups")
    if not split.isEmpty():
        links = links.union(_linked(placed.join(split, "centre").withColumn("few", F.col("root") != F.col("main")).select("centre", "node", "few", "root"), sets, percent))
        pieces = connected_components(links)

    group = nodes.select("node", "doc_id").join(pieces, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = stored(group.groupBy("root").agg(F.min("doc_id").alias("component_id")), "group-ids")
    component = stored(group.select("node", "root").join(smallest, "root").select("node", "component_id"), "groups")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node"))
    return (rows.select("doc_id", "n_shingles", own.alias("node")).join(component, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Of rows that repeat this id within the group, one stays. Documents without
    words or id all stay.
    """
    groups = near_duplicates(docs, width, percent)
    dropped = stored(groups.where("not kept").select("doc_id").distinct(), "dropped-ids")
    repeated = stored(groups.where("kept and n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.select(docs.columns).union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))
