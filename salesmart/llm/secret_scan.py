"""Find credentials in whole texts: by fixed patterns, and by a small neural network.

Patterns find assigned values, access keys and long hexadecimal strings. All
other long strings, and those of any length that are assigned or quoted, are
candidates for a character convolutional network, which reads them with the
characters around them. It learns from the patterns' findings against other
candidates, with the context of some left out so that it judges the strings
themselves. Its scores are calibrated. It reports what is more likely a credential
than not, and less likely strings as far as the required recall needs them, on
findings held out and read without what stands before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import text_blocks

#: Kinds of findings, with the pattern in lower-cased or original bytes, the group that is measured and its least length.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "model")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_CANDIDATE = 6, 20, 24, 16

#: Characters that the network reads at a time, of which so many stand before the candidate.
VIEW, BEFORE = 64, 16
#: Convolution width and number of filters.
WIDTH, FILTERS = 5, 24
#: Share of true findings that the threshold must keep.
RECALL = 0.98
#: Passes over all examples, and examples that a task learns from at a time.
ROUNDS, BLOCK = 2, 8000
#: Held-out scores are counted in steps of this part of a logit.
FINE = 100

_LETTERS = np.zeros(256, np.uint8)
for _code, _chars in enumerate((b"abcdef", b"aeiou", b"ghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\n", b"=:", b"\"'", b"+/", b"-_", b".,;!?", b"()[]{}<>", b"@#$%&*"), 1):
    _LETTERS[[c for c in _chars if not _LETTERS[c]]] = _code
_LETTERS[128:] = 15
SYMBOLS = 16

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_TOKEN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
_SIGN, _QUOTE = np.isin(np.arange(256), list(b"=:")), np.isin(np.arange(256), list(b"\"'`"))
_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of maximal runs of at least ``least`` bytes that stay within one text."""
    edge = np.ones(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    long = (np.diff(edges) >= least) & inside[edges[:-1]] if len(inside) else np.empty(0, bool)
    return edges[:-1][long], edges[1:][long]


def _findings(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Byte spans found by the patterns, as (start, kind, end), and the bounds of other candidates."""
    raw = data.tobytes()
    found = [(s, 2, e) for s, e in zip(*(x.tolist() for x in _runs(_HEX[data], offsets, LEAST_HEX)), strict=True)]
    lower = raw.translate(_LOWER)
    for i in range(len(offsets) - 1):
        start, end = int(offsets[i]), int(offsets[i + 1])
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(lower, start, end) if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
        if raw.find(b"AKIA", start, end) >= 0:
            found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(raw, start, end) if m.end() - m.start() >= LEAST_ACCESS]
    return sorted(found), _candidates(data, offsets)


def _candidates(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of strings that are long, or stand after an assignment sign or a quote with at most spaces after the sign."""
    after = np.append(data[1:], 0)
    after[offsets[1:] - 1] = 0
    # An equals sign before a value parts it from its name; others may be padding.
    starts, ends = _runs(_TOKEN[data] & ~((data == ord("=")) & _TOKEN[after] & (after != ord("="))), offsets, 1)
    words, stops = _runs(~_SPACE[data], offsets, 1)
    opened = np.concatenate(([0], np.cumsum(_SIGN[data] | _QUOTE[data])))
    word = np.searchsorted(words, starts, side="right") - 1
    text = np.searchsorted(offsets, words, side="right")
    follows = np.zeros(len(words), bool)
    follows[1:] = _SIGN[data[stops[:-1] - 1]] & (text[1:] == text[:-1])
    chosen = (ends - starts >= LEAST_CANDIDATE) | (opened[starts] > opened[words[word]]) | follows[word]
    return np.stack([starts[chosen], ends[chosen]], axis=1)


def _views(data: np.ndarray, offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the network reads of each span: pieces that cover it whole, with context from the same text, and whose they are."""
    step = VIEW - BEFORE - 8
    counts = -(-(spans[:, 1] - spans[:, 0]) // step)
    owner = np.repeat(np.arange(len(spans)), counts)
    start = spans[owner, 0] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    at = start[:, None] - BEFORE + np.arange(VIEW)
    text = np.searchsorted(offsets, start, side="right")[:, None]
    inside = (at >= offsets[text - 1]) & (at < offsets[np.minimum(text, len(offsets) - 1)])
    return np.where(inside, _LETTERS[data[np.clip(at, 0, max(len(data) - 1, 0))]], 0).astype(np.uint8), owner


@dataclass
class CharacterNetwork:
    """One convolution over character classes, its greatest and mean responses, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    threshold: float = 1.0

    def responses(self, views: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(views, WIDTH, axis=1)
        total = self.bias + sum(self.filters[i][windows[:, :, i]] for i in range(WIDTH))
        return np.maximum(total, 0)

    def logits(self, views: np.ndarray) -> np.ndarray:
        r = self.responses(views)
        return np.concatenate([r.max(axis=1), r.mean(axis=1), np.ones((len(r), 1), r.dtype)], axis=1) @ self.weights

    def score(self, views: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a credential."""
        parts = [self.logits(views[i:i + 1024]) for i in range(0, len(views), 1024)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts or [np.empty(0)]) * self.scale[0] + self.scale[1], -30, 30)))

    def fit(self, views: np.ndarray, labels: np.ndarray, steps: int = 600) -> None:
        """Adam on the logistic loss over all views in turn; every other view of a batch lacks its context."""
        rng, values = np.random.default_rng(0), [self.filters, self.bias, self.weights]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        order = np.concatenate([rng.permutation(len(views)) for _ in range(-(-steps * 128 // len(views)))])
        for step in range(1, steps + 1):
            rows = order[(step - 1) * 128:step * 128]
            x, y = views[rows].copy(), labels[rows]
            x[::2, :BEFORE] = 0
            r = self.responses(x)
            top = r.argmax(axis=1)
            joined = np.concatenate([r.max(axis=1), r.mean(axis=1), np.ones((len(r), 1))], axis=1)
            error = (1 / (1 + np.exp(-np.clip(joined @ self.weights, -30, 30))) - y) / len(y)
            back = np.repeat((error[:, None] * self.weights[FILTERS:2 * FILTERS] / r.shape[1])[:, None], r.shape[1], axis=1)
            np.put_along_axis(back, top[:, None], np.take_along_axis(back, top[:, None], 1) + (error[:, None] * self.weights[:FILTERS])[:, None], 1)
            back = (back * (r > 0)).reshape(-1, FILTERS)
            windows = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(-1, WIDTH)
            filters = np.zeros_like(self.filters)
            for i in range(WIDTH):
                filters[i] = (windows[:, i] == np.arange(SYMBOLS)[:, None]).astype(np.float32) @ back
            for v, g, m, s in zip(values, (filters, back.sum(axis=0), joined.T @ error), first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def train(docs: DataFrame, recall: float = RECALL) -> CharacterNetwork:
    """A network that learned from all candidates in ``docs``.

    True findings are candidates that the patterns cover, except for the names
    that values are assigned to. Different strings count each, even if the
    network cannot tell them apart. A quarter, chosen by hash, is held out for
    the calibration and the threshold. Without examples of both classes the
    network reports nothing.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                found, spans = _findings(data, offsets)
                views, owner = _views(data, offsets, spans)
                names = np.array([s for s, kind, _ in found if kind == 0], np.int64)
                named = np.searchsorted(names, spans[:, 1]) > np.searchsorted(names, spans[:, 0])
                if len(views):
                    yield pa.RecordBatch.from_arrays([pa.array((_covered(found, spans) & ~named)[owner]), pa.array([v.tobytes() for v in views], pa.binary()),
                                                             pa.array([crc32(data[s:e]) for s, e in spans[owner].tolist()], pa.int64())], ["secret", "view", "string"])

    examples = stored(docs.select("text").mapInArrow(label, "secret boolean, view binary, string long").distinct(), "secret-examples")
    rng = np.random.default_rng(1)
    network = CharacterNetwork(rng.normal(0, 0.2, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS + 1), np.array([1.0, 0.0]), 2.0)
    sizes = {r.secret: r.n for r in examples.groupBy("secret").agg(F.count("*").alias("n")).collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < 8:
        return network
    held = F.pmod(F.xxhash64("view", "string"), F.lit(4)) == 0
    for _ in range(ROUNDS):
        network = _train_round(examples.where(~held), network)
    return _calibrated(examples.where(held), network, recall)


def _example_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    views = np.frombuffer(b"".join(batch.column("view").to_pylist()), np.uint8).reshape(-1, VIEW)
    return views, batch.column("secret").to_numpy(zero_copy_only=False).astype(float)


def _train_round(examples: DataFrame, network: CharacterNetwork) -> CharacterNetwork:
    """``network`` trained on all ``examples``: each task on its own, then the mean by number of examples."""
    shared = examples.sparkSession.sparkContext.broadcast(network)
    names = ("filters", "bias", "weights")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, waiting = replace(shared.value, **{n: getattr(shared.value, n).copy() for n in names}), 0, []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                waiting.append(_example_arrays(batch))
            if waiting and (batch is None or sum(len(y) for _, y in waiting) >= BLOCK):
                views, labels = map(np.concatenate, zip(*waiting, strict=True))
                own.fit(views, labels)
                seen, waiting = seen + len(labels), []
        if seen:
            sums = np.append(np.concatenate([getattr(own, n).ravel() for n in names]) * seen, seen)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.float64()))], ["sums"])

    total = sum(np.array(r.sums) for r in examples.select("view", "secret").mapInArrow(learn, "sums array<double>").collect())
    if np.ndim(total) == 0:
        return network
    parts = np.split(total[:-1] / total[-1], np.cumsum([getattr(network, n).size for n in names])[:-1])
    return replace(network, **{n: x.reshape(getattr(network, n).shape) for n, x in zip(names, parts, strict=True)})


def _calibrated(examples: DataFrame, network: CharacterNetwork, recall: float) -> CharacterNetwork:
    """``network`` with its scale and threshold from the scores of all ``examples``.

    Scores are counted in fine steps: those of either class, and those of true
    findings without what stands before them.
    """
    shared = examples.sparkSession.sparkContext.broadcast(network)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views, labels = _example_arrays(batch)
            bare = views[labels == 1].copy()
            bare[:, :BEFORE] = 0
            for kind, some in enumerate((views[labels == 0], views[labels == 1], bare)):
                for at in range(0, len(some), 1024):
                    steps, n = np.unique(np.floor(np.clip(shared.value.logits(some[at:at + 1024]), -60, 60) * FINE).astype(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind)), pa.array(steps), pa.array(n)], ["kind", "step", "n"])

    counts = (examples.select("view", "secret").mapInArrow(count, "kind long, step long, n long")
              .groupBy("kind", "step").agg(F.sum("n").alias("n")).orderBy("kind", "step").toPandas())
    kind, logit, n = counts["kind"].to_numpy(), counts["step"].to_numpy() / FINE, counts["n"].to_numpy(float)
    if not (kind == 2).any():
        return network
    seen, scale = kind < 2, network.scale
    z, y, weight = np.column_stack([logit, np.ones(len(n))])[seen], kind[seen], n[seen]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ scale, -30, 30)))
        scale = scale + np.clip(np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), z.T @ (weight * (y - p)) - 0.1 * (scale - [1, 0])), -1, 1)
    score = 1 / (1 + np.exp(-np.clip(logit[~seen] * scale[0] + scale[1], -30, 30)))
    order = np.argsort(score, kind="stable")
    reached = np.cumsum(n[~seen][order])
    lowest = score[order][np.searchsorted(reached, np.floor((reached[-1] - 1) * (1 - recall)), side="right")]
    return replace(network, scale=scale, threshold=min(0.5, float(lowest)))


def _covered(found: list[tuple[int, int, int]], spans: np.ndarray) -> np.ndarray:
    """Which spans overlap a finding."""
    if not found or not len(spans):
        return np.zeros(len(spans), bool)
    starts = np.array([f[0] for f in found])
    reach = np.maximum.accumulate(np.array([f[2] for f in found]))
    before = np.searchsorted(starts, spans[:, 1]) - 1
    return (before >= 0) & (reach[np.maximum(before, 0)] > spans[:, 0])


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and end of all findings.

    Positions count characters of the whole text, ends excluded; spans stand in
    order of start, then of ``KINDS``. A pattern's matches never overlap others
    of its kind. The network adds candidates that no pattern covers, as kind
    ``model``. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.array(KINDS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                found, spans = _findings(data, offsets)
                spans = spans[~_covered(found, spans)]
                views, owner = _views(data, offsets, spans)
                score = np.zeros(len(spans))
                np.maximum.at(score, owner, shared.value.score(views))
                found = sorted(found + [(int(s), 3, int(e)) for s, e in spans[score >= shared.value.threshold]])
                spot = np.array(found, np.int64).reshape(-1, 3)
                bounds = np.searchsorted(spot[:, 0], offsets)
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                base = np.repeat(characters[offsets[:-1]], np.diff(bounds))
                items = pa.StructArray.from_arrays(
                    [kind.take(pa.array(spot[:, 1])), pa.array(characters[spot[:, 0]] - base), pa.array(characters[spot[:, 2]] - base)], ["kind", "first", "last"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,first:long,last:long>>")
