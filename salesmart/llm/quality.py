"""Score the quality of documents from statistics of their whole texts.

Each text becomes a short vector of transformed statistics. Spark sums these
vectors and their products over all labelled documents of either class, which
gives the classes' means and covariances; shrinkage keeps the covariances well
conditioned. A score compares the two Gaussian log-densities, taken from
Mahalanobis distances with cached Cholesky factors, on a calibrated scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import SPACED, Alphabet, hash_words, text_blocks

#: Share of a class's covariance that comes from its diagonal.
SHRINKAGE = 0.05
#: Bytes of text whose statistics are taken together; temporary arrays take about 100 times as much.
BLOCK_BYTES = 1 << 18
#: Documents with at least this score are taken as good.
ACCEPTED = 0.7

_KINDS = {
    "upper": [*range(65, 91)], "lower": [*range(97, 123)], "digit": [*range(48, 58)], "comma": [44], "stop": [46, 63],
    "symbol": [*b"#$%&*+/<=>@[]\\^_`{|}~!"], "quote": [*b"\"'()-:;"], "wide": [*range(128, 256)], "line": [10],
}
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[_bytes] = _i
_LINES = Alphabet.without({10})

FEATURES = (*_KINDS, "words", "word_bytes", "word_spread", "distinct", "repeated_next", "top_word", "line_words", "distinct_lines", "capital_words")


def _distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct values in each stretch, and how often the commonest occurs."""
    counts, most = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for i in np.flatnonzero(np.diff(bounds)):
        own = np.sort(values[bounds[i]:bounds[i + 1]])
        cuts = np.flatnonzero(own[1:] != own[:-1])
        runs = np.diff(np.concatenate(([-1], cuts, [len(own) - 1])))
        counts[i], most[i] = len(runs), runs.max()
    return counts, most


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text, on scales where they are roughly normal."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    kinds = _KIND_OF[data]
    texts = np.repeat(np.arange(n), size)
    shares = np.bincount(texts * (len(_KINDS) + 1) + kinds, minlength=n * (len(_KINDS) + 1)).reshape(n, -1)[:, :-1]
    hashes, bounds, begins, ends = hash_words(data, offsets, SPACED)
    words = np.diff(bounds)
    length = (ends - begins).astype(float)
    sums = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[bounds])
    many = np.maximum(words, 1)
    mean = sums(length) / many
    spread = np.sqrt(np.maximum(sums(length ** 2) / many - mean ** 2, 0))
    same = np.zeros(len(hashes))
    same[1:] = hashes[1:] == hashes[:-1]
    same[bounds[:-1][words > 0]] = 0
    distinct, most = _distinct(hashes, bounds)
    lines, line_bounds, _, _ = hash_words(data, offsets, _LINES)
    many_lines = np.maximum(np.diff(line_bounds), 1)
    distinct_lines, _ = _distinct(lines, line_bounds)
    initial = data[begins]
    capital = sums((initial >= 65) & (initial <= 90))
    ratio = lambda a, b: np.log((a + 0.5) / (b + 1.0))
    return np.column_stack([
        *(ratio(shares[:, i], size) for i in range(len(_KINDS))), np.log1p(words), np.log1p(mean), np.log1p(spread),
        ratio(distinct, words) * np.log1p(10 / many) ** -0.5, ratio(sums(same), words), ratio(most, words), np.log1p(words / many_lines),
        ratio(distinct_lines, many_lines), ratio(capital, words)])


@dataclass(frozen=True)
class QualityModel:
    """Means and Cholesky factors of both classes, and the calibration of their difference."""

    means: np.ndarray
    factors: np.ndarray
    offset: float
    slope: float = 1.0

    @property
    def informed(self) -> bool:
        """Whether both classes had labelled documents, so that scores tell any apart."""
        return self.slope > 0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density as a good document less that as a bad one."""
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z ** 2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that the label is 1; distant values approach 0 and 1 slowly, so their order shows."""
        d = self.difference(x)
        z = self.slope * np.sign(d) * np.log1p(np.abs(d)) + self.offset
        return 1 / (1 + np.exp(-z))


def _with_values(docs: DataFrame, keep: list[str], name: str, kind: str, values: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and what ``values`` makes of the text statistics; null text counts as empty."""
    keep = [c for c in keep if c != name]
    docs = docs.select(*[c for c in keep if c != "text"], "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), values(text_features(data, offsets))], [*keep, name])

    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.mapInArrow(compute, ", ".join([*schema, f"{name} {kind}"]))


def features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the text statistics ``x`` of every row."""
    listed = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
    return _with_values(docs, keep, "x", "array<double>", listed)


def scored_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the ``score`` of every text, in one pass that stores no statistics."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _with_values(docs, docs.columns, "score", "double", lambda x: pa.array(shared.value.score(x)))


def _summed(rows: DataFrame, summarise, width: int) -> dict[int, np.ndarray]:
    """Sums over all rows, by label, of the vectors that ``summarise`` makes of a batch's rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {label: np.zeros(width) for label in (0, 1)}
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                labels = batch.column("quality").to_numpy()
                for label in totals:
                    totals[label] += summarise(x[labels == label])
        for label, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, label, np.int32)), pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], ["quality", "i", "v"])

    sums = rows.select("quality", "x").mapInArrow(partial, "quality int, i int, v double").groupBy("quality", "i").agg(F.sum("v").alias("v")).toPandas()
    out = {label: np.zeros(width) for label in (0, 1)}
    for label, own in sums.groupby("quality"):
        out[label][own["i"]] = own["v"]
    return out


def train(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the model to all rows of ``labelled``: text statistics ``x`` and ``quality`` 0 or 1.

    Rows with other labels are left out. A class without rows gets the other's
    shape, and without any rows every score is one half.
    """
    labelled = labelled.where("quality in (0, 1)")
    d = len(FEATURES)
    moments = _summed(labelled, lambda x: np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel())), 1 + d + d * d)
    everything = sum(moments.values())
    means, factors, counts = [], [], []
    for label in (0, 1):
        own = moments[label] if moments[label][0] else everything
        n = max(own[0], 1.0)
        mean = own[1:d + 1] / n
        covariance = own[d + 1:].reshape(d, d) / n - np.outer(mean, mean)
        weight = (shrinkage * n + d) / (n + d)
        covariance = (1 - weight) * covariance + weight * np.diag(np.diag(covariance)) + 1e-3 * np.eye(d)
        means.append(mean)
        factors.append(np.linalg.cholesky(covariance))
        counts.append(moments[label][0])
    if not min(counts):
        return QualityModel(np.array(means), np.array(factors), 0.0 if not max(counts) else (4.0 if counts[1] else -4.0), 0.0)
    model = QualityModel(np.array(means), np.array(factors), 0.0)
    # Calibrate on a histogram of the density differences of all labelled rows.
    edges = np.linspace(-12, 12, 481)

    def histogram(x: np.ndarray) -> np.ndarray:
        difference = model.difference(x)
        z = np.sign(difference) * np.log1p(np.abs(difference))
        return np.bincount(np.clip(np.searchsorted(edges, z), 0, len(edges)), minlength=len(edges) + 1).astype(float)

    bad, good = (h for _, h in sorted(_summed(labelled, histogram, len(edges) + 1).items()))
    z = np.concatenate((edges, edges[-1:]))
    design = np.column_stack([z, np.ones(len(z))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (good - (good + bad) * p) - 0.1 * (beta - [1, 0])
        hessian = (design * ((good + bad) * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return QualityModel(model.means, model.factors, float(beta[1]), float(max(beta[0], 1e-3)))


def scored(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``score`` in place of the text statistics ``x``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return rows.withColumn("score", score("x")).drop("x")
