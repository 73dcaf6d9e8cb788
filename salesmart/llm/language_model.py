"""Log-probabilities of documents under a log-bilinear model of their words.

The most frequent words and, for all others, groups by word ending are the
model's classes. A class is predicted from the two before it: their vectors add
up, and the product with a class's own vector scores it. Every task trains on
the documents it reads, by noise-contrastive estimation, and Spark averages
the parameters. One batched matrix product then gives the normalising constant
of each pair of classes. Within its group a word is predicted in the same way from
the same context: the most frequent ones have vectors of their own, all others
share one place there and count by frequency.

Word counts cover all training documents. The frequent ones go to every task;
rarer words of a document meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import SPACED, hash_words, mix, text_blocks

#: Words with a class of their own, groups of other words, and length of the class vectors.
FREQUENT, GROUPS, DEPTH = 640, 128, 16
#: Places of a group: one for each of its most frequent words, and the first for all others.
PLACES = 256
#: Words whose counts every task holds, 16 bytes each; those of others are joined to the tokens.
HELD_COUNTS = 1 << 19
#: Rounds of training, each on its share of the documents; words a step reads, and noise samples for all of them.
ROUNDS, STEP, NOISE = 2, 2048, 32
#: Words of one group that a step reads, and how far a step goes.
GROUP_STEP, GROUP_RATE = 256, 0.1
#: Parts in which trained parameters are added up.
PARTS = 16
#: Distinct words that a task counts before it passes them on.
COUNTED = 1 << 21

#: The token that ends each document.
END = np.int64(mix(np.array([0x656E64], np.uint64)).view(np.int64)[0])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and groups of all words, each text followed by its end, and where the texts begin."""
    hashes, bounds, begins, ends = hash_words(data, offsets, SPACED)
    lower = lambda x: np.where((x >= ord("A")) & (x <= ord("Z")), x + 32, x).astype(np.int64)
    last = lower(data[ends - 1])
    before = lower(np.where(ends - begins > 1, data[np.maximum(ends - 2, 0)], 0))
    where = np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    size = len(hashes) + len(bounds) - 1
    tokens, groups = np.full(size, END), np.zeros(size, np.int64)
    tokens[where] = hashes.view(np.int64)
    groups[where] = (last * 31 + before * 7) % GROUPS
    return tokens, groups, bounds + np.arange(len(bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, kind, n``: how often each word hash occurs in ``text``, and its group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kinds, counts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(words), pa.array(kinds.astype(np.int32)), pa.array(counts)], ["word", "kind", "n"])
        new: list[tuple] = []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                tokens, groups, _ = _tokens(data, offsets)
                new.append(_added([(tokens, groups, np.ones(len(tokens), np.int64))]))
                if sum(len(x[0]) for x in new) > max(COUNTED // 2, len(words)):
                    words, kinds, counts = _added([(words, kinds, counts), *new])
                    new = []
                    if len(words) > COUNTED:
                        yield batch_of()
                        words, kinds, counts = words[:0], kinds[:0], counts[:0]
        words, kinds, counts = _added([(words, kinds, counts), *new])
        yield batch_of()

    return docs.select("text").mapInArrow(count, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def _added(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, kinds, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(words)
    words = words[order]
    starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.empty(0, np.int64)
    return words[starts], kinds[order][starts], np.add.reduceat(counts[order], starts) if len(words) else counts


@dataclass(frozen=True)
class Model:
    """Word counts that every task holds and the parameters of the log-bilinear model.

    ``words`` are sorted hashes with their ``counts``. ``placed`` are those of
    words with vectors of their own, with ``placed_counts``, ``classes`` and
    ``places`` in the class. ``class_tokens`` is the number of tokens of each
    class, ``total`` and ``distinct`` those of the training text. ``before`` has
    the context vectors by distance and class, ``after`` and ``bias`` score the
    next class, ``norm`` is the log of each context's sum. ``within`` scores the
    places of each group, the bias last; ``chances`` are their shares of its
    tokens and ``others`` the weight of the words that share the first place.
    """

    words: np.ndarray
    counts: np.ndarray
    placed: np.ndarray
    placed_counts: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    class_tokens: np.ndarray
    total: int
    distinct: int
    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    within: np.ndarray
    chances: np.ndarray
    others: np.ndarray
    norm: np.ndarray | None = None

    def look_up(self, tokens: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each token, 0 if not held here, its class and its place there."""
        counts, classes, places = np.zeros(len(tokens), np.int64), groups.copy(), np.zeros(len(tokens), np.int64)
        # Sorted tokens are found several times faster, as their places in the tables follow each other.
        order = np.argsort(tokens)
        tokens = tokens[order]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
            own = np.flatnonzero(self.words[at] == tokens)
            counts[order[own]] = self.counts[at[own]]
        if len(self.placed):
            at = np.minimum(np.searchsorted(self.placed, tokens), len(self.placed) - 1)
            own = np.flatnonzero(self.placed[at] == tokens)
            rows, at = order[own], at[own]
            counts[rows], classes[rows], places[rows] = self.placed_counts[at], self.classes[at], self.places[at]
        return counts, classes, places

    @staticmethod
    def by_group(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The groups among ``classes`` and where each stands."""
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(GROUPS + 1))
        for group in np.flatnonzero(np.diff(cuts)):
            yield group, order[cuts[group]:cuts[group + 1]]

    def context(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """What places are scored by: the vectors of both classes before, added up, and 1."""
        found = np.ones((len(one), DEPTH + 1), np.float32)
        np.add(self.before[0].take(one, axis=0), self.before[1].take(two, axis=0), out=found[:, :DEPTH])
        return found

    def trained_within(self, one: np.ndarray, two: np.ndarray, classes: np.ndarray, places: np.ndarray, squares: np.ndarray) -> None:
        """Noise-contrastive steps for the places of each group, on this task's own copy.

        The places are few, so each step weighs all of them by their chance as noise
        instead of drawing some.
        """
        for group, rows in self.by_group(classes):
            noise, own = NOISE * self.chances[group], self.within[group]
            expected = np.log(np.maximum(noise, 1e-30))
            context = self.context(one[rows], two[rows])
            for at in range(0, len(rows), GROUP_STEP):
                h, place = context[at:at + GROUP_STEP], places[rows[at:at + GROUP_STEP]]
                row, weights = np.arange(len(h)), -own
                weights[:, DEPTH] += expected
                # One array holds all steps: exp(-score), then 1 / chance of being real, then the error.
                error = h @ weights.T
                with np.errstate(over="ignore"):
                    np.exp(error, out=error)
                error += 1
                real = 1 / error[row, place]
                np.divide(-noise, error, out=error)
                error[row, place] += 1 - real
                # Few words of a group move its places little.
                gradient = error.T @ h / GROUP_STEP
                squares[group] += gradient ** 2
                own += GROUP_RATE * gradient / np.sqrt(squares[group])

    def log_places(self, classes: np.ndarray, places: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 of each place's probability in its group; 0 for words that are a class."""
        found = np.zeros(len(classes))
        for group, rows in self.by_group(classes):
            context = self.context(one[rows], two[rows])
            for at in range(0, len(rows), GROUP_STEP):
                part = rows[at:at + GROUP_STEP]
                # Scores stay near the log shares of places, far below what an exponential can hold.
                scores = context[at:at + GROUP_STEP] @ self.within[group].T
                np.minimum(scores, 80, out=scores)
                own = scores[np.arange(len(part)), places[part]]
                found[part] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found / np.log(10)

    def contexts(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes one and two places before each token; before a text stands the class after all others."""
        start = len(self.bias)
        one, two = np.full(len(classes), start), np.full(len(classes), start)
        one[1:], two[2:] = classes[:-1], classes[:-2]
        firsts = bounds[:-1]
        one[firsts] = two[firsts] = start
        two[firsts[np.diff(bounds) > 1] + 1] = start
        return one, two

    def trained(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, memory: dict, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation on this task's own copy of the parameters."""
        if "sums" not in memory:
            chance = (self.class_tokens + 1.0) / (self.class_tokens + 1.0).sum()
            memory["sums"] = np.cumsum(chance)
            memory["expected"] = np.log(NOISE * chance).astype(np.float32)
            memory["squares"] = [np.full(x.shape, 1e-3, np.float32) for x in (self.before, self.after, self.bias)]
        k, level = len(self.bias), self.bias - memory["expected"]
        noise = np.minimum(np.searchsorted(memory["sums"], rng.random(NOISE)), k - 1)
        h = self.before[0].take(one, axis=0) + self.before[1].take(two, axis=0)
        own, drawn = self.after.take(target, axis=0), self.after[noise]

        def sigmoid(x: np.ndarray) -> np.ndarray:
            np.exp(-np.clip(x, -30, 30, out=x), out=x)
            x += 1
            return np.reciprocal(x, out=x)

        up = 1 - sigmoid(np.einsum("ij,ij->i", h, own) + level[target])
        down = -sigmoid(h @ drawn.T + level[noise])
        back = up[:, None] * own + down @ drawn
        # Sums of rows by index, column by column.
        add = lambda index, values, size: np.stack([np.bincount(index, v, size) for v in np.ascontiguousarray(values.T, np.float64)], axis=1)
        both = np.concatenate([target, noise])
        after = add(both, np.concatenate([up[:, None] * h, down.T @ h]), k)
        bias = np.bincount(both, np.concatenate([up, down.sum(axis=0)]), k)
        before = np.stack([add(one, back, k + 1), add(two, back, k + 1)])
        for value, gradient, square in zip((self.before, self.after, self.bias), (before, after, bias), memory["squares"], strict=True):
            gradient = (gradient / len(target)).astype(np.float32)
            square += gradient ** 2
            value += 0.1 * gradient / np.sqrt(square)

    def normalised(self) -> Model:
        """The model with the log of the sum over all classes for each pair of classes before."""
        norm = np.empty((self.before.shape[1],) * 2, np.float32)
        for one in range(len(norm)):
            scores = (self.before[0, one] + self.before[1]) @ self.after.T + self.bias
            top = scores.max(axis=1)
            norm[one] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return replace(self, norm=norm)

    def log_probabilities(self, classes: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 of each class's probability after the two before it."""
        h = self.before[0, one] + self.before[1, two]
        return (np.einsum("ij,ij->i", h, self.after[classes]) + self.bias[classes] - self.norm[one, two]) / np.log(10)


def initial_model(counts: DataFrame, held: int = HELD_COUNTS) -> Model:
    """A model that knows the stored ``counts`` but no contexts yet.

    It holds the counts of at most ``held`` words: all above the lowest frequency
    for which they fit.
    """
    level = F.floor(F.log2("n") * 32)
    room, least = held, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row.words
        if room < 0:
            break
        least = row.level
    known = counts.where(level >= least if least is not None else F.lit(False)).select("word", "n").toArrow().to_pandas().sort_values("word")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    groups = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    # The most frequent words of each group hold those of all groups.
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("n"), "word"))
    top = counts.select("word", "kind", "n", rank.alias("rank")).where(F.col("rank") < FREQUENT + PLACES).drop("rank").toArrow().to_pandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own = min(FREQUENT, len(top))
    top["place"] = top[own:].groupby("kind").cumcount() + 1
    top = top[~(top["place"] >= PLACES)].fillna({"place": 0})
    k = GROUPS + FREQUENT
    kind, n, place = top["kind"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["place"].to_numpy(np.int64)
    classes = np.where(np.arange(len(top)) < own, GROUPS + np.arange(len(top)), kind)
    tokens, weights = np.zeros(k, np.int64), np.zeros((GROUPS, PLACES))
    tokens[groups["kind"]] = groups["n"]
    # One more for each word and one for all unseen words.
    weights[:, 0] = 1
    weights[groups["kind"], 0] += groups["n"] + groups["v"]
    np.subtract.at(weights[:, 0], kind, n + 1)
    np.subtract.at(tokens, kind[:own], n[:own])
    tokens[GROUPS:GROUPS + own] = n[:own]
    weights[kind[own:], place[own:]] = n[own:] + 1
    chances = weights / weights.sum(axis=1, keepdims=True)
    rng = np.random.default_rng(0)
    vectors = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    within = np.zeros((GROUPS, PLACES, DEPTH + 1), np.float32)
    within[:, :, DEPTH] = np.log(np.maximum(chances, 1e-30))
    order = np.argsort(top["word"].to_numpy())
    return Model(known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64), top["word"].to_numpy(np.int64)[order], n[order], classes[order], place[order],
                 tokens, int(total), int(distinct), vectors(2, k + 1, DEPTH), vectors(k, DEPTH), np.log((tokens + 1.0) / (tokens + 1.0).sum()).astype(np.float32),
                 within, chances.astype(np.float32), weights[:, 0])


def train_round(docs: DataFrame, model: Model) -> Model:
    """``model`` trained on all ``docs``: each task on its own, then the mean by number of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema, names = "part int, sums binary", ("before", "after", "bias", "within")
    row = lambda part, sums: pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["part", "sums"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        own = replace(shared.value, **{n: getattr(shared.value, n).copy() for n in names})
        rng, memory, seen = np.random.default_rng(task), {}, 0
        squares = np.full_like(own.within, 1e-3)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                tokens, groups, bounds = _tokens(data, offsets)
                _, classes, places = own.look_up(tokens, groups)
                one, two = own.contexts(classes, bounds)
                order = rng.permutation(len(classes))
                # Short stretches of text are split too, so that little text also gives some steps.
                step = min(STEP, len(order) // 16 + 1)
                for at in range(0, len(order), step):
                    part = order[at:at + step]
                    own.trained(one[part], two[part], classes[part], memory, rng)
                own.trained_within(one[order], two[order], classes[order], places[order], squares)
                seen += len(order)
        if seen:
            yield row(task % PARTS, np.append(np.concatenate([getattr(own, n).ravel() for n in names]).astype(np.float64) * seen, seen))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
                totals[part] = totals.get(part, 0.0) + np.frombuffer(sums.as_py(), np.float32).astype(np.float64)
        for part, sums in totals.items():
            yield row(part, sums)

    sums = docs.select("text").mapInArrow(learn, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect()
    if not sums:
        return model
    total = sum(np.frombuffer(r.sums, np.float32).astype(np.float64) for r in sums)
    parts = np.split((total[:-1] / total[-1]).astype(np.float32), np.cumsum([getattr(model, n).size for n in names])[:-1])
    return replace(model, **{n: x.reshape(getattr(model, n).shape) for n, x in zip(names, parts, strict=True)})


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id`` and ``text``) with its log10 probabilities.

    Words are what white space separates, letters A-Z in lower case, and an end
    follows each text; null counts as empty. Adds ``n_tokens``; ``n_known``,
    those that occur in ``training``; ``train_tokens``; ``base_score``, the sum
    over tokens of log10((c + 1) / (N + V + 1)) from training counts; and
    ``score``, the model's. Without training text all words are unknown.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    model = initial_model(counts)
    for turn in range(ROUNDS):
        model = train_round(training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn), model)
    model = model.normalised()
    shared = spark.sparkContext.broadcast(model)
    everything = model.distinct <= len(model.words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 33
        others = np.log10(model.others)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                tokens, groups, bounds = _tokens(data, offsets)
                counts, classes, places = model.look_up(tokens, groups)
                one, two = model.contexts(classes, bounds)
                frequency = np.log10(counts + 1.0)
                value = model.log_probabilities(classes, one, two) + model.log_places(classes, places, one, two)
                shares = np.flatnonzero((places == 0) & (classes < GROUPS))
                value[shares] += frequency[shares] - others[classes[shares]]
                rare = np.flatnonzero(counts == 0) if not everything else np.empty(0, np.int64)
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), pa.array(row + np.arange(end - first)), pa.array(np.diff(bounds)),
                    pa.array(sums((counts > 0).astype(np.int64))), pa.array(sums(frequency)), pa.array(sums(value)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(tokens[rare]))],
                    ["doc_id", "row", "n_tokens", "held", "frequency", "value", "rare"])
                row += end - first

    rows = stored(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, row long, n_tokens long, held long, frequency double, value double, rare array<long>"), "scored-documents")
    others = (rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("rare").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("frequency") + more - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("value") + more).alias("score"))
