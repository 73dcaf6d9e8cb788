"""Find and remove passages of benchmark items in training documents.

The normalised words of all items form one suffix automaton. Training text
streams through it word by word; its state tells the longest stretch of any
item that ends at the current word. Documents are cut into short lanes that
advance together, one numpy step for all lanes, and each lane first reads the
few words before it, so nothing is lost between lanes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import passing_others
from salesmart.llm.storage import stored
from salesmart.llm.words import ALPHANUMERIC, hash_words, text_blocks

#: Consecutive words of an item that count as a leak; shorter items count whole.
WINDOW = 10
#: Words of an item that are cut out of any document; fewer may stand there by chance.
LEAST_CUT = 8
#: Bytes of item text that one automaton takes, 300 MB while it is built; more items are matched in turns.
AUTOMATON_BYTES = 2 << 20
#: Words that a lane reads.
LANE = 64
#: Columns that matching adds: word ranges and ids of the items found, both sorted.
FOUND = "n_words long, spans array<struct<first:int,last:int,first_byte:int,last_byte:int>>, items array<string>"


class ItemAutomaton:
    """Suffix automaton of all items' word sequences, as arrays.

    State 0 is the start. ``link`` leads to the longest suffix in another state,
    ``length`` is a state's longest stretch, ``moves`` its transitions.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.window = window
        words = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
        self.words = words
        moves: list[dict[int, int]] = [{}]
        link, length = [-1], [0]

        def state(n: int, move: dict[int, int], to: int) -> int:
            moves.append(move)
            link.append(to)
            length.append(n)
            return len(moves) - 1

        def split(p: int, word: int) -> int:
            """The state of p's longest stretch and word, parted from longer ones if need be."""
            q = moves[p][word]
            if length[q] == length[p] + 1:
                return q
            clone = state(length[p] + 1, dict(moves[q]), link[q])
            link[q] = clone
            while p >= 0 and moves[p].get(word) == q:
                moves[p][word] = clone
                p = link[p]
            return clone

        sequences = [(name, np.searchsorted(words, w).tolist()) for name, w in items if len(w)]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                if word in moves[last]:
                    last = split(last, word)
                    continue
                new, p = state(length[last] + 1, {}, 0), last
                while p >= 0 and word not in moves[p]:
                    moves[p][word] = new
                    p = link[p]
                if p >= 0:
                    link[new] = split(p, word)
                last = new
        self.shortest = min([window, *(len(w) for _, w in sequences)])
        self.owners: dict[int, set[str]] = defaultdict(set)
        self.whole: dict[int, set[str]] = defaultdict(set)
        for name, sequence in sequences:
            at, seen = 0, set()
            for word in sequence:
                at = up = moves[at][word]
                while length[up] >= window and up not in seen:
                    seen.add(up)
                    if length[link[up]] < window:
                        self.owners[up].add(name)
                    up = link[up]
            if len(sequence) < window:
                self.whole[at].add(name)
        self.link, self.length = np.array(link, np.int64), np.array(length, np.int64)
        keys = [(s * len(words) + w, t) for s, m in enumerate(moves) for w, t in m.items()]
        self.keys, self.targets = np.array(sorted(keys) or [(-1, 0)], np.int64).T.copy()
        # The longest short item that ends each state's stretches, itself excluded.
        self.short_suffix = np.zeros(len(length), np.int64)
        for s in np.argsort(self.length, kind="stable")[1:]:
            up = link[s]
            self.short_suffix[s] = length[up] if up in self.whole else self.short_suffix[up]
        self.is_short = np.isin(np.arange(len(length)), list(self.whole))

    def items_at(self, state: int, matched: int) -> set[str]:
        """Items of which a window, or the whole if shorter, ends where this state was reached."""
        found: set[str] = set()
        while state > 0:
            matched = min(matched, int(self.length[state]))
            if matched >= self.window > self.length[self.link[state]]:
                found |= self.owners[state]
            if matched == self.length[state] and state in self.whole:
                found |= self.whole[state]
            state = int(self.link[state])
            matched = int(self.length[state])
        return found

    def read(self, tokens: np.ndarray, firsts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State and matched length after each word of the given stretches of known words.

        Lengths of ``window`` and more may be too low, never below ``window``.
        """
        states, matched = np.zeros(len(tokens), np.int32), np.zeros(len(tokens), np.int32)
        counts = -(-(stops - firsts) // LANE)
        stretch = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = firsts[stretch] + nth * LANE
        end = np.minimum(begin + LANE, stops[stretch])
        start = np.maximum(begin - self.window + 1, firsts[stretch])
        order = np.argsort(start - end, kind="stable")
        begin, end, start = begin[order], end[order], start[order]
        lanes = end - start
        at, reach = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for step in range(int(lanes[0]) if len(lanes) else 0):
            active = int(np.searchsorted(-lanes, -step, side="left"))
            where = start[:active] + step
            word = tokens[where]
            now, far = at[:active], reach[:active]
            todo = np.arange(active)
            while len(todo):
                key = now[todo] * len(self.words) + word[todo]
                slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                moved = self.keys[slot] == key
                done = todo[moved]
                now[done] = self.targets[slot[moved]]
                far[done] += 1
                todo = todo[~moved]
                now[todo] = self.link[now[todo]]
                far[todo] = self.length[now[todo]]
            own = where >= begin[:active]
            states[where[own]], matched[where[own]] = now[own], far[own]
        return states, matched

    def matches(self, data: np.ndarray, offsets: np.ndarray, share: float | None = None) -> Iterator[tuple[int, list[tuple[int, int, int, int]], set[str]]]:
        """For each text: number of words, word and byte ranges found, and the items.

        With ``share``, a match of under ``LEAST_CUT`` words counts only if it is more than that share of the text.
        """
        hashes, bounds, begins, ends = hash_words(data, offsets, ALPHANUMERIC)
        if len(self.words):
            slot = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            tokens = np.where(self.words[slot] == hashes, slot, -1)
        else:
            tokens = np.full(len(hashes), -1)
        # A match lies within a stretch of words that items know, as long as the shortest window.
        edge = np.ones(len(tokens) + 1, bool)
        edge[1:-1] = (tokens[1:] >= 0) != (tokens[:-1] >= 0)
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        useful = np.flatnonzero((np.diff(edges) >= self.shortest) & (tokens[edges[:-1]] >= 0)) if len(tokens) else []
        states, matched = self.read(tokens, edges[useful], edges[np.add(useful, 1)]) if len(useful) else (np.zeros(len(tokens), np.int32),) * 2
        whole = self.is_short[states] & (matched == self.length[states])
        long = np.where(matched >= self.window, self.window, np.where(whole, matched, self.short_suffix[states]))
        hits = np.flatnonzero(long)
        if share is not None:
            size = np.diff(bounds)[np.searchsorted(bounds, hits, side="right") - 1]
            hits = hits[(long[hits] >= min(LEAST_CUT, self.window)) | (long[hits] > share * size)]
        cuts = np.searchsorted(hits, bounds)
        for i in range(len(bounds) - 1):
            spans: list[list[int]] = []
            pairs = set()
            for h in hits[cuts[i]:cuts[i + 1]].tolist():
                first = h - int(long[h]) + 1
                while spans and spans[-1][0] >= first:
                    spans.pop()
                if spans and spans[-1][1] >= first - 1:
                    spans[-1][1] = h
                else:
                    spans.append([first, h])
                pairs.add((int(states[h]), int(matched[h])))
            items = set().union(*(self.items_at(*p) for p in pairs))
            base, byte = int(bounds[i]), int(offsets[i])
            yield int(bounds[i + 1]) - base, [(a - base, b - base, int(begins[a]) - byte, int(ends[b]) - byte) for a, b in spans], items


def _merged(old: list, new: list) -> list:
    """Union of two lists of word ranges; touching ranges join."""
    out: list = []
    for span in sorted([*old, *new]):
        if out and span[0] <= out[-1][1] + 1:
            if span[1] > out[-1][1]:
                out[-1] = (out[-1][0], span[1], out[-1][2], span[3])
        else:
            out.append(tuple(span))
    return out


def _cut(texts: pa.Array, spans: list[list[dict]]) -> pa.Array:
    """``texts`` without the byte ranges of ``spans``."""
    if not any(spans):
        return texts
    out = texts.to_pylist()
    for i, found in enumerate(spans):
        if found:
            raw, at, kept = out[i].encode(), 0, []
            for span in found:
                kept.append(raw[at:span["first_byte"]])
                at = span["last_byte"]
            out[i] = b"".join([*kept, raw[at:]]).decode()
    return pa.array(out, texts.type)


def match_items(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES, cut: float | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with what benchmark items share with each text.

    Adds ``n_words``; ``spans``, the word and byte ranges covered by ``window``
    consecutive words of an item, or by a whole shorter item; and ``items``, the
    sorted ids of these items. Words are runs of ASCII letters, digits and
    non-ASCII characters, letters A-Z in lower case. Null text has no words, and
    items without words or id match nothing. Items are matched in as many turns
    as their total size needs, so that an automaton never outgrows an executor.
    With ``cut``, a kept column ``text`` comes without the ranges found, and items
    of under ``LEAST_CUT`` words count only where one is more than that share of the text.
    """
    spark = docs.sparkSession
    added = [f.split(" ")[0] for f in ("n_words", "spans", "items")]
    docs = docs.select("text", *[c for c in keep if c not in ("text", *added)])
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = total // automaton_bytes + 1
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(turns)) == turn).toArrow()
        texts = [(name, (text or "").encode()) for name, text in zip(*part.to_pydict().values(), strict=True)]
        words = [(name, hash_words(np.frombuffer(t, np.uint8), np.array([0, len(t)]), ALPHANUMERIC)[0]) for name, t in texts]
        automaton = spark.sparkContext.broadcast(ItemAutomaton(words, window))
        last = turn == turns - 1
        passed = [c for c in docs.columns if c not in added and (c in keep or not last)]
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*passed).schema]

        def match(batches: Iterator[pa.RecordBatch], automaton=automaton, passed=passed, turn=turn, last=last) -> Iterator[pa.RecordBatch]:
            spans_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "first_byte", "last_byte")]))
            for batch in batches:
                for first, end, data, offsets in text_blocks(batch.column("text")):
                    rows = batch.slice(first, end - first)
                    counts, spans, found = zip(*automaton.value.matches(data, offsets, cut), strict=True)
                    if turn:
                        spans = [_merged([tuple(s.values()) for s in a], b) for a, b in zip(rows.column("spans").to_pylist(), spans, strict=True)]
                        found = [b.union(a) for a, b in zip(rows.column("items").to_pylist(), found, strict=True)]
                    spans = [[dict(zip(("first", "last", "first_byte", "last_byte"), s, strict=True)) for s in x] for x in spans]
                    columns = [_cut(rows.column(c), spans) if cut is not None and last and c == "text" else rows.column(c) for c in passed]
                    yield pa.RecordBatch.from_arrays(
                        columns + [pa.array(counts, pa.int64()), pa.array(spans, spans_type), pa.array([sorted(x) for x in found], pa.list_(pa.string()))],
                        [*passed, *added])

        docs = docs.mapInArrow(match, ", ".join([*fields, FOUND]))
        if not last:
            docs = stored(docs, "leak-matches")
    return docs


def remove_leaks(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages of benchmark items.

    Every matched stretch is cut out of the text and ``n_chars`` follows; a
    document of whose words more than ``max_share`` match is dropped. Items of
    under ``LEAST_CUT`` words, such as one-word answers, stay unless one makes up
    more than that share of the document. Other
    documents stay as they are, and so do other columns, whatever their names.
    """
    return passing_others(docs, ("text", "n_chars"), lambda d: _without_leaks(d, benchmark, max_share, window))


def _without_leaks(docs: DataFrame, benchmark: DataFrame, max_share: float, window: int) -> DataFrame:
    matched = match_items(docs, benchmark, docs.columns, window, cut=max_share)
    covered = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    clean = matched.where(covered <= max_share * F.col("n_words"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)
