"""Token ids of texts by byte-pair encoding within words, and texts of token ids.

For tokenizer files that cut text into words and mark each word's last part.
Normalising and cutting follow the file. A word then starts as one part per
byte; the pair of adjacent parts that comes first in the file's list of merges
becomes one part, until no listed pair is left.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from salesmart.llm.words import text_blocks

#: Pieces of text whose ids each worker remembers, and the greatest length of those that stay.
CACHED_PIECES, CACHED_LENGTH = 400_000, 40
#: Bytes of text encoded at a time; words that return within a block are merged once.
BLOCK_BYTES = 4 << 20
#: Bytes up to which words are merged together in one array.
SHORT_WORD = 48
#: Rank of a pair that is never merged.
NEVER = np.int64(1 << 60)


class WordBpe:
    """The ids of texts under one tokenizer file, and the file's text for each id.

    The file's pre-tokenizer must keep what one pattern matches and read it as bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        known_steps = [s["type"] for s in steps] == ["Split", "ByteLevel"] and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True) \
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        unusual = any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback", "ignore_merges"))
        if model["type"] != "BPE" or unusual or not known_steps or settings["decoder"] or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} asks for encoding rules that are not built here")
        ids, ending = model["vocab"], model["end_of_word_suffix"] or ""
        byte_names = [self._byte_name(b) for b in range(256)]
        #: Id of each byte inside a word and at its end.
        self.inside = np.array([ids[n] for n in byte_names])
        self.last = np.array([ids[n + ending] for n in byte_names])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        #: Pairs of ids that merge, sorted, with their ranks and the ids they become.
        self.ranks = np.argsort(keys)
        self.pairs, self.merged = keys[self.ranks], np.array([ids[a + b] for a, b in pairs], np.int64)[self.ranks]
        self.special = {t["content"]: t["id"] for t in added}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else re.compile("((?!))")
        self.odd = re.compile(self.marks.pattern + r"|[^\S ]")
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        normal = Tokenizer.from_file(path).normalizer
        self.normalize = normal.normalize_str if normal else str
        self.own_cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.bytes = {n: b for b, n in enumerate(byte_names)}
        names = {i: t for t, i in (ids | self.special).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _byte_name(byte: int) -> str:
        """The visible character that stands for a byte: itself, or one from U+0100 on, in order."""
        hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        return chr(0x100 + hidden.index(byte)) if byte in hidden else chr(byte)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of adjacent parts and the part it becomes."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NEVER), self.merged[at]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of one length as 32-bit integers.

        Row by row, ``parts`` holds what a word consists of and ``ranks`` the
        rank of each boundary between parts. Every step removes one boundary from
        each word, the leftmost one of least rank, so all rows stay equally long.
        """
        raw = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = np.concatenate([self.inside[raw[:, :-1]], self.last[raw[:, -1:]]], axis=1)
        ranks, _ = self._look_up(parts[:, :-1], parts[:, 1:])
        rows, done = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            row = np.arange(len(rows))
            at = ranks.argmin(axis=1) if ranks.shape[1] else None
            more = ranks[row, at] != NEVER if at is not None else np.zeros(len(rows), bool)
            for word, ids in zip(rows[~more].tolist(), parts[~more].astype("<i4"), strict=True):
                done[word] = ids.tobytes()
            rows, parts, ranks = rows[more], parts[more], ranks[more]
            if not len(rows):
                break
            at, row = at[more], np.arange(len(rows))
            parts[row, at] = self._look_up(parts[row, at], parts[row, at + 1])[1]
            keep = np.ones(parts.shape, bool)
            keep[row, at + 1] = False
            parts = parts[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                side = side[near]
                ranks[near, side] = self._look_up(parts[near, side], parts[near, side + 1])[0]
        return done

    def merge_long_word(self, word: bytes) -> bytes:
        """The same merges in the same order, found through a heap, in n log n steps."""
        raw = np.frombuffer(word, np.uint8)
        parts: list[int | None] = [*self.inside[raw[:-1]].tolist(), int(self.last[raw[-1]])]
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks, merged = self._look_up(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64))
        queue = [(r, i, parts[i], parts[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist(), strict=True)) if r != NEVER]
        heapify(queue)
        while queue:
            _, i, left, right, whole = heappop(queue)
            j = after[i]
            if j == n or parts[i] != left or parts[j] != right:
                continue  # One of the two has been merged since.
            parts[i], parts[j] = whole, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n:
                    left, right = parts[a], parts[after[a]]
                    at = bisect_left(self.pairs, left << 32 | right)
                    if at < len(self.pairs) and self.pairs[at] == left << 32 | right:
                        heappush(queue, (int(self.ranks[at]), a, left, right, int(self.merged[at])))
        return np.array([p for p in parts if p is not None], "<i4").tobytes()

    def cut(self, text: str) -> list[bytes]:
        """The words of normalised text. Letters that younger Unicode versions add are told by the file's own rules."""
        if text.isascii() or max(text) < "\u0250":
            return [w.encode() for w in self.words.findall(text)]
        return [bytes(map(self.bytes.__getitem__, w)) for w, _ in self.own_cut(text)]

    def _merge_all(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each of these words."""
        found: dict[bytes, bytes] = {}
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            found.update(zip(group, self.merge_words(group) if length <= SHORT_WORD else map(self.merge_long_word, group), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian 32-bit integers.

        Spaces and line ends never join what stands on both sides, so texts are
        cut there and each worker remembers the ids of pieces.
        """
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        known[""] = b""
        new = list(set().union(*split).difference(known))
        joined, odd = " ".join(new), []
        if self.odd.search(joined):
            odd = [p for p in new if self.odd.search(p)]
            joined = " ".join([p for p in new if not self.odd.search(p)])
        # Pieces without other white space are normalised as one text.
        parts = {p: self.cut(n) for p, n in zip(joined.split(" "), self.normalize(joined).split(" "), strict=True)}
        marks: dict[str, list[bytes | int]] = {}
        for piece in odd:
            marks[piece] = cut = []
            for text in self.marks.split(piece):
                cut += [self.special[text]] if text in self.special else self.cut(self.normalize(text))
        ids = self._merge_all({w for words in (*parts.values(), *marks.values()) for w in words if isinstance(w, bytes)})
        ids |= {i: np.array([i], "<i4").tobytes() for i in self.special.values()}
        for piece, words in (parts | marks).items():
            known[piece] = b"".join([ids[w] for w in words])
        encoded = [b"".join([known[p] for p in pieces]) for pieces in split]
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del known[piece]
        return encoded


_LOADED: dict[str, WordBpe] = {}


def _loaded(path: str) -> WordBpe:
    """The worker's tokenizer for a file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the whole ``text``, for every row of ``docs``.

    Null and empty texts have no ids. Repeated rows stay, other columns do not.
    ``tokenizer`` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids = _loaded(tokenizer).encode([t or "" for t in batch.column("text").slice(first, end - first).to_pylist()])
                bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, tokens`` with ``text``: the file's texts of all ids, special ones included, with a space between.

    No ids, or null instead of them, give an empty text. An id the file does not hold is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            lists = tokens if not tokens.null_count else pa.array([t or [] for t in tokens.to_pylist()], tokens.type)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            names = _loaded(tokenizer).names.take(lists.values.slice(bounds[0], bounds[-1] - bounds[0]))
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds - bounds[0]), names), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, texts.cast(pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens array<int>, text string")
