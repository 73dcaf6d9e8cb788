"""Drawing documents like a target, against a plain recomputation."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from salesmart.llm import queries
from salesmart.llm.target_sampling import features, resample

from tests.llm.conftest import LETTERS


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LETTERS))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least, longest):
    bucket = lambda run: crc32(run.encode()) % 10000
    found = [(i, *runs(text, longest)) for i, text in docs]
    s = Counter(bucket(r) for _, _, all_runs in found for r in all_runs)
    t = Counter(bucket(r) for text in target for r in runs(text, longest)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000))))
    rows = []
    for i, n, all_runs in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in all_runs)
        rows.append([i, len(all_runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n >= least])
    fit = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = ["Ab", "cd", "éf", "x1", "don't", "z-z", "漢"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(200)]
    return docs + [(200, None), (201, ""), (202, "  .,! "), (7, docs[7][1]), (8, "other text"), (None, "ab " * 30), (203, "word " * 50_000)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks(spark, docs, longest):
    target = ["x1 x1 cd", None, "ab 漢 x1"]
    frame = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, score string, weight int").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, 30, 20, longest)


def test_checksums_of_runs():
    for text in ("One two  2 é", "", "a"):
        count, names = runs(text, 3)
        assert features(text.encode(), 3) == (count, [crc32(n.encode()) for n in names])


def test_query_and_empty_tables(spark, docs, table, tmp_path):
    docs = [d for d in docs if d[0] is not None]
    root = table(tmp_path, documents=(docs, "doc_id long, text string"), benchmark=([(1, "cd")], "item_id long, text string"))
    assert sorted(map(tuple, queries.benchmark_like_documents(spark, root).collect()), key=str) == expected(docs, ["cd"], 10, 20, 1)
    some, none = spark.createDataFrame(docs[:50], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, some, 10).collect() == []
    assert sorted(map(tuple, resample(some, none, 10).collect()), key=str) == expected(docs[:50], [], 10, 20, 1)
