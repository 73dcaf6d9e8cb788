"""The quality model on texts made up for the test."""

import random
import tracemalloc

import numpy as np
from salesmart.llm import quality
from salesmart.llm.queries import trained_quality


def made_up_documents(n=600):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randrange(1, 9)))
    for i in range(n):
        own = [word() for _ in range(rng.randrange(5, 200))]
        bad = i % 4 == 0
        yield i, " ".join(w + "###" if bad else w for w in own).capitalize(), int(not bad)


def test_held_out_documents_are_told_apart(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (9999, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(1, None), (None, 1), (5, 1), (5, 1)], "doc_id long, quality int")
    features, model = trained_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality.scored(features, model).collect()}
    assert len(got) == len(rows) + 2 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= quality.ACCEPTED) == bool(q) for i, _, q in rows if i % 3 == 0 and i % 2)


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    features, model = trained_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.scored(features, model).collect()] == [0.5, 0.5]
    assert quality.scored(features.limit(0), model).count() == 0


def test_long_and_empty_texts_have_finite_statistics():
    for raw in (b"", b" ", b"\n\n", b"a" * 3_000_000, b"ab " * 700_000):
        assert np.isfinite(quality.text_features(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))).all()


def test_statistics_of_a_block_take_little_memory():
    text = b"Some words of a text, 12 of them in each line.\n" * 40
    n = quality.BLOCK_BYTES // len(text)
    data, offsets = np.frombuffer(text * n, np.uint8), np.arange(n + 1) * len(text)
    quality.text_features(data[:len(text)], offsets[:2])  # Tables that are made once don't count.
    tracemalloc.start()
    quality.text_features(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
