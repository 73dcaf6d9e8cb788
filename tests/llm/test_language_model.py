"""Word counts and base scores against plain loops, and the model on made-up text."""

import math
import random
import re
from collections import Counter

import numpy as np
from salesmart.llm import language_model
from salesmart.llm.language_model import score_documents

from tests.llm.conftest import LETTERS


def test_scores(spark, monkeypatch):
    # So few held counts that most words meet theirs in the join.
    monkeypatch.setattr(language_model.initial_model, "__defaults__", (60,))
    rng = random.Random(4)
    languages = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("x", "ö", "s,")]
    docs = [(i, " ".join(rng.choices(languages[i % 3], k=rng.randrange(1, 300))) + rng.choice(["", "  Bax\n"])) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "never seen words"), (5, docs[5][1]), (None, "bax")]
    train = [d for d in docs if d[0] is None or d[0] % 5]
    frame = lambda rows: spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, score double").repartition(3)
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LETTERS)), None]
    counts = Counter(w for _, t in train for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    rows = score_documents(frame(docs), frame(train)).collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    assert got == sorted((str(i), len(w := tokens(t)), sum(x in counts for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6)) for i, t in docs)
    long = [r for r in rows if r.n_tokens > 50 and r.doc_id is not None and r.doc_id % 5 == 0]
    assert all(r.score < 0 for r in rows) and sum(r.score for r in long) > sum(r.base_score for r in long)


def test_words_of_one_group_are_told_apart_by_context(spark, monkeypatch):
    # No word but the most frequent ones has a class of its own; the others all end alike.
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    rng = random.Random(2)
    pairs = lambda swap: " ".join(f"{'left' if side != swap else 'right'} {'abcdefgh'[rng.randrange(4) + 4 * side]}ing" for side in rng.choices((0, 1), k=100))
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_documents(frame([pairs(0), pairs(1)]), frame([pairs(1) for _ in range(600)])).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[1] > score[0] + 20


def made_up_texts(spark, n=200):
    rng = random.Random(8)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "st", "x")]
    return spark.createDataFrame([(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=40))) for i in range(n)], "doc_id long, text string").repartition(2)


def test_probabilities_of_all_words_sum_to_one(spark, monkeypatch):
    # Few words are a class or have a place, so all three kinds occur.
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    monkeypatch.setattr(language_model, "PLACES", 4)
    docs = made_up_texts(spark)
    counts = language_model.count_words(docs).cache()
    model = language_model.train_round(docs, language_model.initial_model(counts)).normalised()
    rows = counts.toPandas()
    n, classes, places = model.look_up(rows["word"].to_numpy(), rows["kind"].to_numpy(np.int64))
    assert (n == rows["n"]).all() and {0, 1, 2, 3} == set(places) and (classes >= language_model.GROUPS).sum() == 5
    # Each group also keeps a share for unseen words; classes without words keep one for words to come.
    groups = np.arange(len(model.bias))
    classes, places, n = np.concatenate([classes, groups]), np.concatenate([places, 0 * groups]), np.concatenate([n, 0 * groups])
    for one, two in ((128, 129), (7, 130), (len(groups), len(groups))):
        before = np.full(len(classes), one), np.full(len(classes), two)
        share = np.where((classes < language_model.GROUPS) & (places == 0), (n + 1) / model.others[np.minimum(classes, language_model.GROUPS - 1)], 1)
        share[-language_model.FREQUENT:] = 0
        total = (10 ** (model.log_probabilities(classes, *before) + model.log_places(classes, places, *before)) * share).sum()
        assert abs(total - 1) < 1e-4


def test_scores_do_not_depend_on_where_counts_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    monkeypatch.setattr(language_model, "PLACES", 4)
    docs = made_up_texts(spark)
    docs.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/held-{random.random()}")
    docs, found = spark.read.parquet(path), []
    for held in (1 << 19, 20, 0):
        monkeypatch.setattr(language_model.initial_model, "__defaults__", (held,))
        found.append({r.doc_id: r.score for r in score_documents(docs, docs).collect()})
    assert all(abs(other[i] - s) < 1e-6 * abs(s) for other in found[1:] for i, s in found[0].items())


def test_group_ignores_the_case_of_letters():
    groups = lambda text: language_model._tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[1].tolist()
    assert groups(b"WORD A eND") == groups(b"word a end")


def test_without_training_text_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_documents(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert score_documents(docs.limit(0), docs).count() == 0
