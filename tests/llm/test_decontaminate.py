"""Benchmark matches against a brute-force search for every window."""

import random
import re

from pyspark.sql import functions as F
from salesmart.llm.decontaminate import match_items, remove_leaks

from tests.llm.conftest import LETTERS


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LETTERS))


def expected(items, text, window=10):
    own = words(text)
    hit, found = [False] * len(own), set()
    for name, item in items:
        w = words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    found.add(str(name))
                    hit[j:j + len(part)] = [True] * len(part)
    return len(own), sum(hit), sorted(found)


def made_up_tables():
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["ab", "b", "Ç", "d4", "é"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 9, 10, 11, 30, 30, 0])] + [(7, None), (8, "b b b"), (8, "b b b"), (21, "- , -")]
    docs = [(i, text(rng.choice([0, 1, 9, 40, 400]))) for i in range(40)] + [(40, None), (41, ""), (3, "b b b"), (3, "b b b"), (None, text(30))]
    docs += [(100 + i, f"x {t}... {t.upper()}\n y") for i, t in items if t]
    return items, docs


def test_matches_equal_brute_force_in_one_or_several_turns(spark):
    items, docs = made_up_tables()
    d = spark.createDataFrame([(*r, "z") for r in docs], "doc_id int, text string, spans string")
    b = spark.createDataFrame(items, "item_id int, text string")
    known = [(i, t) for i, t in items if t]
    want = sorted((str(i), *expected(known, t)) for i, t in docs)
    for size in (1 << 20, 150):
        rows = match_items(d, b, ["doc_id"], automaton_bytes=size).collect()
        assert sorted((str(r.doc_id), r.n_words, sum(s["last"] - s["first"] + 1 for s in r.spans), r["items"]) for r in rows) == want


def test_leaks_are_cut_and_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Before é {'w ' * 30}{item}. After", 0), (2, "nothing here", 12), (3, item, 0), (4, None, 0)], "doc_id int, text string, n_chars long")
    kept = {r.doc_id: r for r in remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert kept[1].text == f"Before é {'w ' * 30}. After" and kept[1].n_chars == len(kept[1].text)
    assert kept[2].text == "nothing here" and kept[4].text is None and set(kept) == {1, 2, 4}


def test_short_items_stay_in_longer_documents(spark):
    items = [(1, "Yes"), (2, "Paris"), (3, "a phrase that has just eight words here")]
    texts = ["Yes, Paris is large", "Yes. Paris. Yes, yes", "Paris", "Look: a phrase that has just eight words here, and then some more words follow it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r.doc_id: r.text for r in remove_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert kept == {0: texts[0], 1: texts[1], 3: "Look: , and then some more words follow it"}


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")
    assert [(r.n_words, r.spans) for r in match_items(docs, none, ["doc_id"]).collect()] == [(2, [])]
    assert match_items(docs.limit(0), none, ["doc_id"]).count() == 0
