"""Secret scans against plain regular expressions. All credentials here are made up for the test."""

import random
import re

import numpy as np
from salesmart.llm.secret_scan import _findings, _views, find_secrets, train

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def expected(text):
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f[2] for f in sorted(found)]


def made_up_documents():
    rng = random.Random(9)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    parts = [lambda: "é ç", lambda: "Password = \"" + some("abcXYZ019+/", rng.randrange(3, 30)) + "\"", lambda: "api_KEY:" + some("0123456789abcdef", 32), lambda: some("0123456789abcdef", 40),
             lambda: "AKIA" + some("ABCDEFGHIJ234567", rng.randrange(10, 20)), lambda: "AKIAAKIA", lambda: some("etaoin", 9), lambda: "token", lambda: "secret:", lambda: "=", lambda: "4" + some("0123456789", 15),
             lambda: "ſecret=123456789", lambda: "apıkey=1234567", lambda: "\n"]
    for i in range(600):
        yield i, rng.choice(["", " ", "ß"]).join(rng.choice(parts)() for _ in range(rng.randrange(12))) + " " * (i % 2)
    yield from [(1000, None), (1001, ""), (5, "token: a1b2c3"), (None, "token: a1b2c3"), (1002, "0f" * 40_000 + " x")]


def test_patterns_equal_regular_expressions(spark):
    docs = list(made_up_documents())
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(3)
    network = train(df)
    rows = find_secrets(df, network).collect()
    got = sorted((str(r.doc_id), [f"{s.kind}:{s['first']}:{s['last']}" for s in r.spans if s.kind != "model"]) for r in rows)
    assert got == sorted((str(i), expected(t)) for i, t in docs)


def test_network_adds_strings_like_those_it_learned(spark):
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    docs = [(i, f"some words {key()} and more" if i % 2 else f"call {rng.randrange(10 ** 17, 10 ** 18)} today") for i in range(800)]
    network = train(spark.createDataFrame(docs, "doc_id long, text string"))
    unseen = spark.createDataFrame([(i, f"some words {key()[4:]}Q7 and more") for i in range(50)] + [(100 + i, f"call {rng.randrange(10 ** 17, 10 ** 18)} today") for i in range(50)], "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in find_secrets(unseen, network).collect()}
    assert np.mean([found[i] for i in range(50)]) > 0.8 and sum(found[100 + i] for i in range(50)) <= 2


def test_short_and_letter_only_strings_are_judged(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=n))
    docs = [(i, f"some words token = {some(rng.randrange(8, 24))} and more" if i % 2 else f"he said: {rng.choice(['hello', 'well', 'internationalisation'])} {i}") for i in range(800)]
    network = train(spark.createDataFrame(docs, "doc_id long, text string"))
    texts = ["pwd=QXKVWZRTPL", "pwd: \"QXKVWZRTPL\"", "see QXKVWZRTPLMNBDFGHJ there", "he said: hello 801"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), network).collect()
    assert {r.doc_id: [texts[r.doc_id][s["first"]:s["last"]] for s in r.spans] for r in rows} == {0: ["QXKVWZRTPL"], 1: ["QXKVWZRTPL"], 2: ["QXKVWZRTPLMNBDFGHJ"], 3: []}


def test_strings_are_read_without_other_texts():
    text = b"a4b5c6d7e8f9g0h1i2"

    def views(*texts):
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        return _views(data, offsets, _findings(data, offsets)[1])[0]

    assert (views(b"before =", b"", text, b"", b"after") == views(text)).all()


def test_threshold_keeps_the_recall_of_bare_strings(spark):
    rng = random.Random(8)
    some = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20))
    # Without their names, credentials look like the other strings.
    docs = [(i, f"words {'token = ' if i % 2 else 'number : '}{some()} end") for i in range(1600)]
    network = train(spark.createDataFrame(docs, "doc_id long, text string"))
    bare = spark.createDataFrame([(i, f"{some()} end") for i in range(400)], "doc_id long, text string")
    assert np.mean([len(r.spans) > 0 for r in find_secrets(bare, network).collect()]) > 0.93


def test_scores_are_calibrated_on_all_candidates(spark):
    rng = random.Random(4)
    some = lambda: " " * 20 + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20)) + " " * 30
    # The network sees only spaces around each string, so one in three is a credential.
    docs = [(i, f"secret ={some()}number ={some()}number ={some()}") for i in range(5000)]
    network = train(spark.createDataFrame(docs, "doc_id long, text string"))
    data = np.frombuffer("".join(f"number ={some()}" for _ in range(500)).encode(), np.uint8)
    offsets = np.array([0, len(data)])
    assert abs(network.score(_views(data, offsets, _findings(data, offsets)[1])[0]).mean() - 1 / 3) < 0.05


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain text")], "doc_id long, text string")
    assert [r.spans for r in find_secrets(docs, train(docs)).collect()] == [[]]
    assert find_secrets(docs.limit(0), train(docs.limit(0))).count() == 0
