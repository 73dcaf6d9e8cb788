"""Mixing against targets shared out step by step."""

from salesmart.llm.mixing import mix_sources, source_targets


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share everything by weight, cut what exceeds a limit, share the excess among the rest, and so on."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "é": 500, None: 7, "Z": 0}, {"a": 5}, {"a": 1, "b": 1, "c": 9000}, {"a": 0}, {str(i): i * i for i in range(12)}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = expected_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_taken_words_come_near_the_targets_and_rerun_alike(spark):
    rows = [(i, "w w " * (i % 9 + 1), "abc"[min(i % 7, 2)], "x") for i in range(6000)] + [(6000, None, None, "x"), (6001, " \t", "a", "x"), (None, "a b", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    key = lambda df: sorted((str(r.doc_id), r.size, r.repeats, r.target) for r in df.collect())
    mixed = mix_sources(docs.repartition(5))
    assert key(mixed) == key(mix_sources(docs.repartition(2))) and mixed.count() == len(rows)
    sums = {}
    for r in mixed.collect():
        assert r.size == len((r.text or "").replace(" ", "x").split()) and 0 <= r.repeats <= 3
        taken, *_ = sums.get(r.source, (0,))
        sums[r.source] = taken + r.size * r.repeats, r.target
    assert all(abs(taken - target) <= 9 for taken, target in sums.values())


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
