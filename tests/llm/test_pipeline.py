"""All stages in turn over a small corpus made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path, table):
    rng = random.Random(6)
    some = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(n))
    item = some(30)
    good = [some(rng.randrange(40, 200)).capitalize() + "." for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in some(60).split()) for _ in range(60)]
    texts = good + bad + [good[0], good[1] + " end"] + [some(60) + " " + item, item]
    # Further columns, named like some that the stages use for themselves.
    others = ("x", "score", "size", "hash", "repeats", "spans", "n_words")
    docs = [(i, t, "en", f"s{i % 3}", len(t), *[i] * len(others)) for i, t in enumerate(texts)]
    labels = [(i, int(i < 200)) for i in range(0, 260, 2)]
    root = table(tmp_path, documents=(docs, "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} long" for c in others)),
                 labels=(labels, "doc_id long, quality int"), benchmark=([(1, item)], "item_id long, text string"))
    current, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = current.columns
    for name, stage in corpus_pipeline.STAGES:
        current = corpus_pipeline.stored(stage(spark, current, root), "stage")
        kept.append({r.doc_id for r in current.select("doc_id").collect()})
        if name != "token files":
            assert current.columns == columns
            assert current.where(" or ".join(f"not {c} <=> doc_id" for c in others)).isEmpty()
    quality, distinct, clean, mixed, tokens = kept
    assert len(quality & set(range(200))) > 195 and not quality & set(range(200, 260))
    assert {260, 261, 262, 263} <= quality and quality - distinct == {260, 261}
    assert distinct - clean == {263}
    assert mixed <= clean and tokens == mixed and current.count() >= len(mixed)


def test_quality_stage_keeps_only_accepted_documents(spark, tmp_path, table, monkeypatch):
    docs = [(i, ("plain words " if i % 2 else "$$$ !!! ") * (5 + i % 7)) for i in range(80)]
    root = table(tmp_path, documents=(docs, "doc_id long, text string"), labels=([(i, i % 2) for i in range(80)], "doc_id long, quality int"))
    monkeypatch.setattr(corpus_pipeline.quality, "ACCEPTED", 1.5)
    assert corpus_pipeline.drop_low_quality(spark, spark.read.parquet(f"{root}/documents.parquet"), root).isEmpty()


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_without_labels_no_document_is_rejected(spark, tmp_path, table):
    docs = [(1, "Some words.", "en", "a", 11), (2, None, None, None, None), (3, "", "en", "a", 0), (1, "Some words.", "en", "a", 11)]
    for i, labels in enumerate([[], [(1, None)], [(1, 0)], [(1, 1), (9, 0)]]):
        root = table(tmp_path / str(i), documents=(docs, DOCS), labels=(labels, "doc_id long, quality int"))
        frame = spark.read.parquet(f"{root}/documents.parquet")
        assert sorted(map(str, corpus_pipeline.drop_low_quality(spark, frame, root).collect())) == sorted(map(str, frame.collect()))


def test_odd_and_missing_documents_pass_all_stages(spark, tmp_path, table):
    text = "One sentence of some more words, each of them clean. " * 3
    odd = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n", None, "b", 2), (5, "other words", "en", None, 3)]
    empty = dict(labels=([], "doc_id long, quality int"), benchmark=([], "item_id long, text string"))
    root = table(tmp_path / "odd", documents=(odd, DOCS), **empty)
    rows = corpus_pipeline.run(spark, root).collect()
    assert {1, 5} <= {r.doc_id for r in rows} and all(r.n_tokens == len(r.tokens) and (r.n_tokens > 1) == (r.doc_id in (1, 5)) for r in rows)
    assert corpus_pipeline.run(spark, table(tmp_path / "none", documents=([], DOCS), **empty)).collect() == []
