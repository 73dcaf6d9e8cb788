"""Encoding within words against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from salesmart.llm import queries, word_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no such tokenizer")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


ODD = ["", " ", "\r\n a\rb\x85c\xa0d\x1ce", "ΣΑΣ İI ẞ", "it's WE'LL 2nd 345 _x_ #!?", "a" * 3000 + " " + "=!" * 400, "x " * 500,
       "<|startoftext|>One<|endoftext|><|ENDOFTEXT|> <|endoftext|", "é ́a ﬁ Ａ 漢字かな 한국어 ไทย हिन्दी 🙂👍🏽\U00010D50", "\tb\t\tc \n\n"]


def test_same_ids_as_the_library(library):
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = ODD + ["".join(rng.choices("theinaonrst ,.", k=rng.randrange(400))) for _ in range(300)] + ["".join(rng.choices(letters, k=40)) for _ in range(300)]
    bpe = word_bpe.WordBpe(PATH)
    for _ in range(2):  # The second time from memory.
        assert [np.frombuffer(x, "<i4").tolist() for x in bpe.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_long_words_merge_like_short_ones():
    bpe, rng = word_bpe.WordBpe(PATH), random.Random(6)
    for length in (1, 2, 7, 45):
        words = ["".join(rng.choices("aeinrst", k=length)).encode() for _ in range(200)]
        assert bpe.merge_words(words) == [bpe.merge_long_word(w) for w in words]


def test_query(spark, table, tmp_path, library):
    import hashlib

    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "again", "again"])]
    root = table(tmp_path, documents=(rows, "doc_id long, text string, tokens string"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.document_words_encoded(spark, root).collect())) == expected


def test_no_documents_and_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert word_bpe.decode(word_bpe.encode(docs, PATH), PATH).collect() == []
    rows = spark.createDataFrame([("a", None), ("b", []), (None, [0, 49407])], "doc_id string, tokens array<int>")
    assert {r.doc_id: r.text for r in word_bpe.decode(rows, PATH).collect()} == {"a": "", "b": "", None: "! <|endoftext|>"}
