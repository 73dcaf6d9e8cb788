"""Token files against direct use of the tokenizer."""

import random
import zlib

import numpy as np
from salesmart.llm.queries import default_tokenizer
from salesmart.llm.token_files import PieceEncoder, read_token_files, token_digests, write_token_files
from tokenizers import Tokenizer


def test_pieces_give_the_ids_of_the_whole_text():
    plain, pieces, rng = Tokenizer.from_file(default_tokenizer()), PieceEncoder(default_tokenizer()), random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", "　", "\u0085", "\x1c", "a", "It's", "é", "12", "...", "漢字", "<|endoftext|>", "\0", "᠎", "é", "😀", "'ll", "_"]
    texts = ["", " ", "a", " a", "a ", "\0 a"] + ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    for part in (texts[:1500], texts[1500:], texts):
        assert [np.frombuffer(x, "<i4").tolist() for x in pieces.encode(part)] == [plain.encode(t, add_special_tokens=False).ids for t in part]


def test_words_are_remembered_without_the_signs_after_them():
    plain, pieces = Tokenizer.from_file(default_tokenizer()), PieceEncoder(default_tokenizer())
    texts = ["some tea, some tea. tea's \"tea\" tea|tea x1:y <|endoftext|>, tea!?", "", "tea  ", "tea (é) é, ×, it's."]
    for _ in range(3):
        assert [np.frombuffer(x, "<i4").tolist() for x in pieces.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert " tea" in pieces.known and not {" tea,", " tea.", "tea,", "tea."} & set(pieces.known)


def test_files_hold_every_document_in_order(spark, scratch):
    rows = [(i * 7 % 50, f"word {i} " * (i % 5)) for i in range(50)] + [(60, None), (61, "x" * 50_000), (62, "again"), (62, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, tokens string").repartition(4)
    write_token_files(docs, f"{scratch}/t", default_tokenizer(), 2)
    got = token_digests(read_token_files(spark, f"{scratch}/t")).collect()
    plain, at, want = Tokenizer.from_file(default_tokenizer()), 0, []
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == sorted(w for w in want if w[0] is not None)
    assert [tuple(r) for r in got if r.doc_id is None] == want[:1]


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/n", default_tokenizer(), 2)
    assert read_token_files(spark, f"{scratch}/n").count() == 0
