"""Groups of near-duplicates against comparing every pair of documents."""

import random
import re

import numpy as np
import pytest
from salesmart.llm import near_dedup
from salesmart.llm.components import connected_components
from salesmart.llm.near_dedup import drop_near_duplicates, near_duplicates

from tests.llm.conftest import LETTERS


def shingle_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LETTERS))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def expected(docs, width):
    sets = [shingle_set(t, width) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and docs[i][0] is not None and docs[j][0] is not None and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    smallest = {g: min((d[0] for d, h in zip(docs, group) if g == h and d[0] is not None), default=None) for g in group}
    return sorted((str(d[0]), len(s), smallest[g], d[0] == smallest[g]) for d, s, g in zip(docs, sets, group))


def made_up_documents():
    """Families of texts at all distances from their first one, some sharing a long passage."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    passage = [word() for _ in range(60)]
    docs = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([1, 3, 30, 120]))] + passage * (family % 3 == 0)
        for _ in range(14):
            copy = [word() if rng.random() < rng.choice([0, 0.02, 0.05, 0.1]) else w for w in base]
            docs.append((len(docs), " ".join(copy)))
    docs += [(i + 1000, t.upper().replace(" ", "\n\t")) for i, t in docs[:20]] + docs[:3] + [(5000, None), (5001, ""), (5002, " \n"), (None, docs[0][1]), (None, None)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, width):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int").repartition(4)
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, width).collect())
    assert got == expected(docs, width)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text, "x"), (2, text, "y"), (2, text, "y"), (4, "other", "z"), (5, "", None), (None, text, "n")], "doc_id long, text string, source string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["2", "4", "5", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    names = rng.sample(range(10 ** 6), 400)
    links = [(names[i], names[i + 1]) for i in range(150)] + [(names[200], n) for n in names[201:300]] + [(names[i], names[i + 1]) for i in range(300, 350)] + [(names[350], names[300])]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [len({roots[n] for n in part}) for part in (names[:151], names[200:300], names[300:351])] == [1, 1, 1] and len(set(roots.values())) == 3


def group_rows(sets, few):
    registers = near_dedup.sketches(np.concatenate(sets), np.cumsum([0] + [len(x) for x in sets])[:-1])
    return [{"key": [0, 0, 0], "own": 0, "node": i, "root": i, "few": f, "registers": r.tobytes(), "set": x} for i, (x, f, r) in enumerate(zip(sets, few, registers, strict=True))]


@pytest.mark.parametrize("edited", [0.02, 0.1, 0.25])
def test_rare_shingles_lose_no_link_within_a_group(edited):
    rng = np.random.default_rng(int(100 * edited))
    template = near_dedup.mix(np.arange(1, 200, dtype=np.uint64))
    sets = []
    for i in range(150):
        fresh = near_dedup.mix(np.arange(1000 * (i + 1), 1000 * (i + 1) + rng.integers(1, 60), dtype=np.uint64))
        sets.append(np.unique(np.concatenate([template[rng.random(len(template)) > edited], fresh[: int(rng.random() * len(fresh))]])))
    sets += [x[:n] for x, n in zip(sets, (1, 2, 3, 4, 5, 5), strict=False)]
    few = rng.random(len(sets)) < 0.7
    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if (few[i] or few[j]) and 100 * (n := len(np.intersect1d(a, b))) >= 80 * (len(a) + len(b) - n)]
    found = near_dedup._links_of(group_rows(sets, few), 80).to_pylist()
    assert {(max(r["a"], r["b"]), min(r["a"], r["b"])) for r in found} <= set(similar)

    def pieces(links):
        group = list(range(len(sets)))
        for i, j in links:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(k for k, g in enumerate(group) if g == h) for h in group}

    assert pieces(similar) == pieces((r["a"], r["b"]) for r in found)


def test_pages_of_one_template_do_not_all_meet():
    template, n = np.arange(800, dtype=np.uint64), 1500
    pages = [np.sort(near_dedup.mix(np.concatenate([template, np.arange(1000 * (i + 1), 1000 * (i + 1) + 120, dtype=np.uint64)]))) for i in range(n)]
    before = near_dedup._sharing(pages, 80)
    assert sum(len(before(i)) for i in range(n)) < n
