"""Conversation repair against a plain search over all edits. All chats here are made up for the tests."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby

import pytest
from salesmart.llm import conversation_repair
from salesmart.llm.conversation_repair import repair, summarize

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(rows):
    """Gaps, faults, cost, audit and digest of one conversation's (turn, role, text) rows, by trying all edits."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, state, inserted=0):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if inserted < 2:
            cost, audit, said = best(i, follows[state], inserted + 1)
            options.append((cost + 2, "I" + audit, (names[follows[state]] + ":", *said)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, said = best(i + 1, state)
            options.append((cost + 3, "D" + audit, said))
            if faults[i] not in ("blank", "duplicate"):
                own = faults[i] == "truncated"
                cost, audit, said = best(i + 1, follows[state])
                options.append((cost + 2 + own, "R" + audit, (f"{names[follows[state]]}:{text}", *said)))
                if role[:1] == follows[state] or (role[:1], state) == ("s", ""):
                    cost, audit, said = best(i + 1, role[:1])
                    options.append((cost + own, "K" + audit, (f"{role}:{text}", *said)))
        return min(options) if options else (10**9, "", ())

    for i in range(len(rows), 0, -200):  # Keeps the recursion shallow.
        for state in follows:
            best(i, state)
    cost, audit, said = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


def conversation(rng, conv, length):
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * length
    rows = []
    for turn, role in enumerate(roles[:length]):
        if rng.random() < 0.25:
            role = rng.choice(["user", "assistant", "system", "tool", "", None])
        text = rng.choice([f"Say {turn}.", f"Say {turn}.", f"Say {turn}! \n", f"Broken off {turn}", "Same again.", "", " \t", None])
        rows += [(conv, rng.choice([turn, turn, turn, turn + 5, None]), role, text)] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def compare(spark, rows):
    frame = spark.createDataFrame([(*r, "passed by") for r in rows], SCHEMA + ", edits string").repartition(4)
    got = sorted((tuple(r) for r in summarize(repair(frame)).collect()), key=str)
    key = lambda r: str(r[0])
    expected = [(c[0][0], *searched([r[1:] for r in c])) for c in (list(g) for _, g in groupby(sorted(rows, key=key), key))]
    assert got == sorted(expected, key=str)


def test_short_conversations(spark):
    rng = random.Random(1)
    compare(spark, [r for conv in [None, *range(300)] for r in conversation(rng, conv, rng.randrange(1, 9))])


@pytest.fixture()
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_conversations_held_by_many_tasks(spark, many_parts, monkeypatch):
    rng = random.Random(2)
    rows = conversation(rng, 1, 400) + conversation(rng, 2, 6) + conversation(rng, 3, 300)
    # Costs never settle where one role repeats, or where every message is a copy.
    rows += [(4, i, "user", f"Word {i}.") for i in range(301)] + [(5, i, "user", "Copy.") for i in range(300)]
    chains = []
    run = conversation_repair._border_costs
    monkeypatch.setattr(conversation_repair, "_border_costs", lambda plan: chains.append(run(plan)) or chains[-1])
    compare(spark, rows)
    assert chains[0].count() > 8


def test_edits_of_one_conversation(spark):
    rows = [(7, 0, "user", "Hello."), (7, 1, "user", "Anyone?"), (7, 2, "assistant", "Yes"), (7, 2, "assistant", "Yes")]
    got = [(r.edit, r.fault, r.cost, r.new_role, r.new_text) for r in repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()]
    assert got == [("K", "", 0, "user", "Hello."), ("I", None, 2, "assistant", ""), ("K", "", 0, "user", "Anyone?"), ("K", "truncated", 1, "assistant", "Yes"), ("D", "duplicate", 3, None, None)]


def test_no_conversations(spark):
    assert summarize(repair(spark.createDataFrame([], SCHEMA))).collect() == []
