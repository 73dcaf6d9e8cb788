"""Repair damaged conversations with the fewest edits, however long they are.

A sound conversation has an optional system message and then user and assistant
in turns. The cheapest edits follow from a Viterbi pass from the last message to
the first, which keeps one cost for each state a conversation can be in. A
conversation that several tasks hold is solved in pieces, all at once: each piece
starts from a guess at the costs behind it. Pieces whose guess was wrong run again,
until all guesses agree with their successors but for a constant, which never
changes a decision. With all costs in place, a pass from the front picks the edits.

Messages are told apart by turn, role and a 64-bit hash of their text; texts
themselves move only when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Costs of a deletion, of an insertion or a changed role, and of keeping a truncated message.
DELETE, CHANGE, TRUNCATED = 3, 2, 1
#: States: nothing yet, after a system message, after a user's, after an assistant's. An inserted or
#: changed message leads from each to the next, a kept one where its role allows.
NEXT = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {2: "user", 3: "assistant"}
#: Insertions that end a conversation from each state, and what they cost.
ENDING = (0, 2, 1, 0)
END = tuple(CHANGE * n for n in ENDING)
WHITE = " \t\n\x0b\x0c\r"

ORDER = ("conv_id", "turn", "role", "opening", "key")


def _choices(role: str, fault: str, state: int, after: tuple[int, ...]) -> dict[str, tuple[int, int]]:
    """Cost to the end and next state for each edit of a message: delete, keep or give another role."""
    options = {"D": (DELETE + after[state], state)}
    if fault not in ("blank", "duplicate"):
        own = TRUNCATED if fault else 0
        if (state, role) in KEPT:
            options["K"] = own + after[KEPT[state, role]], KEPT[state, role]
        options["R"] = CHANGE + own + after[NEXT[state]], NEXT[state]
    return options


@cache
def costs_before(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from before a message to the end, from those after it, less the smallest."""
    costs = _costs(role, fault, after)
    return tuple(c - min(costs) for c in costs)


def _costs(role: str, fault: str, after: tuple[int, ...]) -> list[int]:
    costs = [min(c for c, _ in _choices(role, fault, state, after).values()) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], CHANGE + costs[NEXT[state]]) for state in range(4)]
    return costs


@cache
def edits_at(role: str, fault: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first cheapest edits in order of their initials, insertions before the message included, and the next state."""
    costs, letters = _costs(role, fault, after), ""
    while True:
        options = _choices(role, fault, state, after)
        if options["D"][0] == costs[state]:
            return letters + "D", state
        if CHANGE + costs[NEXT[state]] == costs[state]:
            letters, state = letters + "I", NEXT[state]
            continue
        letter = "K" if options.get("K", (-1,))[0] == costs[state] else "R"
        return letters + letter, options[letter][1]


def _trace(messages: list[tuple[str, str]], end: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[int, ...]]]:
    """Costs before a piece, and after each of its messages."""
    after = []
    for role, fault in reversed(messages):
        after.append(end)
        end = costs_before(role, fault, end)
    return end, after[::-1]


def _messages(rows: DataFrame) -> DataFrame:
    """Messages with what orders and identifies them; null role and text count as empty."""
    text = F.coalesce("text", F.lit(""))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.left(text, F.lit(24)).alias("opening"),
                       F.xxhash64(text).alias("key"), text.alias("text"))


def _with_faults(messages: DataFrame) -> DataFrame:
    """Distinct messages with their number of ``copies`` and the ``fault`` of the first."""
    visible = F.rtrim("text", F.lit(WHITE))
    own = F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    distinct = stored(messages.withColumn("own", own).groupBy(*ORDER, "own").agg(F.count("*").alias("copies")), "distinct-messages")
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = distinct.groupBy("conv_id", "role", "key").agg(F.min(turn)["turn"].alias("turn")).select(*(F.col(c).alias(f"first_{c}") for c in ("conv_id", "turn", "role", "key")))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("conv_id", "turn", "role", "key")]
    fault = F.when(F.col("own") == "blank", "blank").when(F.col("first_key").isNull(), "duplicate").otherwise(F.col("own"))
    return distinct.join(first, same, "left").select(*ORDER, "copies", fault.alias("fault"))


def _sorted(rows: DataFrame) -> DataFrame:
    """Rows of all conversations in one order over all tasks; a long conversation takes several tasks."""
    keys = [F.col(c).asc_nulls_first() for c in ORDER]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys, *(["kind"] if "kind" in rows.columns else []))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The messages of one conversation in one part at a time."""
    piece: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if piece and (row["part"], row["conv_id"]) != (piece[0]["part"], piece[0]["conv_id"]):
                yield piece
                piece = []
            piece.append(row)
    if piece:
        yield piece


def _initials(piece: list[dict]) -> list[tuple[str, str]]:
    return [(m["role"][:1], m["fault"]) for m in piece]


def _border_costs(plan: DataFrame) -> DataFrame:
    """``part, conv_id, end, entry, last`` for each piece of the conversations that several parts hold.

    ``end`` has the costs behind the piece and ``entry`` its first state. The
    driver sees at most two pieces per part, that is, per task that sorted.
    """
    spark, conv = plan.sparkSession, plan.schema["conv_id"].dataType.simpleString()
    edges = plan.groupBy("part").agg(F.min_by("conv_id", "place").alias("first"), F.max_by("conv_id", "place").alias("last")).orderBy("part").collect()
    chains, chain = [], None
    for left, right in pairwise(edges):
        if left["last"] != right["first"]:
            chain = None
            continue
        if chain is None:
            chain = [(left.part, left["last"])]
            chains.append(chain)
        chain.append((right.part, right["first"]))
        if right["first"] != right["last"]:
            chain = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            messages, end = _initials(piece), tuple(piece[0]["end"])
            begin, after = _trace(messages, end)
            states = [0, 1, 2, 3]
            for (role, fault), costs in zip(messages, after, strict=True):
                states = [edits_at(role, fault, s, costs)[1] for s in states]
            yield pa.RecordBatch.from_pylist([{"piece": piece[0]["piece"], "begin": begin, "exits": states}], pa.schema(
                [("piece", pa.int32()), ("begin", pa.list_(pa.int32())), ("exits", pa.list_(pa.int32()))]))

    solved: dict[tuple, tuple] = {}
    while True:
        ends, wanted = {}, []
        for chain in chains:
            end = END
            for piece in reversed(chain):
                ends[piece] = end
                if (piece, end) in solved:
                    end = solved[piece, end][0]
                else:  # Until it has run, a piece is taken to leave the costs as they are.
                    wanted.append((piece, end))
        if not wanted:
            break
        guesses = spark.createDataFrame([(*piece, i, list(end)) for i, (piece, end) in enumerate(wanted)], f"part long, own {conv}, piece int, end array<int>")
        rows = plan.join(F.broadcast(guesses), "part").where(F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
        for row in rows.repartition("part").sortWithinPartitions("place").mapInArrow(run, "piece int, begin array<int>, exits array<int>").collect():
            solved[wanted[row.piece]] = tuple(row.begin), row.exits
    borders = []
    for chain in chains:
        state = 0
        for piece in chain:
            borders.append((*piece, list(ends[piece]), state, piece is chain[-1]))
            state = solved[piece, ends[piece]][1][state]
    return spark.createDataFrame(borders, f"own_part long, own {conv}, end array<int>, entry int, last boolean")


def plan_edits(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct message of ``rows``, without texts.

    Adds to what identifies a message its ``copies`` and ``fault``, the ``state``
    before it, the ``edits`` that lead over it and the insertions ``behind`` it.
    """
    place = _sorted(_with_faults(_messages(rows))).withColumn("place", F.monotonically_increasing_id())
    plan = stored(place.withColumn("part", F.shiftright("place", 33)), "ordered-messages")
    borders = F.broadcast(_border_costs(plan))
    fields = [f for f in plan.schema.fields if f.name in (*ORDER, "copies", "fault")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", state int, edits string, behind int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            messages = _initials(piece)
            _, after = _trace(messages, tuple(piece[0]["end"] or END))
            state = piece[0]["entry"] or 0
            for row, (role, fault), costs in zip(piece, messages, after, strict=True):
                row["state"], row["behind"] = state, 0
                row["edits"], state = edits_at(role, fault, state, costs)
            if piece[0]["last"] is not False:
                piece[-1]["behind"] = ENDING[state]
            names = [*(f.name for f in fields), "state", "edits", "behind"]
            yield pa.RecordBatch.from_pylist([{n: row[n] for n in names} for row in piece], types)

    types = pa.schema([(f.name, pa.string() if f.dataType.simpleString() == "string" else pa.int64()) for f in fields]
                      + [("state", pa.int32()), ("edits", pa.string()), ("behind", pa.int32())])
    here = (F.col("part") == F.col("own_part")) & F.col("conv_id").eqNullSafe(F.col("own"))
    return plan.join(borders, here, "left").drop("own_part", "own").repartition("part").sortWithinPartitions("place").mapInArrow(run, schema)


def repair(rows: DataFrame) -> DataFrame:
    """Every message of ``rows`` (``conv_id, turn, role, text``) and every inserted one, with its edit.

    Messages stand by turn, null first, then by role and text. ``fault`` is
    ``blank`` without visible text, ``duplicate`` if role and text came before in
    the conversation, ``truncated`` without a final ``.``, ``!`` or ``?``, or
    empty. ``edit`` is K (kept), R (other role), D (deleted; always if blank or
    duplicate) or I (inserted without text), ``cost`` what it costs. ``new_role``
    and ``new_text`` hold the message after the edit, null if deleted. ``place``
    orders the result. Ids and turns are integers; null is a value of its own, and
    null role or text counts as empty. No rows give no rows.
    """
    plan = stored(plan_edits(rows), "conversation-edits")
    extra = [f for f in plan.schema.fields if f.name not in ORDER]
    texts = _messages(rows).select(*ORDER, "text", F.lit(1).alias("kind"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in extra))
    both = texts.unionByName(plan.withColumns({"text": F.lit(""), "kind": F.lit(0)}))
    types = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()), ("edit", pa.string()),
                       ("cost", pa.int64()), ("new_role", pa.string()), ("new_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, copy, state = {}, 0, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["kind"] == 0:  # What to do with the messages that follow, all alike.
                    step, copy, state = row, 0, row["state"]
                    continue
                conv, copy = row["conv_id"], copy + 1
                fault, role = step["fault"] if copy == 1 or step["fault"] == "blank" else "duplicate", row["role"]
                for edit in (step["edits"] if copy == 1 else "D") + ("I" * step["behind"] if copy == step["copies"] else ""):
                    if edit != "D":
                        state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
                    if edit == "I":
                        out.append((conv, None, None, None, "I", CHANGE, ROLES[state], ""))
                    elif edit == "D":
                        out.append((conv, row["turn"], role, fault, "D", DELETE, None, None))
                    else:
                        cost = (CHANGE if edit == "R" else 0) + (TRUNCATED if fault else 0)
                        out.append((conv, row["turn"], role, fault, edit, cost, ROLES[state] if edit == "R" else role, row["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.types)] if out else [pa.array([], t) for t in types.types], schema=types)

    schema = "conv_id long, turn long, role string, fault string, edit string, cost long, new_role string, new_text string"
    return _sorted(both).mapInArrow(run, schema).withColumn("place", F.monotonically_increasing_id())


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: its faults, the cost and initials of the edits, and a digest.

    ``gaps`` counts the missing turns between the first and the last, ``illegal``
    the adjacent messages whose roles may not follow each other.
    ``repaired_sha256`` covers ``role:text`` of the repaired messages, one a line.
    A digest needs its messages in order, so they pass one task, one at a time.
    """
    types = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, own = None, None

        def result() -> pa.RecordBatch:
            gaps = own["last"] - own["first"] + 1 - own["turns"] if own["turns"] else 0
            values = [conv, gaps, *(own[n] for n in ("blank", "duplicate", "truncated", "illegal", "cost")), own["audit"].decode(), own["digest"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.types)], schema=types)

        for batch in batches:
            for row in batch.to_pylist():
                if own is None or row["conv_id"] != conv:
                    if own is not None:
                        yield result()
                    conv = row["conv_id"]
                    own = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
                    own |= {"first": None, "last": None, "role": None, "audit": bytearray(), "digest": hashlib.sha256(), "begun": False}
                own["audit"] += row["edit"].encode()
                own["cost"] += row["cost"]
                if row["edit"] != "I":
                    if row["fault"]:
                        own[row["fault"]] += 1
                    initial, turn = row["role"][:1], row["turn"]
                    own["illegal"] += own["role"] is not None and own["role"] + initial not in ("su", "ua", "au")
                    own["role"] = initial
                    if turn is not None and turn != own["last"]:
                        own["turns"] += 1
                        own["first"], own["last"] = turn if own["first"] is None else own["first"], turn
                if row["new_role"] is not None:
                    own["digest"].update(("\n" if own["begun"] else "").encode() + f"{row['new_role']}:{row['new_text']}".encode())
                    own["begun"] = True
        if own is not None:
            yield result()

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    columns = [c for c in repaired.columns if c != "place"]
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(columns).mapInArrow(run, schema)
