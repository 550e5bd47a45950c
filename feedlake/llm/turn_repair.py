"""Cheapest repair of damaged conversations: which turns to keep, give another role, delete or insert.

A repaired conversation has roles s?(ua)+ by their initials, or no turns.  The least cost of repairing
the rest of a conversation depends only on the role before it, so a vector of four costs says all about
a place in it.  Vectors are kept at checkpoints only, one for about as many turns as there are
checkpoints.  The turns between two checkpoints are a row of one letter each:

1. each stretch says how it turns the vector behind it into the one before it,
2. that gives the vectors at all checkpoints, last to first,
3. each stretch works out its own vectors again and walks forward from each role before it,
4. the roles at the checkpoints, first to last, tell which of these walks are taken.

Steps 1 and 3 run on all stretches at once, so that one huge conversation is spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import number_rows, stage

BLANKS = " \t\n\x0b\f\r"

#: Role initials that may be followed, and the state after them: start, after s, after u, after a.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after a turn whose role is free to choose: user, or assistant after a user.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: A turn's letter: its initial as it is, in capitals if the text is cut off, as a digit if the turn must go.
LETTERS = {None: "sua-", "truncated": "SUA_", "blank": "1230", "duplicate": "1230"}
INITIAL = str.maketrans("SUA_1230", "sua-sua-")

NEIGHBOURS = ("su", "ua", "au")

IMPOSSIBLE = 1 << 40
#: A rank behind every turn.
AFTER_ALL = 1 << 62
#: Fewest turns between two checkpoints.
STRETCH = 64


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs when turns may also be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs))
    return costs


AT_END = _with_inserts((0, IMPOSSIBLE, IMPOSSIBLE, 0))


def _edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it."""
    done = [("D", DELETE, state)]
    if letter not in LETTERS["blank"]:
        more = TRUNCATED if letter in LETTERS["truncated"] else 0
        if state in (follows := FOLLOWS.get(letter.translate(INITIAL), {})):
            done.append(("K", more, follows[state]))
        done.append(("R", REROLE + more, NEXT[state]))
    return done


@cache
def _step(letter: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    return _with_inserts(tuple(min(cost + behind[to] for _, cost, to in _edits(letter, state)) for state in range(4)))


def _before(letter: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn from those behind it.  Only their differences matter, and there are few."""
    least = min(behind)
    return tuple(min(IMPOSSIBLE, least + c) for c in _step(letter, tuple(min(IMPOSSIBLE, c - least) for c in behind)))


def stretch_costs(letters: str) -> list[int]:
    """For each state before and each state behind a stretch, the least cost between them (16 numbers)."""
    columns = []
    for state in range(4):
        costs = tuple(0 if s == state else IMPOSSIBLE for s in range(4))
        for letter in reversed(letters):
            costs = _before(letter, costs)
        columns.append(costs)
    return [columns[to][start] for start in range(4) for to in range(4)]


def walks(letters: str, behind: tuple[int, ...]) -> list[tuple[str, int]]:
    """From each state before the stretch: the ASCII-least cheapest edits, each with the state after it, and the last state."""
    costs = [behind]
    for letter in reversed(letters):
        costs.append(_before(letter, costs[-1]))
    costs.reverse()
    out = []
    for state in range(4):
        edits, at = [], 0
        while at < len(letters):
            options = [(e, cost + costs[at + 1][to], to) for e, cost, to in _edits(letters[at], state)]
            options.append(("I", INSERT + costs[at][NEXT[state]], NEXT[state]))
            edit, _, state = min(o for o in options if o[1] == costs[at][state])
            edits.append(f"{edit}{state}")
            at += edit != "I"
        out.append(("".join(edits), state))
    return out


def _checkpoints(costs: list[list[int]]) -> tuple[int, list[list[int]]]:
    """The cost of the whole repair, and the vector behind each stretch."""
    vectors = [AT_END]
    for c in reversed(costs):
        vectors.append(tuple(min(c[4 * start + to] + vectors[-1][to] for to in range(4)) for start in range(4)))
    return vectors[-1][0], [list(v) for v in reversed(vectors[:-1])]


def _ending(state: int) -> str:
    """The edits after the last turn: what has to be inserted for the conversation to end there."""
    edits = ""
    while state not in (0, 3):
        state = NEXT[state]
        edits += f"I{state}"
    return edits


def _each(fields: str, work: Callable) -> tuple[Callable, str]:
    """What ``mapInArrow`` needs to give ``work`` one row after the other and take any number of rows from it."""
    types = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, fields.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                made = [dict(zip(schema.names, r)) for row in b.slice(at, 1000).to_pylist() for r in work(**row)]
                yield pa.RecordBatch.from_pylist(made, schema=schema)

    return run, fields


def _talk() -> Column:
    """The conversation as text, empty for a null id."""
    return F.coalesce(F.col("conv_id").cast("string"), F.lit(""))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with the ``fault`` of each (blank, duplicate, truncated or null), stored.

    Turns go by ``turn`` (nulls first), ties by role and text; null roles and texts are empty.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(_talk().alias("talk"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = number_rows(rows, "talk", "turn", "role", "text")
    end = F.rtrim("text", F.lit(BLANKS))
    said = rows.where(end != "").groupBy("talk", "role", F.sha2("text", 256)).agg(F.min("rank").alias("rank")).select("talk", "rank", F.lit(True).alias("_first"))
    fault = F.when(end == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated")
    return stage(rows.join(said, ["talk", "rank"], "left").withColumn("fault", fault).drop("_first"), "turns")


def _stretches(judged: DataFrame) -> DataFrame:
    """The letters of all turns, a row for each stretch between checkpoints."""
    initial = F.substring("role", 1, 1)
    letter = F.lit(None)
    for fault, (s, u, a, other) in LETTERS.items():
        own = F.when(initial == "s", s).when(initial == "u", u).when(initial == "a", a).otherwise(other)
        letter = F.when(F.col("fault").eqNullSafe(F.lit(fault)), own).otherwise(letter)
    length = F.greatest(F.lit(STRETCH), F.ceil(F.sqrt("size"))).cast("long")
    turns = judged.select("talk", "rank", letter.alias("letter"), (F.floor(F.col("rank") / length) * length).alias("start"))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("rank", "letter"))), lambda r: r.letter)
    return stage(turns.groupBy("talk", "start").agg(F.array_join(letters, "").alias("letters")), "stretches")


def _by_talk(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy("talk").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("parts"))


def turn_edits(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least ``cost`` per conversation with its number of ``illegal`` neighbours, and all edits.

    Edits have the ``rank`` of the turn that they change or stand before, their ``place`` there, the
    ``edit`` (K, R, D or I) and the new ``role`` where there is one.
    """

    def measure(talk, start, letters):
        roles = letters.translate(INITIAL)
        yield talk, start, stretch_costs(letters), sum(a + b not in NEIGHBOURS for a, b in zip(roles, roles[1:])), roles[0] + roles[-1]

    def mark(talk, parts):
        cost, behind = _checkpoints([p["costs"] for p in parts])
        illegal = sum(p["illegal"] for p in parts) + sum(a["ends"][1] + b["ends"][0] not in NEIGHBOURS for a, b in zip(parts, parts[1:]))
        for p, vector in zip(parts, behind):
            yield talk, p["start"], vector, cost, illegal

    def walk(talk, start, letters, behind):
        found = walks(letters, tuple(behind))
        yield talk, start, [w for w, _ in found], [s for _, s in found]

    def choose(talk, parts):
        state = 0
        for p in parts:
            yield talk, p["start"], state, None
            state = p["ends"][state]
        yield talk, AFTER_ALL, 0, _ending(state)

    def spell(talk, start, edits):
        rank, place = start, 0
        for edit, state in zip(edits[::2], edits[1::2]):
            yield talk, rank, place, edit, ROLES[int(state)] if edit in "IR" else None
            rank, place = (rank, place + 1) if edit == "I" else (rank + 1, 0)

    stretches = _stretches(judged)
    measured = stretches.mapInArrow(*_each("talk string, start long, costs array<long>, illegal long, ends string", measure))
    marks = _by_talk(measured, "start", "costs", "illegal", "ends").mapInArrow(*_each("talk string, start long, behind array<long>, cost long, illegal long", mark))
    marks = stage(marks, "checkpoints")
    walked = stretches.join(marks.select("talk", "start", "behind"), ["talk", "start"])
    walked = stage(walked.mapInArrow(*_each("talk string, start long, walks array<string>, ends array<long>", walk)), "walks")
    chosen = _by_talk(walked, "start", "ends").mapInArrow(*_each("talk string, start long, state long, ending string", choose))
    taken = chosen.join(walked.select("talk", "start", "walks"), ["talk", "start"], "left")
    taken = taken.select("talk", "start", F.coalesce("ending", F.get("walks", F.col("state").cast("int"))).alias("edits"))
    edits = taken.mapInArrow(*_each("talk string, rank long, place long, edit string, role string", spell))
    return marks.where("start = 0").select("talk", "cost", "illegal"), stage(edits, "edits")


def edited_turns(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit in order of ``rank`` and ``place``, with the ``role`` and ``text`` after it; drop those with edit D to repair.

    Inserted turns have an empty text; deleted ones show what they were.
    """
    turns = judged.select("talk", "rank", F.col("role").alias("_role"), "text")
    inserted = F.col("edit") == "I"
    return edits.join(turns, ["talk", "rank"], "left").select(
        "talk", "rank", "place", "edit", F.coalesce("role", "_role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text")
    )


def _repair_digests(edited: DataFrame) -> DataFrame:
    """Per conversation all edits as one string and a digest of the repaired turns, read in order without holding them."""
    schema = pa.schema([("talk", pa.string()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, audit, hashed, lines = None, [], None, 0
        for b in batches:
            done = []
            for t, edit, role, text in zip(*(b.column(c).to_pylist() for c in ("talk", "edit", "role", "text"))):
                if t != talk:
                    if talk is not None:
                        done.append((talk, "".join(audit), hashed.hexdigest()))
                    talk, audit, hashed, lines = t, [], hashlib.sha256(), 0
                audit.append(edit)
                if edit != "D":
                    hashed.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                    lines += 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema=schema)
        if talk is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (talk, "".join(audit), hashed.hexdigest())))], schema=schema)

    return edited.repartition("talk").sortWithinPartitions("talk", "rank", "place").mapInArrow(run, "talk string, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every one of the ``conversations`` (``conv_id``), those without turns included.

    A turn counts under its first fault only.  ``gaps`` are turn numbers missing between the lowest and the highest;
    ``audit`` has the edits in order.  A null ``conv_id`` is a conversation of its own.
    """
    judged = judged_turns(turns)
    repairs, edits = turn_edits(judged)
    counts = judged.groupBy("talk").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    found = counts.join(repairs, "talk").join(_repair_digests(edited_turns(judged, edits)), "talk")
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), _talk().alias("talk")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return known.join(found, "talk", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        *(F.coalesce(F.col(c), v).alias(c) for c, v in empty.items()),
    )
