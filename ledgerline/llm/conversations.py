"""Find what is broken in chat conversations and repair their structure with the cheapest edits.

A conversation is well formed when its roles read: perhaps one system turn,
then user and assistant in turn, ending with the assistant. Every turn is kept,
given the other role, or deleted; missing turns are inserted. Blank and
repeated turns must go, and a turn that breaks off may stay at a price.

The turns and the four roles that can stand before them form a lattice with
integer edit costs. An auction finds shortest paths through it: every place has
a price, the path is extended along an arc whose cost the prices cover, and
where there is none, the price rises and the path draws back by one place. In
the end the prices on the path are exact distances, so the arcs that they cover
(the tight ones) form all cheapest repairs, and the first in alphabetical
order is traced.

Only one small number per turn goes into the search, in spans of 64 turns from
the last to the first. Texts are streamed in order and never held: a
conversation of any length needs one byte of memory per turn.

Defined results: a null role or text counts as one space, so such a text is
blank. Turns with a null number come first. Turns with the same number are ordered by
role, then text. Repeated rows are repeated turns. Conversations with the same
id are one; so are those without an id. Further columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\f\r"
SPAN = 64

#: Edits and what they cost. Keeping a turn that breaks off costs BROKEN more.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5

#: What can stand before a turn, and the role that has to follow there.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The inserts that end a conversation well.
TAILS = ("", "II", "I", "")

#: A turn's code is 4 * fault + role; the roles are those above, with 0 for any other.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = "place long, edit string, role string, text string"


def _arcs(code: int, before: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a turn: (letter, cost, turns passed, what then stands before), in alphabetical order."""
    fault, role = divmod(code, 4)
    follows = FOLLOWS[before]
    arcs = [("D", DELETE, 1, before), ("I", INSERT, 0, follows)]
    if fault in (FINE, TRUNCATED):
        extra = BROKEN if fault == TRUNCATED else 0
        if role == follows or (role == SYSTEM and before == START):
            arcs.append(("K", KEEP + extra, 1, role))
        arcs.append(("R", REROLE + extra, 1, follows))
    return arcs


ARCS = [[_arcs(code, before) for before in range(4)] for code in range(16)]
LEAST = [min(cost for before in range(4) for _, cost, passed, _ in ARCS[code][before] if passed) for code in range(16)]


@lru_cache(1 << 14)
def _prices(codes: bytes, ends: tuple[int, ...]) -> tuple[int, ...]:
    """A price for every place, exact for the four places before the first turn.

    Place ``4 * i + b`` is before turn i with b before it; ``ends`` are the costs from the places after the last turn.
    """
    goal = 4 * len(codes) + 4
    prices = [0] * (goal + 1)
    prices[goal - 4:goal] = [min(ends)] * 4
    for i in range(len(codes) - 1, -1, -1):  # no repair costs less than each turn's cheapest edit
        prices[4 * i:4 * i + 4] = [prices[4 * i + 4] + LEAST[codes[i]]] * 4
    for origin in range(4):
        path = [origin]
        while path[-1] != goal:
            place = path[-1]
            i, before = divmod(place, 4)
            if i == len(codes):
                lowest, onward = ends[before], goal
            else:
                lowest, onward = min((cost + prices[4 * (i + passed) + after], 4 * (i + passed) + after)
                                     for _, cost, passed, after in ARCS[codes[i]][before])
            if prices[place] < lowest:
                prices[place] = lowest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
    return tuple(prices)


@lru_cache(1 << 14)
def _trace(codes: bytes, ends: tuple[int, ...], before: int) -> tuple[str, int]:
    """The first cheapest edits in alphabetical order, and what stands before the next span after them."""
    prices = _prices(codes, ends)
    letters, dead = [], set()
    path = [(before, "")]
    while True:
        place = path[-1][0]
        i, state = divmod(place, 4)
        if i == len(codes):
            if ends[state] == prices[place]:
                return "".join(letter for _, letter in path), state
            tight = None
        else:
            tight = next(((4 * (i + passed) + after, letter) for letter, cost, passed, after in ARCS[codes[i]][state]
                          if 4 * (i + passed) + after not in dead
                          and prices[place] == cost + prices[4 * (i + passed) + after]), None)
        if tight is None:  # the prices here are too low: no cheapest repair leads on
            dead.add(place)
            path.pop()
        else:
            path.append(tight)


def cheapest_edits(codes: bytes, span: int = SPAN) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits: K(eep), R(erole), D(elete) or I(nsert), in order."""
    parts = [codes[i:i + span] for i in range(0, len(codes), span)]
    ends, paid, exits = tuple(INSERT * len(tail) for tail in TAILS), 0, []
    for part in reversed(parts):
        least = min(ends)
        exits.append(tuple(end - least for end in ends))
        paid += least
        ends = _prices(part, exits[-1])[:4]
    state, edits = START, []
    for part, left in zip(parts, reversed(exits), strict=True):
        letters, state = _trace(part, left, state)
        edits.append(letters)
    return paid + ends[START], "".join(edits) + TAILS[state]


@lru_cache(1 << 14)
def _short_report(codes: bytes) -> tuple:
    turns = np.frombuffer(codes, np.uint8)
    faults = np.bincount(turns // 4, minlength=4).tolist()
    pairs = np.bincount(turns[:-1] % 4 * 4 + turns[1:] % 4, minlength=16)
    legal = sum(int(pairs[4 * a + b]) for a, b in LEGAL)
    return *faults[1:], len(codes) - 1 - legal, *cheapest_edits(codes)


def _report(codes: bytes) -> tuple:
    """Counts of blank, repeated and broken-off turns and of misplaced roles, then cost and edits."""
    return _short_report(codes) if len(codes) <= SPAN else _short_report.__wrapped__(codes)


def _runs(ids: pa.Array) -> list[int]:
    """Where a new id begins in a sorted column, and its length at the end; null is an id too."""
    known = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(np.diff(known)) + 1).tolist(), len(ids)]


def _read_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation from its turns' numbers and codes, in order."""
    known, codes, gaps, last = None, bytearray(), 0, None
    for batch in batches:
        if not len(batch):
            continue
        ids, turns, found = (batch.column(name) for name in ("conv_id", "turn", "code"))
        numbers, dated = turns.fill_null(0).to_numpy(), turns.is_valid().to_numpy(zero_copy_only=False)
        found = found.to_numpy().astype(np.uint8).tobytes()
        edges, done = _runs(ids), []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            conversation = ids[a].as_py()
            if codes and conversation != known:
                done.append((known, gaps, *_report(bytes(codes))))
                codes, gaps, last = bytearray(), 0, None
            known = conversation
            codes += found[a:b]
            steps = numbers[a:b][dated[a:b]]
            if len(steps):
                steps = np.concatenate([[steps[0] if last is None else last], steps])
                gaps += int(np.maximum(np.diff(steps) - 1, 0).sum())
                last = steps[-1]
        if done:
            yield _table(done, ids.type)
    if codes:
        yield _table([(known, gaps, *_report(bytes(codes)))], ids.type)


def _table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    return pa.record_batch([columns[0].cast(id_type), *columns[1:]], ["conv_id", *COUNTS, "audit"])


def _plain(rows: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def _code(repeated: Column) -> Column:
    """The code of a turn; its first fault counts."""
    solid = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(solid == "", BLANK).when(repeated, DUPLICATE)
             .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return (4 * fault + role).cast("int").alias("code")


def conversation_reports(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of the cheapest repair and that repair's edits.

    ``rows`` has conv_id, turn, role and text. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles do not follow each other.
    ``audit`` has one letter per edit, in order. No rows give no report.
    """
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = (_plain(rows).repartition("conv_id").withColumn("copy", F.row_number().over(copies))
             .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
             .select("conv_id", "turn", _code(F.col("copy") > 1)))
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(name, T.LongType()) for name in COUNTS],
                           T.StructField("audit", T.StringType())])
    return turns.mapInArrow(_read_codes, schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per conversation (its report, None), then (its id, turn) for every turn of the repaired conversation."""
    known = edits = place = None
    state = START

    def inserted() -> Iterator[tuple]:
        nonlocal state
        while edits and edits[-1] == "I":
            edits.pop()
            state = FOLLOWS[state]
            yield known, (next(place), "I", NAMES[state], "")

    for batch in batches:
        for row in batch.to_pylist():
            if row["report"] is not None:
                if edits:
                    yield from inserted()
                known, edits, state, place = row["conv_id"], list(reversed(row["report"]["audit"])), START, count(1)
                yield {"conv_id": known, **row["report"]}, None
                continue
            yield from inserted()
            edit = edits.pop()
            if edit == "D":
                continue
            if edit == "K":
                role = row["role"]
                state = next(s for s, name in NAMES.items() if name[0] == role[0])
            else:
                state = FOLLOWS[state]
                role = NAMES[state]
            yield known, (next(place), edit, role, row["text"])
    if edits:
        yield from inserted()


def _in_order(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Every conversation's report, followed by its turns in order."""
    report = reports.select("conv_id", F.struct(*COUNTS, "audit").alias("report"))
    together = _plain(rows).unionByName(report, allowMissingColumns=True)
    return (together.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("report").isNull(), F.asc_nulls_first("turn"), "role", "text"))


def repaired_turns(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 1), edit, role and text.

    ``reports`` are those of the same rows. Inserted turns have an empty text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["conv_id", "place", "edit", "role", "text"], []
        for conversation, turn in _edited(batches):
            if turn is not None:
                held.append((conversation, *turn))
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in held])
                held = []
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in held])

    schema = T.StructType([rows.schema["conv_id"], *T._parse_datatype_string(TURNS).fields])
    return _in_order(rows, reports).mapInArrow(write, schema)


def repaired_digests(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The reports with ``repaired_sha256``, over the repaired turns as ``role:text`` lines.

    A report without turns has the digest of an empty text.
    """
    names = reports.columns

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, report, lines, first = [], None, None, True
        for found, turn in _edited(batches):
            if turn is None:
                if report is not None:
                    done.append(report | {"repaired_sha256": lines.hexdigest()})
                report, lines, first = found, hashlib.sha256(), True
            else:
                lines.update(f"{'' if first else chr(10)}{turn[2]}:{turn[3]}".encode())
                first = False
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done).select([*names, "repaired_sha256"])
                done = []
        if report is not None:
            done.append(report | {"repaired_sha256": lines.hexdigest()})
            yield pa.RecordBatch.from_pylist(done).select([*names, "repaired_sha256"])

    schema = T.StructType([*reports.schema.fields, T.StructField("repaired_sha256", T.StringType())])
    return _in_order(rows, reports).mapInArrow(digest, schema)


def repair_summary(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report and digest of every id in ``conversations``; those without rows have zeros and an empty repair."""
    zeros = {name: 0 for name in COUNTS} | {"audit": ""}
    everyone = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "known")
    reports = (everyone.join(conversation_reports(rows), F.col("known").eqNullSafe(F.col("conv_id")), "left")
               .select(F.col("known").alias("conv_id"), *COUNTS, "audit").fillna(zeros))
    return repaired_digests(rows, reports)
