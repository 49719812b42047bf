"""Conversation repair against a plain search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from corpus_rows import CLASHING, table
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import conversations

SPACE = " \t\n\x0b\f\r"
BEFORE = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[str | None]]:
    """Cost, edits and roles (None: deleted) of turns given as (initial, fault), by uniform-cost search."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, roles = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(roles)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        follows = BEFORE[last]
        heapq.heappush(queue, (cost + 5, audit + "I", i, follows, (*roles, follows)))
        if i == len(turns):
            continue
        initial, fault = turns[i]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, roles))
        if fault in (None, "truncated"):
            extra = 5 if fault else 0
            if initial == follows or (initial == "s" and last == ""):
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, initial, (*roles, initial)))
            heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, follows, (*roles, follows)))


def plain_summary(rows: list[tuple]) -> dict:
    """The expected report of every conversation, from (conv_id, turn, role, text)."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    reports = {}
    for conv_id, turns in found.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            solid = text.rstrip(SPACE)
            faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                          else "truncated" if solid[-1] not in ".!?" else None)
            seen.add((role, text))
        initials = [role[:1] for _, _, role, _ in turns]
        numbers = {turn for known, turn, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, audit, _ = plain_repair(list(zip(initials, faults, strict=True)))
        lines, last, left = [], "", iter(turns)
        for edit in audit:
            turn = None if edit == "I" else next(left)
            if edit == "D":
                continue
            role = turn[2] if edit == "K" else {"u": "user", "a": "assistant"}[BEFORE[last]]
            last = role[0]
            lines.append(f"{role}:{'' if turn is None else turn[3]}")
        reports[conv_id] = (gaps, *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
                            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return reports


def summary(rows) -> dict:
    found = conversations.repair_summary(rows, rows).collect()
    assert len({r.conv_id for r in found}) == len(found)
    return {r.conv_id: tuple(r)[1:] for r in found}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(" sua"), st.sampled_from([None, None, "blank", "duplicate", "truncated"])),
                max_size=14), st.sampled_from([1, 2, 5, 64]))
def test_the_first_of_the_cheapest_repairs_is_found(turns, span):
    codes = bytes(4 * [None, "blank", "duplicate", "truncated"].index(fault) + " sua".index(initial)
                  for initial, fault in turns)
    assert conversations.cheapest_edits(codes, span) == plain_repair(turns)[:2]


def test_repairs_of_odd_and_long_conversations(spark, odd_dir):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "it breaks off", "", " \t\n", None, "Ends with spaces. \x0b", "é.", "Long. " * 50_000]
    rows = [(rng.randrange(12), rng.choice([None, *range(20)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice(texts)) for _ in range(150)]
    rows += [(99, i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(2000)]
    rows += [(None, 5, "user", "No id."), (None, 1, "user", "No id."), (100, None, None, None)]
    made = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    made = made.withColumns({name: F.lit(name) for name in (*CLASHING, "code", "copy", "report", "audit", "known")})
    assert summary(made) == plain_summary(rows)
    given_rows = table(spark, odd_dir, "conversations").select("conv_id", "turn", "role", "text")
    assert summary(given_rows) == plain_summary([tuple(r) for r in given_rows.collect()])


def test_repaired_conversations_are_well_formed_and_stay_so(spark, odd_dir):
    rows = table(spark, odd_dir, "conversations")
    once = conversations.repaired_turns(rows, conversations.conversation_reports(rows)).checkpoint()
    roles = defaultdict(list)
    for r in once.orderBy("conv_id", "place").collect():
        roles[r.conv_id].append(r.role[0])
        assert r.place == len(roles[r.conv_id])
    assert roles and all(re.fullmatch("s?(ua)+", "".join(found)) for found in roles.values())
    solid = once.filter("text != ''").withColumnRenamed("place", "turn")
    whole = solid.groupBy("conv_id").count().join(once.groupBy("conv_id").count(), ["conv_id", "count"], "left_semi")
    again = conversations.conversation_reports(solid.join(whole, "conv_id", "left_semi"))
    assert again.filter("blank + duplicate + illegal > 0 or audit rlike '[IR]'").count() == 0


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert summary(none) == {}
    one = spark.createDataFrame([("only",)], "conv_id string")
    found = conversations.repair_summary(none, one).collect()
    assert [tuple(r) for r in found] == [("only", 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
