"""Secrets in texts, found through an inverted index of trigrams.

Most rules have strings that every match must hold. From each rule's pattern a
Boolean query over three-letter strings is derived: all trigrams of one of the
possible strings, for each such place in the pattern. Each batch of texts is
indexed by those trigrams, the postings are intersected and united as the
query says, and only the texts that remain are matched against the pattern.
Rules without such strings read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm import hashing

#: Possible strings at one place of a pattern that are followed; more count as anything.
MOST_STRINGS = 32


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII

    @cached_property
    def query(self) -> list[list[set[int]]]:
        """Every clause must hold; a clause holds if all trigrams of one of its sets stand in the text."""
        return trigram_query(self.pattern, self.flags)


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_host", r"xox[abprs]-[A-Za-z0-9-]+", 20),
)


def _code(text: str) -> int:
    a, b, c = text.lower().encode()
    return a << 16 | b << 8 | c


def trigram_query(pattern: str, flags: int = 0) -> list[list[set[int]]]:
    """The trigrams, in lower case, that a text must hold to match the pattern."""
    clauses: list[list[set[int]]] = []

    def close(strings: set[str]) -> set[str]:
        if strings and all(len(s) >= 3 and s.isascii() for s in strings):
            clauses.append([{_code(s[i:i + 3]) for i in range(len(s) - 2)} for s in sorted(strings)])
        return {""}

    def choices(op, value) -> set[str] | None:
        """The strings that one part of the pattern can match, if they are few."""
        if op is ops.LITERAL:
            return {chr(value)}
        if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            return {chr(v) for _, v in value}
        if op is ops.SUBPATTERN:
            return joined(value[-1])
        if op is ops.BRANCH:
            found = [joined(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if op is ops.MAX_REPEAT and value[:2] == (0, 1) and (once := joined(value[2])) is not None:
            return once | {""}
        return None

    def joined(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            more = choices(*part)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for part in parser.parse(pattern, flags):
        more = choices(*part)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            strings = close(strings)
            more = more or {""}
        strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


def _postings(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> dict[int, set[int]]:
    """Rows that hold each of the wanted trigrams."""
    data = hashing.lower(data[offsets[0]:offsets[-1]]).astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    listed = np.zeros(1 << 24, bool)
    listed[wanted] = True
    places = np.flatnonzero(listed[codes])
    rows = np.searchsorted(offsets - offsets[0], places, "right") - 1
    pairs = np.unique(codes[places].astype(np.int64) << 32 | rows)
    found: dict[int, set[int]] = {int(code): set() for code in wanted}
    for code, row in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
        found[code].add(row)
    return found


def find_spans(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> Iterator[list[tuple[str, int, int]]]:
    """Per text the ``(kind, start, end)`` of its secrets, by start and then by the order of the rules."""
    data, offsets = hashing.utf8(texts)
    wanted = np.array(sorted({code for rule in rules for clause in rule.query for s in clause for code in s}), int)
    patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
    for first, last in hashing.blocks(offsets):
        postings = _postings(data, offsets[first:last + 1], wanted)
        everything = set(range(last - first))
        likely = [everything.intersection(*(set().union(*(set.intersection(*(postings[t] for t in one))
                                                          for one in clause)) for clause in rule.query))
                  for rule in rules]
        for row in range(last - first):
            text, spans = texts[first + row].as_py() or "", []
            for order, (rule, pattern) in enumerate(zip(rules, patterns, strict=True)):
                if row in likely[order]:
                    spans += [(m.start(), order, m.end()) for m in pattern.finditer(text)
                              if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield [(rules[order].kind, start, end) for start, order, end in sorted(spans)]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``array<struct<kind, start, end>>``: secrets of a text in code points, the end exclusive.

    Matches of one rule do not overlap; those of different rules may. Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = find_spans(pa.array(texts, pa.string(), from_pandas=True), rules)
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], dtype=object)

    return spans(text)
