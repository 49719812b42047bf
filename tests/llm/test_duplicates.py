"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import documents, odd_documents, rows_of, table
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import exact_duplicates, near_duplicates, repeated_passages
from ledgerline.llm.suffixes import suffix_array

LATE = 1 << 62


@pytest.fixture(params=["odd rows", "odd table"])
def docs(request, spark, odd_dir):
    return odd_documents(spark) if request.param == "odd rows" else table(spark, odd_dir)


def normalised(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(docs):
    rows = [(r.doc_id, normalised(r.text)) for r in docs.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(LATE if doc_id is None else doc_id)
    want = Counter((doc_id, min(groups[text]), len(groups[text])) for doc_id, text in rows)
    found = exact_duplicates.duplicate_groups(docs, frequent=3).collect()
    assert Counter((r.doc_id, LATE if r.keep_id is None else r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_one_copy_stays_with_all_its_columns(docs):
    left = exact_duplicates.drop_copies(docs, frequent=3)
    assert left.columns == docs.columns
    texts = [normalised(r.text) for r in left.select("text").collect()]
    assert Counter(texts) == Counter({normalised(r.text) for r in docs.select("text").collect()})


def shingles(text: str | None) -> frozenset:
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", small)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def near_groups(rows: list[tuple]) -> dict[int, int]:
    """Smallest id reachable from each row, by comparing all pairs that share a shingle."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, found in enumerate(sets):
        shared = Counter(j for s in found for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(found) + len(sets[j]) - n):
                parent[root(i)] = root(j)
        for s in found:
            holders[s].append(i)
    smallest = defaultdict(lambda: LATE)
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(smallest[root(i)], LATE if doc_id is None else doc_id)
    return {i: smallest[root(i)] for i in range(len(rows))}


def test_near_groups(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    groups = near_groups(rows)
    want = Counter((doc_id, len(shingles(text)), groups[i]) for i, (doc_id, text) in enumerate(rows))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, LATE if r.component_id is None else r.component_id) for r in found) == want


def test_many_variants_of_one_text_are_one_group(spark):
    """Each variant differs from the common text in two places of its own, so variants differ more among themselves."""
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words)]
    for i in range(150):
        own = list(words)
        own[(7 * i) % 60], own[60 + (11 * i) % 60] = f"a{i}", f"b{i}"
        texts.append(" ".join(own))
    rows = list(enumerate(texts))
    want = near_groups(rows)
    found = near_duplicates.near_duplicate_groups(documents(spark, texts, list(range(len(texts)))))
    assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_one_near_copy_stays_with_all_its_columns(spark):
    base = " ".join(f"w{i}" for i in range(80))
    docs = documents(spark, [base, base + " more", "something else", None], [3, 2, 1, None])
    left = near_duplicates.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert rows_of(left.select("doc_id")) == [(1,), (2,), (None,)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=400))
def test_suffixes_are_in_order(symbols):
    s = np.array([*symbols, 0], np.uint16)
    whole = s.tolist()
    assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: whole[i:])


def passages_left(rows: list[tuple], length: int = 50) -> Counter:
    first: dict[bytes, int] = {}
    texts = [(doc_id, LATE if doc_id is None else doc_id, (text or "").encode()) for doc_id, text in rows]
    for _, order, text in texts:
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            first[part] = min(order, first.get(part, LATE))
    found = Counter()
    for doc_id, order, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < order:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        found[doc_id, len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone, strict=True) if not x)] += 1
    return found


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 2])
def test_passages_of_earlier_documents_are_removed(docs, crowded):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = repeated_passages.without_repeats(docs, crowded=crowded).withColumn("kept", F.col("kept").cast("binary")).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == passages_left(rows)


def test_a_passage_of_fifty_bytes_is_the_shortest(spark):
    passage = "".join(chr(97 + (i * i) % 26) for i in range(50))
    texts = [f"first {passage} end", f"another {passage}?", f"a third {passage[:49]}#", passage]
    rows = list(enumerate(texts))
    found = repeated_passages.without_repeats(documents(spark, texts, [0, 1, 2, 3])).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == passages_left(rows)
    assert {r.doc_id: r.n_removed for r in found}[3] == 50


def test_surroundings_of_a_common_line_are_spread_over_shards(spark):
    letters = np.random.default_rng(1).integers(97, 123, (2000, 80)).astype(np.uint8)
    texts = [f"{a[:40].tobytes().decode()} a line of forty bytes that many texts do share {a[40:].tobytes().decode()}" for a in letters]
    blocks = documents(spark, texts).select("doc_id", "text").mapInArrow(
        repeated_passages._blocks, "ids array<bigint>, lengths array<bigint>, texts binary")
    anchors = repeated_passages.repeated_anchors(blocks, 20, crowded=20)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    dealt = repeated_passages._deal(data, np.arange(2000), np.array([len(t) for t in texts]), anchors, 16)
    load = np.bincount(dealt.shard, dealt.sizes + 17, minlength=16)
    assert len(dealt.first) > 2000 and load.max() < 1.5 * load.mean()


@pytest.mark.parametrize("operator", [exact_duplicates.duplicate_groups, exact_duplicates.drop_copies,
                                      near_duplicates.near_duplicate_groups, near_duplicates.drop_near_copies,
                                      repeated_passages.without_repeats])
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).collect() == []
