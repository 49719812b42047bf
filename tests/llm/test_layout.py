"""Shards, packed sequences and the whole pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import documents, odd_documents, table
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import jobs, packing, shards


@pytest.fixture(params=["odd rows", "odd table"])
def docs(request, spark, odd_dir):
    return odd_documents(spark) if request.param == "odd rows" else table(spark, odd_dir)


def test_every_document_has_a_place(docs):
    placed = shards.assign_shards(docs, shards=8).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                    for r in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == texts
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_shards_are_even_with_very_many_copies(spark):
    texts = ["the same text again"] * 4000 + [f"text {i} " + "word " * (i % 60) for i in range(6000)]
    size = Counter()
    for r in shards.assign_shards(documents(spark, texts), shards=8).collect():
        size[r.shard] += r.size
    assert len(size) == 8 and max(size.values()) <= 1.03 * min(size.values())


def test_packed_tokens_are_the_documents(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, jobs.vocabulary(), window=1024, keep_ids=True).collect()
    whole = Counter()
    for r in docs.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 1024):
            whole[r.doc_id, start, len(ids), tuple(ids[start:start + 1024])] += 1
    assert Counter((r.doc_id, r.start, r.doc_tokens, tuple(r.ids)) for r in pieces) == whole
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    sequences = defaultdict(list)
    for r in pieces:
        assert r.length == len(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 1024
    tokens = sum(r.length for r in pieces)
    assert len(sequences) * 1024 <= 1.02 * tokens + 1024


def test_ids_are_those_of_the_defined_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(jobs.vocabulary())
    assert encode("a <|endoftext|> b") == [64, 220, 50256, 275]
    for text in ("<|endoftext|>", " <|endoftext|><|endoftext|>\n x", "<|endoftext", " " * 2_000_000 + "word",
                 "a" + " \n\t" * 9_000 + " b \n", "\u3000" * 12_000, " " * 9_999 + "x" + " " * 9_999):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text[:20]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    sequences, offsets = packing.best_fit(np.array(lengths, np.int64), 64)
    rooms: list[int] = []
    for piece in np.argsort(-np.array(lengths, np.int64), kind="stable").tolist():
        fits = [room for room in rooms if room >= lengths[piece]]
        room = 64 - offsets[piece]
        assert room == (min(fits) if fits else 64)
        if fits:
            rooms.remove(room)
        if room > lengths[piece]:
            rooms.append(room - lengths[piece])
    assert len(set(sequences.tolist())) * 64 >= sum(lengths)


def test_no_documents(spark):
    none = documents(spark, [])
    assert shards.assign_shards(none).collect() == []
    assert packing.pack_documents(none, jobs.vocabulary()).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_dir):
    docs = table(spark, odd_dir)
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir).checkpoint()
        assert left.columns == docs.columns, name
        assert 0.8 * n < left.count() <= n, name
        docs, n = left, left.count()
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").distinct().collect()}
    encode = packing.encoder(jobs.vocabulary())
    texts = Counter((r.doc_id, start, tuple(ids[start:start + 1024])) for r in docs.select("doc_id", "text").collect()
                    for ids in [[*encode(r.text or ""), 0]] for start in range(0, len(ids), 1024))
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in pieces.collect()) == texts


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_dir):
    for docs in (odd_documents(spark), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, odd_dir).count() <= 2 * docs.count() + 10
