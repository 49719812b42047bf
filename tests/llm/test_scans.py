"""Licence notices, secrets, benchmark items, toxicity and languages."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, odd_documents, rows_of, table
from pyspark.sql import functions as F

from ledgerline.llm import contamination, jobs, language, licenses, secrets, toxicity

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(params=["odd rows", "odd table"])
def docs(request, spark, odd_dir):
    return odd_documents(spark) if request.param == "odd rows" else table(spark, odd_dir)


def licence_rows(rows: list[tuple]) -> Counter:
    found = Counter()
    for doc_id, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        found[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
              ",".join(sorted({label for _, label in places}))] += 1
    return found


def test_licence_phrases(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = licenses.license_summary(docs).collect()
    assert Counter(tuple(r[:6]) for r in found) == licence_rows(rows)
    for r in found:
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_licence_notices_bear_small_changes_outside_the_key_phrase(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    texts = [grant + "software", grant.replace("obtaining", "receiving") + "software", grant.replace("free", "for a fee"),
             "see the GNU General Public License; Under the MIT-License, under the MIT license", "Apache License version 2",
             "available under the terms of the Mozilla Public License"]
    found = {r.doc_id: (r.labels, r.n_base) for r in licenses.license_summary(documents(spark, texts)).collect()}
    assert found == {1: ("mit", 0), 2: ("mit", 0), 3: ("", 0), 4: ("gpl,mit", 2), 5: ("apache-2", 1),
                     6: ("mpl", 0)}


NOTICES = {
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License": "cc-by-nc",
    "a Creative Commons Attribution 3.0 licence, https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by,cc-by-nc-sa",
    "Creative Commons Attribution-Non-Commercial-Share Alike": "cc-by-nc-sa",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 3 of the License, or (at your option) any later version.": "gpl-3",
    "GNU General Public License version 2, and the GNU General Public License": "gpl,gpl-2",
    "may not use this licence; a plain text about software and its terms": "",
}


def test_longer_notices_win(spark):
    found = {r.doc_id: r.labels for r in licenses.license_summary(documents(spark, [*NOTICES])).collect()}
    assert found == dict(enumerate(NOTICES.values(), 1))


def plain_labels(text: str) -> str:
    """Labels by trying every notice at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for notice in licenses.PHRASES + licenses.NOTICES:
        whole, key = notice.words.split(), (notice.key or notice.words).split()
        at = " ".join(whole).split(" ".join(key))[0].count(" ")
        for i in range(len(words) - len(key) + 1):
            if words[i:i + len(key)] == key:
                same = sum(0 <= i - at + j < len(words) and words[i - at + j] == w for j, w in enumerate(whole))
                if same >= 0.75 * len(whole):
                    found.append((i, i + len(key), notice))
    return ",".join(sorted({n.label for a, b, n in found if n.phrase or not any(
        c <= a and b <= d and d - c > b - a and m.label != n.label for c, d, m in found)}))


def test_notices_equal_a_comparison_at_every_place(spark, docs):
    rng = np.random.default_rng(5)
    texts = [*NOTICES]
    for notice in licenses.NOTICES * 3:
        words = notice.words.split()
        start = int(rng.integers(0, 3))
        words[int(rng.integers(0, len(words)))] = "other"
        texts += [notice.words, " ".join(words), " ".join(["so", *notice.words.split()[start:], "and"] * 2)]
    docs = docs.select("doc_id", "text").union(documents(spark, texts).select("doc_id", "text"))
    found = Counter((r.doc_id, r.labels) for r in licenses.license_summary(docs).collect())
    assert found == Counter((r.doc_id, plain_labels(r.text)) for r in docs.collect())


# Made up for the test; none of these is a real credential.
SECRETS = ["Password = 'hunter2hunter2'", "api_key: short", "token=abcdefgh;passwd=12345678", "AKIA" + "Z9" * 8,
           "AKIA" + "Z" * 11, "0123456789abcdef" * 2, "0123456789abcdef" * 4 + "g", "deadbeef" * 3,
           "-----BEGIN RSA PRIVATE KEY-----", "\U0001f600 secret: 0123456789abcdef0123456789abcdef", "ghp_" + "a1" * 20]


def test_secrets_equal_a_scan_of_every_text(spark, docs):
    docs = docs.select("doc_id", "text").union(documents(spark, SECRETS).select("doc_id", "text"))
    found = docs.select("text", secrets.secret_spans(F.col("text")).alias("spans")).collect()
    assert sum(len(r.spans) for r in found) >= 9
    for r in found:
        want = []
        for order, rule in enumerate(secrets.RULES):
            want += [(m.start(), order, m.end()) for m in re.finditer(rule.pattern, r.text or "", rule.flags)
                     if len(m[rule.group]) >= rule.least]
        assert [(s.kind, s.start, s.end) for s in r.spans] == [(secrets.RULES[o].kind, a, b) for a, o, b in sorted(want)]


def test_trigram_query_holds_every_alternative():
    grams = lambda s: {secrets._code(s[i:i + 3]) for i in range(len(s) - 2)}
    assert secrets.trigram_query("(abc|bcde)x?[0-9]+") == [[grams("abc"), grams("abcx"), grams("bcde"), grams("bcdex")]]
    assert secrets.trigram_query("[0-9a-f]+") == []


def leaks(docs: list[tuple], items: list[tuple]) -> Counter:
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    wanted = [(item_id, found) for item_id, text in items if (found := shingles(text))]
    return Counter((doc_id, item_id, shared) for doc_id, text in docs for held in [shingles(text)]
                   for item_id, item in wanted if (shared := len(item & held)) >= 0.75 * len(item))


@pytest.mark.parametrize("limit", [contamination.INDEX_LIMIT, 0])
def test_contained_items(spark, docs, odd_dir, limit):
    words = [f"q{i}" for i in range(30)]
    items = table(spark, odd_dir, "benchmark").select("item_id", "text")
    more = [" ".join(words), " ".join(words[:27] + ["other"] * 3), " ".join(words[:12]), "a b c d e", None, ""]
    inside = documents(spark, ["before " + " ".join(words) + " after", " ".join(words[:26])], [900_001, 900_002])
    docs = docs.select("doc_id", "text").union(inside.select("doc_id", "text"))
    items = items.union(spark.createDataFrame([(9_000_000 + i, t) for i, t in enumerate(more)], items.schema))
    found = contamination.contained_items(docs, items, index_limit=limit).collect()
    want = leaks([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert Counter((r.doc_id, r.item_id, r.shared) for r in found) == want


@pytest.mark.parametrize("limit", [contamination.INDEX_LIMIT, 0])
def test_items_that_share_an_id_count_by_themselves(spark, limit):
    words = [f"q{i}" for i in range(34)]
    item, other = " ".join(words), " ".join(f"r{i}" for i in range(34))
    items = [(1, item), (1, item), (None, item), (None, other)]
    texts = [" ".join(words[:17]), item, " ".join(words[:17]) + " and " + other[:60]]
    found = contamination.contained_items(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"),
                                          index_limit=limit).collect()
    assert Counter((r.doc_id, r.item_id, r.shared) for r in found) == leaks(list(enumerate(texts, 1)), items)
    assert {r.doc_id for r in found} == {2}


@pytest.mark.parametrize("limit", [contamination.INDEX_LIMIT, 0])
def test_items_are_found_in_a_text_of_several_blocks(spark, limit):
    item = " ".join(f"q{i}" for i in range(30))
    filler = " ".join(f"w{i}" for i in range(300_000))
    texts = [f"{filler} {item} {filler}", filler]
    found = contamination.contained_items(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id int, text string"),
                                          index_limit=limit).collect()
    assert [tuple(r) for r in found] == [(1, 1, 26, 1.0)]


def test_only_sketched_hashes_make_candidates():
    item = np.arange(100, 140)
    index = contamination._Index(pa.table({"id": [7], "shingles": [item.tolist()], "may_miss": [16]}))
    assert index.candidates(item[17:]).tolist() == [] and index.candidates(item[16:]).tolist() == []
    assert index.candidates(item[10:]).tolist() == [0]
    assert index.search(item[10:]) == [(0, 30)] and index.search(np.append(item[:9], np.arange(200, 240))) == []


def test_documents_with_items_go(spark):
    item = "which of the seven lakes is the deepest one"
    docs = documents(spark, [f"so {item} then", "a clean text of some more words", None, item], [1, 2, 3, None])
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    left = contamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert rows_of(left.select("doc_id")) == [(2,), (3,), (None,)]


def test_toxicity_on_held_out_documents(spark):
    """On the largest folder, as the smaller ones hold out too few toxic documents to measure."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).join(table(spark, folder, "labels"), "doc_id").filter("held_out")
    rows = [(r.score, r.toxic) for r in scored.select("score", "toxic").collect() if r.toxic is not None]
    toxic, clean = [s for s, t in rows if t == 1], [s for s, t in rows if t == 0]
    assert toxic and clean
    above = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above >= 0.9
    assert sum((s >= 0.5) == (t == 1) for s, t in rows) >= 0.9 * len(rows)


def test_toxicity_weighs_pairs_of_terms(spark):
    """An insult alone and a mention alone are clean here; the two together are not."""
    texts, toxic = [], []
    for i in range(800):
        insult, mention = i % 4 in (1, 3), i % 4 in (2, 3)
        texts.append(f"note {i * 7919 % 1000} " + "blockhead " * insult + "said of the islanders " * mention + "today")
        toxic.append(int(insult and mention))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, t) for i, t in enumerate(toxic)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.score(spark, F.col("text"), model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(toxic[r.doc_id - 1]) for r in rows)


def test_toxicity_without_labels_or_texts(spark):
    docs = odd_documents(spark)
    model = toxicity.train(docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, toxic int"))
    rows = docs.select(toxicity.score(spark, F.col("text"), model).alias("p")).collect()
    assert len(rows) == docs.count() and all(0 <= r.p < 0.5 for r in rows)


def test_languages_of_pages(spark, sf001):
    docs = table(spark, sf001)
    html = F.concat(F.lit("<html><head><title>x</title></head><body><p class='en'>"), F.substring("text", 1, 400),
                    F.lit("</p></body></html>"))
    pages = docs.select(F.col("doc_id").alias("page_id"), html.alias("html"),
                        F.concat(F.lit("https://news."), F.col("lang"), F.lit(".example.org/a")).alias("url"))
    found = language.page_languages(pages, docs).select(F.col("page_id").alias("doc_id"), F.col("lang").alias("found"))
    found = found.join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.count_if(F.col("found") == F.col("lang")), F.count(F.lit(1))).first()
    assert n == docs.count() and right >= 0.97 * n


def test_scripts_and_comments_are_no_text(spark, sf001):
    docs = table(spark, sf001)
    german = docs.filter("lang = 'de' AND length(text) BETWEEN 300 AND 3000").first().text
    english = docs.filter("lang = 'en' AND length(text) > 3000").first().text.replace("<", " ")
    hidden = f"<SCRIPT type=x>{english}</script ><style>{english}</style><!-- <p>{english} --><script>{english}"
    pages = spark.createDataFrame([(i, None, f"<html><body>{german}{hidden * n}") for i, n in ((1, 0), (2, 1))],
                                  "page_id bigint, url string, html string")
    assert {r.lang for r in language.page_languages(pages, docs).collect()} == {"de"}


def test_token_starts_take_linear_time():
    """A made-up text of nothing but beginnings of web tokens."""
    texts = pa.array(["eyJ" * 3_000_000, "eyJa.eyJb." + "z" * 40, "xeyJa.eyJb." + "z" * 40])
    began = time.process_time()
    found = [[kind for kind, _, _ in spans] for spans in secrets.find_spans(texts)]
    assert found == [[], ["web_token"], []] and time.process_time() - began < 20


def test_a_rare_language_is_known(spark):
    """One text in another language among many, most of them copies."""
    texts = [f"the weather of day {i} was fair and the sea was calm" for i in range(300)] + ["the same again"] * 300
    rare = "þetta er texti um veðrið og hafið sem var kyrrt allan daginn"
    docs = spark.createDataFrame([(t, "en") for t in texts] + [(rare, "is")], "text string, lang string")
    assert language.train(docs, sample=20)[0] == ["en", "is"]
    pages = spark.createDataFrame([(1, None, f"<html lang=is><body>{rare}"), (2, None, f"<html lang=en><body>{texts[7]}")],
                                  "page_id int, url string, html string")
    assert {r.page_id: r.lang for r in language.page_languages(pages, docs).collect()} == {1: "is", 2: "en"}


def test_odd_pages(spark, sf0001):
    rows = [(1, None, None), (2, "", ""), (3, "not an address", "<html lang=de>"), (None, "http://a.de/", "<<<>>>"),
            (5, "http://user@b.example:80/x?y", "<html lang='xx'><body>text</body>"), (5, "http://b.example", "<b")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = language.page_languages(pages, table(spark, sf0001)).collect()
    assert Counter(r.page_id for r in found) == Counter(r[0] for r in rows)
    assert all(r.lang and 0 < r.probability <= 1 for r in found)
    none = language.page_languages(pages, table(spark, sf0001).limit(0)).collect()
    assert len(none) == len(rows) and all(r.lang is None for r in none)
    assert language.page_languages(pages.limit(0), table(spark, sf0001)).collect() == []


def test_no_documents(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([(1, "a b c d e")], "item_id bigint, text string")
    assert licenses.license_summary(none).collect() == []
    assert contamination.contained_items(none, items).collect() == []
    assert contamination.contained_items(odd_documents(spark), items.limit(0)).collect() == []
    assert none.select(secrets.secret_spans(F.col("text"))).collect() == []
