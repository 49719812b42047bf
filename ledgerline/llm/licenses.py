"""Licence notices in texts, found through a positional index of rare words.

A notice is a list of words, with a key phrase that must stand there exactly.
Of each key phrase the two words that are in the fewest documents are indexed
with their places; a notice without them cannot count. A document's words are looked up in that index; a place where
both words stand at the right distance gives the place of the whole notice,
and only there are the words compared. Where a longer notice holds a shorter one
(Creative Commons Attribution-NonCommercial, Creative Commons Attribution), only
the longer one counts. Everything is computed where the document is read; the
only shuffle counts documents per notice word.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a notice's words that must stand in their places.
AGREEMENT = 0.75
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A notice's words and label; ``key`` is the phrase in it that must stand exactly (default: all of it)."""

    label: str
    words: str
    key: str = ""
    phrase: bool = False


#: Short phrases that name a licence; each place counts.
PHRASES = (
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
)
_GPL = "gnu general public license as published by the free software foundation"
_LGPL = "gnu lesser general public license as published by the free software foundation"
_AGPL = "gnu affero general public license as published by the free software foundation"
_TERMS = "you can redistribute it and or modify it under the terms of the"
#: Headers and opening words of common licence texts.
HEADERS = (
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
           "compliance with the license you may obtain a copy of the license at", "licensed under the apache license version 2"),
    Notice("gpl", "gnu general public license"),
    Notice("gpl-2", f"{_TERMS} {_GPL} either version 2 of the license", f"{_GPL} either version 2"),
    Notice("gpl-2", f"{_TERMS} {_GPL} version 2", f"{_GPL} version 2"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", f"{_TERMS} {_GPL} either version 3 of the license", f"{_GPL} either version 3"),
    Notice("gpl-3", f"{_TERMS} {_GPL} version 3", f"{_GPL} version 3"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("lgpl", "gnu library general public license"),
    Notice("lgpl-2.1", f"{_TERMS} {_LGPL} either version 2 1 of the license", f"{_LGPL} either version 2 1"),
    Notice("lgpl-3", f"{_TERMS} {_LGPL} either version 3 of the license", f"{_LGPL} either version 3"),
    Notice("agpl", "gnu affero general public license"),
    Notice("agpl-3", f"{_TERMS} {_AGPL} either version 3 of the license", f"{_AGPL} either version 3"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
           "not distributed with this file you can obtain one at", "terms of the mozilla public license v 2 0"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
           "permission is hereby granted free of charge to any person or organization"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("bsd-3", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
           "promote products derived from this software without specific prior written permission",
           "contributors may be used to endorse or promote products derived from this software"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "distribute this software for any purpose"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
           "held liable for any damages arising from the use of this software",
           "in no event will the authors be held liable for any damages"),
    Notice("epl", "eclipse public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("reserved", "all rights reserved"),
)
#: Creative Commons licences by name; some texts write the last words apart.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
_APART = {"sharealike": "share alike", "noderivatives": "no derivatives", "noncommercial": "non commercial"}
#: Identifiers that follow ``SPDX-License-Identifier:``, in words; of an expression the first one counts.
SPDX = {
    "mit": "mit", "apache 2 0": "apache-2", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3", "mpl 2 0": "mpl-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd-3",
    "isc": "isc", "zlib": "zlib", "bsl 1 0": "boost", "epl 2 0": "epl", "unlicense": "unlicense", "cc0 1 0": "cc0",
}


def _creative_commons() -> list[Notice]:
    """Each licence by its name, its web address and its short form."""
    found = [Notice("cc0", "creative commons zero"), Notice("cc0", "creativecommons org publicdomain zero")]
    for label, name in CREATIVE_COMMONS.items():
        code, apart = label.removeprefix("cc-").replace("-", " "), " ".join(_APART.get(w, w) for w in name.split())
        found += [Notice(label, f"creative commons {words}") for words in dict.fromkeys([name, apart])]
        found += [Notice(label, f"creativecommons org licenses {code}"), Notice(label, f"cc {code} 4 0")]
    return found


NOTICES = (*HEADERS, *_creative_commons(),
           *[Notice(label, f"spdx license identifier {name}") for name, label in SPDX.items()])


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of digits, letters and non-ASCII characters, with A-Z as a-z."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes other letters, so it is used only where there are none.
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _SMALL))
    return F.filter(F.split(small, SEPARATORS), lambda w: w != "")


def _documents_with(words: DataFrame, wanted: list[str]) -> dict[str, int]:
    """How many documents hold each wanted word."""
    held = F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(wanted))))
    return {r.word: r["count"] for r in words.select(held.alias("word")).groupBy("word").count().collect()}


def _place(words: list[str], part: list[str]) -> int | None:
    """Where a part stands among the words, if it does."""
    return next((i for i in range(len(words) - len(part) + 1) if words[i:i + len(part)] == part), None)


_POSTINGS = ("map<string, array<struct<place: int, other_place: int, other: string, words: array<string>, key_place: int, "
             "key: array<string>, label: string, phrase: boolean, "
             "longer: array<struct<before: int, words: array<string>, key_place: int, key: array<string>>>>>>")


def _index(notices: tuple[Notice, ...], frequency: dict[str, int]) -> tuple[list[str], Column]:
    """The indexed words, and a map from each to its notices with all that a comparison needs."""
    split = [(n, n.words.split(), (n.key or n.words).split()) for n in notices]
    postings: dict[str, list[dict]] = {}
    for notice, words, key in split:
        key_at = _place(words, key)
        rare, other = sorted(range(key_at, key_at + len(key)), key=lambda i: (frequency.get(words[i], 0), i))[:2]
        # Longer notices that hold this one's key phrase in theirs, and how far before this one they start.
        longer = [] if notice.phrase else [
            {"before": _place(theirs, their_key) + at - key_at, "words": theirs,
             "key_place": _place(theirs, their_key), "key": their_key}
            for n, theirs, their_key in split
            if n.label != notice.label and len(their_key) > len(key) and (at := _place(their_key, key)) is not None]
        postings.setdefault(words[rare], []).append({
            "place": rare, "other_place": other, "other": words[other], "words": words, "key_place": key_at, "key": key,
            "label": notice.label, "phrase": notice.phrase, "longer": longer})
    # One constant: as an expression per word, the plan would be large and slow to optimize.
    return sorted(postings), F.from_json(F.lit(json.dumps(postings)), _POSTINGS)


def _agreement(words: Column, start: Column, notice: Column) -> Column:
    """Share of a notice's words that stand in their places from ``start`` on."""
    # A text may begin or end inside the notice.
    here = F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(notice["words"]) + F.least(start, F.lit(0)))
    there = F.slice(notice["words"], 1 - F.least(start, F.lit(0)), F.size(notice["words"]))
    same = F.size(F.filter(F.zip_with(here, there, lambda a, b: a == b), lambda x: x))
    return same / F.size(notice["words"])


def _stands(words: Column, start: Column, notice: Column) -> Column:
    """Does a notice stand there: its key phrase exactly, and enough of its words?"""
    key_at = start + notice["key_place"]
    key = F.when(key_at >= 0, F.slice(words, F.greatest(key_at, F.lit(0)) + 1, F.size(notice["key"])) == notice["key"])
    return F.when(key, _agreement(words, start, notice) >= AGREEMENT).otherwise(False)


def _compared(words: Column, hit: Column, notice: Column) -> Column:
    """The notice at the place that a hit implies, or null if it does not stand there or is a part of a longer one."""
    start = hit["place"] - notice["place"]
    found = F.struct(notice["label"].alias("label"), notice["phrase"].alias("phrase"),
                     F.greatest(start, F.lit(0)).cast("long").alias("start"),
                     _agreement(words, start, notice).alias("agreement"))
    other = start + notice["other_place"]
    aligned = (other >= 0) & (F.get(words, other) == notice["other"])
    held = F.exists(notice["longer"], lambda longer: _stands(words, start - longer["before"], longer))
    return F.when(aligned, F.when(_stands(words, start, notice), F.when(~held, found)))


def find_notices(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """The documents with ``words`` (array) and ``notices``: ``array<struct<label, phrase, start, agreement>>``.

    ``start`` counts words from 0; of a notice whose first words are cut off it is 0. Null and empty texts have no words
    and no notices. Input columns named ``words`` or ``notices`` are replaced, so rename them before.
    """
    docs = docs.withColumn("words", words_of(F.col(text)))
    vocabulary = sorted({w for notice in notices for w in (notice.key or notice.words).split()})
    indexed, postings = _index(notices, _documents_with(docs.select("words"), vocabulary))
    marked = F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("place"))))
    hits = F.filter(marked, lambda hit: hit.isNotNull())
    found = F.transform(hits, lambda hit: F.transform(
        F.element_at(postings, hit["word"]), lambda notice: _compared(F.col("words"), hit, notice)))
    return docs.withColumn("notices", F.filter(F.flatten(found), lambda x: x.isNotNull()))


def license_summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of words, the places of naming phrases, and its licence labels.

    ``score`` is the best agreement of a notice found, 0 without one. Null and
    empty texts have no words and no labels. Repeated rows give repeated
    results, texts of any length are read whole, an empty table gives an empty
    result, and other columns are ignored.
    """
    found = find_notices(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    found = found.withColumn("phrases", F.filter("notices", lambda x: x["phrase"]))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.agreement"), F.lit(0.0)).alias("score"))
