"""The language of web pages, from the text, the markup and the address together.

A page's text has a likelihood under each language (a naive Bayes model of
four-byte strings, fitted on labelled documents). The language that the markup
declares counts as further evidence, as strong as it proves to be over all
pages. The prior comes from the address: how often each language occurs on the
page's host, smoothed by its domain, that by its suffix, and that by all
pages, so that a host with few pages leans on what stands above it. The
counts are grouped aggregates of the language that the text alone suggests; a
page's own text is left out of what it is compared with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import hashing
from ledgerline.session import checkpoint_root

#: Distinct texts of each language used for fitting, about; of a language with fewer, all are used.
SAMPLE = 4_000
TERM_BYTES, TABLE = 4, 1 << 16
#: Overlapping strings repeat each other's evidence, and so does a page's vocabulary.
TEXT_WEIGHT, MOST_TERMS = 0.25, 400
#: Pages that the level above counts for in a smoothed prior.
STRENGTH = 5.0


def _slots(data: np.ndarray) -> np.ndarray:
    """Table slot of the four-byte string at each place."""
    code = np.zeros(max(0, len(data) - TERM_BYTES + 1), np.uint32)
    for i in range(TERM_BYTES):
        code = (code << np.uint32(8)) | data[i:i + len(code)]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


#: What stands in these elements and in comments is not shown.
HIDDEN = re.compile(rb"<(script|style|template|noscript|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)


def visible(html: np.ndarray) -> np.ndarray:
    """The bytes of a page that readers see, in lower case."""
    html = np.frombuffer(HIDDEN.sub(b"<>", html.tobytes()), np.uint8)
    places = np.arange(1, len(html) + 1)
    opened = np.maximum.accumulate(np.where(html == ord("<"), places, 0))
    closed = np.maximum.accumulate(np.where(html == ord(">"), places, 0))
    return hashing.lower(html[(opened <= closed) & (html != ord(">"))])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = hashing.utf8(batch.column(0))
        for row, lang in enumerate(batch.column(1).to_pylist()):
            slots = _slots(hashing.lower(data[offsets[row]:offsets[row + 1]]))
            counts.setdefault(lang, np.zeros(TABLE, np.int64))
            counts[lang] += np.bincount(slots, minlength=TABLE)
    for lang, found in counts.items():
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(slots), "slot": pa.array(slots, pa.int64()),
                                          "n": pa.array(found[slots], pa.int64())})


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """All languages of the documents, and the log-probability of each string in each.

    About ``sample`` distinct texts of each language are drawn by their hashes.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang != ''")
    drawn = F.xxhash64("text")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(drawn).alias("texts"))
    # Up to this hash, so that the texts that are left out are never gathered.
    last = sizes.select("lang", F.when(F.col("texts") > sample, (F.lit(2.0 * sample) / F.col("texts") - 1) * 2.0**63)
                        .otherwise(2.0**63).alias("last"))
    chosen = (rows.join(F.broadcast(last), "lang").filter(drawn.cast("double") <= F.col("last")).select("text", "lang")
              .distinct().mapInArrow(_counts, "lang string, slot bigint, n bigint"))
    found = chosen.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((TABLE, len(languages)), 0.5)
    counts[found["slot"].to_numpy(int), np.searchsorted(languages, found["lang"].to_numpy(str))] += found["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=0))


def text_evidence(html: Column, model: np.ndarray) -> Column:
    """Log-likelihood of a page's text under each language, at most that of ``MOST_TERMS`` strings."""

    @F.pandas_udf("array<double>")
    def evidence(pages):
        data, offsets = hashing.utf8(pa.array(pages, pa.string(), from_pandas=True))
        found = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            slots = _slots(visible(data[a:b]))
            total = model[slots].sum(axis=0)
            found.append(total * TEXT_WEIGHT * min(1.0, MOST_TERMS / max(1, len(slots))))
        return type(pages)(found, dtype=object)

    return evidence(html)


def _best(values: Column) -> Column:
    """Position (from 1) of the largest value."""
    return F.array_position(values, F.array_max(values)).cast("int")


def _smoothed(counts: Column, above: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, above, lambda n, p: (n + p * STRENGTH) / (total + STRENGTH))


def page_languages(pages: DataFrame, docs: DataFrame, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """One row per page: ``page_id, lang, probability, text_lang, declared, host``.

    ``docs`` has texts with their language. Pages without text, markup or
    address are judged by what is left; without any labelled document ``lang``
    is null. Repeated pages count and are returned each. Other columns are
    ignored, and an empty table gives an empty result.
    """
    checkpoint_root(pages.sparkSession)
    languages, model = train(docs)
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    declared = F.regexp_extract(F.substring_index(F.coalesce(F.col(html), F.lit("")), "<body", 1),
                                r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), F.lower(declared).alias("declared"),
                        (text_evidence(F.col(html), model) if languages else F.array().cast("array<double>"))
                        .alias("evidence")).checkpoint()
    if not languages:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "host")
    names = F.array(*map(F.lit, languages))
    rows = (rows.withColumn("likely", _best(F.col("evidence")))
            .withColumn("stated", F.when(F.col("declared").isin(languages), F.col("declared")).otherwise(""))
            .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
            .withColumn("suffix", F.substring_index("host", ".", -1)))
    tally = F.array(*[F.count_if(F.col("likely") == i + 1).cast("double") for i in range(len(languages))])

    own = F.transform(F.sequence(F.lit(1), F.lit(len(languages))), lambda i: (i == F.col("likely")).cast("double"))
    others = lambda counts: F.zip_with(counts, own, lambda n, mine: n - mine)

    overall = others(F.array(*map(F.lit, rows.agg(tally).first()[0])))
    prior = _smoothed(overall, F.array_repeat(F.lit(1 / len(languages)), len(languages)))
    for level in ("suffix", "domain", "host"):
        counts = rows.groupBy(level).agg(tally.alias(f"{level}_counts"))
        rows = rows.withColumn("prior", prior).join(counts, level)
        prior = _smoothed(others(F.col(f"{level}_counts")), F.col("prior"))
    # How often pages in each language state each language; a few rows.
    stated = rows.groupBy("stated").agg(tally.alias("stated_counts"))
    rows = rows.withColumn("prior", prior).join(stated, "stated")
    markup = F.zip_with(others(F.col("stated_counts")), overall, lambda n, total: F.log((n + 0.5) / (total + 1)))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    logs = reduce(add, [markup, F.transform("prior", lambda p: F.log(p))], F.col("evidence"))
    rows = rows.withColumn("logs", logs).withColumn("best", _best(F.col("logs")))
    top = F.element_at("logs", F.col("best"))
    total = F.aggregate("logs", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - top))
    return rows.select("page_id", F.element_at(names, F.col("best")).alias("lang"), (1 / total).alias("probability"),
                       F.element_at(names, F.col("likely")).alias("text_lang"), "declared", "host")
