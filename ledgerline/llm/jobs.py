"""Corpus jobs with production parameters: functions of (spark, data folder) over whole tables.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (contamination, exact_duplicates, language, licenses, near_duplicates, neighbours, packing,
                            repeated_passages, secrets, shards, toxicity)

TOXIC_FROM = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> packing.Vocabulary:
    """The 50k byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.json", encoding="utf-8") as definition, open(f"{path}.tiktoken", "rb") as ranks:
        return packing.Vocabulary(definition.read(), ranks.read())


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, chosen by a checksum, that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, licence phrases and licence labels of every document."""
    return licenses.license_summary(table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts and as ``kind:start:end`` lists."""
    docs = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near equal bytes."""
    placed = shards.assign_shards(table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Machine:
    return toxicity.train(docs, labels.filter(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; labels of held-out ids are not learned from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences of 1,024 ids."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(tokenizer_dir), window=1024)


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that stand in a 50-byte string of an earlier document, and what is left without them."""
    rest = repeated_passages.without_repeats(table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand inside documents."""
    return contamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    groups = exact_duplicates.duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return language.page_languages(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
