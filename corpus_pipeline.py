"""From raw documents to packed training sequences.

Toxic documents, exact copies, near copies and documents that contain
benchmark items go; the rest is tokenized and packed. Each stage is a function
of (spark, docs, data folder); its result is written as Parquet and read again
as the next stage's documents, so a run can be taken up after any stage and
no stage depends on the lineage of another.

    python corpus_pipeline.py DATA_FOLDER [MASTER]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import contamination, exact_duplicates, jobs, near_duplicates, packing, toxicity
from ledgerline.session import build_session, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score(spark, F.col("text"), model) < jobs.TOXIC_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, jobs.vocabulary(), window=1024, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(*sys.argv[2:3]), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
