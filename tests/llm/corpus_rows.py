"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that the operators use inside; tables may have columns of these names.
CLASHING = ("row", "key", "value", "digest", "rank", "score", "block", "group", "node", "label", "size", "_key")

ODD_TEXTS = [None, "", " \t\n ", "one", "two words", "café 世界 \U0001f600", "x" * 3000, "\x00 \x01 a b c d e f",
             "a b c d e", "A B C D E", "a  b c\td e", "a b c d e " * 400]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """``doc_id`` and ``text`` with further columns whose names clash."""
    ids = list(range(1, len(texts) + 1)) if ids is None else ids
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string")
    return rows.withColumns({name: F.lit(name) for name in CLASHING})


def odd_documents(spark: SparkSession) -> DataFrame:
    """Every odd text, some repeated under other ids, under the same id and without an id."""
    n = len(ODD_TEXTS)
    return documents(spark, ODD_TEXTS + ODD_TEXTS + ODD_TEXTS[3:6] + ODD_TEXTS[3:8],
                     [*range(1, 2 * n + 1), 4, 5, 6, *[None] * 5])


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def rows_of(frame: DataFrame) -> list[tuple]:
    """All rows in an order that does not depend on the plan."""
    return sorted((tuple(r) for r in frame.collect()), key=repr)
