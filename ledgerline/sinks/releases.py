"""Several tables that readers switch to together.

A job writes its tables to new folders and then publishes them with one small
file that lists the folders. Until that file stands under its final name,
readers keep the release before; a run that stops half-way leaves the old set
whole. A table may consist of parts, so that a release can take over the
unchanged parts of the one before.

Releases are numbered. Publishing a number again replaces its list. Folders of
old releases stay, as readers may still use them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LIST_SCHEMA = "table string, part int, parts int, path string, release long"


class Part(NamedTuple):
    """One folder with rows of a table: part ``part`` of ``parts``."""

    table: str
    part: int
    parts: int
    path: str


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LIST_SCHEMA).parquet(f"{root}/releases")


def start_releases(spark: SparkSession, root: str) -> None:
    """Make an empty list of releases where there is none; an existing one stays as it is."""
    spark.createDataFrame([], "table string, part int, parts int, path string").write.mode("ignore").parquet(
        f"{root}/releases/release=-1")


def publish(spark: SparkSession, root: str, release: int, parts: list[Part]) -> None:
    """Let readers of ``root`` see these parts from now on; releases count from 0."""
    rows = spark.createDataFrame(parts, "table string, part int, parts int, path string")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/releases/release={release}")


def released(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, list[Part]]:
    """The latest release (before a number, if given) and its parts; (-1, no parts) when nothing is published."""
    lists = _lists(spark, root).filter("path IS NOT NULL")
    if before is not None:
        lists = lists.filter(F.col("release") < before)
    latest = lists.agg(F.max("release")).first()[0]
    if latest is None:
        return -1, []
    rows = lists.filter(F.col("release") == latest).select(*Part._fields).collect()
    return latest, [Part(*row) for row in rows]


def read_parts(spark: SparkSession, parts: list[Part], schema: StructType) -> DataFrame:
    """The rows of the given parts."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[part.path for part in parts])


def read_released(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """A table as last published."""
    return read_parts(spark, [part for part in released(spark, root)[1] if part.table == table], schema)
