"""New table versions written next to each other, never over the input.

Parquet has no row-level update, so a job that changes a table writes the
whole new table as a new version folder ``<root>/<table>/v=<run>``; readers
take the version they are given. A version is written once per run id, so a
rerun with the same run id overwrites exactly its own folder and nothing
else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def version_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={run_id}"


def write_version(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Write ``df`` as version ``run_id`` of ``table`` below ``root``; returns its path."""
    path = version_path(root, table, run_id)
    df.write.mode("overwrite").parquet(path)
    return path
