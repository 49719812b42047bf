"""Joins of large text tables with key tables whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key table is broadcast up to this many rows (about 16 MB of ids); beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def join_keys(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with ``keys``, which must be cheap to count (checkpointed), without shuffling texts if it can."""
    return rows.join(F.broadcast(keys) if keys.count() <= limit else keys, on, how)
