"""Write report lines as CSV with a bare header and every value quoted.

The lines are formatted by Spark in parallel. On a POSIX path (local disk or
a shared mount) the file is also written in parallel: the formatted lines
are checkpointed (which fixes their partitions and order), every partition
measures its byte length, the offsets of the partitions are the running sum
of those lengths (one number per partition), and every task writes its bytes
at its own offset. A retried task rewrites the same bytes at the same place.
The file gets its name when it is complete.

Object stores and HDFS cannot write at an offset. There the report is a folder
of that name with one file per task; the files in order of their names, one
after the other, are the report, and the first line is the header.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import columns as C
from ledgerline.session import checkpoint_root


def quoted(c: Column) -> Column:
    """A value wrapped in double quotes with inner quotes doubled; null as ""."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def value_text(df: DataFrame, name: str) -> Column:
    """Text of one value as the export writes it: dates ISO, decimals shortest plain form."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return C.plain_decimal_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def csv_lines(report: DataFrame) -> DataFrame:
    """One ``line`` per report row, columns in report order, every value quoted."""
    parts = [quoted(value_text(report, n)) for n in report.columns]
    return report.select(F.concat_ws(",", *parts).alias("line"))


def with_header(report: DataFrame) -> DataFrame:
    """The report's lines preceded by its header line (column names, unquoted)."""
    header = report.sparkSession.createDataFrame([(",".join(report.columns),)], "line string")
    return header.unionByName(csv_lines(report))


def _local_path(target: str, local_master: bool) -> str | None:
    """The POSIX path of a ``file:`` target (or of a plain path on a local master); None otherwise."""
    for scheme in ("file://", "file:"):
        if target.startswith(scheme):
            return target[len(scheme):]
    return target if local_master and "://" not in target else None


def _write_at_offsets(lines: DataFrame, header: str, path: str) -> None:
    checkpoint_root(lines.sparkSession)
    staged = lines.checkpoint()

    # The task functions below refer only to installed modules, so executors
    # need nothing but pandas and pyspark to run them.
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            if len(b):
                total += int(("\n" + b["line"]).str.encode("utf-8").str.len().sum())
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "bytes": [total]})

    parts = sorted((r.part, r.bytes) for r in staged.mapInPandas(sizes, "part int, bytes long").collect())
    head = header.encode("utf-8")
    offsets, at = {}, len(head)
    for part, size in parts:
        offsets[part] = at
        at += size
    unfinished = f"{path}.{uuid.uuid4().hex[:8]}.part"
    with open(unfinished, "wb") as f:
        f.write(head)
        f.truncate(at)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        at = offsets[part]
        fd = os.open(unfinished, os.O_WRONLY)
        try:
            for batch in batches:
                if len(batch):
                    data = "".join("\n" + batch["line"]).encode("utf-8")
                    os.pwrite(fd, data, at)
                    at += len(data)
        finally:
            os.close(fd)
        yield pd.DataFrame({"part": [part], "bytes": [at - offsets[part]]})

    staged.mapInPandas(write, "part int, bytes long").collect()
    os.replace(unfinished, path)


def write_csv(report: DataFrame, folder: str, file_name: str) -> str:
    """Write the report as ``folder/file_name``: header first, lines in report order; returns that path.

    One file on POSIX paths, without a newline after the last line; a folder of files elsewhere.
    """
    target = f"{folder.rstrip('/')}/{file_name}"
    local = _local_path(target, report.sparkSession.sparkContext.master.startswith("local"))
    if local is not None:
        _write_at_offsets(csv_lines(report), ",".join(report.columns), local)
    else:
        with_header(report).write.text(target)
    return target
