"""Dropped files as upload rows, read with Spark's ``binaryFile`` source.

Only the file metadata is selected (path, length, modification time), so
the file contents are never read: the ``content`` column is pruned from the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_dropped_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file below ``folder``: file_name, size_bytes, mime_type guessed from the extension."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1))
    mime = (F.when(ext == "pdf", F.lit("application/pdf"))
            .when(ext == "csv", F.lit("text/csv"))
            .when(ext == "xlsx", F.lit("application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"))
            .when(ext == "docx", F.lit("application/vnd.openxmlformats-officedocument.wordprocessingml.document"))
            .when(ext.isin("jpg", "jpeg"), F.lit("image/jpeg"))
            .when(ext == "png", F.lit("image/png"))
            .otherwise(F.lit("")))
    return files.select(F.col("path"), F.url_decode(name).alias("file_name"), F.col("length").alias("size_bytes"),
                        mime.alias("mime_type"), F.col("modificationTime").alias("modified_at"))
