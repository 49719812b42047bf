"""Receivables, payables and bookings analytics on Spark.

Every report is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, joins, aggregates and windows, so Catalyst can push
filters and column selections down to the Parquet scans and AQE can size the
shuffles at run time.
"""

from ledgerline.sources.tables import Books, read_books

__all__ = ["Books", "read_books"]
