"""The bill and invoice lists as numbered pages, each readable by itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.pages import with_pages
from ledgerline.plans import aging
from ledgerline.sources.tables import Books

PAGE_SIZE = 5000


def publish_list_pages(books: Books, root: str, as_of: dt.date = C.DEFAULT_AS_OF, page_size: int = PAGE_SIZE) -> DataFrame:
    """Write both lists in due date order, one folder per page; returns the page and position of every row.

    Page 7 of the bills is one ordered file in ``root/payables/page=7``.
    """
    spark, places = books.spark, []
    for name, rows in (("payables", aging.payables_aging(books, as_of)), ("receivables", aging.receivables_aging(books, as_of))):
        paged = with_pages(rows, [F.asc_nulls_last("due_date"), F.asc("id")], page_size)
        (paged.repartition("page").sortWithinPartitions("page", "position")
         .write.partitionBy("page").parquet(f"{root}/{name}"))
        places.append(spark.read.parquet(f"{root}/{name}").select(
            F.lit(name).alias("list_name"), "id", F.col("page").cast("long").alias("page"), "position"))
    return places[0].unionByName(places[1])


def read_page(books: Books, root: str, name: str, page: int) -> DataFrame:
    """One page of a published list, in order, without reading others."""
    return books.spark.read.parquet(f"{root}/{name}/page={page}").orderBy("position")


LIST_PAGES_SQL = f"""
WITH l AS (SELECT 'payables' AS list_name, id, due_date FROM ({aging.PAYABLES_AGING_SQL})
           UNION ALL SELECT 'receivables', id, due_date FROM ({aging.RECEIVABLES_AGING_SQL})),
n AS (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY due_date NULLS LAST, id) - 1 AS before FROM l)
SELECT list_name, id, before // {PAGE_SIZE} + 1 AS page, before % {PAGE_SIZE} + 1 AS position FROM n
"""
