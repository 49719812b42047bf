"""Declared schemas of the finance tables and a lazy container that reads them.

Each table is one Parquet dataset at ``<data_dir>/<name>.parquet``. Keys are
strings; money is ``decimal(14,2)``; business dates are ``date``; audit
stamps are UTC ``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
MONEY = T.DecimalType(14, 2)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# (column, type, nullable) per table; "not nullable" marks the columns the
# ledger rules require to be filled.
SCHEMAS: dict[str, T.StructType] = {
    "fin_vendors": _schema(
        ("id", S, False), ("name", S, False), ("category", S, False), ("contact", S, True),
        ("tax_id", S, True), ("terms_days", I, False), ("active", B, False),
        ("created_at", TS, False), ("city", S, True), ("country", S, True), ("email", S, True),
        ("phone", S, True), ("contact_person", S, True), ("notes", S, True)),
    "fin_clients": _schema(
        ("id", S, False), ("name", S, False), ("type", S, False), ("contact", S, True),
        ("terms_days", I, False), ("active", B, False), ("created_at", TS, False)),
    "fin_profiles": _schema(
        ("id", S, False), ("full_name", S, False), ("role", S, False), ("active", B, False),
        ("created_at", TS, False)),
    "fin_tours": _schema(
        ("id", S, False), ("code", S, False), ("title", S, False), ("client_id", S, True),
        ("start_date", D, True), ("end_date", D, True), ("pax", I, False), ("status", S, False),
        ("created_at", TS, False)),
    "fin_payables": _schema(
        ("id", S, False), ("invoice_no", S, True), ("vendor_id", S, False), ("tour_id", S, True),
        ("kind", S, False), ("category", S, False), ("description", S, True),
        ("amount", MONEY, False), ("currency", S, False), ("invoice_date", D, False),
        ("due_date", D, True), ("paid_amount", MONEY, False), ("status", S, False),
        ("notes", S, True), ("created_by", S, True), ("created_at", TS, False),
        ("updated_at", TS, False)),
    "fin_receivables": _schema(
        ("id", S, False), ("invoice_no", S, True), ("client_id", S, False), ("tour_id", S, True),
        ("description", S, True), ("amount", MONEY, False), ("currency", S, False),
        ("invoice_date", D, False), ("due_date", D, True), ("received_amount", MONEY, False),
        ("status", S, False), ("notes", S, True), ("created_by", S, True),
        ("created_at", TS, False), ("updated_at", TS, False), ("invoice_type", S, True)),
    "fin_payments": _schema(
        ("id", S, False), ("payable_id", S, True), ("receivable_id", S, True),
        ("direction", S, False), ("amount", MONEY, False), ("method", S, True),
        ("reference", S, True), ("paid_on", D, False), ("created_by", S, True),
        ("created_at", TS, False)),
    "fin_bookings": _schema(
        ("id", S, False), ("vendor_id", S, False), ("reference", S, True),
        ("description", S, True), ("service_date", D, True), ("pax", I, True),
        ("status", S, False), ("amount", MONEY, True), ("currency", S, False),
        ("tour_id", S, True), ("notes", S, True), ("created_at", TS, False)),
    "fin_purchase_orders": _schema(
        ("id", S, False), ("po_number", S, True), ("vendor_id", S, False), ("category", S, False),
        ("description", S, True), ("amount", MONEY, False), ("currency", S, False),
        ("needed_by", D, True), ("tour_id", S, True), ("notes", S, True), ("status", S, False),
        ("created_at", TS, False)),
    "fin_rate_saves": _schema(
        ("id", S, False), ("vendor_id", S, False), ("title", S, False), ("rate_type", S, False),
        ("valid_from", D, True), ("valid_to", D, True), ("currency", S, False),
        ("rate_detail", S, True), ("url", S, True), ("notes", S, True),
        ("storage_path", S, True), ("file_name", S, True), ("size_bytes", L, True),
        ("updated_at", TS, False)),
    "fin_documents": _schema(
        ("id", S, False), ("title", S, False), ("category", S, False), ("sensitivity", S, False),
        ("tour_id", S, True), ("period", S, True), ("notes", S, True),
        ("storage_path", S, False), ("file_name", S, False), ("mime_type", S, True),
        ("size_bytes", L, True), ("uploaded_by", S, True), ("created_at", TS, False)),
    "fin_uploads": _schema(
        ("batch_id", S, False), ("file_index", I, False), ("file_name", S, False),
        ("mime_type", S, False), ("size_bytes", L, False), ("title_input", S, True),
        ("category_input", S, True), ("tour_id", S, True), ("period", S, True),
        ("notes", S, True), ("uploaded_by", S, False), ("uploaded_at", TS, False)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Feeds that jobs take in: sign-in accounts, new accounts and saves of the supplier form.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "fin_users": _schema(("id", S, False), ("email", S, False)),
    "fin_signups": _schema(("id", S, False), ("email", S, False), ("raw_user_meta_data", S, True),
                           ("created_at", TS, False)),
    "fin_vendor_edits": _schema(
        ("edit_id", S, False), ("id", S, True), ("name", S, True), ("category", S, False), ("city", S, True),
        ("country", S, True), ("email", S, True), ("phone", S, True), ("contact_person", S, True), ("notes", S, True),
        ("terms_text", S, True), ("active_text", S, False), ("edited_at", TS, False)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no schema inference from file footers).

    Columns are matched by name; a stored type that does not fit the
    declared one fails the read. ``ingest_finance_tables`` checks the stored
    schemas explicitly.
    """
    return spark.read.schema((SCHEMAS | FEED_SCHEMAS)[name]).parquet(table_path(data_dir, name))


@dataclass
class Books:
    """The finance tables of one data folder, read lazily on first use.

    Tests build a ``Books`` directly from in-memory DataFrames; jobs use
    :func:`read_books`. Reading is lazy, so a report only scans the tables
    (and, through pruning, the columns) that it uses.
    """

    spark: SparkSession
    data_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.data_dir is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.data_dir, name)
        return self.frames[name]

    def replaced(self, **frames: DataFrame) -> Books:
        """The same tables with some of them replaced, keyed by table name."""
        return Books(self.spark, self.data_dir, self.frames | frames)

    @property
    def vendors(self) -> DataFrame:
        return self.table("fin_vendors")

    @property
    def clients(self) -> DataFrame:
        return self.table("fin_clients")

    @property
    def profiles(self) -> DataFrame:
        return self.table("fin_profiles")

    @property
    def tours(self) -> DataFrame:
        return self.table("fin_tours")

    @property
    def payables(self) -> DataFrame:
        return self.table("fin_payables")

    @property
    def receivables(self) -> DataFrame:
        return self.table("fin_receivables")

    @property
    def payments(self) -> DataFrame:
        return self.table("fin_payments")

    @property
    def bookings(self) -> DataFrame:
        return self.table("fin_bookings")

    @property
    def purchase_orders(self) -> DataFrame:
        return self.table("fin_purchase_orders")

    @property
    def rate_saves(self) -> DataFrame:
        return self.table("fin_rate_saves")

    @property
    def documents(self) -> DataFrame:
        return self.table("fin_documents")

    @property
    def uploads(self) -> DataFrame:
        return self.table("fin_uploads")

    @property
    def users(self) -> DataFrame:
        return self.table("fin_users")

    @property
    def signups(self) -> DataFrame:
        return self.table("fin_signups")

    @property
    def vendor_edits(self) -> DataFrame:
        return self.table("fin_vendor_edits")


def read_books(spark: SparkSession, data_dir: str) -> Books:
    return Books(spark, data_dir)


def books_from_frames(spark: SparkSession, **frames: DataFrame) -> Books:
    """A ``Books`` over given DataFrames, keyed by table name without ``fin_``."""
    return Books(spark, None, {f"fin_{k}": v for k, v in frames.items()})
