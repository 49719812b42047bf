"""Load all tables of the store from scratch, as its rules would accept them.

Tables are loaded parents first. Each is checked against the accepted rows of
the tables before it, so a refused row also keeps out what depends on it. What
is accepted is written before the next table reads it, so no check is done twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.operators.known import with_known
from ledgerline.sinks.versions import write_version
from ledgerline.sources.tables import Books


class Load(NamedTuple):
    """A table's references (column: parent table), its own rules, and a column whose values must not repeat."""

    parents: dict[str, str] = {}
    rules: dict[str, Column] = {}
    unique: str | None = None


def _loads() -> dict[str, Load]:
    negative = lambda *columns: {"amount": F.least(*columns) < 0}
    by = {"created_by": "fin_profiles"}
    tour = {"tour_id": "fin_tours"}
    return {
        "fin_users": Load(), "fin_vendors": Load(), "fin_clients": Load(),
        "fin_profiles": Load({"id": "fin_users"}, {"role": ~F.col("role").isin(*codes.ROLES)}),
        "fin_tours": Load({"client_id": "fin_clients"}, unique="code"),
        "fin_payables": Load({"vendor_id": "fin_vendors", **tour, **by}, negative("amount", "paid_amount")),
        "fin_receivables": Load({"client_id": "fin_clients", **tour, **by}, negative("amount", "received_amount")),
        "fin_payments": Load({"payable_id": "fin_payables", "receivable_id": "fin_receivables", **by},
                             {"amount": F.col("amount") <= 0,
                              "target_count": F.col("payable_id").isNull() == F.col("receivable_id").isNull()}),
        "fin_documents": Load({**tour, "uploaded_by": "fin_profiles"}, unique="storage_path"),
        "fin_bookings": Load({"vendor_id": "fin_vendors", **tour}),
        "fin_purchase_orders": Load({"vendor_id": "fin_vendors", **tour}),
    }


def _checked(rows: DataFrame, load: Load, accepted: dict[str, DataFrame]) -> DataFrame:
    """The rows with an array ``broken`` of the rules that each breaks."""
    missing = F.lit(False)
    for i, (column, parent) in enumerate(load.parents.items()):
        rows = with_known(rows, column, accepted[parent], f"_known{i}")
        missing = missing | (F.col(column).isNotNull() & ~F.col(f"_known{i}"))
    tests = {"missing_parent": missing, **load.rules}
    broken = F.filter(F.array(*[F.when(test, F.lit(rule)) for rule, test in tests.items()]), lambda rule: rule.isNotNull())
    rows = rows.withColumn("broken", broken).drop(*[f"_known{i}" for i in range(len(load.parents))])
    if load.unique:
        first = (rows.filter(F.size("broken") == 0).groupBy(F.col(load.unique).alias("_value"))
                 .agg(F.min(F.struct("created_at", "id")).alias("_first")))
        later = (F.size("broken") == 0) & (F.col("id") != F.col("_first.id"))
        rows = (rows.join(first, F.col(load.unique) == F.col("_value"), "left")
                .withColumn("broken", F.when(later, F.array(F.lit("not_unique"))).otherwise(F.col("broken")))
                .drop("_value", "_first"))
    return rows


def rebuild_store(books: Books, root: str, run_id: str) -> DataFrame:
    """Write every table with its accepted rows below ``root``; returns the refused ids, one row per broken rule."""
    spark, accepted, refused = books.spark, {}, []
    for table, load in _loads().items():
        rows = books.table(table)
        if load == Load():
            accepted[table] = spark.read.parquet(write_version(rows, root, table, run_id))
            continue
        rows = rows.distinct() if table == "fin_payments" else rows
        checked = spark.read.parquet(write_version(_checked(rows, load, accepted), root, f"checked_{table}", run_id))
        accepted[table] = spark.read.parquet(
            write_version(checked.filter(F.size("broken") == 0).drop("broken"), root, table, run_id))
        refused.append(checked.select(F.lit(table).alias("table_name"), "id", F.explode("broken").alias("rule")))
    result = refused[0]
    for more in refused[1:]:
        result = result.unionByName(more)
    return result


def _refused_sql(table: str, rules: dict[str, str], unique: str | None = None) -> str:
    """Views ``<table>_b`` (broken rules per id) and ``<table>_ok`` (accepted rows)."""
    source = f"(SELECT DISTINCT * FROM fin_{table})"
    broken = " UNION ALL ".join(f"SELECT id, '{rule}' AS rule FROM {source} t WHERE {test}" for rule, test in rules.items())
    if not unique:
        return f"{table}_b AS ({broken}), {table}_ok AS (SELECT * FROM {source} WHERE id NOT IN (SELECT id FROM {table}_b))"
    return (f"{table}_r AS ({broken}), {table}_n AS (SELECT *, row_number() OVER (PARTITION BY {unique} ORDER BY created_at, id) AS n "
            f"FROM {source} WHERE id NOT IN (SELECT id FROM {table}_r)), "
            f"{table}_b AS (SELECT * FROM {table}_r UNION ALL SELECT id, 'not_unique' FROM {table}_n WHERE n > 1), "
            f"{table}_ok AS (SELECT * FROM {table}_n WHERE n = 1)")


def _no_parent(**parents: str) -> str:
    return " OR ".join(f"({column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{column}))"
                       for column, parent in parents.items())


_CHECKS = [
    ("profiles", {"role": "role NOT IN ('viewer', 'clerk', 'manager', 'admin')", "missing_parent": _no_parent(id="fin_users")}, None),
    ("tours", {"missing_parent": _no_parent(client_id="fin_clients")}, "code"),
    ("payables", {"amount": "amount < 0 OR paid_amount < 0",
                  "missing_parent": _no_parent(vendor_id="fin_vendors", tour_id="tours_ok", created_by="profiles_ok")}, None),
    ("receivables", {"amount": "amount < 0 OR received_amount < 0",
                     "missing_parent": _no_parent(client_id="fin_clients", tour_id="tours_ok", created_by="profiles_ok")}, None),
    ("payments", {"amount": "amount <= 0", "target_count": "(payable_id IS NULL) = (receivable_id IS NULL)",
                  "missing_parent": _no_parent(payable_id="payables_ok", receivable_id="receivables_ok",
                                               created_by="profiles_ok")}, None),
    ("documents", {"missing_parent": _no_parent(tour_id="tours_ok", uploaded_by="profiles_ok")}, "storage_path"),
    ("bookings", {"missing_parent": _no_parent(vendor_id="fin_vendors", tour_id="tours_ok")}, None),
    ("purchase_orders", {"missing_parent": _no_parent(vendor_id="fin_vendors", tour_id="tours_ok")}, None),
]
REBUILD_STORE_SQL = ("WITH " + ",\n".join(_refused_sql(*check) for check in _CHECKS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'fin_{table}' AS table_name, id, rule FROM {table}_b" for table, _, _ in _CHECKS))
