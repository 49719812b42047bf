"""Row policies of the finance store as row filters and batch splits.

Read: a principal sees its own profile (admins see all); any active
principal reads the business tables; documents follow the library rule
(internal to any role, restricted to managers and admins).

Write: staff (clerk, manager, admin) insert and update business rows and delete
suppliers, clients and tours; managers and admins delete the others; the payment
log is insert-only; documents are written by managers and admins only, profiles
by admins. A principal's role is a scalar
subquery, so applying a policy is a filter on the table, never a join of
principals with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.plans.documents import effective_roles, role_of, visible
from ledgerline.sources.tables import Books

BUSINESS_TABLES = ("fin_vendors", "fin_clients", "fin_tours", "fin_payables", "fin_receivables",
                   "fin_payments", "fin_bookings", "fin_purchase_orders", "fin_rate_saves", "fin_uploads")


def read_policy(books: Books, table: str, principal: str) -> DataFrame:
    """The rows of ``table`` the principal may read."""
    role = role_of(books, principal)
    df = books.table(table)
    if table == "fin_profiles":
        return df.filter((F.col("id") == principal) | F.coalesce(role == "admin", F.lit(False)))
    if table == "fin_documents":
        return df.filter(visible(F.col("sensitivity"), role))
    if table in BUSINESS_TABLES:
        return df.filter(role.isNotNull())
    raise ValueError(f"no read policy for {table}")


def may_write(role: Column, table: str, action: str) -> Column:
    """Whether a role may insert, update or delete rows of ``table``."""
    staff = F.coalesce(role.isin(*codes.STAFF_ROLES), F.lit(False))
    manager = F.coalesce(role.isin(*codes.MANAGER_ROLES), F.lit(False))
    if action not in ("insert", "update", "delete"):
        raise ValueError(f"unknown action {action!r}")
    if table == "fin_documents":
        return manager
    if table == "fin_payments":
        return staff if action == "insert" else F.lit(False)
    if table == "fin_profiles":
        return F.coalesce(role == "admin", F.lit(False))
    if table in ("fin_vendors", "fin_clients", "fin_tours"):
        return staff
    if table in BUSINESS_TABLES:
        return manager if action == "delete" else staff
    raise ValueError(f"no write policy for {table}")


def write_policy(books: Books, table: str, action: str, principal: str,
                 batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a change batch into the rows the principal may write and the denied ones.

    The split is whole: every batch row lands in exactly one of the two.
    """
    allowed = may_write(role_of(books, principal), table, action)
    flagged = batch.withColumn("_allowed", allowed)
    return (flagged.filter("_allowed").drop("_allowed"), flagged.filter(~F.col("_allowed")).drop("_allowed"))


PROTECTED_TABLES = ("fin_profiles", "fin_vendors", "fin_clients", "fin_tours", "fin_payables", "fin_receivables",
                    "fin_payments", "fin_documents")


def policy_matrix(books: Books) -> DataFrame:
    """Per principal and protected table: how many rows it may read, and whether it may insert, update or delete.

    Every table is counted once; the counts meet the principals as scalars, never row by row.
    """
    role = F.col("role")
    rows = []
    for table in PROTECTED_TABLES:
        df = books.table(table)
        if table == "fin_documents":
            tiers = df.groupBy("sensitivity").agg(F.count(F.lit(1)).alias("n"))
            internal, restricted = (tiers.filter(F.col("sensitivity") == tier).agg(F.sum("n")).scalar()
                                    for tier in codes.SENSITIVITIES)
            readable = (F.when(role.isin(*codes.MANAGER_ROLES), F.coalesce(internal, F.lit(0)) + F.coalesce(restricted, F.lit(0)))
                        .when(role.isNotNull(), F.coalesce(internal, F.lit(0))).otherwise(0))
        else:
            ids = df.select("id").distinct() if table == "fin_payments" else df
            every = ids.agg(F.count(F.lit(1))).scalar()
            readable = (F.when(role == "admin", every).otherwise(1) if table == "fin_profiles"
                        else F.when(role.isNotNull(), every).otherwise(0))
        rows.append(F.struct(F.lit(table.removeprefix("fin_")).alias("table_name"), readable.cast("long").alias("readable_rows"),
                             *[may_write(role, table, action).alias(f"may_{action}") for action in ("insert", "update", "delete")]))
    return effective_roles(books).select(F.col("id").alias("principal"), F.inline(F.array(*rows)))


def tables_as_seen_by(books: Books, principal: str) -> dict[str, DataFrame]:
    """The protected tables with only the rows that one principal may read."""
    return {table: read_policy(books, table, principal) for table in PROTECTED_TABLES}


_STAFF, _MANAGER = "r.role IN ('clerk', 'manager', 'admin')", "r.role IN ('manager', 'admin')"
_RIGHTS = {
    "vendors": (_STAFF, _STAFF, _STAFF), "clients": (_STAFF, _STAFF, _STAFF), "tours": (_STAFF, _STAFF, _STAFF),
    "payables": (_STAFF, _STAFF, _MANAGER), "receivables": (_STAFF, _STAFF, _MANAGER), "payments": (_STAFF, "false", "false"),
    "documents": (_MANAGER, _MANAGER, _MANAGER),
}
POLICY_MATRIX_SQL = """
WITH r AS (SELECT id, CASE WHEN active THEN role END AS role FROM fin_profiles)
SELECT r.id AS principal, 'profiles' AS table_name, (SELECT count(*) FROM fin_profiles p WHERE p.id = r.id OR r.role = 'admin')
       AS readable_rows, coalesce(r.role = 'admin', false) AS may_insert, coalesce(r.role = 'admin', false) AS may_update,
       coalesce(r.role = 'admin', false) AS may_delete FROM r
""" + "".join(f"""UNION ALL
SELECT r.id, '{table}', (SELECT count(DISTINCT id) FROM fin_{table} t WHERE r.role IS NOT NULL{
    " AND (t.sensitivity = 'internal' OR t.sensitivity = 'restricted' AND " + _MANAGER + ")" if table == "documents" else ""}),
       {", ".join(f"coalesce({right}, false)" for right in rights)} FROM r
""" for table, rights in _RIGHTS.items())
