"""Jobs that change the ledgers: applying payments, appends, upserts, deletes, ingest.

Every job is a pure function from input DataFrames to output DataFrames
(plus refused rows where the job validates), and a ``run_*`` companion that
writes the outputs as new table versions below a folder it is given. Parquet
has no row-level update, so updates and deletes are joins:

* update by key  - ``base LEFT JOIN changes`` choosing the changed value per
  column where a change matched (a new null wins), plus new keys appended;
* delete by key  - ``base LEFT ANTI JOIN chosen keys``;
* insert once    - ``new LEFT ANTI JOIN base`` on the key, then union.

All of these shuffle on the key only, so a skewed key is split by AQE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.operators.known import with_known
from ledgerline.plans.quality import payment_rule_hits
from ledgerline.plans.suppliers import rate_contracts
from ledgerline.sinks.versions import write_version
from ledgerline.sources.tables import SCHEMAS, TABLE_NAMES, Books, table_path


# ---------------------------------------------------------------- payments

def apply_payments(payables: DataFrame, receivables: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply valid payments to the opening balances: one row per bill and per invoice.

    Payments are summed per target before the join, so the join carries one
    row per paid bill; a bill with many payments never fans out. The set key
    chooses the target (not ``direction``) and a key without a ledger row
    changes nothing. Status follows the final total only, so the order of
    payments does not matter.
    """
    return apply_totals(payables, receivables, P.applied_totals(payments))


def apply_totals(payables: DataFrame, receivables: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply per-target payment totals (side, target_id, applied, payment_count) to the ledgers."""
    pay = payables.select(F.lit("payable").alias("side"), "id", "amount",
                          F.col("paid_amount").alias("stored_paid"), F.col("status").alias("stored_status"))
    rec = receivables.select(F.lit("receivable").alias("side"), "id", "amount",
                             F.col("received_amount").alias("stored_paid"),
                             F.col("status").alias("stored_status"))
    ledger = pay.unionByName(rec)
    j = ledger.join(totals, (ledger["side"] == totals["side"]) & (ledger["id"] == totals["target_id"]), "left")
    applied = F.coalesce(F.col("applied"), F.lit(0)).cast("decimal(18,2)")
    paid = (F.col("stored_paid") + applied).cast("decimal(18,2)")
    settled = F.when(ledger["side"] == "payable", F.lit("paid")).otherwise(F.lit("settled"))
    unpaid = F.when(ledger["side"] == "payable", F.lit("unpaid")).otherwise(F.lit("open"))
    status = (F.when(F.col("payment_count").isNull(), F.col("stored_status"))
              .when(paid >= F.col("amount"), settled)
              .when(paid > 0, F.lit("partial"))
              .otherwise(unpaid))
    return j.select(ledger["side"], ledger["id"], "amount", applied.alias("applied"), paid.alias("paid"),
                    (F.col("amount") - paid).cast("decimal(18,2)").alias("balance"),
                    F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
                    status.alias("status"))


def apply_payments_batch(books: Books) -> DataFrame:
    return apply_payments(books.payables, books.receivables, books.payments)


def updated_ledger(ledger: DataFrame, applied: DataFrame, side: str, paid_column: str,
                   run_ts: dt.datetime | Column) -> DataFrame:
    """The ledger table with new paid amount and status; ``updated_at`` stamped where changed."""
    stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    a = applied.filter(F.col("side") == side).select(
        F.col("id").alias("_aid"), F.col("paid").alias("_paid"), F.col("status").alias("_status"),
        F.col("payment_count").alias("_n"))
    j = ledger.join(a, ledger["id"] == a["_aid"], "left")
    changed = F.coalesce(F.col("_n") > 0, F.lit(False))
    cols = []
    for c in ledger.columns:
        if c == paid_column:
            cols.append(F.when(changed, F.col("_paid")).otherwise(F.col(c)).cast("decimal(14,2)").alias(c))
        elif c == "status":
            cols.append(F.when(changed, F.col("_status")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(ledger[c])
    return j.select(*cols)


def log_time(payments: DataFrame) -> Column:
    """The latest ``created_at`` of the log, as a scalar subquery: the time the inputs describe."""
    return payments.agg(F.max("created_at")).scalar()


def run_apply_payments(books: Books, out_root: str, run_id: str,
                       run_ts: dt.datetime | None = None) -> dict[str, str]:
    """Quarantine invalid log rows, write the updated ledgers and the per-row result.

    Changed rows get ``updated_at = run_ts``; without one, the latest
    ``created_at`` of the log is used, so a rerun on the same inputs writes
    the same tables.
    """
    stamp = log_time(books.payments) if run_ts is None else run_ts
    hits = payment_rule_hits(P.unique_payments(books.payments), books.payables, books.receivables)
    quarantine = hits.filter(F.size("rules") > 0).select(*books.payments.columns, "rules")
    applied = apply_payments_batch(books)
    paths = {
        "quarantine": write_version(quarantine, out_root, "payment_quarantine", run_id),
        "applied": write_version(applied, out_root, "applied_payments", run_id),
    }
    applied = applied.sparkSession.read.parquet(paths["applied"])
    paths["fin_payables"] = write_version(
        updated_ledger(books.payables, applied, "payable", "paid_amount", stamp), out_root, "fin_payables", run_id)
    paths["fin_receivables"] = write_version(
        updated_ledger(books.receivables, applied, "receivable", "received_amount", stamp),
        out_root, "fin_receivables", run_id)
    return paths


# ---------------------------------------------------------------- appends

def _refusals(batch: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """The batch with an array ``rules`` of the rules each row breaks."""
    hits = F.filter(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(n)) for n, t in rules]),
                    lambda x: x.isNotNull())
    return batch.withColumn("rules", hits)


def _append_once(existing: DataFrame, accepted: DataFrame, key: str = "id") -> DataFrame:
    """Existing rows unchanged, plus the accepted rows whose key is not yet present."""
    new = accepted.join(existing.select(key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def _split(batch: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    checked = _refusals(batch, rules)
    accepted = checked.filter(F.size("rules") == 0).drop("rules")
    refused = checked.filter(F.size("rules") > 0)
    return accepted, refused


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def append_payables(books: Books, batch: DataFrame | None = None,
                    existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate and normalise bills as the bill form does; returns (new table, refused rows)."""
    batch = books.payables if batch is None else batch
    existing = _empty(books.spark, "fin_payables") if existing is None else existing
    b = with_known(with_known(batch, "vendor_id", books.vendors, "vendor_ok"), "tour_id", books.tours, "tour_ok")
    rules = [("unknown_vendor", ~F.col("vendor_ok")), ("amount_not_positive", F.col("amount") <= 0),
             ("paid_negative", F.col("paid_amount") < 0),
             ("unknown_tour", F.col("tour_id").isNotNull() & ~F.col("tour_ok")),
             ("bad_kind", ~F.col("kind").isin(*codes.PAYABLE_KINDS)),
             ("bad_status", ~F.col("status").isin(*codes.PAYABLE_STATUSES))]
    accepted, refused = _split(b, rules)
    normal = accepted.withColumns({
        "tour_id": F.when(F.col("kind") == "booking", F.col("tour_id")),
        "invoice_no": C.empty_to_null("invoice_no"),
        "description": C.empty_to_null("description")})
    return _append_once(existing, normal), refused.select("id", "rules")


def append_receivables(books: Books, batch: DataFrame | None = None,
                       existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate and normalise client invoices as the invoice form does."""
    batch = books.receivables if batch is None else batch
    existing = _empty(books.spark, "fin_receivables") if existing is None else existing
    b = with_known(with_known(batch, "client_id", books.clients, "client_ok"), "tour_id", books.tours, "tour_ok")
    rules = [("unknown_client", ~F.col("client_ok")), ("amount_not_positive", F.col("amount") <= 0),
             ("received_negative", F.col("received_amount") < 0),
             ("unknown_tour", F.col("tour_id").isNotNull() & ~F.col("tour_ok")),
             ("bad_status", ~F.col("status").isin(*codes.RECEIVABLE_STATUSES))]
    accepted, refused = _split(b, rules)
    normal = accepted.withColumns({
        "invoice_type": F.coalesce(F.col("invoice_type"), F.lit("client")),
        "invoice_no": C.empty_to_null("invoice_no"),
        "description": C.empty_to_null("description")})
    return _append_once(existing, normal), refused.select("id", "rules")


def append_bookings(books: Books, batch: DataFrame | None = None,
                    existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Normalise blanks to null, then refuse rows with neither reference nor description."""
    batch = books.bookings if batch is None else batch
    existing = _empty(books.spark, "fin_bookings") if existing is None else existing
    b = batch.withColumns({c: C.blank_to_null(c) for c in ("reference", "description", "notes")})
    rules = [("reference_or_description", F.col("reference").isNull() & F.col("description").isNull()),
             ("bad_status", ~F.col("status").isin(*codes.BOOKING_STATUSES))]
    accepted, refused = _split(b, rules)
    return _append_once(existing, accepted), refused.select("id", "rules")


def append_purchase_orders(books: Books, batch: DataFrame | None = None,
                           existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Normalise blanks and a missing status, then validate supplier, amount and status."""
    batch = books.purchase_orders if batch is None else batch
    existing = _empty(books.spark, "fin_purchase_orders") if existing is None else existing
    b = batch.withColumns({c: C.blank_to_null(c) for c in ("po_number", "description", "notes")})
    b = b.withColumn("status", F.coalesce(F.col("status"), F.lit("open")))
    b = with_known(b, "vendor_id", books.vendors, "vendor_ok")
    rules = [("unknown_vendor", ~F.col("vendor_ok")), ("amount_negative", F.col("amount") < 0),
             ("bad_status", ~F.col("status").isin(*codes.PO_STATUSES))]
    accepted, refused = _split(b, rules)
    return _append_once(existing, accepted.drop("vendor_ok")), refused.select("id", "rules")


def append_payments(books: Books, feed: DataFrame | None = None,
                    existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append accepted feed rows to the log once; ids already in the log are left alone.

    A direction that does not match the key is accepted, as the store
    allows it; the other log rules refuse the row.
    """
    feed = books.payments if feed is None else feed
    existing = _empty(books.spark, "fin_payments") if existing is None else existing
    hits = payment_rule_hits(P.unique_payments(feed), books.payables, books.receivables)
    blocking = F.filter("rules", lambda r: r != "direction_mismatch")
    accepted = hits.filter(F.size(blocking) == 0).drop("rules")
    refused = hits.filter(F.size(blocking) > 0).select("id", blocking.alias("rules"))
    return _append_once(existing, accepted), refused


def delete_cascade_payments(books: Books, payable_ids: DataFrame | None = None,
                            receivable_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete chosen bills and invoices and every payment that points to them.

    Defaults: void bills and written-off invoices. Returns the new payables,
    receivables and payment log; repeated log rows stay repeated.
    """
    dp = (books.payables.filter(F.col("status") == "void").select("id")
          if payable_ids is None else payable_ids.select("id")).distinct()
    dr = (books.receivables.filter(F.col("status") == "written_off").select("id")
          if receivable_ids is None else receivable_ids.select("id")).distinct()
    pay = books.payments
    kept = (pay.join(dp.withColumnRenamed("id", "_dp"), pay["payable_id"] == F.col("_dp"), "left_anti")
               .join(dr.withColumnRenamed("id", "_dr"), pay["receivable_id"] == F.col("_dr"), "left_anti"))
    return {"fin_payments": kept,
            "fin_payables": books.payables.join(dp, "id", "left_anti"),
            "fin_receivables": books.receivables.join(dr, "id", "left_anti")}


# ---------------------------------------------------------------- upserts

VENDOR_FORM_FIELDS = ("name", "category", "city", "country", "email", "phone", "contact_person", "notes")


def upsert_vendors(books: Books, changes: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply supplier form edits: update by id, insert rows without id; returns (table, refused).

    Text is trimmed and blanks become null; a blank name refuses the row.
    terms_days is the typed whole number when above 0, else 30; active is
    ``active_text = 'true'``. Per id only the latest edit counts; unknown
    ids change nothing. Every inserted supplier gets a new random id.
    """
    c = changes.select(
        "id", *[C.blank_to_null(f).alias(f) for f in VENDOR_FORM_FIELDS],
        C.strip_ws("terms_text").try_cast("int").alias("_terms"),
        F.coalesce(F.col("active_text") == "true", F.lit(False)).alias("_active"), "edited_at", "terms_text",
        "active_text")
    c = c.withColumn("_terms", F.when(F.col("_terms") > 0, F.col("_terms")).otherwise(F.lit(30)).cast("int"))
    c = c.drop("terms_text", "active_text")
    refused = c.filter(F.col("name").isNull())
    ok = c.filter(F.col("name").isNotNull())
    updates = (ok.filter(F.col("id").isNotNull())
               .groupBy("id").agg(F.max_by(F.struct(*VENDOR_FORM_FIELDS, "_terms", "_active"), "edited_at").alias("_c"))
               .select(F.col("id").alias("_cid"), "_c"))
    base = books.vendors
    j = base.join(updates, base["id"] == updates["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    cols = []
    for name in base.columns:
        if name in VENDOR_FORM_FIELDS:
            cols.append(F.when(hit, F.col(f"_c.{name}")).otherwise(base[name]).alias(name))
        elif name == "terms_days":
            cols.append(F.when(hit, F.col("_c._terms")).otherwise(base[name]).alias(name))
        elif name == "active":
            cols.append(F.when(hit, F.col("_c._active")).otherwise(base[name]).alias(name))
        else:
            cols.append(base[name])
    updated = j.select(*cols)
    inserts = ok.filter(F.col("id").isNull()).select(
        F.expr("uuid()").alias("id"),
        *VENDOR_FORM_FIELDS, F.col("_terms").alias("terms_days"), F.col("_active").alias("active"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("contact"), F.lit(None).cast("string").alias("tax_id"))
    table = updated.unionByName(inserts.select(*base.columns))
    return table, refused.select("id", "name", "edited_at")


def run_upsert_vendors(books: Books, changes: DataFrame, run_ts: dt.datetime, out_root: str,
                       run_id: str) -> dict[str, str]:
    """Apply supplier edits; write the refused rows and the new supplier table version."""
    table, refused = upsert_vendors(books, changes, run_ts)
    return {"refused_vendor_edits": write_version(refused, out_root, "refused_vendor_edits", run_id),
            "fin_vendors": write_version(table, out_root, "fin_vendors", run_id)}


def upsert_rate_contracts(books: Books) -> DataFrame:
    """The current rate contract per id, folded from its save history."""
    return rate_contracts(books)


# ---------------------------------------------------------------- ingest

class SchemaDrift(ValueError):
    """A table's stored columns differ from its declared schema."""


def check_schema(df: DataFrame, table: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in SCHEMAS[table].fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaDrift(f"{table}: " + "; ".join(problems))


LOG_TABLES = ("fin_payments", "fin_rate_saves")


def ingest_finance_tables(spark: SparkSession, data_dir: str, out_root: str, run_id: str) -> DataFrame:
    """Read every table with its declared schema, write curated copies, report rows read and kept.

    The two log tables keep each distinct whole row once. Row counts are
    observed while each copy is written (``Observation``), so every table is
    read once; only the two counts per table reach the driver.
    """
    counts = []
    for table in TABLE_NAMES:
        raw = spark.read.parquet(table_path(data_dir, table))
        check_schema(raw, table)
        seen, kept = Observation(f"{table}_read"), Observation(f"{table}_written")
        df = raw.select(*SCHEMAS[table].fieldNames()).observe(seen, F.count(F.lit(1)).alias("n"))
        curated = df.distinct() if table in LOG_TABLES else df
        write_version(curated.observe(kept, F.count(F.lit(1)).alias("n")), out_root, table, run_id)
        counts.append((table, seen.get["n"], kept.get["n"]))
    return spark.createDataFrame(counts, "table string, rows_read long, rows_written long")


# ---------------------------------------------------------------- profiles

def new_profiles(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """An inactive viewer profile for every sign-up without one; the name comes from its JSON.

    ``signups`` has id, raw_user_meta_data (JSON text) and created_at. A
    missing name becomes ''. Existing profiles are kept unchanged, and a
    sign-up delivered several times makes one profile.
    """
    name = F.coalesce(F.get_json_object("raw_user_meta_data", "$.full_name"), F.lit(""))
    new = signups.select("id", name.alias("full_name"), F.lit("viewer").alias("role"),
                         F.lit(False).alias("active"), "created_at").distinct()
    return _append_once(existing, new)


def activate_profiles(profiles: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Set role, active flag and name of the profiles whose user e-mail is on the grant list.

    ``users`` maps profile id to e-mail; ``grants`` has email, role, active
    and full_name (null keeps the current value). E-mails compare trimmed
    and case-insensitively; the last grant per e-mail wins by position in
    the list (``seq``).
    """
    g = (grants.select(F.lower(C.strip_ws("email")).alias("_email"), "role", "active", "full_name", "seq")
         .groupBy("_email").agg(F.max_by(F.struct("role", "active", "full_name"), "seq").alias("_g")))
    u = users.select(F.col("id").alias("_uid"), F.lower(C.strip_ws("email")).alias("_email"))
    matched = u.join(g, "_email").select("_uid", "_g")
    j = profiles.join(matched, profiles["id"] == matched["_uid"], "left")
    return j.select("id", F.coalesce(F.col("_g.full_name"), F.col("full_name")).alias("full_name"),
                    F.coalesce(F.col("_g.role"), F.col("role")).alias("role"),
                    F.coalesce(F.col("_g.active"), F.col("active")).alias("active"), "created_at")


APPLY_PAYMENTS_BATCH_SQL = """
WITH t AS (
  SELECT CASE WHEN payable_id IS NOT NULL THEN 'payable' ELSE 'receivable' END AS side,
         coalesce(payable_id, receivable_id) AS target_id, sum(amount) AS applied, count(*) AS n
  FROM (SELECT DISTINCT * FROM fin_payments) WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL)
  GROUP BY 1, 2),
l AS (SELECT 'payable' AS side, id, amount, paid_amount AS stored, status FROM fin_payables
      UNION ALL SELECT 'receivable', id, amount, received_amount, status FROM fin_receivables),
j AS (SELECT l.*, CAST(coalesce(t.applied, 0) AS DECIMAL(18,2)) AS applied,
             CAST(l.stored + coalesce(t.applied, 0) AS DECIMAL(18,2)) AS paid, t.n
      FROM l LEFT JOIN t ON t.side = l.side AND t.target_id = l.id)
SELECT side, id, amount, applied, paid, CAST(amount - paid AS DECIMAL(18,2)) AS balance,
       coalesce(n, 0) AS payment_count,
       CASE WHEN n IS NULL THEN status
            WHEN paid >= amount THEN CASE WHEN side = 'payable' THEN 'paid' ELSE 'settled' END
            WHEN paid > 0 THEN 'partial'
            ELSE CASE WHEN side = 'payable' THEN 'unpaid' ELSE 'open' END END AS status
FROM j
"""

DELETE_CASCADE_PAYMENTS_SQL = """
SELECT * FROM fin_payments p
WHERE NOT coalesce(p.payable_id IN (SELECT id FROM fin_payables WHERE status = 'void'), false)
  AND NOT coalesce(p.receivable_id IN (SELECT id FROM fin_receivables WHERE status = 'written_off'), false)
"""

APPEND_PAYMENTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM fin_payments)
SELECT * FROM u
WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL)
  AND (payable_id IS NULL OR EXISTS (SELECT 1 FROM fin_payables p WHERE p.id = u.payable_id))
  AND (receivable_id IS NULL OR EXISTS (SELECT 1 FROM fin_receivables r WHERE r.id = u.receivable_id))
"""

APPEND_PAYABLES_SQL = """
SELECT p.id, nullif(p.invoice_no, '') AS invoice_no, p.vendor_id,
       CASE WHEN p.kind = 'booking' THEN p.tour_id END AS tour_id, p.kind, p.category,
       nullif(p.description, '') AS description, p.amount, p.currency, p.invoice_date, p.due_date, p.paid_amount,
       p.status, p.notes, p.created_by, p.created_at, p.updated_at
FROM fin_payables p
WHERE EXISTS (SELECT 1 FROM fin_vendors v WHERE v.id = p.vendor_id) AND p.amount > 0 AND p.paid_amount >= 0
  AND (p.tour_id IS NULL OR EXISTS (SELECT 1 FROM fin_tours t WHERE t.id = p.tour_id))
  AND p.kind IN ('booking', 'operational') AND p.status IN ('unpaid', 'partial', 'paid', 'void')
"""

APPEND_RECEIVABLES_SQL = """
SELECT r.id, nullif(r.invoice_no, '') AS invoice_no, r.client_id, r.tour_id, nullif(r.description, '') AS description,
       r.amount, r.currency, r.invoice_date, r.due_date, r.received_amount, r.status, r.notes, r.created_by,
       r.created_at, r.updated_at, coalesce(r.invoice_type, 'client') AS invoice_type
FROM fin_receivables r
WHERE EXISTS (SELECT 1 FROM fin_clients c WHERE c.id = r.client_id) AND r.amount > 0 AND r.received_amount >= 0
  AND (r.tour_id IS NULL OR EXISTS (SELECT 1 FROM fin_tours t WHERE t.id = r.tour_id))
  AND r.status IN ('open', 'partial', 'settled', 'written_off')
"""

APPEND_PURCHASE_ORDERS_SQL = """
SELECT o.id, nullif(trim(regexp_replace(o.po_number, '^\\s+|\\s+$', '', 'g')), '') AS po_number, o.vendor_id, o.category,
       nullif(trim(regexp_replace(o.description, '^\\s+|\\s+$', '', 'g')), '') AS description, o.amount, o.currency,
       o.needed_by, o.tour_id, nullif(trim(regexp_replace(o.notes, '^\\s+|\\s+$', '', 'g')), '') AS notes,
       coalesce(o.status, 'open') AS status, o.created_at
FROM fin_purchase_orders o
WHERE EXISTS (SELECT 1 FROM fin_vendors v WHERE v.id = o.vendor_id) AND o.amount >= 0
  AND coalesce(o.status, 'open') IN ('open', 'closed', 'cancelled')
"""

APPEND_BOOKINGS_SQL = """
SELECT * FROM (
  SELECT b.id, b.vendor_id, nullif(regexp_replace(b.reference, '^\\s+|\\s+$', '', 'g'), '') AS reference,
         nullif(regexp_replace(b.description, '^\\s+|\\s+$', '', 'g'), '') AS description, b.service_date, b.pax,
         b.status, b.amount, b.currency, b.tour_id, nullif(regexp_replace(b.notes, '^\\s+|\\s+$', '', 'g'), '') AS notes,
         b.created_at
  FROM fin_bookings b)
WHERE (reference IS NOT NULL OR description IS NOT NULL)
  AND status IN ('enquiry', 'quoted', 'confirmed', 'delivered', 'cancelled')
"""

INGEST_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written" if t in LOG_TABLES else
    f"SELECT '{t}' AS \"table\", count(*) AS rows_read, count(*) AS rows_written FROM {t}"
    for t in TABLE_NAMES)
