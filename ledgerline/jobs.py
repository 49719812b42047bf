"""Runnable jobs: one function of ``(spark, data_dir)`` per report or job.

Each job reads the finance tables of ``data_dir`` with their default
parameters (as-of date 2026-07-01 and so on) and returns its result as a
DataFrame. Library functions with parameters live in ``ledgerline.plans``;
these are the fixed entry points for schedulers and command lines.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.plans import (aging, anomalies, audit, bookings, close, dashboard, documents, history, ledger, lists, merges, models,
                              pages, payment_run, payments, policy, quality, reports, statements, store, suppliers, views)
from ledgerline.session import new_work_dir
from ledgerline.sinks.releases import Part, publish
from ledgerline.sinks.versions import new_run_id, write_version
from ledgerline.sources.tables import Books, read_books, table_path
from ledgerline.streaming import ledgers
from ledgerline.streaming import payments as streams


def on_books(report: Callable[[Books], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over ``Books`` into a job over a data folder."""

    @functools.wraps(report)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(read_books(spark, data_dir))

    return job


payables_aging = on_books(aging.payables_aging)
receivables_aging = on_books(aging.receivables_aging)
tour_margin = on_books(aging.tour_margin)
aging_report = on_books(aging.aging_report)
oldest_outstanding = on_books(aging.oldest_outstanding)
margin_by_tour = on_books(aging.margin_by_tour)
margin_totals = on_books(aging.margin_totals)
outstanding_by_currency = on_books(aging.outstanding_by_currency)
client_overdue_exposure = on_books(aging.client_overdue_exposure)
tour_cost_breakdown = on_books(aging.tour_cost_breakdown)

vendor_summary = on_books(dashboard.vendor_summary)
dashboard_payables = on_books(dashboard.dashboard_payables)
dashboard_receivables = on_books(dashboard.dashboard_receivables)
dashboard_counts = on_books(dashboard.dashboard_counts)
live_bookings_by_category = on_books(dashboard.live_bookings_by_category)
dashboard_figures = on_books(dashboard.dashboard_figures)

payables_list = on_books(lists.payables_list)
payables_list_totals = on_books(lists.payables_list_totals)
receivables_list = on_books(lists.receivables_list)
receivables_list_totals = on_books(lists.receivables_list_totals)
ops_stats = on_books(lists.ops_stats)
ops_list = on_books(lists.ops_list)
payment_schedule_totals = on_books(lists.payment_schedule_totals)
payment_schedule = on_books(lists.payment_schedule)
collections_stats = on_books(lists.collections_stats)
collections_open = on_books(lists.collections_open)
ledger_display_rows = on_books(lists.ledger_display_rows)
cash_forecast_by_week = on_books(lists.cash_forecast_by_week)

payments_stats = on_books(payments.payments_stats)
payments_list = on_books(payments.payments_list)
payment_ledger_recent = on_books(payments.payment_ledger_recent)
cash_flow_by_month = on_books(payments.cash_flow_by_month)
approx_payees_per_month = on_books(payments.approx_payees_per_month)
payment_delay_quantiles = on_books(payments.payment_delay_quantiles)
vendor_on_time_rate = on_books(payments.vendor_on_time_rate)
collections_by_client_month = on_books(payments.collections_by_client_month)

supplier_stats = on_books(suppliers.supplier_stats)
supplier_facets = on_books(suppliers.supplier_facets)
supplier_search = on_books(suppliers.supplier_search)
supplier_live_bookings = on_books(suppliers.supplier_live_bookings)
supplier_bookings = on_books(suppliers.supplier_bookings)
supplier_detail = on_books(suppliers.supplier_detail)
supplier_rates = on_books(suppliers.supplier_rates)
rate_contracts = on_books(suppliers.rate_contracts)
top_vendors_by_spend = on_books(suppliers.top_vendors_by_spend)
po_stats = on_books(suppliers.po_stats)
po_list = on_books(suppliers.po_list)
po_vs_billed = on_books(suppliers.po_vs_billed)
duplicate_bill_candidates = on_books(suppliers.duplicate_bill_candidates)
vendor_duplicate_groups = on_books(suppliers.vendor_duplicate_groups)

bookings_by_kind = on_books(bookings.bookings_by_kind)
bookings_kind_stats = on_books(bookings.bookings_kind_stats)
bookings_overview_stats = on_books(bookings.bookings_overview_stats)
bookings_by_category = on_books(bookings.bookings_by_category)
bookings_all = on_books(bookings.bookings_all)
unbilled_bookings = on_books(bookings.unbilled_bookings)
bookings_without_valid_rate = on_books(bookings.bookings_without_valid_rate)

vendor_statement = on_books(statements.vendor_statement)
vendor_statement_by_currency = on_books(statements.vendor_statement_by_currency)

classify_file_names = on_books(documents.classify_file_names)
document_list = on_books(documents.document_list)
access_matrix = on_books(documents.access_matrix)
policy_write_uploads = on_books(documents.policy_write_uploads)
check_documents = on_books(documents.check_documents)
document_display_rows = on_books(documents.document_display_rows)
storage_usage = on_books(documents.storage_usage)
batch_file_lists = on_books(documents.batch_file_lists)

report_payables = on_books(reports.report_payables)
report_receivables = on_books(reports.report_receivables)
report_bookings = on_books(reports.report_bookings)

check_amounts = on_books(quality.check_amounts)
check_required_fields = on_books(quality.check_required_fields)
check_unique_keys = on_books(quality.check_unique_keys)
check_foreign_keys = on_books(quality.check_foreign_keys)
check_code_lists = on_books(quality.check_code_lists)
check_payment_rows = on_books(quality.check_payment_rows)
check_payment_over_balance = on_books(quality.check_payment_over_balance)
check_not_null = on_books(quality.check_not_null)

aging_history = on_books(history.aging_history)
double_paid_bills = on_books(audit.double_paid_bills)
unauthorised_entries = on_books(audit.unauthorised_entries)
sql_views = on_books(views.view_totals)
unusual_bills = on_books(anomalies.unusual_bills)


# Jobs that write: each run writes below a new folder under the session's
# checkpoint root and returns what it wrote, read back from storage.

def register_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register upload batches: write refused files and the library with the new rows."""
    books = read_books(spark, data_dir)
    rows, refused = documents.register_documents(books)
    root, run = new_work_dir(spark, "register_documents"), new_run_id()
    write_version(refused, root, "refused_uploads", run)
    path = write_version(rows, root, "registered_uploads", run)
    new_rows = spark.read.parquet(path)
    write_version(books.documents.unionByName(documents.library_rows(new_rows)), root, "fin_documents", run)
    return new_rows


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete oversized documents as the first active admin; write the new library and removed paths."""
    books = read_books(spark, data_dir)
    kept, removed = documents.delete_documents(books)
    root, run = new_work_dir(spark, "delete_documents"), new_run_id()
    write_version(removed, root, "removed_files", run)
    return spark.read.parquet(write_version(kept, root, "fin_documents", run))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payables report as one CSV file and return its lines as read back."""
    folder = new_work_dir(spark, "export_report_csv")
    path = reports.export_report_csv(read_books(spark, data_dir), folder, "payables")
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def apply_payments_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log to the ledgers; writes quarantine, updated ledgers and per-row results."""
    root, run = new_work_dir(spark, "apply_payments_batch"), new_run_id()
    paths = ledger.run_apply_payments(read_books(spark, data_dir), root, run)
    return spark.read.parquet(paths["applied"])


def _append_job(name: str, fn: Callable, table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        root, run = new_work_dir(spark, name), new_run_id()
        out, refused = fn(read_books(spark, data_dir))
        write_version(refused, root, f"refused_{table}", run)
        return spark.read.parquet(write_version(out, root, table, run))
    job.__name__ = name
    job.__doc__ = f"Validate the {table} rows as a batch, append the accepted ones, list the refused."
    return job


append_payables = _append_job("append_payables", ledger.append_payables, "fin_payables")
append_receivables = _append_job("append_receivables", ledger.append_receivables, "fin_receivables")
append_bookings = _append_job("append_bookings", ledger.append_bookings, "fin_bookings")
append_purchase_orders = _append_job("append_purchase_orders", ledger.append_purchase_orders,
                                     "fin_purchase_orders")
append_payments = _append_job("append_payments", ledger.append_payments, "fin_payments")


def delete_cascade_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete void bills and written-off invoices with their payments; returns the new log."""
    root, run = new_work_dir(spark, "delete_cascade_payments"), new_run_id()
    out = ledger.delete_cascade_payments(read_books(spark, data_dir))
    paths = {t: write_version(df, root, t, run) for t, df in out.items()}
    return spark.read.parquet(paths["fin_payments"])


def upsert_rate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current rate contracts table folded from the save history."""
    root, run = new_work_dir(spark, "upsert_rate_contracts"), new_run_id()
    out = ledger.upsert_rate_contracts(read_books(spark, data_dir))
    return spark.read.parquet(write_version(out, root, "rate_contracts", run))


def upsert_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saves of the supplier form; writes refused saves and the new supplier table."""
    books, root, run = read_books(spark, data_dir), new_work_dir(spark, "upsert_vendors"), new_run_id()
    made_at = dt.datetime.combine(C.DEFAULT_AS_OF, dt.time())
    return spark.read.parquet(ledger.run_upsert_vendors(books, books.vendor_edits, made_at, root, run)["fin_vendors"])


def new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiles with an inactive one for every new account of the sign-up feed."""
    books = read_books(spark, data_dir)
    return ledger.new_profiles(books.signups, books.profiles)


def ingest_finance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the twelve tables with declared schemas, write curated copies, count rows."""
    root, run = new_work_dir(spark, "ingest_finance_tables"), new_run_id()
    return ledger.ingest_finance_tables(spark, data_dir, root, run)


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the payment log, then publish ledgers, aging and margins together."""
    return close.daily_close(read_books(spark, data_dir), new_work_dir(spark, "daily_close"), new_run_id())


def merge_duplicate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge suppliers that are one; writes the list of merged ids and the five tables with the kept ones."""
    books, root, run = read_books(spark, data_dir), new_work_dir(spark, "merge_duplicate_vendors"), new_run_id()
    merged = merges.merged_vendors(books)
    for name, rows in {"merged_vendors": merged, **merges.merge_vendors(books, merged)}.items():
        write_version(rows, root, name, run)
    return merges.merge_report(books, merged)


def vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all supplier records."""
    root = new_work_dir(spark, "vendor_history")
    return spark.read.parquet(write_version(history.vendor_history(read_books(spark, data_dir)), root, "vendor_history",
                                            new_run_id()))


def apply_row_policies(spark: SparkSession, data_dir: str, principal: str | None = None) -> DataFrame:
    """What everybody may read and change; writes the protected tables as one principal (default: the first active) sees them."""
    books, root, run = read_books(spark, data_dir), new_work_dir(spark, "apply_row_policies"), new_run_id()
    if principal is None:
        principal = books.profiles.filter("active").agg(F.min("id")).first()[0]
    for name, rows in policy.tables_as_seen_by(books, principal or "").items():
        write_version(rows, root, name, run)
    return policy.policy_matrix(books)


def publish_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bill and invoice lists as pages in due date order."""
    return pages.publish_list_pages(read_books(spark, data_dir), new_work_dir(spark, "publish_list_pages"))


def run_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay all due bills; publishes the payment log with the new payments next to the stored ones."""
    root, run = new_work_dir(spark, "payment_run"), new_run_id()
    paid = spark.read.parquet(write_version(payment_run.payment_run(read_books(spark, data_dir)), root, "transfers", run))
    made_at = dt.datetime.combine(C.DEFAULT_AS_OF, dt.time())
    new = write_version(payment_run.log_rows(paid, C.DEFAULT_AS_OF, made_at), root, "fin_payments", run)
    stored = table_path(data_dir, "fin_payments")
    publish(spark, root, 0, [Part("fin_payments", i, 2, path) for i, path in enumerate((stored, new))])
    return paid


def rebuild_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all store tables as the store's rules accept them; returns what was refused."""
    return store.rebuild_store(read_books(spark, data_dir), new_work_dir(spark, "rebuild_store"), new_run_id())


def refile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move leaking documents to the restricted tier; writes the list of moves and the new library."""
    books, root, run = read_books(spark, data_dir), new_work_dir(spark, "refile_documents"), new_run_id()
    moves = spark.read.parquet(write_version(documents.refile_documents(books), root, "moved_files", run))
    write_version(documents.refiled_library(books, moves), root, "fin_documents", run)
    return moves


def _stream_run(spark: SparkSession, name: str) -> streams.StreamRun:
    root = new_work_dir(spark, name)
    return streams.StreamRun(out_root=f"{root}/out", checkpoint=f"{root}/checkpoint")


def apply_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the payment log read as a stream; returns the balances after consuming it."""
    books = read_books(spark, data_dir)
    run = _stream_run(spark, "apply_payments_stream")
    return streams.run_balance_stream(spark, streams.stream_source(data_dir, "fin_payments"),
                                      books.payables, books.receivables, run)


def apply_payments_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the payment log read as a stream; returns what it changed, one row per bill or invoice."""
    books = read_books(spark, data_dir)
    feed = streams.run_ledger_stream(spark, streams.stream_source(data_dir, "fin_payments"), books.payables,
                                     books.receivables, _stream_run(spark, "apply_payments_changes"))
    return ledgers.folded_changes(feed)


def payments_per_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of valid payments per direction, maintained from the log read as a stream."""
    run = _stream_run(spark, "payments_per_day_stream")
    return streams.run_daily_stream(spark, streams.stream_source(data_dir, "fin_payments"), run)


def payment_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad payment rows as the log streams in; returns the quarantine table."""
    books = read_books(spark, data_dir)
    run = _stream_run(spark, "payment_quarantine_stream")
    return streams.run_quarantine_stream(spark, streams.stream_source(data_dir, "fin_payments"),
                                         books.payables, books.receivables, run)


def document_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the library, write hold-out accuracy and predictions for all uploads."""
    books = read_books(spark, data_dir)
    root, run = new_work_dir(spark, "document_category_model"), new_run_id()
    model = models.train_document_model(books)
    write_version(models.document_holdout_accuracy(books, model), root, "holdout_accuracy", run)
    return spark.read.parquet(write_version(models.document_category_model(books, model), root,
                                            "predictions", run))


def late_payment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on settled invoices, write hold-out quality, return scores of open invoices."""
    books = read_books(spark, data_dir)
    root, run = new_work_dir(spark, "late_payment_risk_model"), new_run_id()
    scores, quality_row = models.late_payment_risk_model(books)
    write_version(quality_row, root, "holdout_quality", run)
    return spark.read.parquet(write_version(scores, root, "risk_scores", run))
