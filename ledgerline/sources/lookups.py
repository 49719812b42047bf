"""Lookup lists the portal keeps at hand: suppliers, clients, tours, rates and principals.

Each is a projection of one table with its filter pushed to the scan and an
explicit null order (ascending lists put missing values last, descending
lists put them first), ties broken by id so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import Books


def active_vendors(books: Books) -> DataFrame:
    """Active suppliers (id, name, category) by name."""
    return (books.vendors.filter(F.col("active")).select("id", "name", "category")
            .orderBy(F.col("name").asc_nulls_last(), "id"))


def all_vendors(books: Books) -> DataFrame:
    """Every supplier with its place (id, name, category, city, country)."""
    return books.vendors.select("id", "name", "category", "city", "country")


def active_clients(books: Books) -> DataFrame:
    """Active clients (id, name, type) by name."""
    return (books.clients.filter(F.col("active")).select("id", "name", "type")
            .orderBy(F.col("name").asc_nulls_last(), "id"))


def tours_latest_first(books: Books) -> DataFrame:
    """Tours by start date, latest first, undated tours on top."""
    return books.tours.orderBy(F.col("start_date").desc_nulls_first(), "id")


def bookings_by_service_date(books: Books) -> DataFrame:
    return books.bookings.orderBy(F.col("service_date").asc_nulls_last(), "id")


def payments_of_direction(books: Books, direction: str) -> DataFrame:
    """The log rows of one direction as stored (filter pushed to the scan)."""
    return books.payments.filter(F.col("direction") == direction)


def purchase_orders_by_need(books: Books) -> DataFrame:
    return books.purchase_orders.orderBy(F.col("needed_by").asc_nulls_last(), "id")


def vendor_rates(contracts: DataFrame, vendor_id: str) -> DataFrame:
    """One supplier's current contracts, latest end first, open-ended ones last."""
    return (contracts.filter(F.col("vendor_id") == vendor_id)
            .orderBy(F.col("valid_to").desc_nulls_last(), "id"))


def documents_newest_first(books: Books) -> DataFrame:
    return books.documents.orderBy(F.col("created_at").desc_nulls_first(), "id")


def profile(books: Books, principal: str) -> DataFrame:
    """Exactly one profile row (full_name, role, active); raises when there is none or more."""
    rows = books.profiles.filter(F.col("id") == principal).select("full_name", "role", "active").limit(2)
    found = rows.count()
    if found != 1:
        raise LookupError(f"expected one profile for {principal!r}, found {found if found < 2 else 'several'}")
    return rows
