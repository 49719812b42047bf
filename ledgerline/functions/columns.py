"""Column expressions shared by the reports.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions import codes

DASH = "—"
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal (or column) for comparisons with business dates."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def money_sum(c: str | Column) -> Column:
    """Sum of money values as ``decimal(18,2)``, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("decimal(18,2)")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Trim surrounding white space; a value with nothing left becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def empty_to_null(c: str | Column) -> Column:
    """'' becomes null; other values are kept exactly."""
    return F.nullif(col(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for null, '' and values of white space only."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def has_text(c: str | Column) -> Column:
    """True when the value is neither null nor ''."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def or_dash(c: str | Column) -> Column:
    """The value, or '—' when it is null or ''."""
    return F.coalesce(empty_to_null(c), F.lit(DASH))


def aging_bucket(status: str | Column, settled_status: str, due: str | Column,
                 as_of: dt.date | str | Column) -> Column:
    """Aging bucket of an open item, by the first rule that holds.

    A settled item is 'settled' whatever its date; an item without a due date
    is 'undated'; otherwise the days late decide, with 30, 60 and 90 days
    belonging to the lower bucket.
    """
    due = col(due)
    late = F.datediff(as_of_col(as_of), due)
    return (F.when(col(status) == settled_status, F.lit("settled"))
            .when(due.isNull(), F.lit("undated"))
            .when(late <= 0, F.lit("current"))
            .when(late <= 30, F.lit("1-30"))
            .when(late <= 60, F.lit("31-60"))
            .when(late <= 90, F.lit("61-90"))
            .otherwise(F.lit("90+")))


def as_of_col(as_of: dt.date | str | Column) -> Column:
    return as_date(as_of)


def overdue(due: str | Column, status: str | Column, as_of: dt.date | str | Column) -> Column:
    """Past due and still open: a null due date or a closed status is never overdue."""
    return F.coalesce(
        (col(due) < as_of_col(as_of)) & ~col(status).isin(*codes.CLOSED_STATUSES),
        F.lit(False))


def display_status(due: str | Column, status: str | Column,
                   as_of: dt.date | str | Column) -> Column:
    return F.when(overdue(due, status, as_of), F.lit("Overdue")).otherwise(col(status))


def text_match(q: str | None, columns: Iterable[str | Column]) -> Column:
    """Case-insensitive literal substring search over several columns.

    An empty query matches every row; a null column reads as ''. ``%`` and
    ``_`` are ordinary characters because ``contains`` is not a pattern match.
    """
    if not q:
        return F.lit(True)
    needle = F.lower(F.lit(q))
    tests = [F.lower(F.coalesce(col(c), F.lit(""))).contains(needle) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def label(code: str | Column, labels: Mapping[str, str]) -> Column:
    """Display label of a code; codes without a label are kept as they are."""
    pairs = [F.lit(x) for kv in labels.items() for x in kv]
    return F.coalesce(F.create_map(*pairs)[col(code)], col(code))


def long_date(d: str | Column) -> Column:
    """A date like 'Aug 4, 2026' (English month, day without leading zero)."""
    return F.date_format(col(d), "MMM d, yyyy")


def long_date_or_dash(d: str | Column) -> Column:
    return F.coalesce(long_date(d), F.lit(DASH))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def money_text(x: str | Column) -> Column:
    """Two decimals with ',' between thousands groups, '-' when negative."""
    return F.format_number(col(x), 2)


def megabytes_text(size_bytes: str | Column) -> Column:
    """Bytes as mebibytes with two decimals rounded half up and ' MB'; '—' for null or 0.

    Integer arithmetic keeps the rounding exact: size / 2^20 is a binary
    fraction, so ties such as 0.125 happen and must round up.
    """
    size = col(size_bytes)
    cents = F.floor((size * F.lit(100) + F.lit(524_288)) / F.lit(1_048_576)).cast("long")
    text = F.concat((cents / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((cents % 100).cast("string"), 2, "0"), F.lit(" MB"))
    return F.when(size.isNull() | (size == 0), F.lit(DASH)).otherwise(text)


def join_nonblank(sep: str, *columns: str | Column) -> Column:
    """Join the parts that are neither null nor '' with ``sep``; '—' if none."""
    return F.coalesce(F.nullif(F.concat_ws(sep, *[empty_to_null(c) for c in columns]), F.lit("")),
                      F.lit(DASH))


def booking_tag(status: str | Column) -> Column:
    """Colour tag of a booking: confirmed 'paid', cancelled 'void', else 'partial'."""
    s = col(status)
    return F.when(s == "confirmed", F.lit("paid")).when(s == "cancelled", F.lit("void")).otherwise(F.lit("partial"))


def po_tag(status: str | Column) -> Column:
    """Colour tag of an order: closed 'paid', cancelled 'void', else 'unpaid'."""
    s = col(status)
    return F.when(s == "closed", F.lit("paid")).when(s == "cancelled", F.lit("void")).otherwise(F.lit("unpaid"))


def is_live(status: str | Column) -> Column:
    return col(status).isin(*codes.LIVE_BOOKING_STATUSES)


def ratio_pct_1(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 rounded half away from zero to one decimal; null when den is 0.

    Both are amounts in cents, so the tenths of a per cent are found by whole-number division.
    """
    cents = lambda x: (F.abs(col(x)).cast("decimal(24,2)") * F.lit(100)).cast("decimal(24,0)")
    whole = F.nullif(cents(den), F.lit(0)) * F.lit(2)
    tenths = F.call_function("div", cents(num) * F.lit(2000) + cents(den), whole)
    return F.signum(col(num).cast("double")) * F.signum(col(den).cast("double")) * tenths / F.lit(10)


def plain_decimal_text(x: str | Column) -> Column:
    """A decimal in shortest plain form: '1234.5', '1200', '-3.05'."""
    s = col(x).cast("string")
    trimmed = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def guess_category(file_name: str | Column) -> Column:
    """Document category guessed from a file name by the ordered keyword rules."""
    name = F.lower(col(file_name))
    expr = None
    for category, words in codes.FILE_NAME_RULES:
        test = reduce(lambda a, b: a | b, [name.contains(w) for w in words])
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return expr.otherwise(F.lit("other"))


def safe_file_name(file_name: str | Column) -> Column:
    """Every character outside a-z, A-Z, 0-9, '.', '_' and '-' becomes '_'."""
    return F.regexp_replace(col(file_name), r"[^a-zA-Z0-9._-]", "_")


def strip_extension(file_name: str | Column) -> Column:
    """The name without its last '.extension'."""
    return F.regexp_replace(col(file_name), r"\.[^.]+$", "")


def valid_payment(amount: str | Column = "amount", payable_id: str | Column = "payable_id",
                  receivable_id: str | Column = "receivable_id") -> Column:
    """A log row the balance rule applies: positive amount and exactly one target key."""
    return (col(amount) > 0) & (col(payable_id).isNull() != col(receivable_id).isNull())


def short_number(x: str | Column) -> Column:
    """Compact figure: 1.23M from a million up, 1.2K from a thousand up, else the whole number."""
    v = col(x).cast("double")
    a = F.abs(v)
    millions = F.concat(F.regexp_replace(F.format_number(F.round(v / 1e6, 2), 2), ",", ""), F.lit("M"))
    thousands = F.concat(F.regexp_replace(F.format_number(F.round(v / 1e3, 1), 1), ",", ""), F.lit("K"))
    return (F.when(a >= 1e6, millions).when(a >= 1e3, thousands)
            .otherwise(F.round(v, 0).cast("long").cast("string")))


def plural(n: str | Column, one: str, many: str) -> Column:
    """``one`` for a count of 1 (or less), else ``many``."""
    return F.when(col(n) > 1, F.lit(many)).otherwise(F.lit(one))


def capitalise(x: str | Column) -> Column:
    """First letter upper-cased, the rest kept."""
    c = col(x)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def first_word(x: str | Column) -> Column:
    """The first word of the trimmed text."""
    return F.split_part(strip_ws(x), F.lit(" "), F.lit(1))


def path_prefix(path: str | Column) -> Column:
    """The first folder of a storage path (the whole path when it has no '/')."""
    return F.split_part(col(path), F.lit("/"), F.lit(1))


def tour_label(code: str | Column, title: str | Column) -> Column:
    """'code — title' of a tour."""
    return F.concat_ws(" — ", col(code), col(title))


def pct_text(x: str | Column) -> Column:
    """A percentage with one decimal and '%' (e.g. '12.5%'); '—' when missing."""
    return F.coalesce(F.concat(F.format_number(col(x), 1), F.lit("%")), F.lit(DASH))


def sensitivity_of(category: str | Column) -> Column:
    """Manifests are restricted; every other document is internal."""
    return F.when(col(category) == "manifest", F.lit("restricted")).otherwise(F.lit("internal"))


def with_headings(df):
    """The DataFrame with '_' in every column name replaced by a space, as report headings show."""
    return df.toDF(*[c.replace("_", " ") for c in df.columns])
