"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from ledgerline.sources.tables import FEED_SCHEMAS, TABLE_NAMES, table_path


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, *FEED_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as a multiset unless ordered); returns row count."""
    names, expected = duck(sql, data_dir)
    assert list(df.columns) == names, (df.columns, names)
    got = norm_rows(df.collect())
    exp = norm_rows(expected)
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
    return len(got)
