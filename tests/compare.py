"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["scoring_list", "labelled_months", "payment_months", "customer_loads",
          "model_probabilities", "extract_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits + 4}g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    names, expected = rows_of_duck(con, sql, digits)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df, digits)
    key = lambda r: repr(r)
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in set(got_sorted)][:5]
        extra = [r for r in got_sorted if r not in set(exp_sorted)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
