"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("match_rounds", "round_items", "match_files")


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def spark_vs_sql(df, sql: str, sf_dir: str, places: int = 6, ordered: bool = False):
    """Assert that ``df`` and ``sql`` return the same rows (as multisets,
    or in the same order with ``ordered``) and the same column names."""
    con = duck(sf_dir)
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    got = df.collect()
    assert list(df.columns) == names, (df.columns, names)
    if ordered:
        g = [tuple(norm(x, places) for x in r) for r in got]
        e = [tuple(norm(x, places) for x in r) for r in expected]
        assert g == e
        return len(got)
    g, e = rows_of(got, places), rows_of(expected, places)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; "
                             f"missing {missing}; extra {extra}")
    return len(got)
