"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from mercato.tables import FEED_TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def diff(a, b, limit=5):
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return only_a, only_b
