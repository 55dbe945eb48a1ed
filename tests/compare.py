"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["landed_pages", "landed_files", "billing_accounts", "payment_methods", "subscriptions", "invoices",
          "bill_run_definitions", "notifications", "crm_outbox", "prospects_current"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v, json_value: bool = False):
    if v is None:
        return None
    if json_value and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", repr(float(v)))
    if isinstance(v, int):
        return ("num", repr(float(v))) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()], df.columns


def compare(spark_df, tables_dir: str, sql: str, json_cols=()):
    got, cols = rows_of(spark_df)
    names, want = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    js = [c in json_cols for c in cols]
    g = Counter(tuple(norm(v, j) for v, j in zip(r, js)) for r in got)
    w = Counter(tuple(norm(v, j) for v, j in zip(r, js)) for r in want)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"rows {len(got)} vs {len(want)}; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
    return len(got)
