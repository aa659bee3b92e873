"""Comparing results with SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ["landings", "landing_lines", "landing_reports", "saved_searches", "class_types", "labeled_points"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, con, sql):
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only ours: {sorted(g - w, key=repr)[:5]}; "
            f"only expected: {sorted(w - g, key=repr)[:5]}"
        )
