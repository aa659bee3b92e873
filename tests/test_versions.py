"""The versioned store, refreshes and record histories; all rows built here are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, duck
from strewn.operators import history
from strewn.plans import store_jobs
from strewn.sources import tables

SMALL = "id long, t int, v string"


def test_history_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(store_jobs.record_history(spark, folder), duck(folder), history.RECORD_HISTORY_SQL)


def test_values_that_return_are_new_versions(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    row = dict.fromkeys(tables.LANDINGS_COLUMNS)
    masses = [1.0, 1.0, None, 1.0, float("nan")]
    rows = [tuple((row | {"id": 1, "mass": m, "imported_at": d}).values()) for m, d in zip(masses, day)]
    got = sorted((r.version, r.valid_from, r.valid_to) for r in history.record_history(spark.createDataFrame(rows * 2, tables.LANDINGS_SCHEMA)).collect())
    assert got == [(1, day[0], day[2]), (2, day[2], day[3]), (3, day[3], day[4]), (4, day[4], None)]


def test_quarterly_versions(spark, sf001):
    got = store_jobs.store_versions(spark, sf001).orderBy("version").collect()
    rows = sorted(map(tuple, tables.landings(spark, sf001).select("imported_at", "id").collect()))
    seen: set = set()
    for number, row in enumerate(got, 1):
        ids = {i for t, i in rows if dt.date(t.year, 3 * ((t.month - 1) // 3) + 1, 1) == row.quarter_start}
        assert (row.version, row.added, row.records) == (number, len(ids - seen), len(ids | seen))
        assert row.added + row.changed + row.unchanged == row.records and row.changed <= len(ids & seen)
        seen |= ids
    assert seen == {i for _, i in rows}
