"""Each query with reference SQL matches DuckDB on the same tables.

The SQL lives beside each query in the library; here it runs on DuckDB views
of the Parquet tables and the rows are compared as multisets.
"""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duck, rows_of

from strewn.operators import classes, counts, geo, records
from strewn.plans import classify, imports, reports, store_jobs

CASES = {
    "counts_by_year": (reports.counts_by_year, counts.COUNTS_BY_YEAR_SQL),
    "yearly_report": (reports.yearly_report, counts.YEARLY_REPORT_SQL),
    "class_char_counts": (reports.class_char_counts, counts.CLASS_CHAR_COUNTS_SQL),
    "counts_by_class": (reports.counts_by_class, counts.COUNTS_BY_CLASS_SQL),
    "counts_by_year_and_class": (reports.counts_by_year_and_class, counts.COUNTS_BY_YEAR_AND_CLASS_SQL),
    "grid_cell_year_counts": (reports.grid_cell_year_counts, geo.GRID_CELL_YEAR_COUNTS_SQL),
    "location_parse": (reports.location_parse, counts.LOCATION_PARSE_SQL),
    "point_frequencies": (reports.point_frequencies, counts.POINT_FREQUENCIES_SQL),
    "repeated_points": (reports.repeated_points, counts.REPEATED_POINTS_SQL),
    "duplicate_records_report": (store_jobs.duplicate_records_report, records.DUPLICATE_RECORDS_SQL),
    "landings_with_class_id": (store_jobs.landings_with_class_id, classes.LANDINGS_WITH_CLASS_ID_SQL),
    "unmatched_classes": (store_jobs.unmatched_classes, classes.UNMATCHED_CLASSES_SQL),
    "class_index": (store_jobs.class_index, classes.CLASS_INDEX_SQL),
    "landings_with_class_index": (store_jobs.landings_with_class_index, classes.LANDINGS_WITH_CLASS_INDEX_SQL),
    "landings_import": (imports.landings_import, imports.IMPORT_ACCEPTED_SQL),
    "import_validation_summary": (imports.import_validation_summary, imports.IMPORT_SUMMARY_SQL),
    "named_schema_import": (imports.named_schema_import, imports.NAMED_SCHEMA_SQL),
    "naive_bayes_model": (classify.naive_bayes_model, classify.NB_MODEL_SQL),
    "train_test_split": (classify.train_test_split, classify.TRAIN_TEST_SPLIT_SQL),
}

# Queries whose winner per id may tie on equal rows are compared on keys only.
KEY_ONLY = {"landings_idempotent_import": ["id", "file_name", "line_no"]}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_idempotent_import_keys(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = imports.landings_idempotent_import(spark, tables_dir).select("id", "file_name", "line_no")
    sql = f"SELECT id, file_name, line_no FROM ({imports.IDEMPOTENT_IMPORT_SQL})"
    assert_same_rows(df, duck(tables_dir), sql)


# Rows tied on (imported_at, mass) may differ in other fields; any of them
# may be the current row.  These list every acceptable output row.
TIED_CURRENT_ROWS_SQL = """
SELECT * FROM landings l WHERE (imported_at, coalesce(mass, -1e308)) = (
  SELECT (max(imported_at), max(coalesce(mass, -1e308)) FILTER (WHERE imported_at = (
     SELECT max(imported_at) FROM landings x WHERE x.id = l.id)))
  FROM landings y WHERE y.id = l.id)
"""


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_latest_by_id_picks_a_current_row(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    got = rows_of(store_jobs.landings_latest_by_id(spark, tables_dir).collect())
    ok = set(rows_of(con.execute(TIED_CURRENT_ROWS_SQL).fetchall()))
    assert all(r in ok for r in got)
    want_ids = rows_of(con.execute("SELECT DISTINCT id FROM landings").fetchall())
    assert sorted((r[0],) for r in got) == sorted(want_ids)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_upsert_reports_merges_by_id(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    got = rows_of(store_jobs.landings_upsert_reports(spark, tables_dir).collect())
    want = rows_of(con.execute(records.UPSERT_REPORTS_SQL).fetchall())
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)
    tied = {r[0] for r in con.execute(
        f"SELECT id FROM ({TIED_CURRENT_ROWS_SQL}) GROUP BY id HAVING count(DISTINCT (name, nametype, recclass, fall, "
        "year, lat, lon, location)) > 1").fetchall()}
    assert [r for r in got if r[0] not in tied] == [r for r in want if r[0] not in tied]
