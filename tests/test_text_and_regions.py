"""Moving the store through text, named regions, class masses, and limits of reports and searches."""

from __future__ import annotations

import datetime as dt

import duckdb
from comparison import assert_same_rows, duck

from strewn.operators import counts, geo, records
from strewn.plans import reports, store_jobs
from strewn.sources import lines, store, tables

POINTS = [(1, 10.0, 7.0), (2, 10.0, 1.0), (3, -20.0, 100.0), (4, 10.0, 4.0), (5, 45.0, -150.0), (6, -45.0, -150.0), (7, -44.0, -149.0), (8, -45.0, -158.0)]


def landings_at(spark, points):
    rows = [(i, None, None, None, None, None, 1900, lat, lon, None, None) for i, lat, lon in points]
    return spark.createDataFrame(rows, tables.LANDINGS_SCHEMA)


def saved(spark, kind, top_left=None, bottom_right=None, center=None, km=None):
    row = (1, kind, "location", top_left, bottom_right, center, km, km and "km", None, None, 50, None)
    return spark.createDataFrame([row], tables.SAVED_SEARCHES_SCHEMA)


def test_yearly_report_of_no_records_has_a_total(spark):
    assert [tuple(r) for r in counts.yearly_report(landings_at(spark, [])).collect()] == [("total", None, 0)]


def test_schema_report_shows_the_table_as_it_is(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "id int, extra string").write.parquet(f"{tmp_path}/landings.parquet")
    assert [r.data_type for r in store_jobs.schema_report(spark, str(tmp_path)).collect()] == ["int", "string"]


def test_named_fields_split_on_the_separator_as_text(spark):
    frame = spark.createDataFrame([("f", 1, "a|b|c")], "file_name string, line_no long, value string")
    assert lines.read_named_fields(frame, ["x", "y", "z"], sep="|").first()[2:] == ("a", "b", "c")


def test_long_years_keep_all_digits(spark):
    frame = landings_at(spark, [(1, 1.0, 1.0)]).withColumn("year", geo.F.lit(12345))
    assert "01/01/12345 " in store.export_text_lines(frame).first().value
    assert store.conform_records(frame).select(geo.F.year("year")).first()[0] == 12345


def test_records_come_back_from_text_files(spark, sf001, odd):
    for folder in (sf001, odd):
        got = store_jobs.landings_text_restore(spark, folder)
        assert all(".txt" in r.file_name for r in got.select("file_name").distinct().collect())
        sql = """
        SELECT id, coalesce(name, ''), coalesce(nametype, ''), coalesce(recclass, ''), coalesce(fall, ''), year, location
        FROM landings WHERE isfinite(mass) AND isfinite(lat) AND isfinite(lon) AND year BETWEEN 0 AND 9999 AND location <> ''
        AND NOT regexp_matches(concat(name, nametype, recclass, fall, location), '[;\n\r]')
        """
        assert_same_rows(got.select("id", "name", "nametype", "recclass", "fall", "year", "location"), duck(folder), sql)


def test_text_files_read_as_a_stream(spark, tmp_path):
    landings = landings_at(spark, POINTS)
    store.write_text_lines(store.export_text_lines(landings), f"{tmp_path}/text")
    query = lines.text_lines(spark, f"{tmp_path}/text", stream=True).writeStream.format("memory").queryName("text_read")
    query.trigger(availableNow=True).start().awaitTermination()
    batch = lines.text_lines(spark, f"{tmp_path}/text")
    assert sorted(map(tuple, spark.table("text_read").collect())) == sorted(map(tuple, batch.collect())) != []


def test_year_range_scan_equals_a_plain_filter(spark, sf001):
    got = store_jobs.store_year_range_scan(spark, sf001).drop("century")
    assert_same_rows(got, duck(sf001), f"SELECT {', '.join(got.columns)} FROM landings WHERE year BETWEEN 1800 AND 2000")


def test_named_regions(spark, odd):
    got = {r.region: r.n for r in reports.named_region_counts(spark, odd).collect()}
    con: duckdb.DuckDBPyConnection = duck(odd)
    valid = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    where = {"Antarctica": "lat <= -60", "Arctic": "lat >= 80", "Pacific": "lat BETWEEN -60 AND 60 AND (lon >= 150 OR lon <= -120)"}
    for name, condition in where.items():
        assert got[name] == con.execute(f"SELECT count(*) FROM landings WHERE {valid} AND {condition}").fetchall()[0][0]
    assert list(geo.counts_in_boxes(landings_at(spark, []), reports.NAMED_REGIONS).toPandas()["n"]) == [0] * 5


def test_class_masses_count_each_id_once(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 4)]
    rows = [
        (1, "L6", 5.0, day[0]), (1, "L6", 7.0, day[1]), (2, "L6", 7.0, day[0]), (3, "L6", None, day[0]),
        (4, None, float("nan"), day[0]), (5, "L6", 1.0, day[2]), (5, "L6", 1.0, day[2]),
    ]
    frame = spark.createDataFrame(rows, "id long, recclass string, mass double, imported_at timestamp")
    got = sorted(map(tuple, records.class_mass_report(frame).collect()))
    assert got == [("", 1, 0, None, None, None, None), ("L6", 4, 3, 15.0, 7.0, 7.0, 1)]


def test_class_medians_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        sql = """
        WITH latest AS (
          SELECT * FROM landings QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY imported_at DESC, mass DESC NULLS LAST, recclass DESC NULLS LAST) = 1
        )
        SELECT coalesce(recclass, ''), median(mass) FILTER (isfinite(mass)) FROM latest GROUP BY 1
        """
        assert_same_rows(reports.class_mass_report(spark, folder).select("recclass", "median_mass"), duck(folder), sql)
