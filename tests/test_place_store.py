"""The store laid out by place, place summaries, and search requests as text."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from strewn.operators.geo import Box
from strewn.plans import store_jobs
from strewn.sources import place_store, search_requests, tables

VALID = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_box_search_opens_few_files(request, spark, tmp_path, folder):
    path = request.getfixturevalue(folder)
    landings = tables.landings(spark, path)
    place_store.write_by_place(landings, f"{tmp_path}/store", 40)
    whole = spark.read.parquet(f"{tmp_path}/store/records")
    assert whole.exceptAll(landings).count() == 0 == landings.exceptAll(whole).count()
    for box, where in (
        (Box(35, 40.7, -73, 0), "lat BETWEEN 35 AND 40.7 AND lon BETWEEN -73 AND 0"),
        (Box(-90, -60, 170, -170), "lat <= -60 AND (lon >= 170 OR lon <= -170)"),
    ):
        found = place_store.records_in_box(spark, f"{tmp_path}/store", box)
        assert_same_rows(found, duck(path), f"SELECT * FROM landings WHERE {VALID} AND {where}")
        opened = [r.opens for r in place_store.files_in_reach(spark, f"{tmp_path}/store", box).collect()]
        assert len(found.inputFiles()) == sum(opened) < len(opened) / 2 and len(opened) > 20


def test_place_scan_job(spark, sf001):
    sql = f"SELECT * FROM landings WHERE {VALID} AND lat BETWEEN 35 AND 40.7 AND lon BETWEEN -73 AND 0"
    assert_same_rows(store_jobs.store_place_scan(spark, sf001), duck(sf001), sql)


def test_box_requests_as_text_or_objects(spark, tmp_path):
    # Made-up requests.
    def request(field: str, a: str, b: str) -> str:
        return f'{{"query": {{"filtered": {{"filter": {{"geo_bounding_box": {{"{field}": {{"top_left": {a}, "bottom_right": {b}}}}}}}}}}}}}'

    texts = [
        request("location", '"90.0, -90.0"', '" -90 ,90.0"'),
        request("location", '{"lat": 90.0, "lon": -90.0}', '{"lon": 90, "lat": -90}'),
        request("pin.location", '"1,2"', '"0,3"'),
        request("location", '"1,2"', '"3,4"'),
        request("location", '"-180,2"', '"-181,4"'),
        request("location", '"1"', '"0,4"'),
        '{"query": {"match_all": {}}}', "no json", None,
    ]
    read = search_requests.box_requests(spark.createDataFrame(list(enumerate(texts)), "search_id long, text string")).orderBy("search_id").collect()
    assert tuple(read[0])[1:] == tuple(read[1])[1:] == ("location", 90.0, -90.0, -90.0, 90.0, True, None)
    assert [r.reason for r in read[2:]] == [
        "field is not a stored point", "top below bottom", "corner out of range", "missing corner", *["not a box request"] * 3,
    ]
