"""Property tests: each example is a whole batch of generated rows in one DataFrame."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strewn.functions.hashing import in_training_split
from strewn.functions.points import EARTH_RADIUS_KM, parse_location
from strewn.operators import geo

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

lat_st = st.one_of(st.floats(-90, 90), st.sampled_from([-90.0, 0.0, 90.0]))
lon_st = st.one_of(st.floats(-180, 180), st.sampled_from([-180.0, -90.0, 0.0, 90.0, 180.0]))
points_st = st.lists(st.tuples(lat_st, lon_st), min_size=1, max_size=60)


@SETTINGS
@given(points_st, st.lists(st.sampled_from([",", ", ", " ,", " , "]), min_size=60, max_size=60))
def test_location_text_round_trips(spark, pts, seps):
    # Made-up points written as location text with every spacing variant.
    rows = [(i, f"{la:.6f}{seps[i]}{lo:.6f}") for i, (la, lo) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, location string")
    got = {r.id: (r.p.lat, r.p.lon) for r in df.select("id", parse_location("location").alias("p")).collect()}
    for i, (la, lo) in enumerate(pts):
        assert got[i] == (float(f"{la:.6f}"), float(f"{lo:.6f}"))


@SETTINGS
@given(points_st)
def test_half_open_regions_partition_points(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    half = df.select(geo.region_ids(half_open=True).alias("r")).collect()
    assert all(len(r.r) == 1 for r in half)
    closed = df.select(geo.region_ids().alias("r")).collect()
    assert all(set(h.r) <= set(c.r) and 1 <= len(c.r) <= 4 for h, c in zip(half, closed))
    counts = {r.region_id: r.n for r in geo.counts_by_region(df, half_open=True).collect()}
    assert sum(counts.values()) == len(pts) and sorted(counts) == list(range(1, 9))


@SETTINGS
@given(points_st, lat_st, lon_st, st.floats(0, 21000))
def test_distance_prefilter_never_changes_result(spark, pts, clat, clon, km):
    df = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(pts)], "id long, lat double, lon double")
    got = {r.id for r in geo.within_distance(df, clat, clon, km).collect()}
    a = np.array(pts)
    p1, p2 = np.radians(clat), np.radians(a[:, 0])
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(a[:, 1] - clon) / 2) ** 2
    d = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))
    sure_in = {i for i in range(len(pts)) if d[i] <= km - 1e-6}
    sure_out = {i for i in range(len(pts)) if d[i] > km + 1e-6}
    assert sure_in <= got and not (got & sure_out)


@SETTINGS
@given(st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=80, unique=True), st.integers(1, 7))
def test_split_does_not_depend_on_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {r.id: r.t for r in df.select("id", in_training_split("id").alias("t")).collect()}
    b = {r.id: r.t for r in df.repartition(parts).select("id", in_training_split("id").alias("t")).collect()}
    assert a == b


SEARCH_SCHEMA = (
    "search_id bigint, kind string, field string, top_left struct<lat:double,lon:double>, "
    "bottom_right struct<lat:double,lon:double>, center struct<lat:double,lon:double>, distance double, "
    "unit string, year_from int, year_to int, page_size int"
)
grid_lat = st.one_of(lat_st, st.sampled_from([-80.0, -10.0, 10.0, 20.0, 45.5, 89.5]))
grid_lon = st.one_of(lon_st, st.sampled_from([-170.0, -10.0, 10.0, 20.0, 179.5]))
boxes_st = st.lists(st.tuples(grid_lat, grid_lat, grid_lon, grid_lon), min_size=1, max_size=8)
