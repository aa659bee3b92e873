"""Place filters, regions, grid cells and saved searches against brute force.

The brute-force versions evaluate every (search, record) pair in pandas on the
small tables; the library runs them as grid-cell equi-joins.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from comparison import duck
from pyspark.sql import functions as F

from strewn.functions.points import EARTH_RADIUS_KM, haversine_km
from strewn.operators import geo
from strewn.plans import reports
from strewn.sources import tables

UNIT_KM = {"km": 1.0, "m": 0.001, "mi": 1.609344}


def _valid_point(lat, lon):
    return lat.notna() & lon.notna() & lat.between(-90, 90) & lon.between(-180, 180)


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dlat, dlon = p2 - p1, np.radians(lon2 - lon1)
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _searches(tables_dir):
    return pd.read_parquet(f"{tables_dir}/saved_searches.parquet")


def _landings(tables_dir):
    return pd.read_parquet(f"{tables_dir}/landings.parquet", columns=["id", "lat", "lon", "year"])



def _brute_boxes(tables_dir):
    s, lnd = _searches(tables_dir), _landings(tables_dir)
    lnd = lnd[_valid_point(lnd.lat, lnd.lon)]
    out = []
    for r in s.itertuples():
        if r.kind != "geo_bounding_box" or r.field != "location":
            continue
        tl, br = r.top_left, r.bottom_right
        if tl is None or br is None:
            continue
        if not all(-90 <= p["lat"] <= 90 and -180 <= p["lon"] <= 180 for p in (tl, br)):
            continue
        if tl["lat"] < br["lat"]:
            continue
        m = lnd.lat.between(br["lat"], tl["lat"])
        if tl["lon"] <= br["lon"]:
            m &= lnd.lon.between(tl["lon"], br["lon"])
        else:
            m &= (lnd.lon >= tl["lon"]) | (lnd.lon <= br["lon"])
        out += [(r.search_id, int(i)) for i in lnd.id[m]]
    return sorted(out)


def _brute_distance(tables_dir):
    s, lnd = _searches(tables_dir), _landings(tables_dir)
    lnd = lnd[_valid_point(lnd.lat, lnd.lon)]
    out = []
    for r in s.itertuples():
        if r.kind != "geo_distance" or r.field != "location" or r.center is None:
            continue
        c = r.center
        if not (-90 <= c["lat"] <= 90 and -180 <= c["lon"] <= 180):
            continue
        if r.distance is None or not r.distance >= 0 or r.unit not in UNIT_KM:
            continue
        d = _hav(c["lat"], c["lon"], lnd.lat.values, lnd.lon.values)
        km = r.distance * UNIT_KM[r.unit]
        out += [(r.search_id, int(i), float(x)) for i, x in zip(lnd.id.values[d <= km], d[d <= km])]
    return sorted(out)


def test_points_on_edges_and_antimeridian(spark):
    # Made-up points on region edges, the poles and both sides of 180.
    pts = [(1, 0.0, 0.0), (2, 90.0, 180.0), (3, -90.0, -180.0), (4, 10.0, 179.9), (5, 10.0, -179.9), (6, None, 5.0),
           (7, 91.0, 0.0), (8, float("nan"), 0.0), (9, 0.0, -90.0)]
    df = spark.createDataFrame(pts, "id bigint, lat double, lon double")
    closed = {r.id: sorted(r.regions) for r in df.select("id", geo.region_ids().alias("regions")).collect()}
    assert closed[1] == [2, 3, 6, 7]
    assert closed[2] == [4] and closed[3] == [5]
    assert closed[6] == [] and closed[7] == [] and closed[8] == []
    assert closed[9] == [1, 2, 5, 6]
    half = {r.id: r.regions for r in df.select("id", geo.region_ids(half_open=True).alias("regions")).collect()}
    assert half[1] == [3] and half[9] == [2] and half[2] == [4] and half[3] == [5]
    box = geo.Box(south=0.0, north=20.0, west=170.0, east=-170.0)
    inside = {r.id for r in geo.landings_in_box(df, box).collect()}
    assert inside == {4, 5}
    with pytest.raises(ValueError):
        geo.Box(south=20.0, north=10.0, west=0.0, east=1.0)
    with pytest.raises(ValueError):
        geo.Box(south=-180.0, north=10.0, west=0.0, east=1.0)


def test_haversine_centre_and_antipode(spark):
    df = spark.createDataFrame([(10.0, 20.0)], "lat double, lon double")
    r = df.select(
        haversine_km(10.0, 20.0, "lat", "lon").alias("zero"),
        haversine_km(-10.0, -160.0, "lat", "lon").alias("antipode"),
    ).first()
    assert r.zero == 0.0
    # asin loses precision near 1, so the antipode is exact only to about a metre.
    assert abs(r.antipode - math.pi * EARTH_RADIUS_KM) < 1e-3


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_region_counts_and_cells_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    valid = "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    closed = {r.region_id: r.n for r in reports.counts_by_region(spark, d).collect()}
    for rid, west, south, east, north in geo.world_regions():
        n = con.execute(
            f"SELECT count(*) FROM landings WHERE {valid} AND lat BETWEEN {south} AND {north} AND lon BETWEEN {west} AND {east}"
        ).fetchone()[0]
        assert closed[rid] == n
    half = reports.counts_by_region_half_open(spark, d).collect()
    assert sum(r.n for r in half) == con.execute(f"SELECT count(*) FROM landings WHERE {valid}").fetchone()[0]
    cells = sorted(tuple(r) for r in reports.grid_cell_counts(spark, d).collect())
    want = sorted(
        con.execute(
            f"SELECT least(10 * floor(lat / 10), 80)::INT, least(10 * floor(lon / 10), 170)::INT, count(*) "
            f"FROM landings WHERE {valid} GROUP BY 1, 2"
        ).fetchall()
    )
    assert cells == want
    dist = reports.landings_within_distance(spark, d).count()
    pts = _landings(d)
    pts = pts[_valid_point(pts.lat, pts.lon)]
    assert dist == int((_hav(90.0, 30.0, pts.lat.values, pts.lon.values) <= 1000.0).sum())
    wrap = reports.landings_in_wrapping_box(spark, d).count()
    assert wrap == int((pts.lat.between(35, 40.7) & ((pts.lon >= 0) | (pts.lon <= -73))).sum())
