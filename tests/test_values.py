"""Jobs whose values are compared with an independent calculation: counts by region, loads, terms and cluster costs."""

from __future__ import annotations

import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from comparison import assert_same_rows, duck
from strewn.functions.text import fixed_decimal
from strewn.plans import classify, clustering, reports, store_jobs
from strewn.sources import lines, store

REGIONS = """
(SELECT 1 + 4 * r + c AS region_id, CASE r WHEN 0 THEN 0 ELSE -90 END AS south, CASE r WHEN 0 THEN 90 ELSE 0 END AS north,
        -180 + 90 * c AS west, -90 + 90 * c AS east FROM range(2) a(r), range(4) b(c))
"""
INSIDE = f"FROM landings JOIN {REGIONS} g ON lat BETWEEN south AND north AND lon BETWEEN west AND east"
QUERIES = {
    reports.landings_in_years: "SELECT * FROM landings WHERE year BETWEEN 1800 AND 2000",
    reports.landing_regions: f"SELECT id, lat, lon, region_id {INSIDE}",
    reports.region_year_counts: f"SELECT region_id, year, count(*) {INSIDE} WHERE year BETWEEN 1700 AND 2050 GROUP BY ALL",
    reports.region_class_counts: f"SELECT region_id, coalesce(recclass, ''), count(*) {INSIDE} GROUP BY ALL",
    classify.region_labeled_points: f"SELECT region_id::DOUBLE, count(*)::DOUBLE {INSIDE} GROUP BY ALL",
    store_jobs.class_types_load: "SELECT type, class_id FROM class_types",
    store_jobs.labeled_points_load: "SELECT label, feature FROM labeled_points",
}


@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_values_equal_sql(spark, odd, sf001, job):
    assert_same_rows(job(spark, sf001), duck(sf001), QUERIES[job])
    if job is not classify.region_labeled_points:
        assert_same_rows(job(spark, odd), duck(odd), QUERIES[job])


def test_hashed_terms(spark, odd):
    def decimals(x, places):
        return None if x is None or not np.isfinite(x) else str(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))

    want: Counter = Counter()
    for r in spark.read.parquet(f"{odd}/landings.parquet").collect():
        terms = [r.name, r.nametype, decimals(r.mass, 2), r.fall, r.year, r.id, decimals(r.lat, 6), decimals(r.lon, 6), r.location]
        want.update((r.id, int(hashlib.md5(str(t).encode()).hexdigest()[:8], 16) % 500) for t in terms if t is not None)
    assert {(r.id, r.bucket): r.n for r in classify.hashed_term_counts(spark, odd).collect()} == want


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)


def test_cluster_cost(spark, sf001):
    got = clustering.kmeans_cost(spark, sf001).first()
    parsed = reports.location_parse(spark, sf001).dropna(subset=["point_lat"]).toPandas()[["point_lat", "point_lon"]].to_numpy()
    centres = np.array([got.center_lats, got.center_lons]).T
    assert got.k == 3 and got.cost == pytest.approx(nearest(parsed, centres).min(axis=1).sum())


def test_clusters_of_place_and_year(spark, sf001):
    got = clustering.place_year_clusters(spark, sf001).orderBy("cluster").toPandas()
    where = "year BETWEEN 1700 AND 2050 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    points = duck(sf001).execute(f"SELECT lat, lon, year FROM landings WHERE {where}").fetchdf().to_numpy(float)
    centres = got[["center_lat", "center_lon", "center_year"]].to_numpy()
    away = nearest(points, centres)
    assert got["cluster"].tolist() == [0, 1, 2] and got["center_year"].is_monotonic_increasing
    assert got["n"].tolist() == np.bincount(away.argmin(axis=1), minlength=3).tolist()
    assert got["cost"].tolist() == pytest.approx([away.min(axis=1).sum()] * 3)
    assert got["cost"][0] <= ((points - points.mean(axis=0)) ** 2).sum()


def test_very_large_numbers_keep_their_digits(spark):
    frame = spark.createDataFrame([(1, 1e37), (2, -1.5e300), (3, 0.125), (4, None), (5, float("inf"))], "id long, mass double")
    got = dict(map(tuple, frame.select("id", fixed_decimal("mass", 2)).collect()))
    assert got == {1: "1" + "0" * 37 + ".00", 2: "-15" + "0" * 299 + ".00", 3: "0.13", 4: None, 5: None}
    row = (1, "a", "Valid", "L6", 1e37, "Fell", 1900, 1.0, 2.0, "1,2", None)
    text = store.export_text_lines(spark.createDataFrame([row], store.LANDINGS_SCHEMA))
    back = lines.validate_lines(text.selectExpr("'f' as file_name", "id as line_no", "value")).first()
    assert back.mass == 1e37 and back.reason is None
