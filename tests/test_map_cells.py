"""Map cells, hot spots and corrections against SQL."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from strewn.operators import history, map_cells
from strewn.plans import reports, store_jobs

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_adaptive_cells_equal_repeated_splitting(request, spark, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(reports.adaptive_cells(spark, path), duck(path), map_cells.ADAPTIVE_CELLS_SQL)


def test_points_on_edges_belong_to_one_cell(spark):
    # Made-up points: the corners, the middle, just below an edge, and a crowd on one place.
    points = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-1e-17, -1e-17), (45.0, 90.0)] * 2 + [(12.5, 7.25)] * 9
    cells = map_cells.adaptive_cells(spark.createDataFrame(points, "lat double, lon double"), 3, 12).collect()
    assert sum(c.n for c in cells) == len(points)
    assert sum((c.north - c.south) * (c.east - c.west) for c in cells) == 180 * 360
    assert [(c.splits, c.n) for c in cells if c.n > 3] == [(12, 9)]
    for lat, lon in set(points):
        inside = [c for c in cells if c.south <= lat and c.west <= lon and (lat < c.north or lat == c.north == 90) and (lon < c.east or lon == c.east == 180)]
        assert len(inside) == 1 and inside[0].n > 0
    assert map_cells.adaptive_cells(spark.createDataFrame([], "lat double, lon double")).collect() == [(-90, -180, 90, 180, 0, 0)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_spots_equal_sql(request, spark, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(reports.find_hot_spots(spark, path), duck(path), map_cells.HOT_SPOTS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_equal_sql(request, spark, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(store_jobs.report_corrections(spark, path), duck(path), history.REPORT_CORRECTIONS_SQL)
