"""Place filters and region counts.

* Box and distance filters are column predicates on ``lat`` / ``lon``.  The
  latitude bounds are written as plain range tests, so they reach the Parquet
  scan as pushed filters and skip row groups by their min/max statistics.  A
  distance filter adds the latitude band of its circle for the same reason,
  since Catalyst cannot derive a range from trigonometry.
* World regions are eight fixed boxes.  Instead of joining points to a region
  table (a nested-loop join), the regions holding a point are computed as an
  array of ids from its coordinates and exploded: a map-only step with no
  shuffle.  Region counts are eight conditional counts in one aggregate, so
  they take one scan, and empty regions come out as 0 without an outer join.
* Grid cells are computed arithmetically and counted with one grouped count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewn.functions.points import haversine_km, is_valid_point, latitude_band_deg
from strewn.functions.text import class_text, in_year_range


@dataclass(frozen=True)
class Box:
    """A latitude-longitude box; ``west > east`` wraps across the 180 meridian."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self):
        for lat in (self.south, self.north):
            if not -90.0 <= lat <= 90.0:
                raise ValueError(f"box latitude {lat} is outside -90..90")
        for lon in (self.west, self.east):
            if not -180.0 <= lon <= 180.0:
                raise ValueError(f"box longitude {lon} is outside -180..180")
        if self.north < self.south:
            raise ValueError(f"box top {self.north} is below its bottom {self.south}")

    @property
    def wraps(self) -> bool:
        return self.west > self.east


# The saved box request: all latitudes, longitudes -90 to 90.
SAVED_BOX = Box(south=-90.0, north=90.0, west=-90.0, east=90.0)
# A box that crosses the 180 meridian: latitudes 35 to 40.7, from 0 east to -73.
SAVED_WRAPPING_BOX = Box(south=35.0, north=40.7, west=0.0, east=-73.0)
# The saved distance request: 1000 km around latitude 90, longitude 30.
SAVED_DISTANCE = (90.0, 30.0, 1000.0)


def in_box(box: Box, lat="lat", lon="lon") -> Column:
    """Closed box test on a valid point; wrapping boxes test either side of 180."""
    la, lo = F.col(lat), F.col(lon)
    lat_ok = la.between(box.south, box.north)
    if box.wraps:
        lon_ok = (lo >= box.west) | (lo <= box.east)
    else:
        lon_ok = lo.between(box.west, box.east)
    return is_valid_point(lat, lon) & lat_ok & lon_ok


def counts_in_boxes(landings: DataFrame, boxes: dict[str, Box]) -> DataFrame:
    """Records in each named box, 0 when none: ``(region, n)``.  One pass counts for all boxes."""
    held = landings.agg(*(F.count_if(in_box(box)).alias(f"n{i}") for i, box in enumerate(boxes.values())))
    named = F.array(*(F.struct(F.lit(name).alias("region"), F.col(f"n{i}").alias("n")) for i, name in enumerate(boxes)))
    return held.select(F.inline(named))


def filtered_search(df: DataFrame, *filters: Column) -> DataFrame:
    """Rows matching every filter; with no filter, every row (``match_all``)."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & f
    return df.where(cond)


def landings_in_box(landings: DataFrame, box: Box = SAVED_BOX) -> DataFrame:
    """Rows whose point lies in the box, edges included."""
    return landings.where(in_box(box))


def within_distance(
    df: DataFrame, center_lat: float, center_lon: float, distance_km: float, lat="lat", lon="lon"
) -> DataFrame:
    """Rows within ``distance_km`` of a centre, with ``distance_km`` added.

    A latitude-band prefilter (pushed to the scan) drops rows that cannot be
    inside before the haversine is evaluated; it never changes the result.
    """
    band = latitude_band_deg(distance_km) + 1e-9
    pre = df.where(
        is_valid_point(lat, lon) & F.col(lat).between(center_lat - band, center_lat + band)
    )
    d = haversine_km(F.lit(center_lat), F.lit(center_lon), F.col(lat), F.col(lon))
    return pre.withColumn("distance_km", d).where(F.col("distance_km") <= F.lit(distance_km))


def landings_within_distance(landings: DataFrame, center=SAVED_DISTANCE) -> DataFrame:
    lat, lon, km = center
    return within_distance(landings, lat, lon, km)


def landings_in_years(landings: DataFrame, lo: int = 1800, hi: int = 2000) -> DataFrame:
    """Rows with a non-null year in [lo, hi] (the saved year-range request)."""
    return landings.where(in_year_range("year", lo, hi))


# ---------------------------------------------------------------------------
# World regions: eight 90 x 90 degree boxes.  Ids 1-4 cover latitudes 0..90 and
# ids 5-8 latitudes -90..0; within each row, west to east, the longitude bands
# are -180..-90, -90..0, 0..90 and 90..180.
# ---------------------------------------------------------------------------
REGION_LON_BANDS = [(-180.0, -90.0), (-90.0, 0.0), (0.0, 90.0), (90.0, 180.0)]
REGION_LAT_BANDS = [(0.0, 90.0), (-90.0, 0.0)]
REGION_IDS = list(range(1, 9))


def world_regions():
    """The eight regions as ``(region_id, west, south, east, north)`` tuples."""
    out = []
    for r, (south, north) in enumerate(REGION_LAT_BANDS):
        for c, (west, east) in enumerate(REGION_LON_BANDS):
            out.append((r * 4 + c + 1, west, south, east, north))
    return out


def world_regions_df(spark) -> DataFrame:
    return spark.createDataFrame(world_regions(), "region_id int, west double, south double, east double, north double")


def _region_test(region, lat: Column, lon: Column, half_open: bool) -> Column:
    rid, west, south, east, north = region
    if not half_open:
        return lat.between(south, north) & lon.between(west, east)
    # Half-open boxes put each point in exactly one region: latitude 0 goes
    # north, and only the outer edges (latitude 90 and -90, longitude 180)
    # stay closed.
    lat_ok = lat.between(south, north) if north == 90.0 else (lat >= south) & (lat < north)
    lon_ok = lon.between(west, east) if east == 180.0 else (lon >= west) & (lon < east)
    return lat_ok & lon_ok


def region_tests(lat="lat", lon="lon", half_open: bool = False):
    """``[(region_id, predicate)]`` for the eight regions on a valid point."""
    la, lo = F.col(lat), F.col(lon)
    valid = is_valid_point(lat, lon)
    return [(r[0], valid & _region_test(r, la, lo, half_open)) for r in world_regions()]


def region_ids(lat="lat", lon="lon", half_open: bool = False) -> Column:
    """Array of the ids of every region containing the point (empty when none)."""
    ids = F.array(*[F.when(test, F.lit(rid)) for rid, test in region_tests(lat, lon, half_open)])
    return F.filter(ids, lambda x: x.isNotNull())


def landing_regions(landings: DataFrame, half_open: bool = False) -> DataFrame:
    """One row per (record, region containing its point): ``(id, lat, lon, region_id)``."""
    return landings.select("id", "lat", "lon", F.explode(region_ids(half_open=half_open)).alias("region_id"))


def counts_by_region(landings: DataFrame, half_open: bool = False) -> DataFrame:
    """Rows per region, all eight regions, 0 when empty.

    One aggregate of eight conditional counts: a single scan with partial
    aggregation per task and an eight-number final merge.
    """
    tests = region_tests(half_open=half_open)
    agg = landings.select("lat", "lon").agg(*[F.count_if(t).alias(f"r{rid}") for rid, t in tests])
    pairs = ", ".join(f"{rid}, r{rid}" for rid, _ in tests)
    return agg.select(F.expr(f"stack({len(tests)}, {pairs}) as (region_id, n)")).select(
        F.col("region_id").cast("int"), F.col("n").cast("bigint")
    )


def region_year_counts(landings: DataFrame, lo: int = 1700, hi: int = 2050) -> DataFrame:
    """Rows per (region, year) for years in [lo, hi]; edge points count in every region."""
    rows = landings.select("year", "lat", "lon").where(in_year_range("year", lo, hi))
    return (
        rows.select("year", F.explode(region_ids()).alias("region_id"))
        .groupBy("region_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def region_class_counts(landings: DataFrame) -> DataFrame:
    """Rows per (region, exact class text), '' for a missing class."""
    rows = landings.select(class_text("recclass").alias("recclass"), F.explode(region_ids()).alias("region_id"))
    return rows.groupBy("region_id", "recclass").agg(F.count(F.lit(1)).alias("n"))


def grid_cell(lat="lat", lon="lon", size: float = 10.0):
    """South-west corner of a point's grid cell; lat 90 and lon 180 join the last cell."""
    la, lo = F.col(lat), F.col(lon)
    cell_lat = F.least(F.floor(la / size) * size, F.lit(90.0 - size))
    cell_lon = F.least(F.floor(lo / size) * size, F.lit(180.0 - size))
    return cell_lat, cell_lon


GRID_CELL_YEAR_COUNTS_SQL = """
SELECT least(10 * floor(lat / 10), 80)::INT AS cell_lat, least(10 * floor(lon / 10), 170)::INT AS cell_lon,
       year, count(*)::BIGINT AS n
FROM landings
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND year BETWEEN 1700 AND 2050
GROUP BY 1, 2, 3
"""


def grid_cell_year_counts(landings: DataFrame, size: int = 10, lo: int = 1700, hi: int = 2050) -> DataFrame:
    """Rows per (grid cell, year) for years in [lo, hi]: ``(cell_lat, cell_lon, year, n)``."""
    cl, co = grid_cell(size=float(size))
    rows = landings.select("lat", "lon", "year").where(is_valid_point() & in_year_range("year", lo, hi))
    return rows.groupBy(cl.cast("int").alias("cell_lat"), co.cast("int").alias("cell_lon"), "year").agg(
        F.count(F.lit(1)).alias("n")
    )


def grid_cell_counts(landings: DataFrame, size: int = 10) -> DataFrame:
    """Rows per ``size`` x ``size`` degree cell: ``(cell_lat, cell_lon, n)``."""
    cl, co = grid_cell(size=float(size))
    rows = landings.select("lat", "lon").where(is_valid_point())
    return rows.groupBy(cl.cast("int").alias("cell_lat"), co.cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n")
    )
