"""Count and search jobs over the record store, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strewn.operators import counts, geo, map_cells, records
from strewn.sources import tables


NAMED_REGIONS = {
    "Antarctica": geo.Box(south=-90.0, north=-60.0, west=-180.0, east=180.0),
    "Sahara": geo.Box(south=15.0, north=31.0, west=-17.0, east=34.0),
    "Arabia": geo.Box(south=12.0, north=31.0, west=34.0, east=60.0),
    "Pacific": geo.Box(south=-60.0, north=60.0, west=150.0, east=-120.0),
    "Arctic": geo.Box(south=80.0, north=90.0, west=-180.0, east=180.0),
}


def counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per year for 1700-2050 (the flagship report)."""
    return counts.counts_by_year(tables.landings(spark, tables_dir))


def yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, per-year and per-class-character counts for 1700-2050."""
    return counts.yearly_report(tables.landings(spark, tables_dir))


def class_char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each class-name character over records of 1700-2050."""
    return counts.class_char_counts(tables.landings(spark, tables_dir))


def counts_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact class text for 1700-2050."""
    return counts.counts_by_class(tables.landings(spark, tables_dir))


def counts_by_year_and_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (year, exact class text) for 1700-2050."""
    return counts.counts_by_year_and_class(tables.landings(spark, tables_dir))


def location_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's location text with its parsed point (nulls when invalid)."""
    return counts.location_parse(tables.landings(spark, tables_dir))


def point_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per distinct parsed point."""
    return counts.point_frequencies(tables.landings(spark, tables_dir))


def repeated_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed points shared by two or more records, with their counts."""
    return counts.repeated_points(tables.landings(spark, tables_dir))


def landings_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records found in 1800-2000, as the saved year-range request."""
    return geo.landings_in_years(tables.landings(spark, tables_dir), 1800, 2000)


def landings_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in the saved box: all latitudes, longitudes -90 to 90."""
    return geo.landings_in_box(tables.landings(spark, tables_dir), geo.SAVED_BOX)


def landings_in_wrapping_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in a box crossing the 180 meridian (lat 35..40.7, lon 0 east to -73)."""
    return geo.landings_in_box(tables.landings(spark, tables_dir), geo.SAVED_WRAPPING_BOX)


def landings_within_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 1000 km of (90, 30), with their distance."""
    return geo.landings_within_distance(tables.landings(spark, tables_dir), geo.SAVED_DISTANCE)


def landing_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (record, world region containing its point) pair."""
    return geo.landing_regions(tables.landings(spark, tables_dir))


def counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per world region, closed boxes, empty regions as 0."""
    return geo.counts_by_region(tables.landings(spark, tables_dir))


def counts_by_region_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per world region with half-open boxes, one region per point."""
    return geo.counts_by_region(tables.landings(spark, tables_dir), half_open=True)


def region_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (world region, year) for 1700-2050."""
    return geo.region_year_counts(tables.landings(spark, tables_dir))


def region_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (world region, exact class text)."""
    return geo.region_class_counts(tables.landings(spark, tables_dir))


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per 10 x 10 degree grid cell."""
    return geo.grid_cell_counts(tables.landings(spark, tables_dir), 10)


def grid_cell_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per 10 x 10 degree grid cell and year for 1700-2050."""
    return geo.grid_cell_year_counts(tables.landings(spark, tables_dir), 10)


def class_mass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known material per class: records, total, median and greatest mass, and the heaviest record."""
    return records.class_mass_report(tables.landings(spark, tables_dir))


def named_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in five named boxes: Antarctica, Sahara, Arabia, Pacific (across the 180 meridian) and Arctic."""
    return geo.counts_in_boxes(tables.landings(spark, tables_dir), NAMED_REGIONS)


def adaptive_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that cover the globe, smaller where records are dense, each with at most 100 records."""
    return map_cells.adaptive_cells(tables.landings(spark, tables_dir))


def find_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-degree cells with records, scored by how far they and their neighbours exceed an even spread."""
    return map_cells.find_hot_spots(tables.landings(spark, tables_dir))
