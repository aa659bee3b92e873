"""Map cells that follow the data: cells of similar load, and cells that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.functions.points import is_valid_point
from strewn.operators.geo import grid_cell
from strewn.operators.searches import cell_index

MOST_ROWS = 100
MOST_SPLITS = 20

ADAPTIVE_CELLS_SQL = """
WITH RECURSIVE points AS (
  SELECT lat, lon FROM landings WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), cells(south, west, north, east, splits, n) AS (
  SELECT -90.0::DOUBLE, -180.0::DOUBLE, 90.0::DOUBLE, 180.0::DOUBLE, 0, (SELECT count(*) FROM points)
  UNION ALL
  SELECT s, w, s + (north - south) / 2, w + (east - west) / 2, splits + 1,
         (SELECT count(*) FROM points WHERE lat >= s AND lon >= w
            AND (lat < s + (north - south) / 2 OR lat = 90 AND s + (north - south) / 2 = 90)
            AND (lon < w + (east - west) / 2 OR lon = 180 AND w + (east - west) / 2 = 180))
  FROM (SELECT *, south + i * (north - south) / 2 AS s, west + j * (east - west) / 2 AS w
        FROM cells, (VALUES (0), (1)) a(i), (VALUES (0), (1)) b(j) WHERE n > 100 AND splits < 20)
)
SELECT south, west, north, east, splits, n FROM cells WHERE n <= 100 OR splits = 20
"""

HOT_SPOTS_SQL = """
WITH cells AS (
  SELECT least(floor(lat), 89)::INT AS cell_lat, least(floor(lon), 179)::INT AS cell_lon, count(DISTINCT id) AS n
  FROM landings WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
), spread AS (
  SELECT sum(n) / 64800 AS m, sqrt(sum(n * n) / 64800 - (sum(n) / 64800) ^ 2) AS s FROM cells
), blocks AS (
  SELECT a.cell_lat, a.cell_lon, any_value(a.n) AS n, sum(b.n)::BIGINT AS around, CASE WHEN a.cell_lat IN (-90, 89) THEN 6 ELSE 9 END AS w
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 359) GROUP BY 1, 2
)
SELECT cell_lat, cell_lon, n, around, (around - m * w) / (s * sqrt((64800 * w - w * w) / 64799)) AS score FROM blocks, spread
"""


def adaptive_cells(landings: DataFrame, most_rows: int = MOST_ROWS, most_splits: int = MOST_SPLITS) -> DataFrame:
    """``(south, west, north, east, splits, n)``: cells that cover the globe with at most ``most_rows`` rows each.

    A fuller cell is split into four at its middle, up to ``most_splits`` times.
    Rows are first counted in the smallest cells, whose counts then add up to those
    of all larger ones; a cell is listed if its parent was split and it is not.
    """
    finest = 1 << most_splits
    row = cell_index(F.col("lat"), -90.0, 180.0 / finest, F.lit(finest)).alias("row")
    column = cell_index(F.col("lon"), -180.0, 360.0 / finest, F.lit(finest)).alias("column")
    counted = landings.where(is_valid_point()).groupBy(row, column).agg(F.count("*").alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(most_splits))).alias("splits")
    within = [F.expr(f"{axis} div shiftleft(1, {most_splits} - splits)").cast("int").alias(axis) for axis in ("row", "column")]
    cells = counted.select("row", "column", "n", levels).select("splits", *within, "n").groupBy("splits", "row", "column").agg(F.sum("n").alias("n"))

    globe = landings.sparkSession.range(1).select(F.lit(0).alias("splits"), F.lit(0).alias("row"), F.lit(0).alias("column"))
    half = F.explode(F.array(F.lit(0), F.lit(1)))
    split = cells.where((F.col("n") > most_rows) & (F.col("splits") < most_splits)).select("splits", "row", "column", half.alias("i"))
    parts = split.select("*", half.alias("j")).select((F.col("splits") + 1).alias("splits"), (2 * F.col("row") + F.col("i")).alias("row"), (2 * F.col("column") + F.col("j")).alias("column"))
    listed = globe.unionByName(parts).join(cells, ["splits", "row", "column"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    listed = listed.where((F.col("n") <= most_rows) | (F.col("splits") == most_splits))
    height, width = F.lit(180.0) / F.pow(F.lit(2.0), "splits"), F.lit(360.0) / F.pow(F.lit(2.0), "splits")
    south, west = F.col("row") * height - 90, F.col("column") * width - 180
    return listed.select(south.alias("south"), west.alias("west"), (south + height).alias("north"), (west + width).alias("east"), "splits", "n")


def find_hot_spots(landings: DataFrame) -> DataFrame:
    """``(cell_lat, cell_lon, n, around, score)`` of one-degree cells with records.

    ``n`` counts distinct ids and ``around`` adds the cells that touch.  ``score`` is
    how many standard deviations that sum lies above an even spread over the globe
    (the Getis-Ord statistic).
    """
    lat, lon = (c.cast("int") for c in grid_cell(size=1.0))
    cells = landings.where(is_valid_point()).groupBy(lat.alias("cell_lat"), lon.alias("cell_lon")).agg(F.count_distinct("id").alias("n"))
    steps = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    spread = cells.select("*", steps.alias("up")).select("*", steps.alias("right"))
    east = F.pmod(F.col("cell_lon") + F.col("right") + 180, F.lit(360)) - 180
    here = (F.col("up") == 0) & (F.col("right") == 0)
    around = spread.groupBy((F.col("cell_lat") + F.col("up")).alias("cell_lat"), east.alias("cell_lon")).agg(
        F.sum(F.when(here, F.col("n"))).alias("n"), F.sum("n").alias("around")
    )
    total = 180 * 360
    mean = (F.sum("n") / total).alias("mean")
    deviation = F.sqrt(F.sum(F.col("n") * F.col("n")) / total - F.pow(F.sum("n") / total, 2)).alias("deviation")
    even = cells.agg(F.struct(mean, deviation)).scalar()
    w = F.when(F.col("cell_lat").isin(-90, 89), 6).otherwise(9)
    score = (F.col("around") - even["mean"] * w) / (even["deviation"] * F.sqrt((total * w - w * w) / (total - 1)))
    return around.where("n is not null").select("cell_lat", "cell_lon", "n", "around", score.alias("score"))
