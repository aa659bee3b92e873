"""A record store laid out by place: records near each other share files, and searches open few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.functions.points import is_valid_point
from strewn.operators.geo import Box, in_box
from strewn.sources.tables import LANDINGS_SCHEMA

BITS = 16  # for each axis
ROWS_PER_FILE = 1_000_000


def place_key() -> Column:
    """A point's place on a Z-shaped curve, along which neighbours mostly stay together; null without a point."""
    key = F.lit(0).cast("long")
    for shift, share in ((1, (F.col("lat") + 90) / 180), (0, (F.col("lon") + 180) / 360)):
        index = F.floor(share * ((1 << BITS) - 1)).cast("long")
        for bit in range(BITS):
            key = key + F.shiftleft(F.shiftright(index, bit).bitwiseAND(F.lit(1)), 2 * bit + shift)
    return F.when(is_valid_point(), key)


def write_by_place(landings: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a new store of about ``rows_per_file`` rows a file, and a list of the files with the box of each.

    The id divides a place that fills more than one file.
    """
    files = 1 + landings.count() // rows_per_file
    landings.repartitionByRange(files, place_key(), "id").write.parquet(f"{path}/records")
    rows = landings.sparkSession.read.schema(LANDINGS_SCHEMA).parquet(f"{path}/records")
    valid = is_valid_point()
    edges = [f(F.when(valid, F.col(c))).alias(name) for c, f, name in (("lat", F.min, "south"), ("lat", F.max, "north"), ("lon", F.min, "west"), ("lon", F.max, "east"))]
    rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(*edges).coalesce(1).write.parquet(f"{path}/files")


def files_in_reach(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """Every ``file`` of the store and whether a search of the box ``opens`` it."""
    west, east = F.col("west"), F.col("east")
    beside = (east >= box.west) | (west <= box.east) if box.wraps else (east >= box.west) & (west <= box.east)
    opens = (F.col("north") >= box.south) & (F.col("south") <= box.north) & beside
    return spark.read.parquet(f"{path}/files").select("file", F.coalesce(opens, F.lit(False)).alias("opens"))


def records_in_box(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """The stored rows whose point lies in the box, edges included; other files are not opened."""
    files = [f"{path}/records/{r.file}" for r in files_in_reach(spark, path, box).where("opens").collect()]
    if not files:
        return spark.createDataFrame([], LANDINGS_SCHEMA)
    return spark.read.schema(LANDINGS_SCHEMA).parquet(*files).where(in_box(box))
