"""Box search requests written as JSON, read into typed and checked searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewn.functions.points import is_valid_point, read_decimal

REQUEST_SCHEMA = "struct<query:struct<filtered:struct<filter:struct<geo_bounding_box:map<string,struct<top_left:string,bottom_right:string>>>>>>"


def corner(text: Column) -> Column:
    """``struct<lat, lon>`` of a corner written as ``{"lat": 90.0, "lon": -90.0}`` or as ``90.0, -90.0``."""
    point = F.from_json(text, "lat double, lon double")
    parts = F.split(text, ",", -1)

    def number(i: int) -> Column:
        part = F.trim(F.get(parts, i))
        return F.coalesce(read_decimal(part), F.when(part.rlike("^[-+0-9.]+[eE][-+]?[0-9]+$"), part.try_cast("double")))

    written = F.when(F.size(parts) == 2, F.struct(number(0).alias("lat"), number(1).alias("lon")))
    return F.when(F.ltrim(text).startswith("{"), point).otherwise(written)


def box_requests(requests: DataFrame) -> DataFrame:
    """``(search_id, field, north, west, south, east, valid, reason)`` of ``requests (search_id, text)``.

    ``reason`` says why a request cannot run, and is null for a valid one.  A text
    that is no box request has nulls everywhere else.
    """
    box = F.from_json("text", REQUEST_SCHEMA)["query"]["filtered"]["filter"]["geo_bounding_box"]
    entry = F.get(F.map_entries(box), F.lit(0))
    read = requests.select("search_id", entry.alias("box"))
    read = read.select("search_id", F.col("box.key").alias("field"), corner(F.col("box.value.top_left")).alias("a"), corner(F.col("box.value.bottom_right")).alias("b"))
    reason = (
        F.when(F.col("field").isNull(), "not a box request")
        .when(F.col("field") != "location", "field is not a stored point")
        .when(F.coalesce(F.col("a.lat"), F.col("a.lon")).isNull() | F.coalesce(F.col("b.lat"), F.col("b.lon")).isNull(), "missing corner")
        .when(~(is_valid_point("a.lat", "a.lon") & is_valid_point("b.lat", "b.lon")), "corner out of range")
        .when(F.col("a.lat") < F.col("b.lat"), "top below bottom")
    )
    edges = [F.col(c).alias(name) for c, name in (("a.lat", "north"), ("a.lon", "west"), ("b.lat", "south"), ("b.lon", "east"))]
    return read.select("search_id", "field", *edges, reason.isNull().alias("valid"), reason.alias("reason"))


def import_box_requests(requests: DataFrame, set_aside_path: str) -> DataFrame:
    """``box_requests`` of all requests; the invalid ones are also written to ``set_aside_path`` with their reason."""
    read = box_requests(requests)
    read.where("not valid").write.parquet(set_aside_path)
    return read.drop("reason")
