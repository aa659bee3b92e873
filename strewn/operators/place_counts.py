"""Distinct places per range of years, from small summaries instead of records.

A summary holds one sketch for each year, decade and century.  Sketches of
several imports and of neighbouring years merge without loss, so an import adds
only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.functions.points import is_valid_point
from strewn.operators import searches as S

SKETCH_BITS = 13  # a standard error of 1.2 percent; a sketch takes 8 KB at most


def place_sketches(landings: DataFrame) -> DataFrame:
    """``(span, block, places)``: a sketch of the distinct valid points of each block of years."""
    rows = landings.where(is_valid_point()).select("year", F.xxhash64(F.col("lat") + 0.0, F.col("lon") + 0.0).alias("place"))
    return S.year_blocks(rows).groupBy("span", "block").agg(F.hll_sketch_agg("place", F.lit(SKETCH_BITS)).alias("places"))


def add_import(landings: DataFrame, path: str) -> None:
    """Add an import's summary to those stored at ``path``; adding it again changes no answer."""
    place_sketches(landings).write.mode("append").parquet(path)


def year_range_places(searches: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(search_id, places)`` of every valid year-range search, 0 where nothing lies in the range."""
    years = summaries.where("span = 1").select(F.col("block").alias("year"))
    found = S.range_cells(searches, years).join(summaries, ["span", "block"]).groupBy("search_id")
    merged = found.agg(F.hll_union_agg("places").alias("places"))
    # A sketch that was never merged is read with another formula; merged with itself it gives the answer of any other history.
    counted = merged.select("search_id", F.hll_sketch_estimate(F.hll_union("places", "places")).alias("places"))
    asked = S.with_validity(searches).where("valid and kind = 'range'").select("search_id")
    return asked.join(counted, "search_id", "left").select("search_id", F.coalesce("places", F.lit(0)).cast("long").alias("places"))
