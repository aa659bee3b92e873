"""Approximate summaries with bounded memory.

* Distinct points per year: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation; sketches merge across tasks, so memory per
  group is fixed whatever the data size.
* Frequent points: one pass with Spark's frequent-items sketch over the points'
  texts.  A sketch tracks a fixed number of points, so its size is bounded, and
  errs by at most ``3.5 / slots`` of the rows, which merging does not change.
  Sketches are merged in two steps, so that no task reads all of them.
* Year quartiles per class: Spark's ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary) with accuracy 10000, rank error at most 0.01% of
  the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.functions.text import class_text, in_year_range
from strewn.operators.counts import parsed_points

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.001
# Points a sketch tracks.  It has 65,536 slots for them, so counts are at most
# 0.0054% of the rows too high.
TRACKED_POINTS = 49152
# Groups of tasks whose sketches are merged first.
MERGE_GROUPS = 64


def approx_distinct_points(landings: DataFrame, lo: int = 1700, hi: int = 2050, rsd: float = HLL_RSD) -> DataFrame:
    """Estimated distinct parsed points per year in [lo, hi]: ``(year, distinct_points)``."""
    rows = parsed_points(landings.where(in_year_range("year", lo, hi)), keep=("year",))
    return rows.groupBy("year").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).cast("bigint").alias("distinct_points")
    )


def approx_frequent_points(landings: DataFrame, share: float = HEAVY_SHARE, tracked: int = TRACKED_POINTS) -> DataFrame:
    """Parsed points holding at least ``share`` of the rows with a point: ``(lat, lon, n)``.

    ``n`` is never below the true count and exceeds it by at most the sketch's
    error, so every frequent enough point is found.
    """
    # Adding zero turns -0.0 into 0.0, which is the same place.
    point = F.concat_ws(",", F.col("lat") + F.lit(0.0), F.col("lon") + F.lit(0.0))
    texts = parsed_points(landings, keep=()).select(point.alias("point"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
    parts = texts.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(point, {tracked})").alias("sketch"), F.count("*").alias("rows"))
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("rows").alias("rows"))
    found = merged.select("rows", F.expr(f"inline(approx_top_k_estimate(sketch, {tracked}))"))
    place = F.split("item", ",")
    return found.where(F.col("count") >= F.lit(share) * F.col("rows")).select(
        place[0].cast("double").alias("lat"), place[1].cast("double").alias("lon"), F.col("count").alias("n")
    )


def approx_year_quantiles(landings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of year per exact class text: ``(recclass, q1, median, q3)``."""
    rows = landings.select(class_text("recclass").alias("recclass"), "year").where(F.col("year").isNotNull())
    q = rows.groupBy("recclass").agg(F.percentile_approx("year", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(
        "recclass",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )
