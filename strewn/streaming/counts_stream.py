"""Running counts of streamed records: per year and per world region.

The grouped count runs as a stateful streaming aggregation: Spark keeps the
running counts in its state store inside the checkpoint, emits the changed
counts each batch (``update`` mode) and resumes from the checkpoint after a
stop, so no row is lost or counted twice.  Output goes through
``batch_appender``; the current counts are the latest emitted value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.functions.text import in_year_range
from strewn.operators.geo import region_ids, world_regions_df
from strewn.session import new_work_dir
from strewn.sources import tables
from strewn.streaming.sinks import batch_appender, latest_per_key, run_to_end


def _start(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    w = df.writeStream.outputMode("update").foreachBatch(batch_appender(out_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_year_counts(spark: SparkSession, source_path: str, out_path: str, checkpoint: str, max_files_per_trigger=None, lo=1700, hi=2050, available_now=True):
    """Start the running per-year count of a landings stream; returns the query."""
    rows = tables.read_table_stream(spark, source_path, "landings", max_files_per_trigger)
    counts = rows.select("year").where(in_year_range("year", lo, hi)).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_path, checkpoint, available_now)


def read_year_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current per-year counts written by the running count."""
    return latest_per_key(spark, out_path, ["year"]).select(F.col("year").cast("int"), F.col("n").cast("bigint"))


def start_region_counts(spark: SparkSession, source_path: str, out_path: str, checkpoint: str, max_files_per_trigger=None, available_now=True):
    """Start the running per-region count of a landings stream; returns the query."""
    rows = tables.read_table_stream(spark, source_path, "landings", max_files_per_trigger)
    counts = rows.select(F.explode(region_ids()).alias("region_id")).groupBy("region_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_path, checkpoint, available_now)


def read_region_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current count of all eight regions, 0 for a region never emitted."""
    regions = world_regions_df(spark).select("region_id")
    got = latest_per_key(spark, out_path, ["region_id"])
    return regions.join(F.broadcast(got), "region_id", "left").select(
        F.col("region_id").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def stream_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landings table through the running year counts; return the final counts."""
    work = new_work_dir(spark, "stream-year-counts")
    run_to_end(start_year_counts(spark, tables.table_path(tables_dir, "landings"), f"{work}/out", f"{work}/checkpoint"))
    return read_year_counts(spark, f"{work}/out")


def stream_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landings table through the running region counts; return the final counts."""
    work = new_work_dir(spark, "stream-region-counts")
    run_to_end(start_region_counts(spark, tables.table_path(tables_dir, "landings"), f"{work}/out", f"{work}/checkpoint"))
    return read_region_counts(spark, f"{work}/out")
