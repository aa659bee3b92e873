"""Continuous import of landing lines as new files arrive.

Two streaming queries read the same source folder: one appends accepted
records to the store, the other appends rejected lines with their reason to
the quarantine table.  Both use Spark's file sink, which records every
committed batch in the sink's own log and skips a batch it has already
committed, and both keep their source progress in a checkpoint.  A stop and
restart at any point therefore neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strewn.session import new_work_dir
from strewn.sources import lines as L
from strewn.sources import tables
from strewn.streaming.sinks import run_to_end


def start_import(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the accepted-rows and quarantine queries; returns both queries."""
    lines = tables.read_table_stream(spark, source_path, "landing_lines", max_files_per_trigger)
    checked = L.validate_lines(lines)

    def start(df: DataFrame, path: str, name: str):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
        return w.start(path)

    return [
        start(L.accepted_records(checked), store_path, "accepted"),
        start(L.rejected_lines(checked), quarantine_path, "quarantine"),
    ]


def import_available(spark: SparkSession, source_path: str, store_path: str, quarantine_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Import every file not yet imported, then stop."""
    for q in start_import(spark, source_path, store_path, quarantine_path, checkpoint_dir, max_files_per_trigger):
        run_to_end(q)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Accepted rows committed so far (the file sink's log hides uncommitted files)."""
    return spark.read.parquet(store_path).select(*L.ACCEPTED_COLUMNS)


def landings_import_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing_lines table into a new store and return the imported rows."""
    work = new_work_dir(spark, "landings-import-stream")
    import_available(
        spark, tables.table_path(tables_dir, "landing_lines"), f"{work}/store", f"{work}/quarantine", f"{work}/checkpoints"
    )
    return read_store(spark, f"{work}/store")
