"""Table schemas and readers.

Tables are Parquet datasets addressed by path: ``<tables_dir>/<name>.parquet``.
They are always read with an explicit schema (never inferred), so column
pruning and filter pushdown work from the first plan and a changed file
cannot silently change a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten fields of a landing record, in import-file order.
RECORD_FIELDS = ["name", "nametype", "recclass", "mass", "fall", "year", "id", "lat", "lon", "location"]

LANDINGS_SCHEMA = (
    "id bigint, name string, nametype string, recclass string, mass double, fall string, "
    "year int, lat double, lon double, location string, imported_at timestamp"
)
LANDING_LINES_SCHEMA = "file_name string, line_no bigint, value string"
LANDING_REPORTS_SCHEMA = (
    "report_id bigint, id bigint, op string, name string, nametype string, recclass string, "
    "mass double, fall string, year int, lat double, lon double, location string, "
    "reported_at timestamp, received_at timestamp, source string"
)
SAVED_SEARCHES_SCHEMA = (
    "search_id bigint, kind string, field string, top_left struct<lat:double,lon:double>, "
    "bottom_right struct<lat:double,lon:double>, center struct<lat:double,lon:double>, "
    "distance double, unit string, year_from int, year_to int, page_size int, saved_at timestamp"
)
CLASS_TYPES_SCHEMA = "type string, class_id int"
LABELED_POINTS_SCHEMA = "label double, feature double"

SCHEMAS = {
    "landings": LANDINGS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "landing_reports": LANDING_REPORTS_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
    "class_types": CLASS_TYPES_SCHEMA,
    "labeled_points": LABELED_POINTS_SCHEMA,
}

# Columns of the landings table, in order.
LANDINGS_COLUMNS = ["id"] + [f for f in RECORD_FIELDS if f != "id"] + ["imported_at"]
# The ten record columns in table order (no import time).
RECORD_COLUMNS = LANDINGS_COLUMNS[:-1]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landings")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def landing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_reports")


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_searches")


def class_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class dictionary: exact class text and its hand-assigned id."""
    return read_table(spark, tables_dir, "class_types")


def labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled one-feature rows that score the region classifier."""
    return read_table(spark, tables_dir, "labeled_points")


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for a dataset or a single file.

    The file source needs a folder or a glob; a single file is turned into a
    glob that matches only itself.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        # Without access to the file system API (e.g. a remote session) the
        # path is used as given; point it at a folder of files.
        return path
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(streamable_path(spark, path))
