"""The record store: a Parquet table of landing records addressed by path.

Writing goes through Spark's save modes (``errorifexists`` by default,
``append`` for repeated imports).  Reads use the declared schema.  The store
can be written partitioned by century of year so that year-range scans prune
whole folders, and it can be exported back to the import text format or to
per-record field maps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.functions.points import parse_location
from strewn.functions.text import fixed_decimal_or_nan, import_date_text
from strewn.session import new_work_dir
from strewn.sources.tables import LANDINGS_COLUMNS, LANDINGS_SCHEMA, RECORD_COLUMNS

# Schema of the conformed store: year as a date, location as a point.
CONFORMED_SCHEMA = (
    "id bigint, name string, nametype string, recclass string, mass double, fall string, "
    "year date, lat double, lon double, location struct<lat:double,lon:double>, imported_at timestamp"
)


def write_records(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None, fmt: str = "parquet") -> None:
    """Write records to a store table with one of Spark's save modes (Parquet by default)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def read_records(spark: SparkSession, path: str, schema: str = LANDINGS_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a store table with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then neither repeat the work nor depend on executors that may be
    lost, and the planner knows the table's real size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform_records(landings: DataFrame) -> DataFrame:
    """Give stored fields their declared types.

    ``year`` becomes the date January 1 of that year (null stays null) and
    ``location`` becomes ``struct<lat, lon>`` of its parsed point, null when
    the text is not a valid point.  Other columns are unchanged.
    """
    year_date = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    cols = []
    for c in LANDINGS_COLUMNS:
        if c == "year":
            cols.append(year_date.alias("year"))
        elif c == "location":
            cols.append(parse_location("location").alias("location"))
        else:
            cols.append(F.col(c))
    return landings.select(*cols)


def century(year="year"):
    """Century of a year: floor(year / 100); null for a null year."""
    return F.floor(F.col(year) / F.lit(100)).cast("int")


def write_partitioned_by_century(landings: DataFrame, path: str, mode: str = "errorifexists", cluster: bool = True) -> None:
    """Write the store partitioned by century; null years get their own folder.

    With ``cluster`` the rows are first range-partitioned by (century, year,
    id): every task then holds one narrow key range, so it writes about one
    file into one or two century folders instead of a file per century, a
    crowded century or year is split over many tasks (the id breaks ties),
    and files come out sorted by year, so their min/max statistics let year
    filters skip whole files inside a folder.
    """
    rows = landings.withColumn("century", century())
    if cluster:
        rows = rows.repartitionByRange("century", "year", "id")
    write_records(rows, path, mode=mode, partition_by="century")


def read_partitioned_by_century(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDINGS_SCHEMA + ", century int").parquet(path)


def year_range_scan(spark: SparkSession, path: str, lo: int, hi: int) -> DataFrame:
    """Rows of the century-partitioned store at ``path`` with year in [lo, hi].

    Only the folders of centuries that can hold the range are listed.
    """
    folders = ",".join(f"century={c}" for c in range(lo // 100, hi // 100 + 1))
    reader = spark.read.schema(LANDINGS_SCHEMA + ", century int").option("basePath", path)
    try:
        store = reader.parquet(f"{path}/{{{folders}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No such century is stored; a missing store still fails here.
        store = reader.parquet(path)
    return store.where(F.col("century").between(lo // 100, hi // 100) & F.col("year").between(lo, hi))


def export_text_lines(landings: DataFrame) -> DataFrame:
    """Records as ';'-separated import lines: ``(id, value)``.

    Nulls become empty fields; mass has two decimals and lat / lon six,
    rounded half away from zero; non-finite numbers are written ``NaN``; the
    date is ``01/01/YYYY 12:00:00 AM``; text fields are unchanged.
    """
    parts = {
        "name": F.col("name"),
        "nametype": F.col("nametype"),
        "recclass": F.col("recclass"),
        "mass": fixed_decimal_or_nan("mass", 2),
        "fall": F.col("fall"),
        "date": import_date_text("year"),
        "id": F.col("id").cast("string"),
        "lat": fixed_decimal_or_nan("lat", 6),
        "lon": fixed_decimal_or_nan("lon", 6),
        "location": F.col("location"),
    }
    order = ["name", "nametype", "recclass", "mass", "fall", "date", "id", "lat", "lon", "location"]
    value = F.concat_ws(";", *[F.coalesce(parts[k], F.lit("")) for k in order])
    return landings.select("id", value.alias("value"))


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``value`` column as plain text files, one line per record."""
    lines.select("value").write.mode(mode).text(path)


def text_obstacle() -> Column:
    """Why a record would not come back from text lines as it is; null when it would."""

    def finite(name: str) -> Column:
        return F.coalesce(~F.isnan(name) & (F.abs(name) != F.lit(float("inf"))), F.lit(False))

    texts = F.concat_ws("", "name", "nametype", "recclass", "fall", "location")
    return (
        F.when(~(finite("mass") & finite("lat") & finite("lon")), F.lit("missing number"))
        .when(~F.coalesce(F.col("year").between(0, 9999), F.lit(False)), F.lit("year not of four digits"))
        .when(F.coalesce(F.col("location"), F.lit("")) == "", F.lit("no location"))
        .when(texts.rlike("[;\\n\\r]"), F.lit("separator in a text"))
    )


def export_field_maps(landings: DataFrame) -> DataFrame:
    """Each record as ``(id, fields)``: field name to text, absent fields left out.

    Numbers are written by Spark's cast to string, which reads back to the
    same double.
    """
    names = [c for c in RECORD_COLUMNS if c != "id"]
    m = F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("string"))])
    return landings.select("id", F.map_filter(m, lambda k, v: v.isNotNull()).alias("fields"))


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark SQL type name, nullability.

    The report is built from the table's schema (metadata), not its rows.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def sql_over_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``view`` and run ``query`` on it.

    Catalyst plans the SQL together with ``df``'s own plan, so filters and
    projections in the query still reach the scan.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
