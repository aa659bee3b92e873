"""Reading raw ';'-separated landing lines.

An import file has one record per line and ten fields in this order:
name; nametype; recclass; mass; fall; date; id; lat; lon; location.
There is no quoting and no header.  The date is ``MM/dd/yyyy hh:mm:ss AM``
and only its year (characters 7-10) is kept.

``validate_lines`` tags every line with the first failed test (or null when it
is accepted); ``accepted_records`` and ``rejected_lines`` split on that tag.
All of it is column expressions over ``split``, so a whole file set is parsed
in one pass with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.functions.points import DECIMAL_PATTERN
from strewn.functions.text import quoted
from strewn.sources.tables import RECORD_FIELDS

# Names of the ten fields of an import line, in order, with the date raw.
LINE_FIELD_NAMES = ["name", "nametype", "recclass", "mass", "fall", "date", "id", "lat", "lon", "location"]

# Reasons a line is rejected, in the order the tests are applied.
REASON_TOO_FEW_FIELDS = "too few fields"
REASON_EMPTY_LAST_FIELD = "empty last field"
REASON_BAD_NUMBER = "bad number"
REASON_BAD_DATE = "bad date"
REASON_BAD_ID = "bad id"

WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
YEAR_PATTERN = r"^[0-9]{4}$"

# Columns of an accepted record: the typed fields, then where the line came from.
ACCEPTED_COLUMNS = ["id"] + [f for f in RECORD_FIELDS if f != "id"] + ["file_name", "line_no"]


def text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The lines of text files as ``(file_name, line_no, value)``, in batch or as new files arrive.

    Lines of a file are read by many tasks and not numbered: ``line_no`` is null.
    """
    lines = spark.readStream.text(path) if stream else spark.read.text(path)
    return lines.select(F.input_file_name().alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "value")


def _strip_one_cr(value_col: str) -> Column:
    value = F.col(value_col)
    return F.when(value.endswith("\r"), F.expr(f"substring(`{value_col}`, 1, char_length(`{value_col}`) - 1)")).otherwise(
        value
    )


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def validate_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields and a ``reason`` column (null when accepted).

    A line is accepted when, after dropping one trailing carriage return, it
    splits on ';' into at least ten fields with a non-empty tenth; mass, lat
    and lon are finite decimals; id is a whole number; and characters 7-10 of
    the date are four digits.  Extra fields are ignored.
    """
    fields = F.split(_strip_one_cr(value_col), ";", -1)
    f = [F.get(fields, i) for i in range(10)]
    mass, lat, lon = _number(f[3]), _number(f[7]), _number(f[8])
    year_text = F.substring(f[5], 7, 4)
    id_text = F.trim(f[6])
    rid = F.when(id_text.rlike(WHOLE_NUMBER_PATTERN), id_text.try_cast("bigint"))
    reason = (
        F.when(F.size(fields) < 10, F.lit(REASON_TOO_FEW_FIELDS))
        .when(f[9] == "", F.lit(REASON_EMPTY_LAST_FIELD))
        .when(~(_finite(mass) & _finite(lat) & _finite(lon)), F.lit(REASON_BAD_NUMBER))
        .when(~F.coalesce(year_text.rlike(YEAR_PATTERN), F.lit(False)), F.lit(REASON_BAD_DATE))
        .when(rid.isNull(), F.lit(REASON_BAD_ID))
    )
    return lines.select(
        "*",
        rid.alias("id"),
        f[0].alias("name"),
        f[1].alias("nametype"),
        f[2].alias("recclass"),
        mass.alias("mass"),
        f[4].alias("fall"),
        year_text.try_cast("int").alias("year"),
        lat.alias("lat"),
        lon.alias("lon"),
        f[9].alias("location"),
        reason.alias("reason"),
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Typed records of the accepted lines, with their file name and line number."""
    return validated.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """The rejected lines exactly as stored, with the reason for each."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def read_named_fields(lines: DataFrame, names=LINE_FIELD_NAMES, sep: str = ";", value_col: str = "value") -> DataFrame:
    """Split each line under a schema built from a list of names, all strings.

    The k-th field goes to the k-th name exactly as text (a trailing carriage
    return included); names without a field are null; extra fields are
    dropped.  Nothing is typed or checked.
    """
    fields = F.split(F.col(value_col), quoted(sep), -1)
    return lines.select("file_name", "line_no", *[F.get(fields, i).alias(n) for i, n in enumerate(names)])
