"""Counts over the record store: by year, class, class character and point.

Every count is a filter followed by a grouped count, which Spark runs as a
partial aggregate in each scan task, a shuffle of the small partial results
and a final aggregate.  A hot key (one year or class holding a third of the
rows) is collapsed inside each task before the shuffle, so it never lands on
one task as raw rows.

Character counts pre-aggregate by class before splitting class names into
characters: the split then runs once per distinct class, not once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.functions.points import parse_location
from strewn.functions.text import characters, class_text, in_year_range

YEAR_LO, YEAR_HI = 1700, 2050

# Reference SQL (DuckDB) for the counts below, over a view named landings.
COUNTS_BY_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS n
FROM landings WHERE year BETWEEN 1700 AND 2050
GROUP BY year
"""

COUNTS_BY_CLASS_SQL = """
SELECT coalesce(recclass, '') AS recclass, count(*)::BIGINT AS n
FROM landings WHERE year BETWEEN 1700 AND 2050
GROUP BY 1
"""

COUNTS_BY_YEAR_AND_CLASS_SQL = """
SELECT year, coalesce(recclass, '') AS recclass, count(*)::BIGINT AS n
FROM landings WHERE year BETWEEN 1700 AND 2050
GROUP BY 1, 2
"""

CLASS_CHAR_COUNTS_SQL = """
WITH c AS (
  SELECT coalesce(recclass, '') AS t FROM landings WHERE year BETWEEN 1700 AND 2050
)
SELECT ch, count(*)::BIGINT AS n FROM (
  SELECT unnest(CASE WHEN t = '' THEN [''] ELSE string_split(t, '') END) AS ch FROM c
) GROUP BY ch
"""

YEARLY_REPORT_SQL = """
WITH r AS (SELECT * FROM landings WHERE year BETWEEN 1700 AND 2050)
SELECT 'total' AS measure, NULL::VARCHAR AS value, count(*)::BIGINT AS n FROM r
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(*)::BIGINT FROM r GROUP BY year
UNION ALL
SELECT 'class_char', ch, count(*)::BIGINT FROM (
  SELECT unnest(CASE WHEN coalesce(recclass, '') = '' THEN [''] ELSE string_split(recclass, '') END) AS ch FROM r
) GROUP BY ch
"""

# A parsed point: one comma, both sides plain decimals, in range.
PARSED_POINT_SQL = """
WITH s AS (
  SELECT *, string_split(trim(location), ',') AS parts FROM landings
), p AS (
  SELECT *,
    CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[1]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS plat,
    CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS plon
  FROM s
)
SELECT *,
  CASE WHEN plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 THEN plat END AS point_lat,
  CASE WHEN plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 THEN plon END AS point_lon
FROM p
"""

POINT_FREQUENCIES_SQL = f"""
WITH pts AS ({PARSED_POINT_SQL})
SELECT point_lat AS lat, point_lon AS lon, count(*)::BIGINT AS n
FROM pts WHERE point_lat IS NOT NULL GROUP BY 1, 2
"""

REPEATED_POINTS_SQL = f"""
WITH pts AS ({PARSED_POINT_SQL})
SELECT point_lat AS lat, point_lon AS lon, count(*)::BIGINT AS n
FROM pts WHERE point_lat IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

LOCATION_PARSE_SQL = f"""
WITH pts AS ({PARSED_POINT_SQL})
SELECT id, location, point_lat, point_lon FROM pts
"""


def in_report_years(df: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Rows whose year is in [lo, hi]; the range reaches the Parquet scan."""
    return df.where(in_year_range("year", lo, hi))


def counts_by_year(landings: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Rows per year within [lo, hi]: ``(year, n)``."""
    return in_report_years(landings.select("year"), lo, hi).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def counts_by_class(landings: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Rows per exact class text within the years, '' for a missing class."""
    rows = in_report_years(landings.select("year", "recclass"), lo, hi)
    return rows.groupBy(class_text("recclass").alias("recclass")).agg(F.count(F.lit(1)).alias("n"))


def counts_by_year_and_class(landings: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Rows per (year, exact class text) within the years."""
    rows = in_report_years(landings.select("year", "recclass"), lo, hi)
    return rows.groupBy("year", class_text("recclass").alias("recclass")).agg(F.count(F.lit(1)).alias("n"))


def char_counts_from_class_counts(class_counts: DataFrame) -> DataFrame:
    """Explode pre-aggregated ``(recclass, n)`` into per-character counts ``(ch, n)``."""
    exploded = class_counts.select(F.explode(characters("recclass")).alias("ch"), "n")
    return exploded.groupBy("ch").agg(F.sum("n").cast("bigint").alias("n"))


def class_char_counts(landings: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Occurrences of each character of class names over rows in the years.

    Characters are Unicode code points, blanks included, case kept; a missing
    or empty class counts once as the character ''.
    """
    return char_counts_from_class_counts(counts_by_class(landings, lo, hi))


def yearly_report(landings: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Total, per-year and per-class-character counts in one long table.

    Rows are ``(measure, value, n)`` with measure ``total``, ``year`` or
    ``class_char``.  One scan feeds one aggregate over the grouping sets
    (year), (class) and () with partial aggregation; each output row then
    becomes its report rows (a class row one row per character) and a last,
    small aggregate adds up the characters.  The plan is a single line of
    stages: nothing is scanned or shuffled twice.
    """
    rows = in_report_years(landings.select("year", "recclass"), lo, hi).select(
        "year", class_text("recclass").alias("recclass")
    )
    sets = rows.groupingSets([["year"], ["recclass"], []], "year", "recclass").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g")
    )
    entry = F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("string").alias("value"))
    entries = (
        F.when(F.col("g") == 3, F.array(F.struct(F.lit("total").alias("measure"), F.lit(None).cast("string").alias("value"))))
        .when(F.col("g") == 1, F.array(F.struct(F.lit("year").alias("measure"), F.col("year").cast("string").alias("value"))))
        .otherwise(
            F.transform(characters("recclass"), lambda ch: F.struct(F.lit("class_char").alias("measure"), ch.alias("value")))
        )
    )
    report = sets.select("n", F.inline(F.coalesce(entries, F.array(entry))))
    # Grouping sets give nothing for no input, but a total of 0 is due then.
    none = landings.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("n"), F.lit("total").alias("measure"), F.lit(None).cast("string").alias("value")
    )
    report = report.unionByName(none)
    return report.groupBy("measure", "value").agg(F.sum("n").cast("bigint").alias("n"))


def parsed_points(landings: DataFrame, keep=("id",)) -> DataFrame:
    """Rows with their parsed location point as ``lat`` / ``lon`` (rows without one dropped).

    The point is wrapped in a one-element array with nulls removed and
    expanded with ``inline``: rows without a point expand to nothing, and the
    parse runs once per row instead of being copied into a pushed-down filter.
    """
    parsed = landings.select(*keep, parse_location("location").alias("_p"))
    return parsed.select(*keep, F.inline(F.array_compact(F.array("_p"))))


def location_parse(landings: DataFrame) -> DataFrame:
    """Every row's location text with its parsed point (nulls when none)."""
    p = parse_location("location")
    return landings.select("id", "location", p.lat.alias("point_lat"), p.lon.alias("point_lon"))


def point_frequencies(landings: DataFrame) -> DataFrame:
    """Rows per distinct parsed point, so spacing variants count together."""
    return parsed_points(landings, keep=()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))


def repeated_points(landings: DataFrame, min_rows: int = 2) -> DataFrame:
    """Parsed points held by at least ``min_rows`` rows, with their row count."""
    return point_frequencies(landings).where(F.col("n") >= min_rows)
