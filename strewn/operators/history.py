"""How records change: versions over time, and differences between two states of the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strewn.operators.records import VALUE_FIELDS
from strewn.sources.tables import LANDINGS_COLUMNS

RECORD_HISTORY_SQL = """
WITH imports AS (
  SELECT * FROM landings QUALIFY row_number() OVER (
    PARTITION BY id, imported_at
    ORDER BY mass DESC NULLS LAST, name DESC NULLS LAST, nametype DESC NULLS LAST, recclass DESC NULLS LAST, fall DESC NULLS LAST,
             year DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, location DESC NULLS LAST) = 1
), packed AS (
  SELECT *, row(name, nametype, recclass, mass, fall, year, lat, lon, location) AS now FROM imports
), marked AS (
  SELECT *, lag(now) OVER (PARTITION BY id ORDER BY imported_at) AS before, row_number() OVER (PARTITION BY id ORDER BY imported_at) AS k FROM packed
), starts AS (
  SELECT * FROM marked WHERE k = 1 OR now IS DISTINCT FROM before
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY imported_at))::INT AS version,
       name, nametype, recclass, mass, fall, year, lat, lon, location,
       imported_at AS valid_from, lead(imported_at) OVER (PARTITION BY id ORDER BY imported_at) AS valid_to
FROM starts
"""

REPORT_CORRECTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (report_id) * FROM landing_reports WHERE lower(trim(op)) = 'upsert'
), held AS (
  SELECT r.report_id, l.* FROM r JOIN landings l ON l.id = r.id AND l.imported_at <= r.reported_at
  QUALIFY row_number() OVER (
    PARTITION BY r.report_id
    ORDER BY l.imported_at DESC, l.mass DESC NULLS LAST, l.name DESC NULLS LAST, l.nametype DESC NULLS LAST, l.recclass DESC NULLS LAST,
             l.fall DESC NULLS LAST, l.year DESC NULLS LAST, l.lat DESC NULLS LAST, l.lon DESC NULLS LAST, l.location DESC NULLS LAST) = 1
), texts AS (
  SELECT report_id, h.id, h.imported_at, unnest([
    {'field': 'name', 'a': h.name, 'b': r.name}, {'field': 'nametype', 'a': h.nametype, 'b': r.nametype},
    {'field': 'recclass', 'a': h.recclass, 'b': r.recclass}, {'field': 'fall', 'a': h.fall, 'b': r.fall},
    {'field': 'location', 'a': h.location, 'b': r.location}]) AS f FROM held h JOIN r USING (report_id)
), numbers AS (
  SELECT report_id, h.id, h.imported_at, unnest([
    {'field': 'mass', 'a': h.mass, 'b': r.mass}, {'field': 'year', 'a': h.year::DOUBLE, 'b': r.year::DOUBLE},
    {'field': 'lat', 'a': h.lat, 'b': r.lat}, {'field': 'lon', 'a': h.lon, 'b': r.lon}]) AS f FROM held h JOIN r USING (report_id)
)
SELECT report_id, id, f.field, imported_at AS held_since, f.a AS old_text, f.b AS new_text, NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number
FROM texts WHERE f.a IS DISTINCT FROM f.b
UNION ALL
SELECT report_id, id, f.field, imported_at, NULL, NULL, f.a, f.b FROM numbers WHERE f.a IS DISTINCT FROM f.b
"""


def values() -> Column:
    """The nine record fields as one value; equality treats nulls, and NaNs, as equal."""
    return F.struct(*VALUE_FIELDS)


def one_per_import(landings: DataFrame) -> DataFrame:
    """One row per id and import time: the greatest by mass, then the other fields in order, nulls lowest."""
    order = ["mass", *(c for c in VALUE_FIELDS if c != "mass")]
    rows = landings.groupBy("id", "imported_at").agg(F.max(F.struct(*order)).alias("r"))
    return rows.select("id", *(F.col(f"r.{c}").alias(c) for c in VALUE_FIELDS), "imported_at").select(*LANDINGS_COLUMNS)


def record_history(landings: DataFrame) -> DataFrame:
    """Every version of each record, with the time from which and up to which it was current.

    A version starts where a field differs from the import before, so a value that
    returns is a new version, and repeated imports are none.  ``valid_to`` is null
    for the version still current.  Copies are merged before ids are brought
    together, and an id's imports are read in order, not held in memory.
    """
    order = Window.partitionBy("id").orderBy("imported_at")
    rows = one_per_import(landings).withColumn("now", values())
    changed = ~F.col("now").eqNullSafe(F.lag("now").over(order))
    starts = rows.withColumn("starts", changed).where("starts")
    numbered = starts.withColumns({"version": F.row_number().over(order), "valid_to": F.lead("imported_at").over(order)})
    return numbered.select("id", "version", *VALUE_FIELDS, F.col("imported_at").alias("valid_from"), "valid_to")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(id, change)`` for each id whose record was 'added', 'removed' or 'changed'; both tables hold an id once."""
    joined = before.select("id", values().alias("old")).join(after.select("id", values().alias("new")), "id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return joined.select("id", change.alias("change")).where("change is not null")


def report_corrections(reports: DataFrame, landings: DataFrame) -> DataFrame:
    """What each report corrects in the version of its record that the store held when it was made.

    ``(report_id, id, field, held_since, old_text, new_text, old_number, new_number)``
    for each field that differs.  Reports other than upserts, and those older than
    the record's first import, correct nothing.
    """
    upserts = reports.where(F.lower(F.trim("op")) == "upsert").groupBy("report_id").agg(F.min(F.struct("id", "reported_at", values().alias("new"))).alias("r"))
    none = F.lit(None)
    asked = upserts.select("r.id", F.col("r.reported_at").alias("at"), "report_id", "r.new", none.cast("timestamp").alias("since"))
    held = one_per_import(landings).select("id", F.col("imported_at").alias("at"), none.cast("long").alias("report_id"), values().alias("new"), F.col("imported_at").alias("since"))
    # Versions and reports of an id in order of time, versions first: each report sees the last version before it.
    before = Window.partitionBy("id").orderBy("at", F.col("report_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    version = F.last(F.when(F.col("since").isNotNull(), F.struct("since", "new")), ignorenulls=True).over(before)
    seen = held.unionByName(asked).withColumn("held", version).where("report_id is not null and held is not null")

    def correction(field: str) -> Column:
        old, new = F.col(f"held.new.{field}"), F.col(f"new.{field}")
        number = field in ("mass", "year", "lat", "lon")
        texts = [none.cast("string")] * 2 if number else [old, new]
        numbers = [old.cast("double"), new.cast("double")] if number else [none.cast("double")] * 2
        names = ("old_text", "new_text", "old_number", "new_number")
        row = F.struct(F.lit(field).alias("field"), *(c.alias(n) for c, n in zip([*texts, *numbers], names)))
        return F.when(~old.eqNullSafe(new), row)

    fields = F.inline(F.array_compact(F.array(*map(correction, VALUE_FIELDS))))
    found = seen.select("report_id", "id", F.col("held.since").alias("held_since"), fields)
    return found.select("report_id", "id", "field", "held_since", "old_text", "new_text", "old_number", "new_number")
