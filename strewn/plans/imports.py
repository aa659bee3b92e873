"""Import jobs: raw landing lines into the record store.

``import_lines`` is the full job: validate every line, write rejected lines
with a reason to a quarantine table, append accepted rows to the store, and
report the accepted row count, the schema and a preview of the first
locations by id.  The ``(spark, tables_dir)`` functions below run it on the
``landing_lines`` table with tables under the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strewn.operators.records import last_by_key, location_preview
from strewn.session import new_work_dir
from strewn.sources import lines as L
from strewn.sources import store, tables

IMPORT_ACCEPTED_SQL = """
WITH f AS (
  SELECT file_name, line_no, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END, ';') AS p
  FROM landing_lines
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(p[4]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(p[4]) AS DOUBLE) END AS mass,
    CASE WHEN regexp_full_match(trim(p[8]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(p[8]) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(p[9]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(p[9]) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(trim(p[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[7]) AS BIGINT) END AS id,
    substring(p[6], 7, 4) AS ytext
  FROM f
)
SELECT id, p[1] AS name, p[2] AS nametype, p[3] AS recclass, mass, p[5] AS fall,
       CAST(ytext AS INTEGER) AS year, lat, lon, p[10] AS location, file_name, line_no
FROM t
WHERE len(p) >= 10 AND p[10] <> '' AND mass IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND isfinite(mass) AND isfinite(lat) AND isfinite(lon)
  AND regexp_full_match(ytext, '[0-9]{4}') AND id IS NOT NULL
"""

IMPORT_SUMMARY_SQL = f"""
WITH a AS ({IMPORT_ACCEPTED_SQL})
SELECT l.file_name, l.lines, coalesce(a.accepted, 0)::BIGINT AS accepted,
       (l.lines - coalesce(a.accepted, 0))::BIGINT AS rejected
FROM (SELECT file_name, count(*)::BIGINT AS lines FROM landing_lines GROUP BY 1) l
LEFT JOIN (SELECT file_name, count(*) AS accepted FROM a GROUP BY 1) a USING (file_name)
"""

NAMED_SCHEMA_SQL = """
SELECT file_name, line_no, p[1] AS name, p[2] AS nametype, p[3] AS recclass, p[4] AS mass, p[5] AS fall,
       p[6] AS date, p[7] AS id, p[8] AS lat, p[9] AS lon, p[10] AS location
FROM (SELECT file_name, line_no, string_split(value, ';') AS p FROM landing_lines)
"""

IDEMPOTENT_IMPORT_SQL = f"""
WITH a AS ({IMPORT_ACCEPTED_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn FROM a
) WHERE rn = 1
"""


@dataclass
class ImportResult:
    """What an import run wrote and reports."""

    store_path: str
    quarantine_path: str
    accepted: int
    schema: DataFrame
    preview: DataFrame


IMPORT_MODES = ("quarantine", "drop", "strict")


def import_lines(
    lines: DataFrame, store_path: str, quarantine_path: str | None, preview_rows: int = 400, mode: str = "quarantine"
) -> ImportResult:
    """Validate lines and append the good ones to the store.

    ``mode`` says what happens to bad lines: ``quarantine`` writes them with
    their reason to ``quarantine_path``; ``drop`` leaves them out; ``strict``
    raises before anything is written, naming a few of them.

    Each output re-reads and re-parses the raw lines rather than keeping a
    copy of the parse: parsing is a few string operations per line, cheaper
    than writing and reading back the whole input, and the lines are
    immutable files, so every pass sees the same rows.
    """
    if mode not in IMPORT_MODES:
        raise ValueError(f"mode must be one of {IMPORT_MODES}, not {mode!r}")
    checked = L.validate_lines(lines)
    rejected = L.rejected_lines(checked)
    if mode == "strict":
        bad = rejected.limit(5).collect()
        if bad:
            shown = "; ".join(f"{r.file_name}:{r.line_no} {r.reason}" for r in bad)
            raise ValueError(f"import rejected lines, for example: {shown}")
    elif mode == "quarantine":
        store.write_records(rejected, quarantine_path, mode="append")
    # The accepted count is observed while the rows are written, not by
    # another pass over the input.
    observed = Observation("accepted lines")
    accepted = L.accepted_records(checked).observe(observed, F.count(F.lit(1)).alias("rows"))
    store.write_records(accepted, store_path, mode="append")
    written = lines.sparkSession.read.parquet(store_path)
    return ImportResult(
        store_path=store_path,
        quarantine_path=quarantine_path,
        accepted=int(observed.get["rows"]),
        schema=store.schema_report(written),
        preview=location_preview(written, preview_rows),
    )


def idempotent_records(accepted: DataFrame) -> DataFrame:
    """One row per id: the accepted line that comes last by (file_name, line_no).

    Identical repeated lines collapse, so importing the same lines twice
    gives the same rows.
    """
    return last_by_key(accepted, "id", ["file_name", "line_no"], L.ACCEPTED_COLUMNS)


def upsert_into_store(spark: SparkSession, updates: DataFrame, store_path: str | None, out_path: str) -> DataFrame:
    """Merge rows keyed by id into a store: new rows replace old ones with the same id.

    The merged table is written to ``out_path`` (a new version; the old one
    is left untouched) and read back.
    """
    merged = updates
    if store_path:
        old = spark.read.parquet(store_path)
        merged = old.join(updates.select("id"), "id", "left_anti").unionByName(updates)
    store.write_records(merged, out_path, mode="errorifexists")
    return spark.read.parquet(out_path)


def import_by_id(lines: DataFrame, store_path: str | None, out_path: str, quarantine_path: str) -> DataFrame:
    """Merge the accepted lines into a store by record id, as a new version at ``out_path``.

    Importing the same lines again, with the last version as ``store_path``,
    leaves the store as it is.  Rejected lines are quarantined with a reason.
    """
    checked = L.validate_lines(lines)
    store.write_records(L.rejected_lines(checked), quarantine_path, mode="append")
    latest = idempotent_records(L.accepted_records(checked))
    return upsert_into_store(lines.sparkSession, latest, store_path, out_path).select(*L.ACCEPTED_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs on the landing_lines table
# ---------------------------------------------------------------------------
def landings_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every raw line; return the accepted rows as written to the store.

    The store's schema with the number of accepted rows, and the preview of the
    first locations, are written beside it.
    """
    work = new_work_dir(spark, "landings-import")
    result = import_lines(tables.landing_lines(spark, tables_dir), f"{work}/store", f"{work}/quarantine")
    store.write_records(result.schema.withColumn("accepted_rows", F.lit(result.accepted)), f"{work}/schema")
    store.write_records(result.preview, f"{work}/preview")
    return spark.read.parquet(result.store_path).select(*L.ACCEPTED_COLUMNS)


def import_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the import rejects, with the first failed test as the reason."""
    return L.rejected_lines(L.validate_lines(tables.landing_lines(spark, tables_dir)))


def import_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, accepted and rejected counts (one aggregate over the parse)."""
    v = L.validate_lines(tables.landing_lines(spark, tables_dir))
    return v.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def named_schema_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines split under ten named string columns, untyped and unchecked."""
    return L.read_named_fields(tables.landing_lines(spark, tables_dir))


def landings_idempotent_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import keyed by record id: the last accepted line per id wins; rejected lines are quarantined."""
    work = new_work_dir(spark, "landings-idempotent-import")
    return import_by_id(tables.landing_lines(spark, tables_dir), None, f"{work}/store", f"{work}/quarantine")
