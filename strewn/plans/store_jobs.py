"""Store jobs: conform, write, export, audit, merge and page the record store.

Each job is ``(spark, tables_dir) -> DataFrame``; jobs that write take a new
folder under the shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.operators import classes, geo, history, records
from strewn.plans import imports
from strewn.session import new_work_dir
from strewn.sources import lines, place_store, store, tables
from strewn.sources.store import write_records
from strewn.sources.versions import VersionedStore

RECORD_SCHEMA = tables.LANDINGS_SCHEMA.removesuffix(", imported_at timestamp")


def store_conform_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform records to the declared types and write them to the store table."""
    path = new_work_dir(spark, "store-conformed")
    store.write_records(store.conform_records(tables.landings(spark, tables_dir)), path)
    return store.read_records(spark, path, store.CONFORMED_SCHEMA)


def store_write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store partitioned by century of year and read it back."""
    path = new_work_dir(spark, "store-by-century")
    store.write_partitioned_by_century(tables.landings(spark, tables_dir), path)
    return store.read_partitioned_by_century(spark, path).select(*tables.LANDINGS_COLUMNS, "century")


def landings_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as import-format text lines, written as text files; returns ``(id, value)``."""
    lines = store.export_text_lines(tables.landings(spark, tables_dir))
    store.write_text_lines(lines, new_work_dir(spark, "landings-text"))
    return lines


def store_export_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as its id and a map of its present fields as text."""
    return store.export_field_maps(tables.landings(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and nullability of every store column, as the table's files have them."""
    return store.schema_report(spark.read.parquet(f"{tables_dir}/landings.parquet"))


def location_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'location: ...' lines of the 400 records with the smallest ids."""
    return records.location_preview(tables.landings(spark, tables_dir), 400)


def search_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (50 rows by id) of records found in 1800-2000, with the total."""
    matches = geo.landings_in_years(tables.landings(spark, tables_dir), 1800, 2000)
    return records.search_page(matches, 50)


def landings_latest_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every record id."""
    return records.latest_by_id(tables.landings(spark, tables_dir))


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids written more than once, with row and distinct-version counts."""
    return records.duplicate_records_report(tables.landings(spark, tables_dir))


def landings_upsert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the store by id and write the merged store."""
    merged = records.upsert_reports(tables.landings(spark, tables_dir), tables.landing_reports(spark, tables_dir))
    path = new_work_dir(spark, "store-merged")
    store.write_records(merged, path)
    return spark.read.parquet(path).select(*tables.RECORD_COLUMNS)


def class_types_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class dictionary: exact class text and hand-assigned id."""
    return tables.class_types(spark, tables_dir).select("type", "class_id")


def labeled_points_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled one-feature rows that score the region classifier."""
    return tables.labeled_points(spark, tables_dir).select("label", "feature")


def landings_with_class_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose class text matches a dictionary entry exactly, with its id."""
    return classes.with_class_id(tables.landings(spark, tables_dir), tables.class_types(spark, tables_dir))


def unmatched_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class texts with no exact dictionary entry, with their record counts."""
    return classes.unmatched_classes(tables.landings(spark, tables_dir), tables.class_types(spark, tables_dir))


def class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct class texts numbered from 1 in code-point order."""
    return classes.class_index(tables.landings(spark, tables_dir))


def landings_with_class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a class, each with its class's alphabetical index from 1."""
    return classes.with_class_index(tables.landings(spark, tables_dir))


def store_year_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records found in 1800-2000, read from a store partitioned by century; other centuries are not listed."""
    path = new_work_dir(spark, "store-by-century")
    store.write_partitioned_by_century(tables.landings(spark, tables_dir), path)
    return store.year_range_scan(spark, path, 1800, 2000).select(*tables.LANDINGS_COLUMNS, "century")


def landings_text_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the store through text files into a fresh store; rows that text would change are set aside with a reason."""
    work = new_work_dir(spark, "text-restore")
    landings = tables.landings(spark, tables_dir).withColumn("reason", store.text_obstacle())
    store.write_records(landings.where("reason is not null"), f"{work}/set-aside")
    store.write_text_lines(store.export_text_lines(landings.where("reason is null")), f"{work}/text")
    read = lines.validate_lines(lines.text_lines(spark, f"{work}/text"))
    store.write_records(lines.rejected_lines(read), f"{work}/rejected")
    store.write_records(lines.accepted_records(read).drop("line_no"), f"{work}/store")
    return spark.read.parquet(f"{work}/store")


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that the store has held of each record, and when it was current."""
    return history.record_history(tables.landings(spark, tables_dir))


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every report the fields in which it differs from the record as the store held it at that time."""
    return history.report_corrections(tables.landing_reports(spark, tables_dir), tables.landings(spark, tables_dir))


def refresh(store: VersionedStore, new_lines: DataFrame, reports: DataFrame, quarantine_path: str) -> DataFrame:
    """Import lines by id, apply the change feed, and write the result as the store's next version.

    Returns ``(id, change)`` for the records that differ from the version before.
    Rejected lines go to ``quarantine_path`` with a reason.  Repeating a refresh
    changes nothing.
    """
    before = store.latest()
    checked = lines.validate_lines(new_lines)
    write_records(lines.rejected_lines(checked), quarantine_path)
    imported = imports.idempotent_records(lines.accepted_records(checked)).select(*tables.RECORD_COLUMNS)
    merged = store.read(before).join(imported.select("id"), "id", "left_anti").select(*tables.RECORD_COLUMNS).unionByName(imported)
    after = store.replace(records.apply_winning_reports(merged, records.winning_reports(reports)))
    return history.changes(store.read(before), store.read(after))


def store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a store of the current landings with the new lines and reports; returns what changed."""
    work = new_work_dir(spark, "store-refresh")
    store = VersionedStore(spark, f"{work}/store", RECORD_SCHEMA, ())
    store.replace(records.latest_by_id(tables.landings(spark, tables_dir)).select(*tables.RECORD_COLUMNS))
    return refresh(store, tables.landing_lines(spark, tables_dir), tables.landing_reports(spark, tables_dir), f"{work}/quarantine")


def import_quarter(store: VersionedStore, rows: DataFrame, quarter: int) -> int:
    """Merge one quarter's rows as a new version that notes its effect; a quarter already imported makes none."""
    if store.about()["batches"].get("quarters", -1) >= quarter:
        return store.latest()
    last = store.latest()
    old = store.read(last).select("id", history.values().alias("old"), F.lit(True).alias("known"))
    new = store.current(rows).select("id", history.values().alias("new")).join(old, "id", "left")
    same = F.col("old").eqNullSafe(F.col("new"))
    added, changed = new.agg(F.count_if(F.col("known").isNull()), F.count_if(F.col("known") & ~same)).first()
    held = added + (store.about(last)["note"].get("records", 0) if last else 0)
    note = {"records": held, "added": added, "changed": changed, "unchanged": held - added - changed}
    return store.merge(rows, "quarters", quarter, note)


def store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the landings quarter by quarter, each as a version of the store; returns each import's effect."""
    order = ("imported_at", "mass", *(c for c in records.VALUE_FIELDS if c != "mass"))
    store = VersionedStore(spark, new_work_dir(spark, "store-versions"), tables.LANDINGS_SCHEMA, order)
    landings = tables.landings(spark, tables_dir)
    first_day = F.trunc("imported_at", "quarter")
    quarters = [r[0] for r in landings.select(first_day.alias("q")).distinct().orderBy("q").collect()]
    effects = []
    for quarter in quarters:
        version = import_quarter(store, landings.where(first_day == quarter), 4 * quarter.year + quarter.month // 3)
        note = store.about(version)["note"]
        effects.append((version, quarter, *(note[c] for c in ("records", "added", "changed", "unchanged"))))
    return spark.createDataFrame(effects, "version int, quarter_start date, records long, added long, changed long, unchanged long")


# A box of the north Atlantic and southern Europe.
PLACE_SCAN_BOX = geo.Box(south=35.0, north=40.7, west=-73.0, east=0.0)


def store_place_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in a small box, read from a store laid out by place; the files and which of them it opens are listed beside it."""
    path = new_work_dir(spark, "store-by-place")
    landings = tables.landings(spark, tables_dir)
    # At least a few dozen files, so that small stores can be searched in part too.
    place_store.write_by_place(landings, path, min(place_store.ROWS_PER_FILE, 1 + landings.count() // 64))
    write_records(place_store.files_in_reach(spark, path, PLACE_SCAN_BOX), f"{path}/opened")
    return place_store.records_in_box(spark, path, PLACE_SCAN_BOX)
