"""Record-level operators: current row per id, change-feed merge, audits, paging.

The store is filled by repeated imports, so an id can have many rows.  The
current row per id is chosen with a grouped ``max`` over a struct whose
leading fields are the ordering keys.  That runs as an aggregate with a
partial step in every scan task: all copies of a hot id collapse to one row
per task before the shuffle, unlike a window, which would send every copy of
that id to a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewn.sources.store import sql_over_view
from strewn.sources.tables import LANDINGS_COLUMNS, RECORD_COLUMNS

# The nine record fields besides the id.
VALUE_FIELDS = [c for c in RECORD_COLUMNS if c != "id"]

LATEST_BY_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY imported_at DESC, mass DESC NULLS LAST) AS rn
  FROM landings
) WHERE rn = 1
"""

DUPLICATE_RECORDS_SQL = """
SELECT id, sum(c)::BIGINT AS rows, count(*)::BIGINT AS versions FROM (
  SELECT id, name, nametype, recclass, mass, fall, year, lat, lon, location, count(*) AS c
  FROM landings GROUP BY ALL
) GROUP BY id HAVING sum(c) > 1
"""

UPSERT_REPORTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY imported_at DESC, mass DESC NULLS LAST) AS rn
    FROM landings) WHERE rn = 1
), rep AS (
  SELECT DISTINCT report_id, id, lower(trim(op)) AS op, name, nametype, recclass, mass, fall, year, lat, lon,
         location, reported_at
  FROM landing_reports WHERE lower(trim(op)) IN ('upsert', 'delete')
), win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) AS rn FROM rep
  ) WHERE rn = 1
)
SELECT coalesce(w.id, c.id) AS id,
  CASE WHEN w.id IS NULL THEN c.name ELSE w.name END AS name,
  CASE WHEN w.id IS NULL THEN c.nametype ELSE w.nametype END AS nametype,
  CASE WHEN w.id IS NULL THEN c.recclass ELSE w.recclass END AS recclass,
  CASE WHEN w.id IS NULL THEN c.mass ELSE w.mass END AS mass,
  CASE WHEN w.id IS NULL THEN c.fall ELSE w.fall END AS fall,
  CASE WHEN w.id IS NULL THEN c.year ELSE w.year END AS year,
  CASE WHEN w.id IS NULL THEN c.lat ELSE w.lat END AS lat,
  CASE WHEN w.id IS NULL THEN c.lon ELSE w.lon END AS lon,
  CASE WHEN w.id IS NULL THEN c.location ELSE w.location END AS location
FROM cur c FULL OUTER JOIN win w ON c.id = w.id
WHERE w.op IS NULL OR w.op = 'upsert'
"""


def latest_by_id(landings: DataFrame, order=("imported_at", "mass")) -> DataFrame:
    """One current row per id: latest ``imported_at``, then greatest mass (nulls lowest).

    Struct ordering compares fields left to right with nulls lowest, so the
    max of ``struct(imported_at, mass, ...)`` is exactly the current row.
    """
    rest = [c for c in LANDINGS_COLUMNS if c not in ("id",) + tuple(order)]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    return landings.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in LANDINGS_COLUMNS[1:]])


def class_medians(weighed: DataFrame) -> DataFrame:
    """``(recclass, median_mass)``: the exact middle mass of each class, or the mean of the middle two.

    Masses are first counted in narrow ranges, and the counts tell which ranges hold
    the middle.  Only masses within these are then put in order, so no task sorts a
    whole class.
    """
    span = F.floor(F.asinh("mass") * 1000).alias("span")
    masses = weighed.groupBy("recclass", span, "mass").agg(F.count("*").alias("n"))
    up_to, whole = Window.partitionBy("recclass").orderBy("span"), Window.partitionBy("recclass")
    spans = masses.groupBy("recclass", "span").agg(F.sum("n").alias("n"))
    spans = spans.select("recclass", "span", F.sum("n").over(up_to).alias("reached"), F.col("n").alias("held"), F.sum("n").over(whole).alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = spans.where((F.col("reached") >= low) & (F.col("reached") - F.col("held") < high))
    # A class's middle lies in one range, or in two that follow each other.
    before = F.min(F.col("reached") - F.col("held")).over(whole)
    near = masses.join(middle.withColumn("before", before), ["recclass", "span"])
    place = F.col("before") + F.sum("n").over(Window.partitionBy("recclass").orderBy("mass"))
    placed = near.withColumn("place", place).groupBy("recclass")
    halves = (F.min(F.when(F.col("place") >= rank, F.col("mass"))) / 2 for rank in (low, high))
    return placed.agg(sum(halves, F.lit(0.0)).alias("median_mass"))


def class_mass_report(landings: DataFrame) -> DataFrame:
    """Known material per class, each id counted once by its current row; an unknown class is ``''``.

    A mass counts when it is finite.  Ties for the heaviest record go to the
    lowest id.
    """
    latest = landings.groupBy("id").agg(F.max(F.struct("imported_at", "mass", "recclass")).alias("r"))
    mass = F.when(~F.isnan("r.mass") & (F.abs("r.mass") != F.lit(float("inf"))), F.col("r.mass"))
    rows = latest.select("id", F.coalesce("r.recclass", F.lit("")).alias("recclass"), mass.alias("mass"))
    heaviest = F.max(F.when(F.col("mass").isNotNull(), F.struct("mass", (-F.col("id")).alias("last"))))
    totals = rows.groupBy("recclass").agg(
        F.count("*").alias("records"),
        F.count("mass").alias("weighed"),
        F.sum("mass").alias("total_mass"),
        heaviest.alias("top"),
    )
    totals = totals.join(class_medians(rows.where("mass is not null")), "recclass", "left")
    return totals.select("recclass", "records", "weighed", "total_mass", "median_mass", F.col("top.mass").alias("max_mass"), (-F.col("top.last")).alias("heaviest_id"))


def duplicate_records_report(landings: DataFrame) -> DataFrame:
    """Ids written more than once: their row count and number of distinct versions.

    Versions compare the ten record columns (nulls equal, NaN equal; Spark
    normalises NaN in grouping keys) and ignore ``imported_at``.  Two grouped
    counts, each with a partial step, so a heavily copied id is collapsed in
    every task before it is shuffled.
    """
    per_version = landings.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def normalized_reports(reports: DataFrame) -> DataFrame:
    """Reports with ``op`` trimmed and lower-cased; reports with another op dropped."""
    op = F.lower(F.trim(F.col("op")))
    return reports.withColumn("op", op).where(F.col("op").isin("upsert", "delete"))


def winning_reports(reports: DataFrame) -> DataFrame:
    """The winning report per id: latest ``reported_at``, ties to the higher report id.

    A report delivered twice is the same struct and cannot change the max, so
    repeated deliveries need no separate de-duplication pass.
    """
    w = F.max(F.struct("reported_at", "report_id", "op", *VALUE_FIELDS)).alias("_w")
    return normalized_reports(reports).groupBy("id").agg(w).select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in ["reported_at", "report_id", "op"] + VALUE_FIELDS]
    )


def apply_winning_reports(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge per-id winning reports into current rows, keyed by id.

    A winning delete removes the id; a winning upsert replaces all nine
    fields (nulls included) or adds the id.  Both inputs come out of an
    aggregate on ``id``, so the full outer join reuses that partitioning.
    """
    c = current.select("id", *[F.col(f).alias(f"c_{f}") for f in VALUE_FIELDS])
    w = winners.select("id", F.col("op").alias("w_op"), *[F.col(f).alias(f"w_{f}") for f in VALUE_FIELDS])
    j = c.join(w, "id", "full_outer")
    has_w = F.col("w_op").isNotNull()
    out = j.where(~has_w | (F.col("w_op") == "upsert")).select(
        "id", *[F.when(has_w, F.col(f"w_{f}")).otherwise(F.col(f"c_{f}")).alias(f) for f in VALUE_FIELDS]
    )
    return out.select(*RECORD_COLUMNS)


def upsert_reports(landings: DataFrame, reports: DataFrame) -> DataFrame:
    """The store after merging the change feed: one row per surviving id.

    Applying the same reports again gives the same result, because the
    winner per id is a max and the merge replaces rather than adds.
    """
    return apply_winning_reports(latest_by_id(landings), winning_reports(reports))


def last_by_key(df: DataFrame, key: str, order, columns) -> DataFrame:
    """One row per ``key``: the row that comes last in ``order``; identical rows count once."""
    best = F.max(F.struct(*[F.col(c) for c in list(order) + [c for c in columns if c not in order and c != key]]))
    return df.groupBy(key).agg(best.alias("_b")).select(
        key, *[F.col(f"_b.{c}").alias(c) for c in columns if c != key]
    ).select(*columns)


# Preview lines of the first records by id, as SQL over a view of the store.
LOCATION_PREVIEW_QUERY = """
SELECT id, concat('location: ', coalesce(location, 'null')) AS line
FROM {view} ORDER BY id LIMIT {n}
"""


def location_preview(landings: DataFrame, n: int = 400) -> DataFrame:
    """The ``n`` rows with the smallest id, each as ``'location: <text>'``.

    Run as SQL over a temporary view.  ``ORDER BY ... LIMIT n`` plans as a
    top-k (``TakeOrderedAndProject``): each task keeps its own ``n`` smallest
    rows, so only ``n`` rows per task move, whatever the table size.
    """
    view = f"landings_preview_{uuid.uuid4().hex}"
    return sql_over_view(landings.select("id", "location"), view, LOCATION_PREVIEW_QUERY.format(view=view, n=int(n)))


def search_page(matches: DataFrame, page_size: int = 50, after=None, columns=("id", "name", "year", "imported_at")) -> DataFrame:
    """One page of matches ordered by ``(id, imported_at)``, with the total match count.

    ``after`` is the ``(id, imported_at)`` of the last row of the previous
    page; the next page starts strictly after it.  The total is a scalar
    subquery evaluated with the page, not a separate driver round trip.
    """
    total = matches.select(F.count(F.lit(1))).scalar()
    rows = matches
    if after is not None:
        aid, ats = after
        rows = rows.where((F.col("id") > F.lit(aid)) | ((F.col("id") == F.lit(aid)) & (F.col("imported_at") > F.lit(ats))))
    page = rows.select(*columns).orderBy("id", "imported_at").limit(page_size)
    return page.select(*columns, total.alias("total"))
