"""K-means jobs over stored landing points, each ``(spark, tables_dir) -> DataFrame``.

Every job fits k-means (k = 3, at most 10 rounds, seed 11 unless stated) on
the weighted distinct parsed points of all records, numbers the clusters by
centre longitude then latitude, and assigns points to their nearest centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.functions.points import is_valid_point, with_parsed_point
from strewn.functions.text import in_year_range
from strewn.operators import kmeans as K
from strewn.session import checkpoint_root, new_work_dir
from strewn.sources import store, tables


def _fit(spark: SparkSession, tables_dir: str, k: int = K.DEFAULT_K):
    landings = tables.landings(spark, tables_dir)
    with K.PersistedPoints(K.weighted_points(landings)) as pts:
        centres = K.fit_centres(pts, k)
    return landings, centres


def _with_fitted_points(spark: SparkSession, tables_dir: str, build, k: int = K.DEFAULT_K) -> DataFrame:
    """Fit on the persisted weighted points and build a small result from them.

    The result is checkpointed while the points are still persisted, so it
    does not scan and parse the store again after they are released.
    """
    checkpoint_root(spark)
    landings = tables.landings(spark, tables_dir)
    with K.PersistedPoints(K.weighted_points(landings)) as pts:
        centres = K.fit_centres(pts, k)
        return build(pts, centres).checkpoint()


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster centres and sizes of a k = 3 fit on all parsed landing points."""
    return _with_fitted_points(
        spark, tables_dir, lambda pts, c: K.cluster_summary(pts, c).select("cluster", "center_lat", "center_lon", "n")
    )


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of a k = 3 fit and the sum of squared distances to the nearest one."""

    def build(pts, centres):
        return K.cost(pts, centres).select(
            F.lit(len(centres)).alias("k"),
            F.array(*[F.lit(c[0]) for c in centres]).alias("center_lats"),
            F.array(*[F.lit(c[1]) for c in centres]).alias("center_lons"),
            "cost",
        )

    return _with_fitted_points(spark, tables_dir, build)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its parsed point and nearest cluster (null without a point)."""
    landings, centres = _fit(spark, tables_dir)
    rows = with_parsed_point(landings.select("id", "location")).select("id", "point_lat", "point_lon")
    return K.assign(rows, centres)


def cluster_member_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster, its size and its first 1000 points in (lat, lon) order, flattened."""
    return _with_fitted_points(spark, tables_dir, lambda pts, c: K.member_lists(pts, c, K.MEMBER_CAP))


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of k-means fits for k from 2 to 8, to choose k; written and read back."""
    landings = tables.landings(spark, tables_dir)
    with K.PersistedPoints(K.weighted_points(landings)) as pts:
        sweep = K.k_sweep(pts, range(2, 9))
        path = new_work_dir(spark, "kmeans-sweep")
        store.write_records(sweep, path)
    return spark.read.parquet(path)


def report_cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place each change report's parsed point in the clusters fitted on the store."""
    _, centres = _fit(spark, tables_dir)
    reports = tables.landing_reports(spark, tables_dir)
    rows = with_parsed_point(reports.select("report_id", "id", "location"))
    return K.assign(rows, centres).select("report_id", "id", "cluster", "center_lat", "center_lon")


def landing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole clustering job: fit, cost, per-row assignment, member lists, point frequencies.

    Assignment, member lists and point frequencies are written under the
    shared checkpoint folder; the returned table is the per-cluster summary.
    """
    landings = tables.landings(spark, tables_dir)
    work = new_work_dir(spark, "landing-clusters")
    with K.PersistedPoints(K.weighted_points(landings)) as pts:
        centres = K.fit_centres(pts)
        rows = with_parsed_point(landings.select("id", "location")).select("id", "point_lat", "point_lon")
        store.write_records(K.assign(rows, centres), f"{work}/assignments")
        store.write_records(K.member_lists(pts, centres), f"{work}/members")
        store.write_records(pts.select("lat", "lon", F.col("w").cast("bigint").alias("n")), f"{work}/point_frequencies")
        store.write_records(K.cluster_summary(pts, centres), f"{work}/summary")
    return spark.read.parquet(f"{work}/summary")


def place_year_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three clusters, by place and year together, of the records found in 1700-2050."""
    columns = ("lat", "lon", "year")
    chosen = tables.landings(spark, tables_dir).where(in_year_range("year", 1700, 2050) & is_valid_point())
    weighted = chosen.groupBy(*columns).agg(F.count("*").cast("double").alias("w"))
    checkpoint_root(spark)
    with K.PersistedPoints(weighted, columns) as points:
        return K.cluster_summary(points, K.fit_centres(points, columns=columns), columns).checkpoint()
