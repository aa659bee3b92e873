"""K-means clustering of landing points, or of any numeric columns of chosen records.

By default points are the parsed location points of the records; distance is
plain Euclidean on the unscaled columns, so this is not a spherical clustering.

Design for scale:

* Identical points are merged first into ``(lat, lon, w)`` with a grouped
  count (partial aggregation per task), and ``pyspark.ml.clustering.KMeans``
  is fitted on the weighted distinct points.  The objective is the same as on
  the raw rows, but each of the iterations scans the distinct points only;
  a point shared by a third of the rows costs one row.
* The weighted points are persisted for the iterations and released after.
* Only the k centres come back to the driver.  Cluster numbering (by centre
  longitude, then latitude) and nearest-centre assignment (ties to the lower
  number) are column expressions over those literal centres.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strewn.operators.counts import parsed_points

PLACE = ("lat", "lon")
DEFAULT_K = 3
DEFAULT_MAX_ITER = 10
DEFAULT_SEED = 11
MEMBER_CAP = 1000


def weighted_points(landings: DataFrame) -> DataFrame:
    """Distinct parsed points with the number of rows at each: ``(lat, lon, w)``."""
    return parsed_points(landings, keep=()).groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("w"))


def _point(columns: Sequence[str] = PLACE) -> list[Column]:
    return [F.col(c) for c in columns]


def with_features(points: DataFrame, columns: Sequence[str] = PLACE) -> DataFrame:
    """Add the ``features`` vector of the unscaled ``columns`` for pyspark.ml."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(points)


def fit_centres(points: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED, columns: Sequence[str] = PLACE):
    """Fit k-means on weighted points; return centres, sorted by their last column, then the one before it, and so on.

    ``points`` has the ``columns`` and the weight ``w``; it should be persisted
    by the caller when several fits share it.
    """
    feats = points if "features" in points.columns else with_features(points, columns)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, weightCol="w", featuresCol="features").fit(feats)
    centres = [tuple(map(float, c)) for c in model.clusterCenters()]
    return sorted(centres, key=lambda c: c[::-1])


def _sq_dist(point: Sequence[Column], centre) -> Column:
    first, *rest = (F.pow(x - F.lit(c), 2) for x, c in zip(point, centre))
    return sum(rest, first)


def nearest_cluster(point: Sequence[Column], centres) -> Column:
    """Index of the nearest centre, ties to the lower index; null where a coordinate is."""
    dists = [_sq_dist(point, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i in reversed(range(len(centres))):
        expr = F.when(dists[i] == best, F.lit(i)) if expr is None else F.when(dists[i] == best, F.lit(i)).otherwise(expr)
    return F.when(reduce(Column.__and__, (x.isNotNull() for x in point)), expr).cast("int")


def min_sq_dist(point: Sequence[Column], centres) -> Column:
    dists = [_sq_dist(point, c) for c in centres]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def _centre_cols(cluster: Column, centres) -> list[Column]:
    return [F.element_at(F.array(*map(F.lit, values)), cluster + 1) for values in zip(*centres)]


def cost(points: DataFrame, centres) -> DataFrame:
    """Sum over points (weighted) of the squared distance to the nearest centre."""
    return points.agg(F.sum(F.col("w") * min_sq_dist(_point(), centres)).alias("cost"))


def cluster_summary(points: DataFrame, centres, columns: Sequence[str] = PLACE) -> DataFrame:
    """One row per cluster: ``cluster``, its centre as ``center_<column>``, ``n``, and ``cost``, which is that of all clusters."""
    point = _point(columns)
    assigned = points.withColumn("cluster", nearest_cluster(point, centres)).withColumn("d", F.col("w") * min_sq_dist(point, centres))
    per = assigned.groupBy("cluster").agg(F.sum("w").cast("bigint").alias("n"), F.sum("d").alias("cost_part"))
    total = per.select(F.sum("cost_part")).scalar()
    centre = [c.alias(f"center_{name}") for c, name in zip(_centre_cols(F.col("cluster"), centres), columns)]
    return per.select(F.col("cluster").cast("int"), *centre, "n", total.alias("cost"))


def assign(df: DataFrame, centres, lat="point_lat", lon="point_lon") -> DataFrame:
    """Add ``cluster``, ``center_lat`` and ``center_lon`` for each row's point (nulls without one)."""
    cl = nearest_cluster(_point((lat, lon)), centres)
    df = df.withColumn("cluster", cl)
    clat, clon = _centre_cols(F.col("cluster"), centres)
    return df.withColumn("center_lat", clat).withColumn("center_lon", clon)


def member_lists(points: DataFrame, centres, cap: int = MEMBER_CAP) -> DataFrame:
    """Per cluster: ``n`` and the flat ``lat, lon, ...`` list of its ``min(n, cap)`` smallest points.

    Points are taken in (lat, lon) order with repeats.  Each group is cut to
    ``cap`` distinct points inside every task before the shuffle (a literal
    ``row_number`` bound), each distinct point is repeated at most as often
    as still fits under the cap, and only then are the lists collected, so no
    task ever holds more than ``cap`` points of a cluster.
    """
    assigned = points.withColumn("cluster", nearest_cluster(_point(), centres))
    sizes = assigned.groupBy("cluster").agg(F.sum("w").cast("bigint").alias("n"))
    w = Window.partitionBy("cluster").orderBy("lat", "lon")
    firsts = assigned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
    before = F.coalesce(F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    take = F.greatest(F.least(F.col("w"), F.lit(float(cap)) - before), F.lit(0.0)).cast("int")
    reps = firsts.withColumn("_take", take).where(F.col("_take") > 0)
    rows = reps.select("cluster", "lat", "lon", F.explode(F.array_repeat(F.lit(1), F.col("_take"))).alias("_one"))
    lists = rows.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("lat", "lon"))).alias("_pts"))
    flat = lists.select(
        "cluster", F.flatten(F.transform("_pts", lambda p: F.array(p["lat"], p["lon"]))).alias("points")
    )
    return sizes.join(flat, "cluster", "left").select(
        F.col("cluster").cast("int"), "n", F.coalesce(F.col("points"), F.array().cast("array<double>")).alias("points")
    )


def k_sweep(points: DataFrame, ks=range(2, 9), max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit k-means for each k and report ``(k, center_lats, center_lons, cost)``.

    The loop is over the few values of k; each fit and cost is a distributed
    job over the same persisted points.
    """
    spark = points.sparkSession
    out = None
    for k in ks:
        centres = fit_centres(points, k, max_iter, seed)
        row = cost(points, centres).select(
            F.lit(k).alias("k"),
            F.array(*[F.lit(c[0]) for c in centres]).alias("center_lats"),
            F.array(*[F.lit(c[1]) for c in centres]).alias("center_lons"),
            "cost",
        )
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "k int, center_lats array<double>, center_lons array<double>, cost double")


class PersistedPoints:
    """Context manager persisting weighted points, with their feature vectors, for the fits.

    One persisted copy serves the fits (pyspark.ml sees a cached input and
    does not cache its own) and the summaries built after them.
    """

    def __init__(self, points: DataFrame, columns: Sequence[str] = PLACE):
        self.points = with_features(points, columns).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> DataFrame:
        return self.points

    def __exit__(self, *exc):
        self.points.unpersist()
        return False
