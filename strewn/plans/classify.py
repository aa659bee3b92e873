"""Naive Bayes jobs, each ``(spark, tables_dir) -> DataFrame``.

The class classifier labels records by the dictionary id of their exact class
text, hashes their field texts into 500 md5 buckets, trains on the ids whose
md5 split falls in the 70% side and scores the rest.  The region classifier
trains on one row per world region (label = region id, feature = its record
count) and scores the external labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strewn.functions.hashing import TRAIN_60_THRESHOLD, in_training_split
from strewn.operators import geo
from strewn.operators import naive_bayes as NB
from strewn.session import new_work_dir
from strewn.sources import store, tables

NB_MODEL_SQL = """
WITH lab AS (
  SELECT l.*, t.class_id AS label FROM landings l JOIN class_types t ON l.recclass = t.type
), terms AS (
  SELECT label, id, unnest(list_filter([name, nametype,
      CASE WHEN isfinite(mass) THEN CAST(CAST(mass AS DECIMAL(38,2)) AS VARCHAR) END, fall,
      CAST(year AS VARCHAR), CAST(id AS VARCHAR),
      CASE WHEN isfinite(lat) THEN CAST(CAST(lat AS DECIMAL(38,6)) AS VARCHAR) END,
      CASE WHEN isfinite(lon) THEN CAST(CAST(lon AS DECIMAL(38,6)) AS VARCHAR) END, location], lambda x: x IS NOT NULL)) AS t
  FROM lab WHERE substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) < 'b3333333'
), tr AS (
  SELECT label, count(*) AS n_c FROM lab WHERE substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) < 'b3333333' GROUP BY 1
), tc AS (
  SELECT label, (CAST(('0x' || substr(md5(t), 1, 8)) AS BIGINT) % 500)::INTEGER AS bucket, count(*) AS t_cj
  FROM terms GROUP BY 1, 2
), tt AS (SELECT label, sum(t_cj) AS t_c FROM tc GROUP BY 1)
SELECT tr.label, b.bucket::INTEGER AS bucket,
  ln(tr.n_c + 1) - ln((SELECT sum(n_c) FROM tr) + (SELECT count(*) FROM tr)) AS log_prior,
  ln(coalesce(tc.t_cj, 0) + 1) - ln(coalesce(tt.t_c, 0) + 500) AS log_likelihood
FROM tr CROSS JOIN range(500) b(bucket)
LEFT JOIN tc ON tc.label = tr.label AND tc.bucket = b.bucket
LEFT JOIN tt ON tt.label = tr.label
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT id, CASE WHEN substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) < 'b3333333'
  THEN 'train' ELSE 'test' END AS part FROM landings
"""


def _labeled_features(spark: SparkSession, tables_dir: str, all_columns: bool = False) -> DataFrame:
    lab = NB.labeled_records(tables.landings(spark, tables_dir), tables.class_types(spark, tables_dir))
    buckets = NB.term_buckets(with_class=all_columns)
    return lab.select("id", "label", buckets.alias("buckets"), in_training_split("id").alias("train"))


def _fit_and_score(spark: SparkSession, tables_dir: str, all_columns: bool = False):
    rows = _labeled_features(spark, tables_dir, all_columns)
    # The training rows are counted while the fit reads them.
    seen = Observation("training rows")
    model = NB.fit(rows.where(F.col("train")).observe(seen, F.count(F.lit(1)).alias("rows")))
    path = new_work_dir(spark, "naive-bayes-model")
    store.write_records(model, path)
    model = spark.read.parquet(path)
    test = rows.where(~F.col("train")).select("id", "label", "buckets")
    return seen.get["rows"], model, NB.predict(model, test)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms per (id, md5 bucket) over all rows of each id: the class classifier's features."""
    return NB.hashed_term_counts(tables.landings(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct id's side of the reproducible 70/30 md5 split."""
    return NB.train_test_split(tables.landings(spark, tables_dir))


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Naive Bayes class model: log prior and log likelihood per (label, bucket)."""
    rows = _labeled_features(spark, tables_dir)
    return NB.fit(rows.where(F.col("train")))


def naive_bayes_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and true class of every tested record."""
    _, _, scored = _fit_and_score(spark, tables_dir)
    return scored.select("id", "label", "prediction")


def _classifier_report(spark: SparkSession, tables_dir: str, all_columns: bool) -> DataFrame:
    trained, model, scored = _fit_and_score(spark, tables_dir, all_columns)
    path = new_work_dir(spark, "naive-bayes-predictions")
    store.write_records(scored.select("id", "label", "prediction"), path)
    written = spark.read.parquet(path)
    labels = model.select(F.countDistinct("label")).scalar()
    return NB.accuracy_summary(written, labels, F.lit(trained))


def class_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole class-classifier job; model and per-row predictions are written."""
    return _classifier_report(spark, tables_dir, all_columns=False)


def class_classifier_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier hashing every joined column, class and class id included (label leak)."""
    return _classifier_report(spark, tables_dir, all_columns=True)


def region_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training row per world region: label = region id, feature = its record count."""
    counts = geo.counts_by_region(tables.landings(spark, tables_dir))
    return counts.select(F.col("region_id").cast("double").alias("label"), F.col("n").cast("double").alias("feature"))


def region_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the regions in the 60% md5 split, score the labelled rows, report accuracy.

    With one feature every likelihood is 0 and the priors tie, so the model
    predicts the smallest training label for every row; the job is built as
    specified and its degenerate result is expected.
    """
    pts = region_labeled_points(spark, tables_dir)
    buckets, weights = F.array(F.lit(0)).alias("buckets"), F.array(F.col("feature")).alias("weights")
    train = pts.where(in_training_split(F.col("label").cast("int"), TRAIN_60_THRESHOLD)).select(
        F.col("label").cast("int").alias("label"), buckets, weights
    )
    model = NB.fit(train, num_buckets=1)
    test = tables.labeled_points(spark, tables_dir).select("label", "feature", buckets, weights)
    scored = NB.predict(model, test, num_buckets=1).withColumn("prediction", F.col("prediction").cast("double"))
    acc = scored.select(F.try_divide(F.count_if(F.col("prediction") == F.col("label")), F.count(F.lit(1)))).scalar()
    return scored.select("label", "feature", "prediction", acc.cast("double").alias("accuracy"))
