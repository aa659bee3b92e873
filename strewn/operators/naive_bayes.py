"""Multinomial Naive Bayes on hashed record terms.

Features are sparse: each row carries ``buckets`` (array<int>) and, when the
counts are not all 1, ``weights`` (array<double>, same length).  For the class
classifier a row's terms are the texts of its fields; each term is hashed into
one of 500 buckets by md5 and adds 1 to it.  Buckets are computed per field
column and gathered with ``array_compact``, so no per-element lambda runs.

Fitting explodes the buckets once, with one extra pseudo-bucket per row that
counts the rows of each label, and aggregates per (label, bucket) with a
partial step in every task.  The aggregate has at most labels x (buckets + 1)
rows; it is checkpointed and the closed form with smoothing ``alpha`` is
computed from it::

    log_prior(c)         = ln(n_c + alpha) - ln(N + C * alpha)
    log_likelihood(c, j) = ln(t_cj + alpha) - ln(T_c + B * alpha)

Scoring needs every label's likelihoods for the buckets of a row.  At most
``MODEL_LABELS`` labels go to the tasks with the function; a larger model is
scored in several passes, each of which keeps the best label so far, so neither
the tasks nor the driver ever hold all of it.  In the tasks numpy scores some
rows against some labels at a time.  The prediction is the label with the
highest score rounded to 9 places, the lowest label on ties.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from strewn.functions.hashing import TRAIN_70_THRESHOLD, in_training_split, md5_bucket
from strewn.functions.text import fixed_decimal
from strewn.operators.ranking import global_rank
from strewn.session import checkpoint_root

NUM_BUCKETS = 500
SMOOTHING = 1.0
# Rows and labels scored at once.
ROWS_AT_ONCE = 1024
LABELS_AT_ONCE = 256
# Labels sent to the tasks at once: 16 MB with 500 buckets.
MODEL_LABELS = 4096
# Pseudo-bucket counting training rows per label during the fit.
_ROW_BUCKET = -1


def term_columns(with_class: bool = False):
    """Texts of a record's fields used as terms (nulls and non-finite numbers are null).

    ``mass`` has 2 decimals and ``lat`` / ``lon`` 6, half away from zero.
    With ``with_class`` the class text (twice, as in the joined row) and the
    class id are terms too, which leaks the label into the features.
    """
    parts = [
        F.col("name"),
        F.col("nametype"),
        fixed_decimal("mass", 2),
        F.col("fall"),
        F.col("year").cast("string"),
        F.col("id").cast("string"),
        fixed_decimal("lat", 6),
        fixed_decimal("lon", 6),
        F.col("location"),
    ]
    if with_class:
        parts = parts[:2] + [F.col("recclass")] + parts[2:] + [F.col("recclass"), F.col("class_id").cast("string")]
    return parts


def term_texts(with_class: bool = False) -> Column:
    """The non-null term texts of a record as an array."""
    return F.array_compact(F.array(*term_columns(with_class)))


def term_buckets(with_class: bool = False, num_buckets: int = NUM_BUCKETS) -> Column:
    """The md5 bucket of every non-null term of a record as an array<int>."""
    return F.array_compact(F.array(*[md5_bucket(t, num_buckets) for t in term_columns(with_class)]))


def hashed_term_counts(landings: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Terms per (id, bucket) over all rows of the id: ``(id, bucket, n)``."""
    terms = landings.select("id", F.explode(term_buckets(num_buckets=num_buckets)).alias("bucket"))
    return terms.groupBy("id", "bucket").agg(F.count(F.lit(1)).alias("n"))


def labeled_records(landings: DataFrame, class_types: DataFrame) -> DataFrame:
    """Records whose class matches a dictionary type exactly, labelled by its class id."""
    dim = class_types.select("type", "class_id")
    j = landings.join(dim, landings["recclass"] == dim["type"], "inner")
    return j.withColumn("label", F.col("class_id"))


def train_test_split(landings: DataFrame, threshold: str = TRAIN_70_THRESHOLD) -> DataFrame:
    """One row per distinct id with ``part`` 'train' or 'test' by the md5 split."""
    ids = landings.select("id").distinct()
    return ids.select("id", F.when(in_training_split("id", threshold), "train").otherwise("test").alias("part"))


def split_rows(df: DataFrame, key: str | None = None, train_share: float = 0.7, seed: int = 11):
    """Split rows into (train, test).

    With a key, by the md5 of ``'<seed>:<key>'``: reproducible, independent
    of partitioning, and every row of a key on one side.  Without one, by
    Spark's ``randomSplit`` with the seed, which depends on the partitioning.
    """
    if key is None:
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
        return train, test
    threshold = format(int(train_share * 0x100000000), "08x")
    flag = in_training_split(key, threshold, seed)
    return df.where(flag), df.where(~flag)


def _weights(df: DataFrame) -> Column:
    return F.col("weights") if "weights" in df.columns else F.lit(None).cast("array<double>")


def fit(train: DataFrame, num_buckets: int = NUM_BUCKETS, alpha: float = SMOOTHING) -> DataFrame:
    """Fit from rows ``(label, buckets[, weights])``.

    Returns ``(label, bucket, log_prior, log_likelihood)``: one row per label
    seen in training and bucket ``0..num_buckets-1``.
    """
    checkpoint_root(train.sparkSession)
    with_row = F.concat(F.array(F.lit(_ROW_BUCKET)), F.col("buckets"))
    ex = train.select("label", _weights(train).alias("w"), F.posexplode(with_row).alias("pos", "bucket"))
    x = F.when(F.col("pos") == 0, F.lit(1.0)).otherwise(F.coalesce(F.element_at("w", F.col("pos")), F.lit(1.0)))
    stats = ex.groupBy("label", "bucket").agg(F.sum(x).alias("s")).checkpoint()
    per_label = stats.groupBy("label").agg(
        F.sum(F.when(F.col("bucket") == _ROW_BUCKET, F.col("s"))).alias("n_c"),
        F.coalesce(F.sum(F.when(F.col("bucket") != _ROW_BUCKET, F.col("s"))), F.lit(0.0)).alias("t_c"),
    )
    n_all = per_label.select(F.sum("n_c")).scalar()
    c_all = per_label.select(F.count(F.lit(1))).scalar()
    terms = stats.where(F.col("bucket") != _ROW_BUCKET).select("label", "bucket", F.col("s").alias("t_cj"))
    grid = per_label.select("label", "n_c", "t_c", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"))
    m = grid.join(terms, ["label", "bucket"], "left")
    return m.select(
        F.col("label"),
        F.col("bucket").cast("int"),
        (F.log(F.col("n_c") + alpha) - F.log(n_all + c_all * F.lit(alpha))).alias("log_prior"),
        (F.log(F.coalesce(F.col("t_cj"), F.lit(0.0)) + alpha) - F.log(F.col("t_c") + F.lit(num_buckets * alpha))).alias(
            "log_likelihood"
        ),
    )


def collect_model(model: DataFrame, num_buckets: int):
    """Labels ascending, their priors, and the buckets x labels matrix of likelihoods."""
    table = model.toPandas().sort_values(["label", "bucket"])
    first = table.iloc[::num_buckets]
    theta = table["log_likelihood"].to_numpy().reshape(len(first), num_buckets)
    return first["label"].to_numpy(), first["log_prior"].to_numpy(), np.ascontiguousarray(theta.T)


def best_labels(buckets, weights, labels, priors, theta) -> tuple[np.ndarray, np.ndarray]:
    """The best label of each row of terms and its score; ``weights`` is None where all are 1."""
    sizes = np.array([len(b) for b in buckets], dtype=np.int64)
    filled = sizes > 0
    flat = np.concatenate([np.asarray(b, dtype=np.int64) for b in buckets])
    starts = (np.cumsum(sizes) - sizes)[filled]
    best, score = np.zeros(len(sizes), dtype=np.int64), np.full(len(sizes), -np.inf)
    for at in range(0, len(labels), LABELS_AT_ONCE):
        block = slice(at, at + LABELS_AT_ONCE)
        sums = np.tile(priors[block], (len(sizes), 1))
        if len(flat):
            terms = theta[flat, block]
            if weights is not None:
                terms = terms * np.concatenate([np.asarray(w, dtype=np.float64) for w in weights])[:, None]
            sums[filled] += np.add.reduceat(terms, starts, axis=0)
        sums = np.round(sums, 9)
        higher = sums.max(axis=1) > score
        best[higher], score[higher] = at + sums.argmax(axis=1)[higher], sums.max(axis=1)[higher]
    return labels[best], score


def model_parts(model: DataFrame) -> list[DataFrame]:
    """The model cut by ascending label into parts of at most ``MODEL_LABELS`` labels; none if it is empty."""
    labels = model.where("bucket = 0").select("label")
    total = labels.count()
    if total <= MODEL_LABELS:
        return [model] if total else []
    firsts = global_rank(labels, "label", "place").where((F.col("place") - 1) % MODEL_LABELS == 0)
    borders = sorted(row.label for row in firsts.select("label").collect())
    return [
        model.where((F.col("label") >= first) & (F.lit(True) if after is None else F.col("label") < after))
        for first, after in zip(borders, [*borders[1:], None])
    ]


def predict(model: DataFrame, rows: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Rows with ``buckets`` (and optional ``weights``) plus ``prediction``; feature columns dropped."""
    kept = [c for c in rows.columns if c not in ("buckets", "weights")]
    features = rows.columns
    parts = model_parts(model)
    if not parts:
        return rows.select(*kept, F.lit(None).cast("int").alias("prediction"))
    for part in parts[:-1]:
        rows = _score(rows, part, num_buckets, [*features, "_best", "_score"]).checkpoint()
    return _score(rows, parts[-1], num_buckets, [*kept, "_best"]).withColumnRenamed("_best", "prediction")


def _score(rows: DataFrame, part: DataFrame, num_buckets: int, columns: list[str]) -> DataFrame:
    """``columns`` of the rows with ``_best``, the best label of this part or of those before, and its ``_score``."""
    labels, priors, theta = collect_model(part, num_buckets)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at : at + ROWS_AT_ONCE]
                best, scores = best_labels(some["buckets"], some.get("weights"), labels, priors, theta)
                if "_score" in some:
                    before = some["_score"].to_numpy() >= scores
                    best, scores = np.where(before, some["_best"], best), np.where(before, some["_score"], scores)
                yield some.assign(_best=best.astype("int32"), _score=scores)[columns]

    types = {f.name: f for f in rows.schema.fields} | {"_best": StructField("_best", IntegerType()), "_score": StructField("_score", DoubleType())}
    return rows.mapInPandas(score, StructType([types[c] for c in columns]))


def accuracy_summary(predictions: DataFrame, labels: Column, trained: Column) -> DataFrame:
    """``(labels, trained, tested, correct, accuracy)`` from scored test rows.

    ``labels`` and ``trained`` are scalar columns (e.g. scalar subqueries).
    Accuracy is null when nothing was tested.
    """
    stats = predictions.agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return stats.select(
        labels.cast("bigint").alias("labels"),
        trained.cast("bigint").alias("trained"),
        "tested",
        "correct",
        F.try_divide(F.col("correct"), F.col("tested")).cast("double").alias("accuracy"),
    )
