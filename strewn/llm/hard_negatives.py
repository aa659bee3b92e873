"""Hard negatives: rows of another label that score almost as high as a true match.

Scores are inner products of vectors quantised to whole numbers.  Rows are laid
out in blocks by length.  In a block, a score of at least ``t`` with a vector
allows only a range of values in each coordinate; the ranges of the vector's
largest coordinates, looked up in sorted lists, leave few rows to score exactly.
A sample of the rows gives each search a first score to beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewn.llm.tables import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
PERCENT = (30, 90)  # a hard negative's score, of its positive's
BLOCK = 1024  # rows compared at once, about
SAMPLE = 2048  # rows that set the first score to beat; results do not depend on it
FOCUS = 4  # coordinates whose ranges are looked up
EXACT = 2.0**53


def quantised(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, label, vector, length)`` of the rows that take part, components as ``floor(256 x)``.

    Rows with a null vec_id, label or vector or with any null or non-finite
    component are left out.  Rows that repeat a vec_id count as one, the smallest.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
    vector = F.transform("r.embedding", lambda x: F.floor(SCALE * x.cast("double")))
    rows = rows.select("vec_id", F.col("r.label").cast("long").alias("label"), vector.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(squares))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), size), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products; Python's own whole numbers take over where doubles would round."""
    if np.abs(rows).max(initial=0) * float(np.abs(vector).sum()) < EXACT:
        return (rows.astype(np.float64) @ vector.astype(np.float64)).astype(np.int64)
    return np.array(rows.astype(object) @ vector.astype(object), dtype=np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:most]


class _Block:
    """Rows of similar length with a sorted list of each coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        lengths = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.unit = rows / np.maximum(lengths, 1)[:, None]
        self.order = self.unit.argsort(axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, vector: np.ndarray, least: int) -> np.ndarray:
        """Rows that may score at least ``least``."""
        length = float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        everything = np.arange(len(self.ids))
        if least <= 0 or not length:
            return everything
        cosine = least / max(length * self.longest, 1)
        if cosine > 1 + 1e-9:
            return everything[:0]
        # Angles to the axis differ from the vector's own by no more than the angle between the two vectors.
        between = np.arccos(min(cosine, 1))
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        axis = np.arccos(np.clip(vector[focus] / length, -1, 1))
        low = np.cos(np.minimum(axis + between, np.pi)) - 1e-9
        high = np.cos(np.maximum(axis - between, 0)) + 1e-9
        spans = [np.searchsorted(self.sorted[:, f], (lo, hi + 1e-12)) for f, lo, hi in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        found = self.order[spans[first][0] : spans[first][1], focus[first]]
        for f, lo, hi in zip(focus, low, high):
            values = self.unit[found, f]
            found = found[(values >= lo) & (values <= hi)]
        return found

    def search(self, query, vector: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows of the wanted labels with a score from ``least`` to ``high``."""
        found = self.candidates(vector, query.least)
        found = found[((self.labels[found] == query.label) == query.same) & (self.ids[found] != query.anchor_id)]
        scores = _products(self.rows[found], vector)
        fits = (scores >= query.least) & (scores <= query.high)
        found, scores = found[fits], scores[fits]
        order = _best(self.ids[found], scores, most)
        return self.ids[found[order]], scores[order]


def _search_blocks(size: int, most: int):
    """Rows sorted by block, a block's own before the queries that visit it, to scores."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, own, block = None, [], None
        for batch in batches:
            results = []
            for (number, visits), part in batch.groupby(["block", "visits"]):
                if number != current:
                    current, own, block = number, [], None
                vectors = _matrix(part["vector"], size)
                if not visits:
                    own.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors))
                    continue
                if own:
                    block, own = _Block(*map(np.concatenate, zip(*own))), []
                for query, vector in zip(part.itertuples(), vectors) if block else ():
                    ids, scores = block.search(query, vector, most)
                    results.append((np.full(len(ids), query.anchor_id), np.full(len(ids), query.number), ids, scores))
            if results:
                yield pd.DataFrame(dict(zip(("anchor_id", "number", "vec_id", "score"), map(np.concatenate, zip(*results)))))

    return search


def best_scores(rows: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """``(anchor_id, number, vec_id, score, rank)``: the ``most`` best of ``rows`` for each query, exactly.

    A query ``(anchor_id, number, label, vector, same, low, high)`` takes rows with
    a score from ``low`` to ``high`` whose label is its own, or any other, and never
    the anchor itself.  Equal scores are in order of vec_id.  ``rows`` are those
    that ``in_blocks`` returns.
    """
    size, blocks = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.coalesce(F.max("block"), F.lit(0)) + 1).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    ids, labels, vectors = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"], size)

    @F.pandas_udf("long")
    def least(anchor: pd.Series, label: pd.Series, vector: pd.Series, same: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        """The sample's last place among the best: true results score no less."""
        found = []
        for a, own, v, s, lo, hi in zip(anchor, label, _matrix(vector, size), same, low, high):
            scores = _products(vectors, v)
            scores = scores[((labels == own) == s) & (ids != a) & (scores >= lo) & (scores <= hi)]
            found.append(np.sort(scores)[-most] if len(scores) >= most else lo)
        return pd.Series(found, dtype=np.int64)

    bounded = queries.withColumn("least", least("anchor_id", "label", "vector", "same", "low", "high"))
    visits = bounded.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("visits"), F.lit(0).cast("long").alias("vec_id"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("anchor_id", "low", "high", "least")]
    own = rows.select("vec_id", "label", "vector", "block", F.lit(False).alias("visits"), F.lit(0).alias("number"), F.lit(False).alias("same"), *nothing)
    dealt = own.unionByName(visits).repartition("block").sortWithinPartitions("block", "visits")
    found = dealt.mapInPandas(_search_blocks(size, most), "anchor_id long, number int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows with the ``block`` of similar lengths that they belong to; equal lengths may fill several."""
    count = max(1, round(rows.count() / BLOCK))
    return stored(rows.repartitionByRange(count, "length", "vec_id").withColumn("block", F.spark_partition_id()), "length-blocks")


def hard_negatives(embeddings: DataFrame, anchors_every: int = 100, positives: int = POSITIVES, most: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``embeddings (vec_id, embedding, label)``.

    Anchors are the rows whose vec_id ``anchors_every`` divides.  Each of an anchor's
    best rows of its own label is a positive.  Its negatives are the best rows of
    other labels that score 30 to 90 percent of it, so a positive with a score below
    0 has none.  ``quantised`` tells which rows take part; other columns are not read.
    """
    rows = in_blocks(stored(quantised(embeddings.select("vec_id", "label", "embedding")), "quantised"))
    anchors = rows.where(F.col("vec_id") % anchors_every == 0).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    widest = F.lit((1 << 63) - 1)
    first = anchors.select("*", F.lit(0).alias("number"), F.lit(True).alias("same"), (-widest).alias("low"), widest.alias("high"))
    found = stored(best_scores(rows, first, positives), "positives")
    low, high = PERCENT
    # Whole-number bounds: score * 100 from low * positive to high * positive.
    limits = F.expr(f"({low} * score + 99) div 100").alias("low"), F.expr(f"{high} * score div 100").alias("high")
    matched = found.where("score >= 0").select("anchor_id", F.col("rank").alias("number"), F.lit(False).alias("same"), *limits)
    negatives = best_scores(rows, anchors.join(matched, "anchor_id"), most)
    of = found.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(of, ["anchor_id", "number"])
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
