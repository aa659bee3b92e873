"""Exact ranked search of documents by weighted terms.

Documents are sparse vectors over the terms searched for, and a score is an
integer inner product.  Each task sorts its documents into balls within balls
and opens them in order of the highest score that one may hold, which its
centre and radius bound; it stops when no ball can improve the list.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strewn.llm.tables import read_table, stored

TOP = 20
BLOCK = 4096  # documents in one tree
LEAF = 64  # documents, at most, in a ball that is not divided further
ITEM_BYTES = 1 << 20  # text of the items searched for in one pass over the documents

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order; only A-Z are lower-cased, and null has none."""
    return text.encode().translate(_FOLD).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _vectors(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Number of terms of a text, and which ones of the vocabulary it holds how often."""

    @F.pandas_udf("n long, term array<int>, times array<long>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text)
            counts = Counter(map(vocabulary.get, found))
            counts.pop(None, None)
            rows.append((len(found), list(counts.keys()), list(counts.values())))
        return pd.DataFrame(rows, columns=["n", "term", "times"])

    return vectors(text)


class _Balls:
    """Documents of one block as a complete binary tree of balls, level by level.

    ``impact`` is the entry of document ``row`` for ``term``; all documents have one.
    """

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.terms, column = np.unique(term, return_inverse=True)
        count, width, value = len(ids), len(self.terms), impact.astype(np.float64)
        lengths = np.bincount(row, value * value, count)
        ball = np.zeros(count, dtype=np.int64)
        self.centres, self.radii = [], []
        depth = max(0, math.ceil(math.log2(count / LEAF)))
        for level in range(depth + 1):
            balls = 1 << level

            def distances(points: np.ndarray) -> np.ndarray:
                """Of each document from its ball's point."""
                inner = np.bincount(row, value * points[ball[row], column], count)
                return np.sqrt(np.maximum(lengths - 2 * inner + (points * points).sum(axis=1)[ball], 0))

            def farthest(away: np.ndarray) -> np.ndarray:
                """The document of each ball that is farthest away, as a point."""
                order = np.lexsort((away, ball))
                last = order[np.searchsorted(ball[order], np.arange(balls), side="right") - 1]
                chosen = last[ball[row]] == row
                points = np.zeros((balls, width))
                points[ball[row[chosen]], column[chosen]] = value[chosen]
                return points

            sizes = np.bincount(ball, minlength=balls)
            centres = np.bincount(ball[row] * width + column, value, balls * width).reshape(balls, width) / sizes[:, None]
            away = distances(centres)
            radii = np.zeros(balls)
            np.maximum.at(radii, ball, away)
            self.centres.append(centres)
            self.radii.append(radii)
            if level < depth:
                one = farthest(away)
                from_one = distances(one)
                order = np.lexsort((from_one - distances(farthest(from_one)), ball))
                place = np.empty(count, dtype=np.int64)
                place[order] = np.arange(count)
                first = np.concatenate([[0], np.cumsum(sizes)])[ball]
                ball = 2 * ball + (place - first >= (sizes[ball] + 1) // 2)
        order = np.argsort(ball, kind="stable")
        place = np.empty(count, dtype=np.int64)
        place[order] = np.arange(count)
        entries = np.argsort(place[row], kind="stable")
        self.ids, self.column, self.impact = ids[order], column[entries], impact[entries]
        self.starts = np.searchsorted(place[row][entries], np.arange(count + 1))
        self.leaves = np.searchsorted(ball[order], np.arange((1 << depth) + 1))
        self.weights = np.zeros(width, dtype=np.int64)

    def search(self, term: np.ndarray, weight: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, ids) with this block's documents taken into account."""
        column = np.searchsorted(self.terms, term)
        known = column < len(self.terms)
        known[known] = self.terms[column[known]] == term[known]
        column, weight = column[known], weight[known]
        if not len(column):
            return best
        length = math.sqrt(float((weight.astype(np.float64) ** 2).sum()))
        # Rounding errors are far below the part that is added.
        bounds = [(c[:, column] @ weight + length * r) * (1 + 1e-9) + 1 for c, r in zip(self.centres, self.radii)]
        self.weights[column] = weight
        waiting = [(-bounds[0][0], 0, 0)]
        while waiting:
            bound, level, ball = heapq.heappop(waiting)
            if len(best[0]) == top and -bound < best[0][-1]:
                break
            if level + 1 < len(bounds):
                for child in (2 * ball, 2 * ball + 1):
                    heapq.heappush(waiting, (-bounds[level + 1][child], level + 1, child))
                continue
            first, last = self.leaves[ball], self.leaves[ball + 1]
            entries = slice(self.starts[first], self.starts[last])
            scores = np.add.reduceat(self.weights[self.column[entries]] * self.impact[entries], self.starts[first:last] - self.starts[first])
            good = scores >= (best[0][-1] if len(best[0]) == top else 1)
            if good.any():
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[first:last][good]])
                order = np.lexsort((ids, -scores))[:top]
                best = scores[order], ids[order]
        self.weights[column] = 0
        return best


def _search_blocks(items: list[tuple[int, np.ndarray, np.ndarray]], documents: int, length: int, top: int):
    """Best documents of each item among a task's ``(doc_id, n, term, times)`` rows."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, *_ in items}
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                sizes = part["term"].map(len).to_numpy()
                row = np.repeat(np.arange(len(part)), sizes)
                term, times = np.concatenate(part["term"].to_numpy()), np.concatenate(part["times"].to_numpy())
                size = np.array([75 + 25 * n * documents // length for n in part["n"].tolist()], dtype=np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 12 * size[row])
                balls = _Balls(part["doc_id"].to_numpy(), row, term, impact)
                for item, wanted, weight in items:
                    best[item] = balls.search(wanted, weight, best[item], top)
        for item, (scores, ids) in best.items():
            if len(ids):
                yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return search


def _search(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """One pass over the documents for items whose text fits into memory."""
    asked = {row.item_id: Counter(terms(row.text)) for row in items.collect()}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    vectors = stored(documents.select("doc_id", _vectors(F.col("text"), vocabulary).alias("v")).select("doc_id", "v.*"), "term-vectors")
    count, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect()}
    weighted = []
    for item, counts in asked.items():
        number = {vocabulary[t]: n for t, n in counts.items() if vocabulary[t] in holding}
        wanted = np.array(sorted(number), dtype=np.int64)
        weight = np.array([number[t] * term_weight(count, holding[t]) for t in wanted.tolist()], dtype=np.int64)
        weighted.append((item, wanted, weight))
    found = vectors.where(F.size("term") > 0).mapInPandas(_search_blocks(weighted, count, length, top), "item_id long, doc_id long, score long")
    return stored(found, "best-of-each-task")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best of ``documents (doc_id, text)`` for each of ``items (item_id, text)``.

    Only scores above 0 count, and equal ones are in order of doc_id.  Null and
    empty texts hold no terms and are never found or searched for.  Each row of
    ``documents`` is a document, so repeated rows are found once each; rows without a
    doc_id and other columns are left aside.  Rows that share an item_id are one
    item, the one with the smallest text; a null item_id is none.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    parts = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes))
    found = reduce(DataFrame.unionByName, (_search(documents, part, top) for part in parts))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
