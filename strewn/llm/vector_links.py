"""Near-duplicate embeddings: every pair of vectors with at least a given cosine.

On unit vectors a cosine of ``c`` is a distance of ``sqrt(2 - 2c)``, so the
triangle inequality holds.  Pivots divide the vectors into cells, and large cells
are cut into blocks.  Of every two blocks that may hold vectors near enough to
each other, one is visited by the other's vectors, in turns, so that none gets
all visits.  Every block then compares its own vectors with one another and with
its visitors, on its own and in bounded memory.  It reports
how many links each vector has and enough of them to keep linked vectors
connected, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.components import connected_components
from strewn.llm.tables import read_table, stored

MAX_PIVOTS = 1024
BLOCK = 2048  # vectors of a cell that one task holds at once
CHUNK = 1024  # visitors compared at once


def _packed(vector: np.ndarray | None) -> bytes | None:
    if vector is None or len(vector) == 0:
        return None
    values = np.asarray(vector, dtype=np.float64)
    peak = np.abs(values).max()
    if not np.isfinite(peak) or peak == 0:
        return None
    values = values / peak
    return (values / np.sqrt(values @ values)).tobytes()


def unit(vector: Column) -> Column:
    """A vector at length one as packed doubles; null if it has no direction."""

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(_packed)

    return packed(vector)


def _matrix(packed: pd.Series, size: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with zeros."""
    if all(len(p) == 8 * size for p in packed):
        return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(-1, size)
    return np.frombuffer(b"".join(p.ljust(8 * size, b"\0") for p in packed), dtype=np.float64).reshape(-1, size)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` for all ``i``; ``roots`` names each member's set by its smallest member."""
    while True:
        of_a, of_b = roots[a], roots[b]
        apart = of_a != of_b
        if not apart.any():
            return roots
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(roots, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


class _Block:
    """The vectors of one block, and what comparing them has shown."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, cosine: float):
        self.ids, self.rows, self.cosine = ids, rows, cosine
        self.links = np.zeros(len(ids), dtype=np.int64)
        self.roots = np.arange(len(ids))
        for at in range(0, len(ids), CHUNK):
            one, other = np.nonzero(rows @ rows[at : at + CHUNK].T >= cosine)
            other += at
            differ = one != other
            self.links += np.bincount(one[differ], minlength=len(ids))
            self.roots = _join(self.roots, one[differ], other[differ])

    def visit(self, ids: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        own, visitor = np.nonzero(self.rows @ rows.T >= self.cosine)
        self.links += np.bincount(own, minlength=len(self.ids))
        linked, first, times = np.unique(visitor, return_index=True, return_counts=True)
        peer = np.zeros(len(ids), dtype=np.int64)
        peer[linked] = own[first]
        self.roots = _join(self.roots, own, peer[visitor])
        return pd.DataFrame({"vec_id": ids[linked], "links": times, "peer": self.ids[peer[linked]]})

    def result(self) -> pd.DataFrame:
        linked = self.links > 0
        return pd.DataFrame({"vec_id": self.ids[linked], "links": self.links[linked], "peer": self.ids[self.roots[linked]]})


def _compare(size: int, cosine: float):
    """Rows sorted by block, a block's own vectors before its visitors, to links."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, own, block = None, [], None
        for batch in batches:
            changes = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                part = batch.iloc[start:end]
                if len(part) == 0:
                    continue
                if part["block"].iat[0] != current:
                    if own:
                        block = _Block(*map(np.concatenate, zip(*own)), cosine)
                    if block:
                        yield block.result()
                    current, own, block = part["block"].iat[0], [], None
                visits = part["visits"].to_numpy()
                ids, rows = part["vec_id"].to_numpy(), _matrix(part["unit"], size)
                if not visits.all():
                    own.append((ids[~visits], rows[~visits]))
                if visits.any():
                    if own:
                        block, own = _Block(*map(np.concatenate, zip(*own)), cosine), []
                    if block:
                        ids, rows = ids[visits], rows[visits]
                        for at in range(0, len(ids), CHUNK):
                            yield block.visit(ids[at : at + CHUNK], rows[at : at + CHUNK])
        if own:
            block = _Block(*map(np.concatenate, zip(*own)), cosine)
        if block:
            yield block.result()

    return compare


def links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``(vec_id, links, peer)`` rows of ``vectors (vec_id, unit)``, which hold each vec_id once.

    A vector's links are the sum over its rows; following peers leads to every
    vector that links lead to.
    """
    total, size = vectors.agg(F.count("*"), F.coalesce(F.max(F.octet_length("unit")), F.lit(8)) / 8).first()
    size, reach = int(size), math.sqrt(2 - 2 * cosine) + 1e-6
    wanted = min(MAX_PIVOTS, 1 + total // BLOCK)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toPandas()
    pivots = _matrix(chosen["unit"], size) if len(chosen) else np.eye(1, size)

    @F.pandas_udf("cell int, radius double")
    def nearest(units: pd.Series) -> pd.DataFrame:
        distances = _distances(_matrix(units, size), pivots)
        return pd.DataFrame({"cell": distances.argmin(axis=1), "radius": distances.min(axis=1)})

    placed = vectors.select(nearest("unit").alias("p")).groupBy("p.cell").agg(F.count("*").alias("n"), F.max("p.radius").alias("radius"))
    blocks, radius = np.zeros(len(pivots), dtype=np.int64), np.full(len(pivots), -np.inf)
    for row in placed.collect():  # one for each pivot
        blocks[row.cell], radius[row.cell] = 1 + row.n // BLOCK, row.radius
    first = np.concatenate([[0], np.cumsum(blocks)])

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series, units: pd.Series) -> pd.Series:
        """A vector's own block, then those it visits in its own cell and in cells within reach."""
        distances = _distances(_matrix(units, size), pivots)
        cells = distances.argmin(axis=1)
        nearest = distances.min(axis=1)[:, None]
        near = (distances <= nearest + 2 * reach) & (distances <= radius + reach)
        near[np.arange(len(cells)), cells] = True
        own = first[cells] + ids.to_numpy() % blocks[cells]
        visited = []
        for block, row in zip(own, near):
            others = np.concatenate([np.arange(first[c], first[c + 1]) for c in np.flatnonzero(row)])
            # Of two blocks with an even sum the later one visits, otherwise the earlier one.
            visits = (others < block) == ((others + block) % 2 == 0)
            visited.append(np.concatenate([[block], others[visits & (others != block)]]).astype(np.int64))
        return pd.Series(visited, dtype=object)

    spread = vectors.select("vec_id", "unit", F.posexplode(places("vec_id", "unit")).alias("place", "block"))
    by_block = spread.select("block", (F.col("place") > 0).alias("visits"), "vec_id", "unit").repartition("block")
    return by_block.sortWithinPartitions("block", "visits").mapInPandas(_compare(size, cosine), "vec_id long, links long, peer long")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each vec_id of ``embeddings (vec_id, embedding)``.

    ``n_links`` counts the other vectors with at least this cosine,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept``
    marks that one.  Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing; shorter vectors count as filled up
    with zeros.  Rows that repeat a vec_id count as one vector, the smallest;
    a null vec_id keeps one row with no links and no component.
    """
    vectors = embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = stored(vectors.select("vec_id", unit(F.col("embedding")).alias("unit")), "unit-vectors")
    found = stored(links(vectors.where("vec_id is not null and unit is not null"), cosine), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    joined = vectors.select("vec_id").join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    named = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return named.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9, whatever its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
