"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The fingerprint's bits are dealt into parts, correlated bits together.  If two
fingerprints differ in at most ``d`` bits and the parts' thresholds plus one
add up to ``d + 1``, they agree within the threshold in at least one part.
The thresholds are chosen per part for the least expected work; a threshold of
-1 leaves its part out.  Fingerprints that agree in a part are then compared
in full, so no link is missed and none is wrong.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.components import connected_components
from strewn.llm.tables import read_table, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def _fingerprint(text: str, words_per_shingle: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    rows = zip(*(words[i:] for i in range(words_per_shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(row), 42) for row in rows), "<u8")
    counts = sum(
        np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for block in np.array_split(hashes, 1 + len(hashes) // 65536)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """A text's 64-bit SimHash over word shingles, as a signed long.

    Only A-Z are lower-cased, and words are what ASCII white space separates.
    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; one without words, or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([_fingerprint(text, words_per_shingle) for text in texts.fillna("")], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def _bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are both set."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"bit": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    counts = fingerprints.select("fingerprint").mapInPandas(together, "bit int, n long")
    rows = counts.groupBy("bit").agg(F.sum("n").alias("n")).collect()  # 64 x 64 at any size
    both = np.zeros(BITS * BITS)
    for row in rows:
        both[row.bit] = row.n
    return fingerprints.count(), both.reshape(BITS, BITS)


def _correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of like size, each bit to the one it is most correlated with."""
    strength = np.abs(correlation)
    free, dealt = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = math.ceil(len(free) / left)
        part = [max(free, key=lambda bit: strength[bit, list(free)].sum())]
        while len(part) < size:
            part.append(max(free.difference(part), key=lambda bit: strength[bit, part].sum()))
        free.difference_update(part)
        dealt.append(sorted(part))
    return dealt


def _pair_chances(differ: np.ndarray) -> np.ndarray:
    """Chance that two fingerprints differ in 0, 1, 2, ... of these bits, given each bit's chance."""
    chances = np.ones(1)
    for p in differ:
        chances = np.convolve(chances, [1 - p, p])
    return chances


def probing_plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts and their thresholds that cost the least expected rows, looked-up keys and candidates together."""
    share = np.diag(both) / max(n, 1)
    covariance = both / max(n, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    best = (math.inf, [])
    for count in range(2, distance + 2):
        parts = _correlated_parts(covariance / np.outer(spread, spread), count)
        plans = {0: (0.0, [])}  # by the sum of thresholds plus one so far
        for bits in parts:
            chances = np.cumsum(_pair_chances(2 * share[bits] * (1 - share[bits])))
            costs = [0.0] + [n * (1 + sum(math.comb(len(bits), i) for i in range(t + 1))) + n * n / 2 * chances[t] for t in range(distance + 1)]
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for more in range(distance + 2 - used):
                    option = (cost + costs[more], [*chosen, (bits, more - 1)])
                    step[used + more] = min(step.get(used + more, (math.inf, [])), option, key=lambda x: x[0])
            plans = step
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in 1 to ``distance`` bits; a pair may repeat."""
    index, probes = [], []
    for number, (bits, threshold) in enumerate(probing_plan(*_bit_statistics(fingerprints), distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        flips = [_signed(flipped) for size in range(threshold + 1) for flipped in combinations(bits, size)]
        index.append(fingerprints.select(F.lit(number).alias("part"), key.alias("key"), F.col("fingerprint").alias("a")))
        flipped = F.explode(F.array(*map(F.lit, flips)))
        probes.append(
            fingerprints.select(F.lit(number).alias("part"), key.alias("own"), F.col("fingerprint").alias("b"), flipped.alias("flip")).select(
                "part", F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "b"
            )
        )
    merged = [frames[0] for frames in (index, probes)]
    for i, frames in enumerate((index, probes)):
        for frame in frames[1:]:
            merged[i] = merged[i].unionByName(frame)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return merged[0].join(merged[1], ["part", "key"]).where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents (doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Rows with a null doc_id link like others but never name a
    component; one of only such rows is null.  Equal fingerprints are compared
    once, however many documents share them.
    """
    marked = stored(documents.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
