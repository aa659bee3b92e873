"""Document fingerprints by MinHash, and near-duplicate documents found with them.

A text's shingles are hashed; many multiply-add permutations of these hashes
each keep one byte of their smallest value.  The share of equal bytes in two
fingerprints estimates the Jaccard likeness of the shingle sets.  Documents
that agree in a whole band of bytes are compared exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewn.llm.tables import stored

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND = 4  # bytes; 32 bands miss a pair at a likeness of 0.8 once in ten million
SIMILARITY = 0.8

_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingle_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every run of five words; a shorter text is one run, and one without words has none."""
    words = text.encode().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(_word_code, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    hashes = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        hashes = (hashes ^ codes[i : i + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _word_code(word: bytes) -> int:
    return zlib.crc32(word) << 32 | zlib.adler32(word)


def _fingerprint(text: str) -> bytes:
    hashes = (_shingle_hashes(text) >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(hashes), 512):
        np.minimum(smallest, (hashes[at : at + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=smallest)
    return ((smallest * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def fingerprint(text: Column) -> Column:
    """A text's fingerprint, 128 bytes; null counts as empty, and equal texts have equal ones."""

    @F.pandas_udf("binary")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(_fingerprint)

    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard likeness, 0 to 1, from two fingerprints."""

    @F.pandas_udf("double")
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, PERMUTATIONS) for s in (ones, others))
        # Bytes are also equal by chance, once in 256.
        return pd.Series(np.maximum(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0.0))

    return compare(one, other)


def _shingles(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(_shingle_hashes(text)).view(np.int64) for text in texts.fillna("")], dtype=object)

    return hashes(text)


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Near-duplicate pairs of ``documents (doc_id, text)`` and who stands for whom.

    Documents with the same shingles form a class, named by its smallest
    doc_id.  The first table has ``(a, b, jaccard)`` for each two classes that
    share a band and have at least this likeness, the second the
    ``(doc_id, class_id)`` of every row.  Texts without words are one class.
    """
    marked = documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"), _shingles(F.col("text")).alias("shingles"))
    marked = stored(marked.withColumn("same", F.sha2(F.array_join("shingles", ","), 256)), "shingles")
    classes = stored(marked.groupBy("same").agg(F.min("doc_id").alias("class_id")), "classes")
    members = marked.select("doc_id", "same").join(classes, "same").select("doc_id", "class_id")
    standing = marked.join(classes, (marked.same == classes.same) & (marked.doc_id == classes.class_id), "left_semi").dropDuplicates(["doc_id"])
    standing = stored(standing.select("doc_id", "fingerprint", "shingles"), "class-shingles")
    numbers = F.array(*(F.struct(F.lit(i).alias("band"), F.substring("fingerprint", 1 + i, BAND).alias("bytes")) for i in range(0, PERMUTATIONS, BAND)))
    banded = standing.select("doc_id", F.inline(numbers))
    pairs = banded.withColumnRenamed("doc_id", "a").join(banded.withColumnRenamed("doc_id", "b"), ["band", "bytes"]).where("a < b").select("a", "b").distinct()
    one = standing.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    other = standing.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    jaccard = (common / (F.size("of_a") + F.size("of_b") - common)).alias("jaccard")
    return pairs.join(one, "a").join(other, "b").select("a", "b", jaccard).where(F.col("jaccard") >= similarity), members
