"""Portable hashing: md5-based term buckets and reproducible splits.

Both use the first 8 hex digits of an md5 digest, which any engine can
compute, so buckets and train/test membership do not depend on Spark's own
hash function, the partitioning or the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split thresholds on the first 8 hex digits of md5('<seed>:<key>'):
# 'b3333333' keeps 70% of keys for training, '99999999' keeps 60%.
TRAIN_70_THRESHOLD = "b3333333"
TRAIN_60_THRESHOLD = "99999999"
SPLIT_SEED = 11


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_prefix(text) -> Column:
    """First 8 hex digits of the UTF-8 md5 of ``text``."""
    return F.substring(F.md5(_col(text)), 1, 8)


def md5_bucket(text, num_buckets: int = 500) -> Column:
    """Bucket of a term: its md5 prefix read as an integer, modulo ``num_buckets``."""
    value = F.conv(md5_prefix(text), 16, 10).cast("bigint")
    return (value % F.lit(num_buckets)).cast("int")


def in_training_split(key, threshold: str = TRAIN_70_THRESHOLD, seed: int = SPLIT_SEED) -> Column:
    """True when ``key`` falls in the training part of a seeded split.

    A key trains when the md5 prefix of ``'<seed>:<key>'`` sorts below
    ``threshold``; every row with the same key lands on the same side.
    """
    return md5_prefix(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))) < F.lit(threshold)
