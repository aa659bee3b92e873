"""Session settings and the shared working folder.

Jobs that write tables (the store, quarantine, checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage so that a lost executor's output can be recomputed and read by
any other executor.  Only a local session (``local[...]`` master, as in tests
and single-machine runs) may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the library: adaptive execution re-plans
# joins from runtime sizes, coalesces small shuffle partitions and splits
# skewed ones; times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_settings(input_bytes: int, total_cores: int, split_mb: int = 256, shuffle_mb: int = 128) -> dict:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet.

    Input splits of ``split_mb`` keep each scan task's memory bounded;
    ``spark.sql.shuffle.partitions`` starts at roughly one partition per
    ``shuffle_mb`` of input (at least three per core), and adaptive execution
    coalesces the ones that turn out small and splits skewed ones, so a
    shuffle of a few hundred megabytes and one of tens of terabytes both get
    partitions near the advisory size.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // (shuffle_mb * 1024 * 1024)))
    conf = dict(RECOMMENDED_CONF)
    conf.update(
        {
            "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
            "spark.sql.shuffle.partitions": str(shuffle),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_mb}m",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        }
    )
    return conf


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strewn") -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a new temporary folder is created
    and registered as the checkpoint folder; on a cluster this is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, S3, ...) "
            "before running jobs that write tables or checkpoints"
        )
    root = tempfile.mkdtemp(prefix="strewn-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
