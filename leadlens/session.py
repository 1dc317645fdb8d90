"""Session helpers: where jobs write their stages, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, under which stages go."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/") + "/leadlens"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster when its scan yields fewer partitions than cores.

    A large input split into many files keeps its own partitions (no
    shuffle); a small or single-row-group file, which Spark reads in one
    task, is redistributed round-robin so per-row work (regexes, JSON
    parsing, tagging) runs on every core.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view keep the scan's partitions
        return df
    return df.repartition(cores) if partitions < cores else df


def file_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (a metadata call, no job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)
