"""Reading the input tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import fresh_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``, one row per document."""
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in the cluster's shared folder and read it back.

    Later steps start from the stored rows, so a lost executor costs only the
    tasks it ran, never the work before them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_are_unique(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own."""
    return docs.select(F.count("*") == F.count_distinct("doc_id")).first()[0]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``row``, a number that no two rows share, in the order of ``doc_id``, null last.

    It is ``doc_id`` itself unless that is null or repeated somewhere.
    """
    if ids_are_unique(docs):
        return docs.withColumn("row", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return written(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")


def tasks(df: DataFrame) -> int:
    """How many shuffle partitions the session deals rows to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
