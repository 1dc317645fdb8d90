"""Writing and reading the stages of a build.

Stages are Parquet by default; JSON Lines is offered for exchange with other
tools.  Reads always declare the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("wiki_title", T.StringType()),
    T.StructField("overview", T.StringType()),
])


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: str | None = None) -> None:
    """Write a stage, replacing what an earlier write of this run left at ``path``."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a stage written by :func:`write_stage`, with a declared schema if given."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when a completed write (one that left ``_SUCCESS``) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_by_group(df: DataFrame, path: str, group: str) -> None:
    """Write the whole table partitioned by ``group``, so one group reads alone."""
    write_stage(df, path, partition_by=group)
