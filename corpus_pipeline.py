"""From raw documents to the encoded texts of a training mixture.

Each stage reads what the one before it stored.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.mixing import mixed_sources, word_count
from leadlens.llm.near_duplicates import near_duplicates
from leadlens.llm.pieces import default_model, encoded
from leadlens.llm.quality_rules import apply_rules, text_measures
from leadlens.llm.repeated_passages import remove_repeated_passages
from leadlens.llm.tables import documents, numbered, written


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep, with cutoffs proven on the labels under ``root``."""
    measured = written(text_measures(docs), "measures")
    kept = apply_rules(measured, spark.read.parquet(f"{root}/labels.parquet")).where("kept")
    return kept.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near duplicates: five-word shingles, 80 % overlap.

    Every row is a document of its own, also where ``doc_id`` is null or repeated.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, "row")
    return rows.join(groups.where("id = component").select(F.col("id").alias("row")), "row", "left_semi").select(docs.columns)


def without_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 20 words or more that an earlier one holds; those left empty go."""
    cut = remove_repeated_passages(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as a 5 : 2 : 1 mixture of the sources reads it.

    Every row is a document of its own, also where ``doc_id`` is null or repeated.
    """
    rows = numbered(docs)
    sizes = written(rows.select(F.col("row").alias("key"), "source", word_count().alias("size")), "sizes")
    copies = mixed_sources(sizes).where("copies > 0").select(F.col("key").alias("row"), "copies")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixture's texts as piece ids."""
    return encoded(docs, default_model())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_passages),
    ("source mixture", mixture),
    ("pieces", pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each stored and read again."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
