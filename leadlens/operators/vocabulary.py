"""Top-k selections and vocabularies.

A global top-k is a distributed ``orderBy().limit(k)`` (each task keeps its
own k best, then one merge of k rows per task); a per-group top-k filters on
``row_number`` over the group, which Spark cuts per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first k rows of ``df`` in ``order`` with a 1-based ``rank`` column first."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias(rank), *df.columns)


def top_k_per(df: DataFrame, k: int, by: list[str], order: list[Column],
              rank: str = "rank") -> DataFrame:
    """Per group ``by``, the first k rows in ``order``, with a 1-based ``rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_terms(counts: DataFrame, k: int, by: list[str], count: str = "count",
              term: str = "term") -> DataFrame:
    """Per group, the k most frequent terms; ties by term ascending (code point)."""
    return top_k_per(counts, k, by, [F.desc(count), F.asc(term)])
