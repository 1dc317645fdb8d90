"""Dictionary lookups expressed as left joins.

Callers pass dictionaries marked for broadcast once their size is checked
(see ``Build.dictionary``); derived lookup tables are broadcast by Spark when
their estimated size is small, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_entry(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """One row per ``key`` holding ``values`` of its entry with the highest ``order``."""
    last = F.max_by(F.struct(*values), F.col(order))
    return df.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def translate_codes(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str,
                    out: str, default: str = "other") -> DataFrame:
    """Add ``out`` = mapping[value] for ``df[col]``, or ``default`` when absent or null."""
    m = mapping.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    return (df.join(m, df[col] == m["_k"], "left")
            .withColumn(out, F.coalesce(F.col("_v"), F.lit(default))).drop("_k", "_v"))


def occupation_label_table(labels: DataFrame) -> DataFrame:
    """(code, label) with the label of each code's last line."""
    return latest_entry(labels, "code", "line_no", ["label"])


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """(word, strength, subj) from each word's last lexicon entry."""
    return latest_entry(lexicon, "word", "entry_no", ["strength", "subj"])


def assign_fields(rows: DataFrame, labels: DataFrame, fields: DataFrame,
                  col: str = "occupation") -> DataFrame:
    """Add ``label`` (code to label) and ``field`` (label to field); unknowns are 'other'."""
    with_label = translate_codes(rows, col, occupation_label_table(labels), "code", "label",
                                 "label")
    return translate_codes(with_label, "label", fields, "label", "field", "field")


def annotate_lexicon(df: DataFrame, lexicon: DataFrame, term: str = "term") -> DataFrame:
    """Add ``strength`` and ``subj`` of each term's last lexicon entry (null if absent)."""
    lex = lexicon_table(lexicon).withColumnRenamed("word", "_w")
    return df.join(lex, df[term] == lex["_w"], "left").drop("_w")


def compare_groups(df: DataFrame, keys: list[str], group: str, value: str,
                   left: str, right: str, left_name: str | None = None,
                   right_name: str | None = None) -> DataFrame:
    """Both groups' ``value`` side by side per key; keys missing from either vanish."""
    ln, rn = left_name or left, right_name or right
    piv = (df.where(F.col(group).isin(left, right)).groupBy(*keys)
           .agg(F.first(F.when(F.col(group) == left, F.col(value)), ignorenulls=True).alias(ln),
                F.first(F.when(F.col(group) == right, F.col(value)), ignorenulls=True).alias(rn)))
    return piv.where(F.col(ln).isNotNull() & F.col(rn).isNotNull())
