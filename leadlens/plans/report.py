"""The descriptive study in one run, as one long table of numbers.

Rows are (section, item, metric, value): representation by gender, the
occupation ranking and its coverage, fields and men per woman, overview
lengths, adjective density and subjectivity.  All parts read the same
materialised corpus and term tables, so the raw dumps are processed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.operators import enrich, stats, text
from leadlens.operators.vocabulary import top_k
from leadlens.plans.build import TOP_OCCUPATIONS, Build


def _long(df: DataFrame, section: str, item: F.Column, metrics: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in metrics]))
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     cells.alias("c")).select("section", "item", "c.metric", "c.value")


def corpus_report(spark: SparkSession, root: str) -> DataFrame:
    """Representation, occupations, fields, lengths, density and subjectivity by gender."""
    b = Build(spark, root)
    corpus = b.corpus()
    parts = []

    people = b.labelled(corpus.select("id", "gender")).groupBy("gender").agg(
        F.count_distinct("id").alias("people"))
    parts.append(_long(stats.share(people, "people"), "gender", F.col("gender"),
                       ["people", "pct"]))

    counts = b.occupation_counts()
    top = top_k(counts, TOP_OCCUPATIONS, [F.desc("people"), F.asc("occupation")])
    parts.append(_long(top, "occupation", F.col("occupation"), ["rank", "people"]))

    fields = enrich.assign_fields(b.occupation_rows(), b.table("occupation_labels"),
                                  b.table("occupation_fields")).where(F.col("field") != "other")
    per_field = fields.groupBy("field").agg(
        F.count_distinct("id").alias("people"),
        F.count_distinct(F.when(F.col("gender") == FEMALE, F.col("id"))).alias("female"),
        F.count_distinct(F.when(F.col("gender") == MALE, F.col("id"))).alias("male"))
    per_field = stats.share(per_field, "people").withColumn(
        "male_per_female", F.try_divide(F.col("male").cast("double"), F.col("female")))
    parts.append(_long(per_field, "field", F.col("field"),
                       ["people", "pct", "female", "male", "male_per_female"]))

    lens = b.labelled(text.with_lengths(corpus).select("id", "gender", "length"))
    by_gender = stats.summary(lens, "length", ["gender"])
    parts.append(_long(by_gender, "length", F.col("gender"),
                       ["rows", "min", "max", "mean", "median"]))

    dens = b.labelled(text.term_density(b.doc_terms()).select(
        "gender", (F.col("ratio") * 100.0).alias("pct")))
    parts.append(_long(stats.summary(dens, "pct", ["gender"]), "density_pct",
                       F.col("gender"), ["rows", "min", "max", "mean", "median"]))
    hist = stats.equal_width_histogram(dens, "pct", 15, ["gender"])
    parts.append(_long(hist, "density_histogram",
                       F.concat_ws(":", "gender", F.col("bin").cast("string")),
                       ["lower", "upper", "count"]))

    adj = b.labelled(b.term_counts().where(F.col("pos") == text.ADJ))
    ann = enrich.annotate_lexicon(adj, b.table("subjectivity_lexicon"))
    subj = ann.groupBy("gender", F.coalesce("strength", F.lit("None")).alias("strength"),
                       F.when(F.col("subj").isNull() | (F.col("subj") == ""), "None")
                       .otherwise(F.col("subj")).alias("subj")).agg(
        F.sum("count").alias("count"))
    subj = stats.share_within(subj, "count", ["gender"])
    parts.append(_long(subj, "subjectivity",
                       F.concat_ws(":", "gender", "strength", "subj"), ["count", "pct"]))
    return reduce(DataFrame.unionByName, parts)
