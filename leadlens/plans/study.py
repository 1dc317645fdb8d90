"""The whole study from raw inputs, resumable stage by stage.

``run_study`` builds the corpus and its terms, fits the adjective, mixed
and per-field models over repeated matched holdouts, and returns the metric
summary.  Every stage is written as a table under one study folder; the
folder's name is derived from the input folder, the size and time of each raw
table and the study's own parameters, so the same study run again reads every
stage an earlier (possibly interrupted) run completed and only computes the rest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from leadlens.plans.build import Build
from leadlens.plans.models import RUNS, SEED, metric_summary_of
from leadlens.session import work_root

RAW_TABLES = ["person_index", "entity_pages", "article_pages", "word_tags",
              "subjectivity_lexicon", "neutral_nouns", "gender_labels",
              "occupation_labels", "occupation_fields"]

# Raise when a stage's definition changes, so that older tables are not read.
STAGES_VERSION = 3


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A short hash of the input folder and the size and modification time of each table.

    Sizes are summed over a table's files, so tables stored as folders count too.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [root.rstrip("/")]
    for name in RAW_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        size = fs.getContentSummary(p).getLength()
        parts.append(f"{name}:{size}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def study_build(spark: SparkSession, root: str, runs: int = RUNS, name: str = "study") -> Build:
    """The stages of one study; any other number of runs is another study."""
    out = f"{work_root(spark)}/{name}-{input_fingerprint(spark, root)}-v{STAGES_VERSION}-{runs}runs-seed{SEED}"
    return Build(spark, root, out=out, resume=True)


def run_study(spark: SparkSession, root: str, runs: int = RUNS, name: str = "study") -> DataFrame:
    """Build, fit and summarise; returns one row per (model, field)."""
    b = study_build(spark, root, runs, name)
    b.corpus()
    b.term_counts()
    b.doc_terms()
    return b.stage("metric_summary", lambda: metric_summary_of(b, runs))
