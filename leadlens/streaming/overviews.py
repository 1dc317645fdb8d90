"""Continuous jobs: clean article leads and keep term counts as input arrives.

Both run as Structured Streaming queries over a folder of Parquet files.  The
checkpoint folder records which files were processed (and, for counts, the
ids already seen per term), so a query stopped at any point and started
again neither loses nor repeats input.  ``trigger(availableNow=True)``
processes what has arrived and stops; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.wikitext import overview_of
from leadlens.operators import text
from leadlens.sources.stages import CORPUS_SCHEMA
from leadlens.sources.tables import SCHEMAS


def overview_stream(spark: SparkSession, pages_path: str,
                    max_files: int | None = None) -> DataFrame:
    """A streaming frame of (page_id, revision_id, title, overview) from arriving article pages."""
    reader = spark.readStream.schema(SCHEMAS["article_pages"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pages = reader.parquet(pages_path)
    kept = F.filter(F.array(overview_of("revision.text._VALUE")),
                    lambda o: o.isNotNull() & (o != ""))
    return (pages.where(F.col("redirect").isNull())
            .select("page_id", F.col("revision.id").alias("revision_id"), "title",
                    F.explode(kept).alias("overview")))


def run_overview_stream(spark: SparkSession, pages_path: str, out_path: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append cleaned leads to the Parquet table at ``out_path``; return the table.

    The file sink commits each micro-batch exactly once with its own log, so
    the table read back holds every page once however often the job stopped.
    """
    q = (overview_stream(spark, pages_path, max_files).writeStream.format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_path)


def term_count_stream(spark: SparkSession, corpus_path: str, tags: DataFrame,
                      lexicon: DataFrame, neutral: DataFrame,
                      max_files: int | None = None) -> DataFrame:
    """Streaming (gender, pos, term, count) over arriving corpus rows.

    A (gender, pos, term, id) seen in an earlier batch is dropped by the
    streaming de-duplication state, so an id arriving again is counted once.
    """
    reader = spark.readStream.schema(CORPUS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    docs = reader.parquet(corpus_path).select("id", "gender", "overview")
    tagged = text.tag_tokens(docs, tags, ["id", "gender"])
    terms = text.term_rows(tagged, lexicon, neutral, ["id", "gender"], distinct=False)
    seen = terms.dropDuplicates(["gender", "pos", "term", "id"])
    return seen.groupBy("gender", "pos", "term").agg(F.count(F.lit(1)).alias("count"))


def run_term_count_stream(spark: SparkSession, corpus_path: str, tags: DataFrame,
                          lexicon: DataFrame, neutral: DataFrame, out_path: str,
                          checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep ``out_path`` up to date with the counts; return the current counts.

    Each micro-batch writes only the counts it changed, under ``batch=<id>``
    (a replayed batch overwrites its own folder), so a batch costs what it
    changed rather than the whole table.  The current count of a term is the
    one from the latest batch that changed it.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    q = (term_count_stream(spark, corpus_path, tags, lexicon, neutral, max_files)
         .writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_term_counts(spark, out_path)


def current_term_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every (gender, pos, term) written by the term-count stream."""
    changes = spark.read.parquet(out_path)
    return changes.groupBy("gender", "pos", "term").agg(
        F.max_by("count", "batch").cast("bigint").alias("count"))
