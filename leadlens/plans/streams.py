"""Streaming jobs over the raw tables and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.plans.build import Build
from leadlens.session import fresh_dir
from leadlens.streaming.overviews import run_overview_stream, run_term_count_stream


def stream_overviews(spark: SparkSession, root: str) -> DataFrame:
    """Clean article leads as pages arrive; the result table after all have arrived."""
    out = fresh_dir(spark, "stream-overviews")
    # a one-character class makes the path a glob (which the file source needs)
    # that still matches only the table itself
    source = f"{root.rstrip('/')}/article_pages.parque[t]"
    return run_overview_stream(spark, source, f"{out}/table", f"{out}/checkpoint",
                               max_files=1)


def stream_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-gender term document counts kept up to date as corpus rows arrive."""
    b = Build(spark, root)
    b.corpus()
    out = fresh_dir(spark, "stream-term-counts")
    return run_term_count_stream(
        spark, b.path("corpus"), b.table("word_tags"), b.table("subjectivity_lexicon"),
        b.table("neutral_nouns"), f"{out}/counts", f"{out}/checkpoint", max_files=2)


# -- checks in SQL (DuckDB over the raw tables) -------------------------------
def _overview_sql() -> str:
    from leadlens.plans.build import sql_clean
    lead = ("CASE WHEN strpos(t, '==') > 0 THEN left(t, strpos(t, '==') - 1) "
            "WHEN strpos(t, '[[Category:') > 0 THEN left(t, strpos(t, '[[Category:') - 1) ELSE t END")
    return f"""
WITH p AS (SELECT page_id, revision.id AS revision_id, title, revision.text._VALUE AS t
           FROM article_pages WHERE redirect IS NULL AND revision.text._VALUE IS NOT NULL),
o AS (SELECT page_id, revision_id, title, {sql_clean(lead)} AS overview FROM p)
SELECT * FROM o WHERE overview <> ''"""


STREAM_OVERVIEWS_SQL = _overview_sql()
