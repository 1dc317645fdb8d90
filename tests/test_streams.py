"""Streaming jobs: same result as the batch definition, across stops and restarts."""

import os
import shutil
import tempfile

import pytest
from conftest import assert_same, data_dir, scales

from leadlens.plans import describe, streams
from leadlens.plans.build import Build
from leadlens.streaming.overviews import run_overview_stream, run_term_count_stream


@pytest.mark.parametrize("scale", scales())
def test_stream_overviews_match_batch(spark, scale):
    assert_same(streams.stream_overviews(spark, data_dir(scale)), scale,
                streams.STREAM_OVERVIEWS_SQL)


@pytest.mark.parametrize("scale", scales())
def test_stream_term_counts_match_batch(spark, scale):
    assert_same(streams.stream_term_counts(spark, data_dir(scale)), scale,
                describe.TERM_DOCUMENT_COUNTS_SQL)


def test_restart_neither_loses_nor_repeats(spark):
    root = data_dir("sf0.01")
    b = Build(spark, root)
    corpus = b.corpus()
    work = tempfile.mkdtemp(prefix="leadlens-stream-")
    src = os.path.join(work, "in")
    # corpus rows arrive in two parts, the second repeating some ids
    first, second = corpus.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(src, "a"))
    args = (b.table("word_tags"), b.table("subjectivity_lexicon"), b.table("neutral_nouns"))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    run_term_count_stream(spark, os.path.join(src, "*"), *args, out, ck)
    second.write.parquet(os.path.join(src, "b"))
    first.limit(50).write.parquet(os.path.join(src, "c"))
    got = run_term_count_stream(spark, os.path.join(src, "*"), *args, out, ck)
    want = b.term_counts()
    key = ["gender", "pos", "term", "count"]
    assert sorted(map(tuple, got.select(*key).collect())) == \
        sorted(map(tuple, want.select(*key).collect()))
    pages = os.path.join(work, "pages")
    shutil.copy(os.path.join(root, "article_pages.parquet"), pages + ".parquet")
    t1 = run_overview_stream(spark, pages + "*.parquet", os.path.join(work, "o"),
                             os.path.join(work, "ock"))
    t2 = run_overview_stream(spark, pages + "*.parquet", os.path.join(work, "o"),
                             os.path.join(work, "ock"))
    assert t1.count() == t2.count()
