"""Plan properties: no Python in the text path, filters pushed to scans, small sides broadcast."""

from conftest import data_dir

from leadlens.operators import text
from leadlens.operators.vocabulary import top_terms
from leadlens.plans.build import Build

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_plan_runs_without_python_and_pushes_filters(spark):
    plan = _plan(Build(spark, data_dir("sf0.01")).corpus_plan())
    assert not any(node in plan for node in PYTHON_NODES)
    assert "StringContains(site_links,enwiki)" in plan
    assert "IsNull(redirect)" in plan
    assert "IsNotNull(gender)" in plan


def test_article_scan_reads_only_needed_columns(spark):
    plan = _plan(Build(spark, data_dir("sf0.01")).corpus_plan())
    scans = [line for line in plan.splitlines() if "FileScan" in line and "redirect" in line]
    assert scans and all("ns" not in line.split("ReadSchema:")[1] for line in scans)
    assert all("timestamp" not in line.split("ReadSchema:")[1] for line in scans)


def test_tagging_broadcasts_the_dictionary(spark):
    b = Build(spark, data_dir("sf0.01"))
    docs = text.overview_key(b.corpus())
    tagged = text.tag_tokens(docs, b.table("word_tags"), ["id", "okey1", "okey2"])
    plan = _plan(tagged)
    assert "BroadcastHashJoin" in plan and not any(node in plan for node in PYTHON_NODES)


def test_per_group_top_k_is_cut_before_the_shuffle(spark):
    b = Build(spark, data_dir("sf0.01"))
    plan = _plan(top_terms(b.term_counts(), 100, ["gender"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
