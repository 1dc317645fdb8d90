"""The Java-regex cleaner against the same rewrites done by Python's re module.

Random strings are built from markup fragments, so references, comments,
templates, links, quotes and line breaks overlap and nest in many ways.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadlens.functions.wikitext import CLEAN_PASSES, MARKUP_REWRITES, overview_of

FRAGMENTS = ["<ref", "<ref name=x", "</ref>", "/>", "<!--", "-->", "{", "}", "{{", "}}",
             "[[", "]]", "|", "File:", "Image:", "'", "''", "'''", "\n", "\r", '"', "==",
             "[[Category:", "a", "b c", " ", "é", "x.", ">"]


def python_overview(text: str) -> str:
    """Cut and clean with Python's re: '.' stops at '\\n' only, as in the Java patterns."""
    for mark in ("==", "[[Category:"):
        if mark in text:
            text = text[:text.index(mark)]
            break
    for _ in range(CLEAN_PASSES):
        for pattern, replacement in MARKUP_REWRITES:
            text = re.sub(pattern.replace("(?d)", ""), replacement.replace("$1", r"\1"), text)
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
                min_size=200, max_size=200))
def test_spark_cleaner_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.o for r in df.select("i", overview_of("t").alias("o")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_overview(t), repr(t)
