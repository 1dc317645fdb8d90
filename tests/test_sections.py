"""Sections of whole biographies, checked against DuckDB SQL and a text cut by hand."""

import pytest
from conftest import assert_same, data_dir, scales

from leadlens.plans import sections


@pytest.mark.parametrize("scale", scales())
def test_matches_sql(spark, scale):
    assert_same(sections.section_attention_by_gender(spark, data_dir(scale)), scale, sections.SECTION_ATTENTION_SQL)


def test_sections_are_cut_at_second_level_headings(spark):
    text = ("Lead\n== Early life ==\r\nBorn.\n=== School ===\nx\n==A=b== \n==  ==\n====\n==Odd===\n== Empty ==\n==Last==\nend"
            "[[Category:People]]\n==Not here==\n")
    pages = spark.createDataFrame([("t", 1, None, (1, (text,))), ("n", 2, None, (2, (None,))), ("e", 3, None, (3, ("",)))],
                                  "title string, page_id long, redirect struct<_title: string>, revision struct<id: long, text: struct<_VALUE: string>>")
    got = sections.section_lengths(pages).orderBy("place").collect()
    # cleaning takes line breaks out
    assert [(r.section, r.length) for r in got] == [
        ("Early life", len("Born.=== School ===x")), ("A=b", len("==  ==" + "====" + "==Odd===")), ("Empty", 0), ("Last", 3)]
