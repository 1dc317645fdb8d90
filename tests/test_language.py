"""Comparisons of term use, checked against DuckDB SQL and cases worked out by hand."""

import pytest
from conftest import assert_same, data_dir, scales

from leadlens.plans import language as g
from leadlens.sources.sql import sql_over_names

CASES = [
    (g.occupation_gender_share, g.OCCUPATION_GENDER_SHARE_SQL),
    (g.term_gender_log_odds, g.TERM_GENDER_LOG_ODDS_SQL),
    (g.lead_position_of_terms, g.LEAD_POSITION_OF_TERMS_SQL),
    (g.adjective_noun_pairs, g.ADJECTIVE_NOUN_PAIRS_SQL),
    (g.topic_presence_by_gender, g.TOPIC_PRESENCE_BY_GENDER_SQL),
    (g.field_vocabulary_overlap, g.FIELD_VOCABULARY_OVERLAP_SQL),
    (g.occupation_adjusted_term_odds, g.OCCUPATION_ADJUSTED_TERM_ODDS_SQL),
    (g.query_stages, g.QUERY_STAGES_SQL),
]


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), scale, sql)


def test_any_select_over_names(spark):
    people = spark.createDataFrame([("a{1}", 1), ("b", 2)], "name string, n int")
    got = sql_over_names(spark, "WITH x AS (SELECT * FROM people) SELECT name FROM x WHERE name LIKE '%{1}';", people=people)
    assert [r.name for r in got.collect()] == ["a{1}"]
    assert not spark.catalog.tableExists("people")


def test_explains_a_given_coefficient_table(spark):
    b = g.Build(spark, data_dir("sf0.001"))
    # made-up coefficients, one for a word that no biography has
    terms = [r.term for r in g.models.adjective_vocab(b).orderBy("term").limit(5).collect()]
    table = spark.createDataFrame([(t, float(i)) for i, t in enumerate(terms)] + [("xyzzy", -1.0), ("(intercept)", 9.0)],
                                  "term string, coefficient double")
    got = {(r.side, r["rank"]): r for r in g.explain_model(b, table, k=2).collect()}
    assert {k: r.term for k, r in got.items()} == {
        ("female", 1): terms[4], ("female", 2): terms[3], ("male", 1): "xyzzy", ("male", 2): terms[0]}
    assert got["male", 1].count_female is None
    assert b.read("explained_cooccurrence").count() == 2 * 16
    assert set(b.read("explained_topics").toPandas()["side"]) == {"female", "male"}
