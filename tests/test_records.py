"""Entity payload checks and SQL over named frames, on rows built here."""

from leadlens.operators.records import link_entities, parse_entities
from leadlens.sources.sql import sql_over

# made-up entity payloads: valid, truncated, redirect, empty maps, wrong id, null
PAGES = [
    ("Q1", '{"id":"Q1","labels":{"en":{"value":"Zoë"}},"sitelinks":{"enwiki":{"title":"Zoë (a)"}}}'),
    ("Q2", '{"id":"Q2","labels":{"en":{"value":"B"}},"sitelinks":{"enwiki":{"tit'),
    ("Q3", '{"entity":"Q3","redirect":"Q9"}'),
    ("Q4", '{"id":"Q4","labels":[],"sitelinks":{"enwiki":{"title":"D"}}}'),
    ("Q5", '{"id":"Q5","labels":{"en":{"value":"E"}},"sitelinks":[]}'),
    ("Q6", '{"id":"Q60","labels":{"en":{"value":"F"}},"sitelinks":{"enwiki":{"title":"F"}}}'),
    ("Q7", None),
    ("Q8", '[{"id":"Q8"}]'),
]


def test_parse_entities_reasons_and_fields(spark):
    pages = spark.createDataFrame(
        [(t, (1, None, (v, None))) for t, v in PAGES],
        "title string, revision struct<id: bigint, timestamp: timestamp, "
        "text: struct<_VALUE: string, _bytes: bigint>>")
    got = {r.title: (r.reason, r.name, r.wiki_title) for r in parse_entities(pages).collect()}
    assert got["Q1"] == ("ok", "Zoë", "Zoë (a)")
    assert [got[q][0] for q in ("Q2", "Q3", "Q4", "Q5", "Q6", "Q7", "Q8")] == [
        "unparsable", "redirect", "no_en_label", "no_enwiki", "id_mismatch", "null", "unparsable"]


def test_sql_over_named_frames(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    b = spark.createDataFrame([("x", 10)], "k string, w int")
    got = sql_over(spark, "SELECT a.k, v + w AS s FROM {a} a JOIN {b} b ON a.k = b.k", a=a, b=b)
    assert [tuple(r) for r in got.collect()] == [("x", 11)]


def test_payload_faults_are_judged_alike(spark):
    """Made-up payloads: only what the build reads may disqualify a page."""
    good = '{"id":"Q1","labels":{"en":{"value":"A"}%s},"sitelinks":{"enwiki":{"title":"T"}%s}%s}%s'
    cases = {
        good % ("", "", "", ""): "ok",
        good % (',"fr":5', ',"frwiki":[1]', "", " "): "ok",
        good % ("", "", "", " trailing"): "unparsable",
        good % ("", "", ',"redirect":null', ""): "redirect",
        '{"id":"Q1","labels":{"en":{"value":"A"}},"sitelinks":[]}': "no_enwiki",
        '{"id":"Q1","labels":"en","sitelinks":{"enwiki":{"title":"T"}}}': "no_en_label",
        (good % ("", "", "", "")).replace("Q1", "Q2"): "id_mismatch",
        "[1]": "unparsable",
    }
    pages = spark.createDataFrame([("Q1", ((v,),)) for v in cases], "title string, revision struct<text struct<_VALUE string>>")
    assert [r.reason for r in parse_entities(pages).collect()] == list(cases.values())
    index = spark.createDataFrame([("Q1", ["m"], ["o"])], "qid string, gender array<string>, occupation array<string>")
    people = link_entities(index, pages).collect()
    assert [(r.name, r.wiki_title) for r in people] == [("A", "T")] * 2
