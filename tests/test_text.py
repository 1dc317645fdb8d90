"""Column functions and text operators on small rows built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from leadlens.functions.lists import parse_list_string, split_terminated
from leadlens.functions.wikitext import overview_of, strip_punctuation
from leadlens.operators import text

# Wikitext leads and the overview each must give (worked out by hand).
CLEANER_CASES = [
    ("'''Ada''' is a [[poet]] from [[Paris, France|Paris]].\n==Life==\nx", "Ada is a poet from Paris."),
    ("A singer.[[Category:X]]", "A singer."),
    ("A.[[Category:X]] B.==H==", "A.Category:X B."),
    ("A<ref name=a/> lost<ref>c</ref> B", "A B"),
    ("A<ref name=a/> B", "A B"),
    ("{{a}} lost {{b}} kept", " kept"),
    ("{{Infobox\n| born = {{date|1}}\n}}\nAda wrote.", "Ada wrote."),
    ("A<!-- x\ny -->B", "AB"),
    ("[[File:a.jpg|thumb|the [[Louvre]] hall]]Ada", " hall]]Ada"),
    ("[[Image:p.png]]Ada", "Ada"),
    ("one\ntwo", "onetwo"),
    ('Sang "Blue" live', "Sang  live"),
    ("[[a|b|c]]", "[[a|b|c]]"),
    ("''''x'''''", "'x"),
    ("{a\rb}c", "c"),
    (" {{stub}}", " "),
    ("==H==\nbody", ""),
]


def test_cleaner_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANER_CASES)], "i int, t string")
    got = {r.i: r.o for r in df.select("i", overview_of("t").alias("o")).collect()}
    for i, (_, want) in enumerate(CLEANER_CASES):
        assert got[i] == want, (CLEANER_CASES[i][0], got[i], want)


@pytest.mark.parametrize("value,want", [
    ("Q1|Q2|", ["Q1", "Q2"]), ("Q1|Q2", ["Q1"]), ("Q1", []), ("", []), (None, []),
    (" Q1 |", [" Q1 "]),
])
def test_split_terminated(spark, value, want):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(split_terminated("v").alias("a")).first().a == want


@pytest.mark.parametrize("value,want", [
    ("['Q1', 'Q2']", ["Q1", "Q2"]), ("[]", [""]), ("['O'Neil']", ["ONeil"]),
])
def test_parse_list_string(spark, value, want):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(parse_list_string("v").alias("a")).first().a == want


def test_strip_punctuation_counts_characters(spark):
    df = spark.createDataFrame([("Zoë, a_b!",), ("a \t\n b",), ("",)], "o string")
    got = [(r.t, r.n) for r in df.select(strip_punctuation("o").alias("t"))
           .withColumn("n", F.char_length("t")).collect()]
    assert got == [("Zo a_b", 6), ("a b", 3), ("", 0)]


def test_word_tokens(spark):
    df = spark.createDataFrame([(" A b",), ("",), (" ",), ("x  y",)], "text string")
    got = [r.t for r in df.select(text.word_tokens("text").alias("t")).collect()]
    assert got == [["", "a", "b"], [""], [], ["x", "", "y"]]


def test_word_tokens_split_a_text_once(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(text.word_tokens("text").alias("tokens"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_terms_neutralised_and_counted_once(spark):
    # made-up dictionary and documents for the test
    tags = spark.createDataFrame([
        ("actor", "actor", "NOUN", False), ("actress", "actress", "NOUN", False),
        ("actors", "actor", "NOUN", False), ("famous", "famous", "ADJ", False),
        ("other", "other", "ADJ", True), ("the", "the", "DET", True)],
        "form string, lemma string, pos string, is_stop boolean")
    lexicon = spark.createDataFrame([("famous",), ("Famous",), ("other",)], "word string")
    neutral = spark.createDataFrame([("actress", "actor")], "noun string, neutral string")
    docs = spark.createDataFrame([
        ("Q1", "F", "The actress and the actor, both Famous, other actors."),
        ("Q2", "M", "famous famous"),
        ("Q3", "M", "Unknown wörds only"),
    ], "id string, gender string, overview string")
    tagged = text.tag_tokens(docs, tags, ["id", "gender"])
    terms = text.term_rows(tagged, lexicon, neutral, ["id", "gender"])
    got = sorted((r.id, r.pos, r.term) for r in terms.collect())
    assert got == [("Q1", "ADJ", "Famous"), ("Q1", "NOUN", "actor"), ("Q2", "ADJ", "famous")]


def test_unicode_strip_and_word_unit(spark):
    df = spark.createDataFrame([("Zoë, a_b!  c", " one  two three ")], "o string, t string")
    r = df.select(strip_punctuation("o", unicode=True).alias("u"),
                  text.text_length("t", "word").alias("w"),
                  text.text_length("t", "char").alias("c")).first()
    assert (r.u, r.w, r.c) == ("Zoë a_b c", 3, 16)


def test_caller_tagger_path(spark):
    # a made-up tagger: words ending in 'ous' are adjectives, those before a full stop nouns
    def tagger(text):
        tokens = text.replace(".", " .").split()
        return [(t, t.lower(), "ADJ" if t.endswith("ous") else "NOUN" if after == "." else "X", False)
                for t, after in zip(tokens, [*tokens[1:], None])]
    docs = spark.createDataFrame([("Q1", "A famous actor. Two"), ("Q2", None), ("Q3", "")], "id string, overview string")
    got = [(r.id, r.token, r.lemma, r.pos) for r in text.tag_tokens_with(docs, tagger, ["id"]).collect()]
    assert got == [("Q1", "A", "a", "X"), ("Q1", "famous", "famous", "ADJ"), ("Q1", "actor", "actor", "NOUN"),
                   ("Q1", ".", ".", "X"), ("Q1", "Two", "two", "X")]
