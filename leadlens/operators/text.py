"""Text operators: tagging, term extraction, lengths and tokens.

Tagging looks every letter run up in a word-form dictionary (form, lemma, pos,
is_stop) with a join, so a whole corpus is tagged by one scan and one join;
dictionaries whose size the caller has checked arrive marked for broadcast,
and Spark broadcasts small derived tables by their estimated size.  A dictionary tagger gives each form one tag; a contextual tagger
would tag some ambiguous words differently.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.wikitext import letter_tokens, strip_punctuation

ADJ, NOUN, VERB = "ADJ", "NOUN", "VERB"


def overview_key(df: DataFrame, col: str = "overview") -> DataFrame:
    """Add two independent hashes of the text, a join key for per-text results."""
    return df.withColumn("okey1", F.xxhash64(col)).withColumn("okey2", F.hash(col))


def tag_tokens(docs: DataFrame, tags: DataFrame, keep: list[str],
               text: str = "overview", distinct: bool = False) -> DataFrame:
    """One row per tagged token of ``text``: ``keep`` columns, token, lemma, pos, is_stop.

    Tokens are maximal runs of letters; a token's tag is the dictionary row
    whose form equals the token lower-cased.  Untagged tokens are dropped.  With
    ``distinct``, a token that a text has several times gives one row.
    """
    tokens = letter_tokens(text)
    toks = docs.select(*keep, F.explode(F.array_distinct(tokens) if distinct else tokens).alias("token"))
    t = tags.select("form", "lemma", "pos", "is_stop")
    return (toks.join(t, F.lower(toks["token"]) == t["form"])
            .select(*keep, "token", "lemma", "pos", "is_stop"))


# Reads a text and returns its tokens in order, each as (token, lemma, pos, is_stop).
Tagger = Callable[[str], list[tuple[str, str, str, bool]]]


def tag_tokens_with(docs: DataFrame, tagger: Tagger, keep: list[str], text: str = "overview") -> DataFrame:
    """Tag texts with a caller's tagger instead of the dictionary join.

    ``tagger`` is called with each text as it stands, punctuation included, inside
    ``mapInPandas`` (Arrow batches, one Python worker per task) and decides itself what a
    token is.  It is loaded once per task.  Null texts have no tokens.  Returns the same
    columns as :func:`tag_tokens`.
    """
    texts = docs.select(*keep, F.col(text).alias("_text"))
    schema = texts.select(*keep).schema.simpleString()[len("struct<"):-1]

    def run(batches):
        for pdf in batches:
            rows = [(*rec[:-1], *tag) for rec in pdf.itertuples(index=False) if rec[-1] is not None for tag in tagger(rec[-1])]
            yield pd.DataFrame(rows, columns=[*keep, "token", "lemma", "pos", "is_stop"])

    return texts.mapInPandas(run, f"{schema}, token string, lemma string, pos string, is_stop boolean")


def term_rows(tagged: DataFrame, lexicon_words: DataFrame, neutral: DataFrame,
              keep: list[str], distinct: bool = True, verbs: bool = False) -> DataFrame:
    """Distinct (keep..., pos, term) rows of adjective and noun terms.

    Adjective terms: non-stop ADJ tokens as written (case kept) that equal a
    lexicon word exactly.  Noun terms: lemmas of non-stop NOUN tokens, replaced
    by their neutral noun where one is listed.  With ``verbs``, lemmas of non-stop
    VERB tokens are terms too.
    """
    words = lexicon_words.select(F.col("word").alias("_w")).distinct()
    nouns = neutral.select(F.col("noun").alias("_n"), F.col("neutral").alias("_to"))
    content = tagged.where(~F.col("is_stop") & F.col("pos").isin(ADJ, NOUN, *[VERB] * verbs))
    term = (F.when(F.col("pos") == ADJ, F.col("_w")).when(F.col("pos") == VERB, F.col("lemma"))
            .otherwise(F.coalesce("_to", "lemma")))
    out = (content.join(words, F.col("token") == F.col("_w"), "left").join(nouns, F.col("lemma") == F.col("_n"), "left")
           .select(*keep, "pos", term.alias("term")).where((F.col("pos") != ADJ) | F.col("term").isNotNull()))
    return out.distinct() if distinct else out


def term_arrays(terms: DataFrame, key: list[str]) -> DataFrame:
    """Per key: sorted distinct ``adjectives`` and ``nouns`` arrays (code-point order)."""
    return terms.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("pos") == ADJ, F.col("term")))).alias("adjectives"),
        F.sort_array(F.collect_set(F.when(F.col("pos") == NOUN, F.col("term")))).alias("nouns"))


def text_length(text: str = "text", unit: str = "char") -> "F.Column":
    """Length of stripped text in characters (``unit='char'``) or in words (``'word'``)."""
    if unit == "char":
        return F.char_length(text)
    if unit == "word":
        return F.size(F.filter(F.split(F.col(text), r"\s+", -1), lambda w: w != ""))
    raise ValueError(f"unit must be 'char' or 'word', not {unit!r}")


def with_lengths(df: DataFrame, col: str = "overview", unit: str = "char") -> DataFrame:
    """Add ``text`` (punctuation stripped) and its ``length`` in characters or words."""
    return (df.withColumn("text", strip_punctuation(col))
            .withColumn("length", text_length("text", unit)))


def word_tokens(text: str = "text") -> "F.Column":
    """Lower-cased pieces split at every white-space character, trailing empties dropped."""
    def without_trailing(pieces: F.Column) -> F.Column:
        # index of the last non-empty piece, or 0 when every piece is empty;
        # '' itself reads as [''] and white space alone as []
        last = F.aggregate(F.sequence(F.lit(1), F.size(pieces)), F.lit(0),
                           lambda acc, i: F.when(F.element_at(pieces, i) != "", i).otherwise(acc))
        return F.slice(pieces, 1, last)
    # as the variable of a lambda the pieces are split once, not again for each of them
    tokens = F.transform(F.array(F.split(F.lower(F.col(text)), r"\s", -1)), without_trailing)[0]
    return F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(tokens)


def concat_terms(df: DataFrame) -> DataFrame:
    """Add ``words`` = adjectives followed by nouns (a word in both appears twice)."""
    return df.withColumn("words", F.concat("adjectives", "nouns"))


def term_density(doc_terms: DataFrame, unit: str = "char") -> DataFrame:
    """Distinct (id, gender, overview_len, adjective_len, ratio) with overview_len > 0.

    ``overview_len`` counts characters of the stripped overview by default;
    ``unit='word'`` counts its words instead.
    """
    d = doc_terms.select(
        "id", "gender", strip_punctuation("overview").alias("_t"),
        F.size("adjectives").alias("adjective_len"))
    d = d.select("id", "gender", text_length("_t", unit).alias("overview_len"),
                 "adjective_len")
    return (d.where(F.col("overview_len") > 0)
            .withColumn("ratio", F.col("adjective_len") / F.col("overview_len"))
            .distinct())
