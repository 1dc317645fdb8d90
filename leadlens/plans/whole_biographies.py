"""Predicting gender from whole biographies, with people matched on occupation and birth decade.

The lead of a biography is a few sentences; its sections tell what a person did.  Here
the whole article is tagged, verbs included, and women and men are matched within
each occupation and decade of birth, so that neither the work nor the times explain a
difference in words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.wikitext import CATEGORY_MARK, clean_markup
from leadlens.operators import matching, model, records, text
from leadlens.operators.vocabulary import top_terms
from leadlens.plans.build import CORPUS_CTES, Build, sql_clean, sql_with
from leadlens.plans.describe import TOP_TERMS
from leadlens.plans.models import RUNS, SEED, ranked_coefficients, fitted_draws, metric_spread, training_counts

BIRTH_YEAR = r"\[\[Category:([0-9]{4}) births\]\]"
STRATA = ["occupation", "decade"]


def birth_decade(wikitext: str) -> F.Column:
    """The year of the first ``[[Category:YYYY births]]`` link without its last digit; null without one."""
    return F.nullif(F.substring(F.regexp_extract(wikitext, BIRTH_YEAR, 1), 1, 3), F.lit(""))


def bodies(b: Build) -> DataFrame:
    """(id, gender, occupation, decade, okey1, okey2, body) of biographies with one of two genders and a birth year.

    ``body`` is the cleaned article up to its first category link; the two keys are hashes of it.
    """
    def make() -> DataFrame:
        found = records.keep_single_valued(b.biographies_plan(), "gender", [MALE, FEMALE])
        body = F.explode(F.array(clean_markup(F.substring_index("text", CATEGORY_MARK, 1))))
        rows = found.withColumn("decade", birth_decade("text")).where(F.col("decade").isNotNull())
        return text.overview_key(rows.select("id", "gender", "occupation", "decade", body.alias("body")), "body")
    return b.stage("bodies", make)


def body_rows(b: Build) -> DataFrame:
    """(id, gender, occupation, decade, words) per listed top occupation; ``words`` is null for a body without any.

    ``words`` holds a body's distinct lexicon adjectives, neutralised nouns and verbs.
    """
    def make() -> DataFrame:
        keys = ["okey1", "okey2"]
        tagged = text.tag_tokens(bodies(b), b.table("word_tags"), keys, "body")
        terms = text.term_rows(tagged, b.table("subjectivity_lexicon"), b.table("neutral_nouns"), keys, verbs=True)
        words = terms.groupBy(*keys).agg(F.sort_array(F.collect_set("term")).alias("words"))
        listed = records.explode_strata(bodies(b).drop("body")).join(
            F.broadcast(b.top_occupations().select("occupation")), "occupation", "left_semi")
        return listed.join(words, keys, "left").select("id", "gender", *STRATA, "words")
    return b.stage("body_rows", make)


def body_vocabulary(b: Build, k: int = TOP_TERMS) -> DataFrame:
    """(term): union of the words that most women and most men have, ``k`` of each."""
    counts = (body_rows(b).select("id", "gender", F.explode("words").alias("term"))
              .groupBy("gender", "term").agg(F.count_distinct("id").alias("count")))
    return top_terms(counts, k, ["gender"]).select("term").distinct()


def full_biography_bias_model(spark: SparkSession, root: str, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """Repeated holdouts predicting gender from the words of whole biographies: size, accuracy, ROC area.

    Women and men are drawn in equal numbers within each occupation and decade of birth.
    The coefficients of run 0 and the spread of both metrics are written as stages.
    """
    b = Build(spark, root)
    vocab = b.stage("vocab_bodies", lambda: model.vocabulary_index(body_vocabulary(b)))
    rows = model.encode(body_rows(b), vocab, "words").withColumn("label", model.female_label())
    parted = b.stage("parts_bodies", lambda: matching.matched_parts(
        rows.select(*STRATA, "id", "gender", "features", "label"), STRATA, runs=runs, seed=seed))
    drawn = b.stage("split_bodies", lambda: matching.drawn_rows(parted))
    fitted = fitted_draws(b, drawn, vocab, [], counts=training_counts(parted, []))
    out = b.stage("runs_bodies", lambda: fitted["runs"])
    b.stage("coefficients_bodies_run0", lambda: ranked_coefficients(b, fitted["coefficients"].where("run = 0").drop("run")))
    b.stage("summary_bodies", lambda: metric_spread(out, []))
    return out.select("run", "n_train", "n_test", "accuracy", "auc")


# -- the same rows in DuckDB SQL over the raw tables -----------------------------
BODY_CTES = CORPUS_CTES + rf""",
found AS (
  SELECT id, gender[1] AS gender, occupation, regexp_extract(text, '\[\[Category:([0-9]{{4}}) births\]\]', 1)[1:3] AS decade,
         {sql_clean("string_split(text, '[[Category:')[1]")} AS body
  FROM bios WHERE text IS NOT NULL AND len(gender) = 1 AND gender[1] IN ('{MALE}', '{FEMALE}')
),
people_of AS (
  SELECT occupation, count(DISTINCT id) AS people
  FROM (SELECT id, unnest(occupation) AS occupation FROM corpus) WHERE occupation <> '' GROUP BY occupation
),
top AS (SELECT occupation FROM people_of ORDER BY people DESC, occupation LIMIT 100),
body_rows AS (
  SELECT * FROM (SELECT id, gender, decade, body, unnest(occupation) AS occupation FROM found WHERE decade <> '')
  WHERE occupation IN (SELECT occupation FROM top)
)"""
BODY_SPLIT_SIZES_SQL = sql_with(BODY_CTES, f"""
SELECT sum(2 * train)::BIGINT AS n_train, sum(2 * (n - train))::BIGINT AS n_test
FROM (SELECT n, round_even(0.7 * n, 0) AS train FROM (
        SELECT least(count(*) FILTER (gender = '{MALE}'), count(*) FILTER (gender = '{FEMALE}')) AS n
        FROM body_rows GROUP BY occupation, decade))
WHERE train > 0 AND n > train""")
BODY_VOCABULARY_SQL = sql_with(BODY_CTES, r""",
tokens AS (SELECT DISTINCT body, unnest(regexp_extract_all(body, '\p{L}+')) AS token FROM body_rows),
tagged AS (SELECT body, token, lemma, pos FROM tokens JOIN word_tags ON lower(token) = form WHERE NOT is_stop),
terms AS (
  SELECT body, token AS term FROM tagged WHERE pos = 'ADJ' AND token IN (SELECT word FROM subjectivity_lexicon)
  UNION SELECT body, lemma FROM tagged WHERE pos = 'VERB'
  UNION SELECT body, coalesce(neutral, lemma) FROM tagged LEFT JOIN neutral_nouns ON lemma = noun WHERE pos = 'NOUN'
),
counts AS (SELECT gender, term, count(DISTINCT id) AS people FROM body_rows JOIN terms USING (body) GROUP BY gender, term)
SELECT DISTINCT term FROM (
  SELECT term, row_number() OVER (PARTITION BY gender ORDER BY people DESC, term) AS place FROM counts)
WHERE place <= 100""")
