"""How women and men are described: term use compared without fitting a model, and a fitted model explained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.wikitext import letter_tokens
from leadlens.operators import enrich, model, text
from leadlens.operators.vocabulary import top_terms
from leadlens.plans import models
from leadlens.plans.build import Build, sql_with
from leadlens.plans.models import MODEL_CTES, TOP_TERMS
from leadlens.sources.sql import sql_over_names

SMOOTHING = 0.5
PEOPLE_WITH_TERMS = """
SELECT c.gender, COUNT(DISTINCT c.id) AS people, COUNT(DISTINCT t.id) AS with_terms
FROM corpus c LEFT JOIN doc_terms t ON t.id = c.id AND t.gender = c.gender GROUP BY c.gender"""


def _sides(value: Column, how=F.sum) -> list[Column]:
    """``value`` aggregated over women as ``female`` and over men as ``male``."""
    return [F.coalesce(how(F.when(F.col("gender") == code, value)), F.lit(0)).cast("bigint").alias(name)
            for code, name in ((FEMALE, "female"), (MALE, "male"))]


def occupation_gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct women and men of every occupation code, and the share of women."""
    b = Build(spark, root)
    counts = b.occupation_rows().groupBy("occupation").agg(*_sides(F.col("id"), F.count_distinct))
    labelled = enrich.translate_codes(counts, "occupation", enrich.occupation_label_table(b.table("occupation_labels")),
                                      "code", "label", "label")
    return labelled.select("occupation", "label", "female", "male",
                           F.try_divide(F.col("female").cast("double"), F.col("female") + F.col("male")).alias("female_share"))


def term_gender_log_odds(spark: SparkSession, root: str) -> DataFrame:
    """Adjectives ranked by the smoothed log-odds ratio of their use for women against men.

    The ranking orders one row per lexicon word, so its size does not follow the corpus.
    """
    b = Build(spark, root)
    people = b.corpus().agg(*_sides(F.col("id"), F.count_distinct))
    used = b.term_counts().where(F.col("pos") == text.ADJ).groupBy("term").agg(*_sides(F.col("count")))

    def log_odds(side: str) -> Column:
        absent = people.select(side).scalar() - F.col(side)
        return F.log((F.col(side) + SMOOTHING) / (absent + SMOOTHING))
    scored = used.withColumn("log_odds", F.round(log_odds("female") - log_odds("male"), 9))
    rank = F.row_number().over(Window.orderBy(F.desc("log_odds"), "term"))
    return scored.select("term", rank.alias("rank"), "female", "male", "log_odds")


def lead_position_of_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per gender and adjective: occurrences, and their mean place in the lead from 0 (first word) to 1."""
    b = Build(spark, root)
    keys = ["id", "gender", "okey1", "okey2"]
    tokens = text.overview_key(b.corpus()).select(*keys, letter_tokens("overview").alias("tokens"))
    placed = tokens.select(*keys, F.size("tokens").alias("n"), F.posexplode("tokens").alias("i", "token"))
    adjectives = _adjective_forms(b)
    # repeated corpus rows give equal narrow rows, so whole texts need no shuffle
    found = placed.join(adjectives, [F.lower("token") == F.col("form"), F.col("token") == F.col("term")]).select(
        *keys, "n", "i", "term").distinct()
    return found.groupBy("gender", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.avg((F.col("i") + 0.5) / F.col("n")).alias("mean_position"))


def _adjective_forms(b: Build) -> DataFrame:
    """(form, term): lexicon words that the dictionary tags as adjectives."""
    forms = b.table("word_tags").where((F.col("pos") == text.ADJ) & ~F.col("is_stop")).select("form")
    words = b.table("subjectivity_lexicon").select(F.col("word").alias("term")).distinct()
    return forms.join(words, F.lower("term") == F.col("form"))


def adjective_noun_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per gender, adjective and the noun that directly follows it."""
    b = Build(spark, root)
    pieces = b.corpus().select("id", "gender", F.regexp_extract_all("overview", F.lit(r"\p{L}+|\P{L}+"), 0).alias("p"))
    # words and what stands between them alternate
    follows = F.filter(F.transform("p", lambda x, i: F.struct(
        x.alias("word"), F.get("p", i + 1).alias("gap"), F.get("p", i + 2).alias("next"))),
        lambda x: x["next"].isNotNull() & x["gap"].rlike(r"^ +\z"))
    pairs = pieces.select("id", "gender", F.explode(follows).alias("x")).select("id", "gender", "x.word", "x.next")
    tags = b.table("word_tags").where((F.col("pos") == text.NOUN) & ~F.col("is_stop")).select(
        F.col("form").alias("noun_form"), "lemma")
    neutral = b.table("neutral_nouns").select(F.col("noun").alias("listed"), "neutral")
    found = (pairs.join(_adjective_forms(b), [F.lower("word") == F.col("form"), F.col("word") == F.col("term")])
             .join(tags, F.lower("next") == F.col("noun_form")).join(neutral, F.col("lemma") == F.col("listed"), "left"))
    return found.select("gender", F.col("term").alias("adjective"), F.coalesce("neutral", "lemma").alias("noun"), "id").groupBy(
        "gender", "adjective", "noun").agg(F.count_distinct("id").alias("people"))


def topic_presence_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per topic category: women and men whose lead has one of its words, in numbers and percent."""
    b = Build(spark, root)
    topics = b.table("topic_words")
    people = b.corpus().agg(*_sides(F.col("id"), F.count_distinct))
    words = b.corpus().select("id", "gender", F.explode(F.array_distinct(letter_tokens(F.lower("overview")))).alias("word"))
    touched = words.join(topics, "word").groupBy("category").agg(*_sides(F.col("id"), F.count_distinct))
    counts = topics.select("category").distinct().join(touched, "category", "left").na.fill(0, ["female", "male"])
    return counts.select("category", "female", "male", *(
        F.try_divide(100.0 * F.col(side), people.select(side).scalar()).alias(f"pct_{side}") for side in ("female", "male")))


def field_vocabulary_overlap(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """Per field: the lengths of women's and men's top adjective lists, and their overlap."""
    top = top_terms(models.field_term_counts(Build(spark, root)), k, ["field", "gender"], count="people")
    terms = top.groupBy("field", "term").agg(*_sides(F.lit(1)))
    return terms.groupBy("field").agg(
        F.sum("female").alias("female_terms"), F.sum("male").alias("male_terms"),
        F.sum(F.col("female") * F.col("male")).alias("shared"),
        F.avg((F.col("female") * F.col("male")).cast("double")).alias("jaccard"))


def occupation_adjusted_term_odds(spark: SparkSession, root: str) -> DataFrame:
    """Per adjective: the odds ratio of its use for women against men, crude and with occupation held fixed.

    The adjusted ratio is Mantel and Haenszel's over occupations.
    """
    rows = Build(spark, root).model_rows()
    sizes = rows.groupBy("occupation").agg(*_sides(F.lit(1))).withColumnsRenamed({"female": "women", "male": "men"})
    held = rows.select("occupation", "gender", F.explode("adjectives").alias("term")).groupBy("occupation", "term").agg(*_sides(F.lit(1)))
    a, c = F.col("female"), F.col("male")
    n = (F.col("women") + F.col("men")).cast("double")
    sums = held.join(sizes, "occupation").groupBy("term").agg(
        F.sum(a).cast("double").alias("a"), F.sum(c).cast("double").alias("c"),
        F.sum(a * (F.col("men") - c) / n).alias("for"), F.sum((F.col("women") - a) * c / n).alias("against"))
    women, men = (sizes.agg(F.sum(x)).scalar() for x in ("women", "men"))
    return sums.select("term", F.try_divide(F.col("a") * (men - F.col("c")), (women - F.col("a")) * F.col("c")).alias("crude_odds_ratio"),
                       F.try_divide("for", "against").alias("adjusted_odds_ratio"))


def query_stages(spark: SparkSession, root: str, query: str = PEOPLE_WITH_TERMS) -> DataFrame:
    """The result of any SELECT over ``corpus`` and ``doc_terms``; by default, people kept when terms are required."""
    b = Build(spark, root)
    return sql_over_names(spark, query, corpus=b.corpus(), doc_terms=b.doc_terms())


def explain_model(b: Build, coefficients: DataFrame, k: int = models.EXTREMES) -> DataFrame:
    """The ``k`` terms leaning most to each gender in a table (term, coefficient), with their use.

    Also writes the stages ``explained_cooccurrence`` (Jaccard of these terms'
    people per gender) and ``explained_topics`` (topics of both sides).
    """
    weights = coefficients.where(F.col("term") != model.INTERCEPT).select("term", F.col("coefficient").alias("weight"))
    rows = b.model_rows()
    chosen = b.stage("explained_terms", lambda: model.extremes(weights, k))
    b.stage("explained_cooccurrence", lambda: models.jaccard(rows, "adjectives", chosen))
    b.stage("explained_topics", lambda: models.topics_of(b, weights))
    side = F.when(F.col("side") == "high", "female").otherwise("male")
    return chosen.join(models.presence(rows, "adjectives"), "term", "left").select(
        side.alias("side"), "rank", "term", F.col("weight").alias("coefficient"), "count_female", "count_male", "pct_female", "pct_male")


def explain_bias_model(spark: SparkSession, root: str, seed: int = models.SEED) -> DataFrame:
    """What drives the adjective model fitted on one matched draw."""
    b = Build(spark, root)
    fitted = b.stage("coefficients", lambda: models.holdout_runs(b, "adjectives", runs=1, seed=seed)["coefficients"])
    return explain_model(b, fitted)


# -- the same in SQL (DuckDB over the raw tables) -------------------------------
OCCUPATION_GENDER_SHARE_SQL = sql_with(MODEL_CTES, """,
s AS (SELECT occupation, count(DISTINCT id) FILTER (WHERE gender = 'Q6581072') AS female,
             count(DISTINCT id) FILTER (WHERE gender = 'Q6581097') AS male FROM occ_rows GROUP BY occupation)
SELECT occupation, coalesce(l.label, 'other') AS label, female, male, female / (female + male) AS female_share
FROM s LEFT JOIN olab l ON l.code = s.occupation""")
_PEOPLE_CTE = """,
ppl AS (SELECT count(DISTINCT id) FILTER (WHERE gender = 'Q6581072') AS f,
               count(DISTINCT id) FILTER (WHERE gender = 'Q6581097') AS m FROM corpus)"""
TERM_GENDER_LOG_ODDS_SQL = sql_with(MODEL_CTES, _PEOPLE_CTE + """,
u AS (SELECT term, coalesce(sum(count) FILTER (WHERE gender = 'Q6581072'), 0)::BIGINT AS female,
             coalesce(sum(count) FILTER (WHERE gender = 'Q6581097'), 0)::BIGINT AS male
      FROM term_counts WHERE pos = 'ADJ' GROUP BY term),
o AS (SELECT term, female, male, round(ln((female + 0.5::DOUBLE) / (f - female + 0.5::DOUBLE))
                                       - ln((male + 0.5::DOUBLE) / (m - male + 0.5::DOUBLE)), 9) AS log_odds FROM u, ppl)
SELECT term, (row_number() OVER (ORDER BY log_odds DESC, term))::INTEGER AS rank, female, male, log_odds FROM o""")
LEAD_POSITION_OF_TERMS_SQL = sql_with(MODEL_CTES, r""",
d AS (SELECT DISTINCT id, gender, overview FROM corpus),
t AS (SELECT gender, regexp_extract_all(overview, '\p{L}+') AS ts FROM d),
p AS (SELECT gender, len(ts) AS n, unnest(ts) AS token, unnest(range(1, len(ts) + 1)) AS i FROM t)
SELECT gender, token AS term, count(*) AS occurrences, avg((i - 0.5::DOUBLE) / n) AS mean_position
FROM p JOIN word_tags w ON lower(token) = w.form
WHERE w.pos = 'ADJ' AND NOT w.is_stop AND token IN (SELECT word FROM subjectivity_lexicon) GROUP BY ALL""")
ADJECTIVE_NOUN_PAIRS_SQL = sql_with(MODEL_CTES, r""",
pieces AS (SELECT id, gender, regexp_extract_all(overview, '\p{L}+|\P{L}+') AS p FROM corpus),
places AS (SELECT id, gender, p, unnest(range(1, len(p) - 1)) AS i FROM pieces),
follows AS (SELECT id, gender, p[i] AS a, p[i + 2] AS b FROM places WHERE regexp_full_match(p[i + 1], ' +'))
SELECT gender, a AS adjective, coalesce(n.neutral, y.lemma) AS noun, count(DISTINCT id) AS people
FROM follows JOIN word_tags x ON lower(a) = x.form JOIN word_tags y ON lower(b) = y.form
LEFT JOIN neutral_nouns n ON n.noun = y.lemma
WHERE x.pos = 'ADJ' AND NOT x.is_stop AND y.pos = 'NOUN' AND NOT y.is_stop
  AND a IN (SELECT word FROM subjectivity_lexicon) GROUP BY ALL""")
TOPIC_PRESENCE_BY_GENDER_SQL = sql_with(MODEL_CTES, _PEOPLE_CTE + """,
h AS (SELECT DISTINCT t.category, k.gender, k.id FROM toks k JOIN topic_words t ON lower(k.token) = t.word),
g AS (SELECT category, count(*) FILTER (WHERE gender = 'Q6581072') AS female,
             count(*) FILTER (WHERE gender = 'Q6581097') AS male FROM h GROUP BY category)
SELECT c.category, coalesce(female, 0) AS female, coalesce(male, 0) AS male,
       100.0::DOUBLE * coalesce(female, 0) / nullif(f, 0) AS pct_female, 100.0::DOUBLE * coalesce(male, 0) / nullif(m, 0) AS pct_male
FROM (SELECT DISTINCT category FROM topic_words) c LEFT JOIN g USING (category), ppl""")
FIELD_VOCABULARY_OVERLAP_SQL = sql_with(MODEL_CTES, """,
top AS (SELECT field, gender, term FROM ftf
        QUALIFY row_number() OVER (PARTITION BY field, gender ORDER BY people DESC, term) <= 100),
x AS (SELECT field, term, count(*) FILTER (WHERE gender = 'Q6581072') AS f,
             count(*) FILTER (WHERE gender = 'Q6581097') AS m FROM top GROUP BY ALL)
SELECT field, sum(f)::BIGINT AS female_terms, sum(m)::BIGINT AS male_terms, sum(f * m)::BIGINT AS shared,
       sum(f * m) / count(*) AS jaccard FROM x GROUP BY field""")
OCCUPATION_ADJUSTED_TERM_ODDS_SQL = sql_with(MODEL_CTES, """,
w AS (SELECT occupation, count(*) FILTER (WHERE gender = 'Q6581072')::DOUBLE AS women,
             count(*) FILTER (WHERE gender = 'Q6581097')::DOUBLE AS men FROM model_rows GROUP BY occupation),
terms_held AS (SELECT DISTINCT unnest(adjectives) AS term FROM model_rows),
held AS (SELECT occupation, gender, unnest(adjectives) AS term FROM model_rows),
cells AS (SELECT t.term, w.occupation, women, men, count(*) FILTER (WHERE h.gender = 'Q6581072') AS a,
                 count(*) FILTER (WHERE h.gender = 'Q6581097') AS c
          FROM terms_held t CROSS JOIN w LEFT JOIN held h ON h.term = t.term AND h.occupation = w.occupation GROUP BY ALL)
SELECT term, sum(a) * sum(men - c) / nullif(sum(women - a) * sum(c), 0) AS crude_odds_ratio,
       sum(a * (men - c) / (women + men)) / nullif(sum((women - a) * c / (women + men)), 0) AS adjusted_odds_ratio
FROM cells GROUP BY term""")
QUERY_STAGES_SQL = sql_with(MODEL_CTES, PEOPLE_WITH_TERMS)
