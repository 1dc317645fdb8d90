"""Descriptive jobs: representation, occupations, fields, lengths and terms by gender."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.operators import enrich, stats, text
from leadlens.operators.records import first_listed
from leadlens.operators.vocabulary import top_k, top_terms
from leadlens.plans.build import TERM_CTES, TOP_OCCUPATIONS, Build, sql_with

TOP_TERMS = 100
CLOUD_TERMS = 500


# -- representation -------------------------------------------------------
def gender_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Overview rows per first listed gender code, before the two-gender filter."""
    return _code_counts(Build(spark, root))


def _code_counts(b: Build) -> DataFrame:
    ovs = b.lead_overviews_plan()
    return (first_listed(ovs, "gender", "code").groupBy("code")
            .agg(F.count(F.lit(1)).alias("count")))


def gender_shares(spark: SparkSession, root: str) -> DataFrame:
    """Codes folded into male, female and other, with shares of all overview rows."""
    b = Build(spark, root)
    codes = b.stage("gender_codes", lambda: _code_counts(b))
    folded = (b.labelled(codes, "code").groupBy(F.col("code").alias("gender"))
              .agg(F.sum("count").alias("count")))
    return stats.share(folded, "count")


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people and their share per gender in the corpus."""
    b = Build(spark, root)
    people = b.labelled(b.corpus().select("id", "gender")).groupBy("gender").agg(
        F.count_distinct("id").alias("people"))
    return stats.share(people, "people")


# -- occupations and fields ---------------------------------------------
def occupation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per occupation code in the corpus."""
    return Build(spark, root).occupation_counts()


def approx_occupation_counts(spark: SparkSession, root: str, rsd: float = 0.01,
                             exact_below: int = 1000) -> DataFrame:
    """Distinct people per occupation code by HyperLogLog, exact for small codes.

    Codes whose estimate is at most ``exact_below`` are recounted exactly over
    their own rows only (a semi-join against the small codes), so small counts
    come out exact while large ones cost one sketch each.
    """
    rows = Build(spark, root).occupation_rows().select("occupation", "id")
    est = rows.groupBy("occupation").agg(
        F.approx_count_distinct("id", rsd).alias("approx"))
    small_codes = est.where(F.col("approx") <= exact_below).select("occupation")
    exact = (rows.join(small_codes, "occupation", "left_semi")
             .groupBy("occupation").agg(F.count_distinct("id").alias("exact")))
    return (est.join(exact, "occupation", "left")
            .select("occupation", F.coalesce("exact", "approx").cast("bigint").alias("people")))


def top_occupations(spark: SparkSession, root: str, k: int = TOP_OCCUPATIONS) -> DataFrame:
    """The k occupations with the most people (ties by code), with ranks."""
    return Build(spark, root).top_occupations(k).select(
        F.col("rank").cast("int"), "occupation", "people")


def top_k_coverage(spark: SparkSession, root: str, k: int = TOP_OCCUPATIONS) -> DataFrame:
    """Share of person-occupation pairs in the top k occupations and in ranks k+1, k+2."""
    counts = Build(spark, root).occupation_counts()
    ranked = top_k(counts, k + 2, [F.desc("people"), F.asc("occupation")])
    parts = ranked.agg(
        F.sum(F.when(F.col("rank") <= k, F.col("people"))).alias(f"top_{k}"),
        F.sum(F.when(F.col("rank") == k + 1, F.col("people"))).alias(f"rank_{k + 1}"),
        F.sum(F.when(F.col("rank") == k + 2, F.col("people"))).alias(f"rank_{k + 2}"))
    total = counts.agg(F.sum("people")).scalar()
    long = parts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("part"), F.coalesce(F.col(n), F.lit(0)).alias("people"))
        for n in (f"top_{k}", f"rank_{k + 1}", f"rank_{k + 2}")])).alias("p")).select("p.*")
    return long.select("part", F.col("people").cast("bigint"),
                       F.try_divide(F.col("people") * 100.0, total).alias("pct"))


def _field_rows(b: Build) -> DataFrame:
    return enrich.assign_fields(b.occupation_rows(), b.table("occupation_labels"),
                                b.table("occupation_fields"))


def assign_fields(spark: SparkSession, root: str) -> DataFrame:
    """Person-occupation rows with occupation label and field ('other' when unknown)."""
    return _field_rows(Build(spark, root)).select("id", "gender", "occupation", "label", "field")


def field_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per field (except 'other') and share of the sum over fields."""
    rows = _field_rows(Build(spark, root)).where(F.col("field") != "other")
    people = rows.groupBy("field").agg(F.count_distinct("id").alias("people"))
    return stats.share(people, "people")


def field_gender_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Distinct women and men per field (except 'other'), and men per woman."""
    rows = _field_rows(Build(spark, root)).where(F.col("field") != "other")
    g = rows.groupBy("field").agg(
        F.count_distinct(F.when(F.col("gender") == FEMALE, F.col("id"))).alias("female"),
        F.count_distinct(F.when(F.col("gender") == MALE, F.col("id"))).alias("male"))
    return g.withColumn("male_per_female", F.try_divide(F.col("male").cast("double"),
                                                        F.col("female")))


# -- lengths ---------------------------------------------------------------
def overview_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus overview with punctuation stripped and its length in characters."""
    corpus = Build(spark, root).corpus()
    return text.with_lengths(corpus).select("id", "gender", "text", "length")


def tokenize_overviews(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case white-space tokens of each stripped overview."""
    lens = overview_lengths(spark, root)
    return lens.select("id", "gender", text.word_tokens("text").alias("tokens"))


def _distinct_lengths(spark: SparkSession, root: str) -> DataFrame:
    return (overview_lengths(spark, root).select("id", "length")
            .where(F.col("length") > 0).distinct())


def overview_length_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and median length over distinct (id, length) with length > 0."""
    s = stats.summary(_distinct_lengths(spark, root), "length", [], rows="pairs",
                      names=("min_length", "max_length", "mean_length", "median_length"))
    return s.select("pairs", F.col("min_length").cast("int"), F.col("max_length").cast("int"),
                    "mean_length", "median_length")


def length_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median overview length per gender, over all rows."""
    b = Build(spark, root)
    lens = b.labelled(text.with_lengths(b.corpus()).select("gender", "length"))
    s = stats.summary(lens, "length", ["gender"],
                      names=("_min", "_max", "mean_length", "median_length"))
    return s.select("gender", "rows", "mean_length", "median_length")


def length_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Distinct (id, length) lengths in 20 equal-width bins."""
    return stats.equal_width_histogram(_distinct_lengths(spark, root), "length", bins)


# -- terms -----------------------------------------------------------------
def build_term_tables(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows with their lexicon adjectives and neutralised nouns (both required).

    The document term table and the per-gender term document counts are both
    written as tables.
    """
    b = Build(spark, root)
    b.term_counts()
    return b.doc_terms()


def terms_with_tagger(spark: SparkSession, root: str, tagger: text.Tagger) -> DataFrame:
    """:func:`build_term_tables` with a caller's tagger, which reads each overview as it stands."""
    b = Build(spark, root, tagger=tagger)
    b.term_counts()
    return b.doc_terms()


def term_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Biographies (distinct ids) per gender, part of speech and term."""
    return Build(spark, root).term_counts()


def concat_terms(spark: SparkSession, root: str) -> DataFrame:
    """One word list per biography: adjectives followed by nouns."""
    return text.concat_terms(Build(spark, root).doc_terms()).select(
        "id", "gender", "occupation", "words")


def _labelled_counts(b: Build, pos: str) -> DataFrame:
    return b.labelled(b.term_counts().where(F.col("pos") == pos))


def top_adjectives_subjectivity(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """Each gender's k most used lexicon adjectives, with polarity and strength."""
    b = Build(spark, root)
    top = top_terms(_labelled_counts(b, text.ADJ), k, ["gender"])
    ann = enrich.annotate_lexicon(top, b.table("subjectivity_lexicon"))
    return ann.select("gender", F.col("rank").cast("int"), "term", "count",
                      F.col("subj").alias("subjectivity"), "strength")


def top_nouns(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """Each gender's k most used neutralised nouns."""
    b = Build(spark, root)
    top = top_terms(_labelled_counts(b, text.NOUN), k, ["gender"])
    return top.select("gender", F.col("rank").cast("int"), "term", "count")


def cloud_weights(spark: SparkSession, root: str, k: int = CLOUD_TERMS) -> DataFrame:
    """Word-cloud data: top adjectives per gender, weight relative to the top, polarity class."""
    b = Build(spark, root)
    top = top_terms(_labelled_counts(b, text.ADJ), k, ["gender"])
    top = top.withColumn("weight", F.col("count") / F.max("count").over(
        Window.partitionBy("gender")))
    ann = enrich.annotate_lexicon(top, b.table("subjectivity_lexicon"))
    polarity = F.when(F.col("subj").isin("positive", "negative", "neutral"),
                      F.col("subj")).otherwise("other")
    return ann.select("gender", F.col("rank").cast("int"), "term", "count", "weight",
                      polarity.alias("polarity"))


def adjective_count_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of distinct adjectives per biography, per gender."""
    b = Build(spark, root)
    n = b.labelled(b.doc_terms().select("gender", F.size("adjectives").alias("n")))
    return n.groupBy("gender").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("n").alias("mean_adjectives"),
        F.stddev_samp("n").alias("std_adjectives"))


def term_density(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lexicon adjectives per character of stripped overview."""
    return text.term_density(Build(spark, root).doc_terms())


def _density_pct(spark: SparkSession, root: str) -> DataFrame:
    b = Build(spark, root)
    d = text.term_density(b.doc_terms())
    return b.labelled(d.select("gender", (F.col("ratio") * 100.0).alias("pct")))


def density_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and median adjective density (percent) per gender."""
    return stats.summary(_density_pct(spark, root), "pct", ["gender"],
                         names=("min_pct", "max_pct", "mean_pct", "median_pct"))


def density_histogram(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    """Adjective density (percent) per gender in 15 equal-width bins of its own range."""
    return stats.equal_width_histogram(_density_pct(spark, root), "pct", bins, ["gender"])


def approx_density_quantiles(spark: SparkSession, root: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of adjective density per gender (rank error <= n/accuracy)."""
    q = F.percentile_approx("pct", [0.25, 0.5, 0.75], accuracy)
    return (_density_pct(spark, root).groupBy("gender")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("gender", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


# -- subjectivity ---------------------------------------------------------
def subjectivity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Adjective document counts summed by strength and polarity, per gender."""
    b = Build(spark, root)
    ann = enrich.annotate_lexicon(_labelled_counts(b, text.ADJ),
                                  b.table("subjectivity_lexicon"))

    def shown(c: str) -> F.Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), "None").otherwise(F.col(c))
    return (ann.groupBy("gender", shown("strength").alias("strength"),
                        shown("subj").alias("subjectivity"))
            .agg(F.sum("count").alias("count")))


def strong_polarity_share(spark: SparkSession, root: str) -> DataFrame:
    """Strongly subjective positive and negative adjective uses, as shares of all uses."""
    bd = stats.share_within(subjectivity_breakdown(spark, root), "count", ["gender"])
    return bd.where((F.col("strength") == "strongsubj")
                    & F.col("subjectivity").isin("positive", "negative")).select(
        "gender", "subjectivity", "count", "pct")


def _shared_cells(spark: SparkSession, root: str) -> DataFrame:
    return enrich.compare_groups(subjectivity_breakdown(spark, root),
                                 ["strength", "subjectivity"], "gender", "count",
                                 "female", "male")


def subjectivity_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Female and male counts per (strength, polarity) cell present for both."""
    return _shared_cells(spark, root).select("strength", "subjectivity",
                                             F.col("female").cast("bigint"),
                                             F.col("male").cast("bigint"))


def subjectivity_marginals(spark: SparkSession, root: str) -> DataFrame:
    """Per gender, shares of adjective uses by polarity and by strength over shared cells."""
    cells = _shared_cells(spark, root)
    long = cells.select("strength", "subjectivity", F.explode(F.array(
        F.struct(F.lit("female").alias("gender"), F.col("female").alias("count")),
        F.struct(F.lit("male").alias("gender"), F.col("male").alias("count")))).alias("g")
    ).select("strength", "subjectivity", "g.*")
    agg = long.select("gender", "count", F.explode(F.array(
        F.struct(F.lit("subjectivity").alias("dimension"), F.col("subjectivity").alias("value")),
        F.struct(F.lit("strength").alias("dimension"), F.col("strength").alias("value")))
    ).alias("d")).groupBy("gender", "d.dimension", "d.value").agg(
        F.sum("count").alias("count"))
    return stats.share_within(agg, "count", ["gender", "dimension"]).select(
        "gender", "dimension", "value", F.col("count").cast("bigint"), "pct")


# -- checks in SQL (DuckDB over the raw tables) -------------------------------
_STRIP = (r"regexp_replace(regexp_replace({c}, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), "
          r"'[ \t\n\x0B\f\r]{{2,}}', ' ', 'g')")
_DESCRIBE_CTES = TERM_CTES + f""",
lens AS (SELECT id, gender, {_STRIP.format(c='overview')} AS text FROM corpus),
lens2 AS (SELECT id, gender, text, length(text)::INTEGER AS length FROM lens),
labelled_counts AS (
  SELECT coalesce(g.label, 'other') AS gender, t.pos, t.term, t.count
  FROM term_counts t LEFT JOIN glabel g ON t.gender = g.code
),
dens AS (
  SELECT DISTINCT id, gender, length({_STRIP.format(c='overview')})::INTEGER AS overview_len,
         len(adjectives)::INTEGER AS adjective_len FROM doc_terms
),
dens_pct AS (
  SELECT coalesce(g.label, 'other') AS gender, 100.0 * adjective_len / overview_len AS pct
  FROM dens d LEFT JOIN glabel g ON d.gender = g.code WHERE overview_len > 0
),
olab AS (SELECT code, arg_max(label, line_no) AS label FROM occupation_labels GROUP BY code),
fields AS (
  SELECT o.id, o.gender, o.occupation, coalesce(l.label, 'other') AS label,
         coalesce(f.field, 'other') AS field
  FROM occ_rows o LEFT JOIN olab l ON o.occupation = l.code
  LEFT JOIN occupation_fields f ON coalesce(l.label, 'other') = f.label
),
breakdown AS (
  SELECT c.gender,
         CASE WHEN coalesce(l.strength, '') = '' THEN 'None' ELSE l.strength END AS strength,
         CASE WHEN coalesce(l.subj, '') = '' THEN 'None' ELSE l.subj END AS subjectivity,
         sum(c.count)::BIGINT AS count
  FROM labelled_counts c LEFT JOIN lex l ON c.term = l.word WHERE c.pos = 'ADJ'
  GROUP BY ALL
),
shared AS (
  SELECT strength, subjectivity,
         (sum(count) FILTER (WHERE gender = 'female'))::BIGINT AS female,
         (sum(count) FILTER (WHERE gender = 'male'))::BIGINT AS male
  FROM breakdown GROUP BY strength, subjectivity
  HAVING female IS NOT NULL AND male IS NOT NULL
)"""


def _hist_sql(values: str, bins: int, by: str | None) -> str:
    g = f"{by}, " if by else ""
    on = f"ON hv.{by} = grid.{by}" if by else "ON true"
    sel = f"grid.{by}, " if by else ""
    return f""",
hv AS ({values}),
hb AS (
  SELECT {g}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END::DOUBLE AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END::DOUBLE AS hi
  FROM hv {"GROUP BY " + by if by else ""}
),
hw AS (SELECT {g}lo, hi, (hi - lo) / {bins} AS width FROM hb),
grid AS (SELECT {g}lo, hi, width, b.bin FROM hw, generate_series(0, {bins - 1}) b(bin))
SELECT {sel}grid.bin::INT AS bin, lo + grid.bin * width AS lower, lo + (grid.bin + 1) * width AS upper,
       count(hv.v) AS count
FROM grid LEFT JOIN hv {on}
  AND hv.v >= lo + grid.bin * width
  AND (hv.v < lo + (grid.bin + 1) * width OR (grid.bin = {bins - 1} AND hv.v <= hi))
GROUP BY ALL"""


TERM_DOCUMENT_COUNTS_SQL = sql_with(TERM_CTES, "SELECT gender, pos, term, count FROM term_counts")
BUILD_TERM_TABLES_SQL = sql_with(TERM_CTES, "SELECT * FROM doc_terms")
CONCAT_TERMS_SQL = sql_with(TERM_CTES, """
SELECT id, gender, occupation, list_concat(adjectives, nouns) AS words FROM doc_terms""")
GENDER_CODE_COUNTS_SQL = sql_with(TERM_CTES, """
SELECT gender[1] AS code, count(*) AS count FROM overviews GROUP BY 1""")
GENDER_SHARES_SQL = sql_with(TERM_CTES, """,
codes AS (SELECT gender[1] AS code, count(*) AS count FROM overviews GROUP BY 1),
folded AS (
  SELECT coalesce(g.label, 'other') AS gender, sum(c.count)::BIGINT AS count
  FROM codes c LEFT JOIN glabel g ON c.code = g.code GROUP BY 1
)
SELECT gender, count, 100.0 * count / sum(count) OVER () AS pct FROM folded""")
GENDER_DISTRIBUTION_SQL = sql_with(TERM_CTES, """,
p AS (
  SELECT coalesce(g.label, 'other') AS gender, count(DISTINCT c.id) AS people
  FROM corpus c LEFT JOIN glabel g ON c.gender = g.code GROUP BY 1
)
SELECT gender, people, 100.0 * people / sum(people) OVER () AS pct FROM p""")
OCCUPATION_COUNTS_SQL = sql_with(TERM_CTES, "SELECT occupation, people FROM occ_counts")
TOP_OCCUPATIONS_SQL = sql_with(TERM_CTES, "SELECT rank, occupation, people FROM top_occ")
TOP_K_COVERAGE_SQL = sql_with(TERM_CTES, """,
r AS (SELECT row_number() OVER (ORDER BY people DESC, occupation) AS rank, people FROM occ_counts),
t AS (SELECT sum(people) AS total FROM occ_counts),
parts AS (
  SELECT 'top_100' AS part, coalesce(sum(people) FILTER (WHERE rank <= 100), 0) AS people FROM r
  UNION ALL SELECT 'rank_101', coalesce(sum(people) FILTER (WHERE rank = 101), 0) FROM r
  UNION ALL SELECT 'rank_102', coalesce(sum(people) FILTER (WHERE rank = 102), 0) FROM r
)
SELECT part, people::BIGINT AS people, 100.0 * people / total AS pct FROM parts, t""")
ASSIGN_FIELDS_SQL = sql_with(_DESCRIBE_CTES, "SELECT * FROM fields")
FIELD_DISTRIBUTION_SQL = sql_with(_DESCRIBE_CTES, """,
p AS (SELECT field, count(DISTINCT id) AS people FROM fields WHERE field <> 'other' GROUP BY 1)
SELECT field, people, 100.0 * people / sum(people) OVER () AS pct FROM p""")
FIELD_GENDER_RATIO_SQL = sql_with(_DESCRIBE_CTES, """
SELECT field, count(DISTINCT id) FILTER (WHERE gender = 'Q6581072') AS female,
       count(DISTINCT id) FILTER (WHERE gender = 'Q6581097') AS male,
       CASE WHEN female = 0 THEN NULL ELSE male / female END AS male_per_female
FROM fields WHERE field <> 'other' GROUP BY field""")
OVERVIEW_LENGTHS_SQL = sql_with(_DESCRIBE_CTES, "SELECT id, gender, text, length FROM lens2")
OVERVIEW_LENGTH_SUMMARY_SQL = sql_with(_DESCRIBE_CTES, """,
d AS (SELECT DISTINCT id, length FROM lens2 WHERE length > 0)
SELECT count(*) AS pairs, min(length)::INTEGER AS min_length, max(length)::INTEGER AS max_length,
       avg(length) AS mean_length, median(length) AS median_length FROM d""")
LENGTH_BY_GENDER_SQL = sql_with(_DESCRIBE_CTES, """
SELECT coalesce(g.label, 'other') AS gender, count(*) AS rows, avg(length) AS mean_length,
       median(length) AS median_length
FROM lens2 l LEFT JOIN glabel g ON l.gender = g.code GROUP BY 1""")
LENGTH_HISTOGRAM_SQL = sql_with(_DESCRIBE_CTES + _hist_sql(
    "SELECT DISTINCT id, length::DOUBLE AS v FROM lens2 WHERE length > 0", 20, None), "")
TOP_ADJECTIVES_SUBJECTIVITY_SQL = sql_with(_DESCRIBE_CTES, """,
r AS (
  SELECT gender, (row_number() OVER (PARTITION BY gender ORDER BY count DESC, term))::INTEGER AS rank,
         term, count FROM labelled_counts WHERE pos = 'ADJ' QUALIFY rank <= 100
)
SELECT r.gender, r.rank, r.term, r.count, l.subj AS subjectivity, l.strength
FROM r LEFT JOIN lex l ON r.term = l.word""")
TOP_NOUNS_SQL = sql_with(_DESCRIBE_CTES, """
SELECT gender, (row_number() OVER (PARTITION BY gender ORDER BY count DESC, term))::INTEGER AS rank,
       term, count FROM labelled_counts WHERE pos = 'NOUN' QUALIFY rank <= 100""")
CLOUD_WEIGHTS_SQL = sql_with(_DESCRIBE_CTES, """,
r AS (
  SELECT gender, (row_number() OVER (PARTITION BY gender ORDER BY count DESC, term))::INTEGER AS rank,
         term, count FROM labelled_counts WHERE pos = 'ADJ' QUALIFY rank <= 500
)
SELECT r.gender, r.rank, r.term, r.count, r.count / max(r.count) OVER (PARTITION BY r.gender) AS weight,
       CASE WHEN l.subj IN ('positive', 'negative', 'neutral') THEN l.subj ELSE 'other' END AS polarity
FROM r LEFT JOIN lex l ON r.term = l.word""")
ADJECTIVE_COUNT_STATS_SQL = sql_with(_DESCRIBE_CTES, """
SELECT coalesce(g.label, 'other') AS gender, count(*) AS rows,
       avg(len(adjectives)) AS mean_adjectives, stddev_samp(len(adjectives)) AS std_adjectives
FROM doc_terms d LEFT JOIN glabel g ON d.gender = g.code GROUP BY 1""")
TERM_DENSITY_SQL = sql_with(_DESCRIBE_CTES, """
SELECT id, gender, overview_len, adjective_len, adjective_len / overview_len AS ratio
FROM dens WHERE overview_len > 0""")
DENSITY_SUMMARY_SQL = sql_with(_DESCRIBE_CTES, """
SELECT gender, count(*) AS rows, min(pct) AS min_pct, max(pct) AS max_pct, avg(pct) AS mean_pct,
       median(pct) AS median_pct FROM dens_pct GROUP BY gender""")
DENSITY_HISTOGRAM_SQL = sql_with(_DESCRIBE_CTES + _hist_sql(
    "SELECT gender, pct AS v FROM dens_pct", 15, "gender"), "")
SUBJECTIVITY_BREAKDOWN_SQL = sql_with(_DESCRIBE_CTES, "SELECT * FROM breakdown")
STRONG_POLARITY_SHARE_SQL = sql_with(_DESCRIBE_CTES, """,
t AS (SELECT gender, sum(count) AS total FROM breakdown GROUP BY gender)
SELECT b.gender, b.subjectivity, b.count, 100.0 * b.count / t.total AS pct
FROM breakdown b JOIN t USING (gender)
WHERE b.strength = 'strongsubj' AND b.subjectivity IN ('positive', 'negative')""")
SUBJECTIVITY_BY_GENDER_SQL = sql_with(_DESCRIBE_CTES, "SELECT * FROM shared")
SUBJECTIVITY_MARGINALS_SQL = sql_with(_DESCRIBE_CTES, """,
long AS (
  SELECT 'female' AS gender, strength, subjectivity, female AS count FROM shared
  UNION ALL SELECT 'male', strength, subjectivity, male FROM shared
),
dims AS (
  SELECT gender, 'subjectivity' AS dimension, subjectivity AS value, sum(count) AS count
  FROM long GROUP BY ALL
  UNION ALL
  SELECT gender, 'strength', strength, sum(count) FROM long GROUP BY ALL
)
SELECT gender, dimension, value, count::BIGINT AS count,
       100.0 * count / sum(count) OVER (PARTITION BY gender, dimension) AS pct
FROM dims""")
