"""Which sections women's and men's whole biographies have, and how much of the text each takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.wikitext import CATEGORY_MARK, clean_markup
from leadlens.operators import records
from leadlens.plans.build import CORPUS_CTES, Build, sql_clean, sql_with

# A line between exactly two equals signs on both sides, with its line break.
HEADING = r"(?md)^==(?!=)[ \t\r]*([^ \t\r\n](?:[^\n]*[^ \t\r\n])?)[ \t\r]*(?<!=)==[ \t\r]*$\n?"


def section_lengths(pages: DataFrame) -> DataFrame:
    """(wiki_title, digest, place, section, length) of every section of the articles among ``pages``.

    ``digest`` identifies the text, ``length`` counts the characters of the cleaned section.
    """
    body = F.substring_index("text", CATEGORY_MARK, 1)
    texts = F.split(body, HEADING, -1)
    named = F.arrays_zip(F.regexp_extract_all(body, F.lit(HEADING), F.lit(1)).alias("section"),
                         F.slice(texts, F.lit(2), F.size(texts)).alias("text"))
    parts = records.article_texts(pages).where("text IS NOT NULL").select(
        "wiki_title", F.sha2("text", 256).alias("digest"), F.posexplode(named).alias("place", "part"))
    return parts.select("wiki_title", "digest", "place", "part.section", F.length(clean_markup("part.text")).alias("length"))


def section_attention_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per section name: the women and men who have such a section, and its share of their sections' text in percent.

    Sections are measured where the articles are read; only their lengths are joined to people.
    """
    b = Build(spark, root)
    people = records.keep_single_valued(b.people_plan(), "gender", [MALE, FEMALE]).select("id", "gender", "wiki_title").distinct()
    rows = people.join(section_lengths(b.table("article_pages")), "wiki_title").drop("wiki_title").distinct()
    each = rows.groupBy("section", "id", "gender").agg(F.sum("length").alias("length"))
    sums = b.stage("sections", lambda: each.groupBy("section").agg(*(
        column for code, side in ((FEMALE, "female"), (MALE, "male")) for column in (
            F.count_if(F.col("gender") == code).alias(side),
            F.coalesce(F.sum(F.when(F.col("gender") == code, F.col("length"))), F.lit(0)).alias(f"{side}_text")))))

    def share(side: str) -> F.Column:
        return F.try_divide(100.0 * F.col(f"{side}_text"), sums.agg(F.sum(f"{side}_text")).scalar()).alias(f"pct_{side}_text")
    return sums.select("section", "female", "male", share("female"), share("male"))


# -- the same result in DuckDB SQL over the raw tables ------------------------------
SECTION_ATTENTION_SQL = sql_with(CORPUS_CTES, rf""",
found AS (SELECT DISTINCT id, gender[1] AS gender, text FROM bios
          WHERE text IS NOT NULL AND len(gender) = 1 AND gender[1] IN ('{FEMALE}', '{MALE}')),
numbered AS (SELECT row_number() OVER () AS bio, id, gender, string_split(string_split(text, '[[Category:')[1], chr(10)) AS lines FROM found),
lines AS (SELECT bio, id, gender, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM numbered),
marked AS (
  SELECT *, CASE WHEN regexp_full_match(line, '==[^=](.*[^=])?==[ \t\r]*')
                 THEN nullif(regexp_replace(regexp_replace(line, '==[ \t\r]*$', '')[3:], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '') END AS heading
  FROM lines
),
placed AS (SELECT *, count(heading) OVER (PARTITION BY bio ORDER BY i) AS place, count(heading) OVER (PARTITION BY bio) AS places FROM marked),
parts AS (
  SELECT id, gender, max(heading) AS section,
         coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (heading IS NULL) || CASE WHEN place < places THEN chr(10) ELSE '' END, '') AS body
  FROM placed WHERE place > 0 GROUP BY bio, id, gender, place, places
),
measured AS (SELECT id, gender, section, length({sql_clean('body')}) AS n FROM parts)
SELECT section, count(DISTINCT id) FILTER (gender = '{FEMALE}') AS female, count(DISTINCT id) FILTER (gender = '{MALE}') AS male,
       100 * coalesce(sum(n) FILTER (gender = '{FEMALE}'), 0) / nullif((SELECT sum(n) FROM measured WHERE gender = '{FEMALE}'), 0) AS pct_female_text,
       100 * coalesce(sum(n) FILTER (gender = '{MALE}'), 0) / nullif((SELECT sum(n) FROM measured WHERE gender = '{MALE}'), 0) AS pct_male_text
FROM measured GROUP BY section""")
