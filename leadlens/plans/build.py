"""The staged build: raw dumps -> corpus -> term tables -> model rows.

A :class:`Build` reads the raw inputs under one folder and materialises each
stage at most once, as a Parquet table under its own output folder in the
shared work area.  Later stages read the written table, which cuts the
lineage (a lost executor recomputes from the table, not from the dumps) and
lets one job reuse a stage many times.  With ``resume=True`` a stage whose
table was completed by an earlier run is read instead of rebuilt.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.operators import records, text
from leadlens.session import file_bytes, fresh_dir, spread
from leadlens.sources.stages import read_stage, stage_done, write_by_group, write_stage
from leadlens.sources.tables import read_table

log = logging.getLogger("leadlens")

CORPUS_COLUMNS = ["id", "gender", "occupation", "name", "wiki_title", "overview"]
DICTIONARIES = {"gender_labels", "occupation_labels", "occupation_fields", "word_tags",
                "subjectivity_lexicon", "neutral_nouns", "topic_words"}
# A dictionary is broadcast to every task only when its stored size is at
# most this many bytes; a larger one is joined by shuffle.
DICTIONARY_MAX_BYTES = 64 * 1024 * 1024
TOP_OCCUPATIONS = 100


class Build:
    """Stages of one build over the raw tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, out: str | None = None,
                 resume: bool = False, staged: bool = False, tables: dict[str, DataFrame] | None = None,
                 tagger: text.Tagger | None = None):
        """``tables`` are used in place of those under ``root``; ``tagger`` (see
        ``text.tag_tokens_with``) in place of the word dictionary."""
        self.spark = spark
        self.tables = tables or {}
        self.tagger = tagger
        self.root = root
        self.out = out or fresh_dir(spark, "build")
        self.resume = resume
        # staged: write every dataset step as a table (index, people,
        # biographies, overviews) and build the corpus from the last one;
        # otherwise the corpus is one plan from the raw tables.
        self.staged = staged
        self._stages: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    # -- inputs ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A raw table; dictionaries come marked for broadcast when their size allows."""
        if name in self.tables:
            return self.tables[name]
        df = read_table(self.spark, self.root, name)
        if name in DICTIONARIES and self._small(name):
            return F.broadcast(df)
        return df

    def _small(self, name: str) -> bool:
        if name not in self._sizes:
            path = f"{self.root.rstrip('/')}/{name}.parquet"
            self._sizes[name] = file_bytes(self.spark, path)
        return self._sizes[name] <= DICTIONARY_MAX_BYTES

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def has(self, name: str) -> bool:
        """True when stage ``name`` is loaded, or written and readable on resume."""
        return name in self._stages or (self.resume and stage_done(self.spark, self.path(name)))

    def read(self, name: str) -> DataFrame:
        """A stage this build has already written (or can resume); error if there is none."""
        if not self.has(name):
            raise KeyError(f"stage {name!r} has not been written in {self.out}")
        return self.stage(name, lambda: None)

    def stage(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Write ``make()`` as stage ``name`` once, then read it back from the table."""
        if name not in self._stages:
            p = self.path(name)
            if not (self.resume and stage_done(self.spark, p)):
                started = time.perf_counter()
                write_stage(make(), p)
                log.info("stage %s written in %.2fs", name, time.perf_counter() - started)
            self._stages[name] = read_stage(self.spark, p)
        return self._stages[name]

    # -- dataset steps (lazy plans) ------------------------------------
    def index_plan(self) -> DataFrame:
        return records.filter_index(self.table("person_index"))

    def people_plan(self, index: DataFrame | None = None) -> DataFrame:
        idx = index if index is not None else self.index_plan()
        return records.link_entities(idx, self.table("entity_pages"))

    def biographies_plan(self, people: DataFrame | None = None) -> DataFrame:
        ppl = people if people is not None else self.people_plan()
        return records.attach_articles(ppl, self.table("article_pages"))

    def overviews_plan(self, bios: DataFrame | None = None) -> DataFrame:
        b = bios if bios is not None else self.biographies_plan()
        return records.cut_overviews(b)

    def corpus_plan(self, overviews: DataFrame | None = None) -> DataFrame:
        """The corpus as one plan."""
        return records.select_two_genders(overviews if overviews is not None else self.lead_overviews_plan())

    def lead_overviews_plan(self) -> DataFrame:
        """The overviews in one plan from the raw tables; leads are cut before the article join."""
        leads = records.attach_leads(self.people_plan(), self.table("article_pages"))
        return records.cut_overviews(leads, is_lead=True)

    # -- materialised stages --------------------------------------------
    def index(self) -> DataFrame:
        return self.stage("index", self.index_plan)

    def people(self) -> DataFrame:
        return self.stage("people", lambda: self.people_plan(self.index()))

    def biographies(self) -> DataFrame:
        return self.stage("biographies", lambda: self.biographies_plan(self.people()))

    def overviews(self) -> DataFrame:
        return self.stage("overviews", lambda: self.overviews_plan(self.biographies()))

    def corpus(self) -> DataFrame:
        """The two-gender corpus (six columns)."""
        if self.staged:
            return self.stage("corpus", lambda: self.corpus_plan(self.overviews()))
        return self.stage("corpus", self.corpus_plan)

    def write_corpus_by_gender(self) -> str:
        p = self.path("corpus_by_gender")
        if not (self.resume and stage_done(self.spark, p)):
            write_by_group(self.corpus(), p, "gender")
        return p

    # -- terms ----------------------------------------------------------
    def term_rows(self) -> DataFrame:
        """(id, gender, okey1, okey2, pos, term) of every corpus row; a term may be there more than once.

        Each overview is tagged once; the narrow term rows feed every count
        and the per-document term arrays.  They stay in the task that tagged them, so
        a document's rows lie together and later jobs combine them before they shuffle.
        """
        return self.stage("term_rows", self.term_rows_plan)

    def term_rows_plan(self) -> DataFrame:
        # tagging is the heaviest per-row work before the next shuffle, so the
        # corpus is spread over all cores first when its table has few files
        docs = text.overview_key(spread(self.corpus()))
        keep = ["id", "gender", "okey1", "okey2"]
        tagged = (text.tag_tokens_with(docs, self.tagger, keep) if self.tagger
                  else text.tag_tokens(docs, self.table("word_tags"), keep, distinct=True))
        return text.term_rows(tagged, self.table("subjectivity_lexicon"),
                              self.table("neutral_nouns"), keep, distinct=False)

    def term_counts(self) -> DataFrame:
        """(gender, pos, term, count): distinct corpus ids whose overview yields the term."""
        return self.stage("term_counts", self.term_counts_plan)

    def term_counts_plan(self) -> DataFrame:
        """Each person is shuffled once with all their terms, not once for every term."""
        people = self.term_rows().groupBy("id", "gender").agg(F.collect_set(F.struct("pos", "term")).alias("_terms"))
        return people.select("gender", F.inline("_terms")).groupBy("gender", "pos", "term").agg(F.count(F.lit(1)).alias("count"))

    def doc_terms(self) -> DataFrame:
        """Distinct corpus rows with at least one adjective and one noun term, plus both arrays."""
        return self.stage("doc_terms", self.doc_terms_plan)

    def doc_terms_plan(self) -> DataFrame:
        """Each distinct overview is shuffled once, by its keys; rows without it are made distinct and joined to it."""
        keys = ["okey1", "okey2"]
        arrays = text.term_arrays(self.term_rows(), keys).where((F.size("adjectives") > 0) & (F.size("nouns") > 0))
        docs = text.overview_key(self.corpus())
        overviews = docs.select(*keys, "overview").dropDuplicates(keys)
        return (docs.drop("overview").distinct().join(arrays.join(overviews, keys), keys)
                .select(*CORPUS_COLUMNS, "adjectives", "nouns"))

    # -- occupations and model rows ------------------------------------
    def occupation_rows(self) -> DataFrame:
        """Person-occupation rows of the corpus (id, gender, occupation), '' dropped."""
        return records.explode_strata(self.corpus().select("id", "gender", "occupation"))

    def occupation_counts(self) -> DataFrame:
        return (self.occupation_rows().groupBy("occupation")
                .agg(F.count_distinct("id").alias("people")))

    def top_occupations(self, k: int = TOP_OCCUPATIONS) -> DataFrame:
        """(rank, occupation, people) of the k largest occupations; ties by code."""
        from leadlens.operators.vocabulary import top_k
        return top_k(self.occupation_counts(), k, [F.desc("people"), F.asc("occupation")])

    def model_rows(self, k: int = TOP_OCCUPATIONS, one_per_person: bool = False) -> DataFrame:
        """(id, gender, occupation, adjectives, nouns) rows in the top-k occupations.

        By default a row per listed top occupation, so a person with two of them
        appears in both strata.  With ``one_per_person`` each person gives one row:
        the first listed top occupation of one of its biographies, so a person can
        never be trained and tested on at once.
        """
        def make() -> DataFrame:
            terms = self.doc_terms().select("id", "gender", "occupation", "adjectives", "nouns")
            if one_per_person:
                # the k top codes are bounded by construction and travel as a literal
                top = F.lit([r.occupation for r in self.top_occupations(k).collect()])
                listed = F.filter("occupation", lambda x: F.array_contains(
                    top.cast("array<string>"), x))
                rows = (terms.withColumn("occupation", F.try_element_at(listed, F.lit(1)))
                        .where(F.col("occupation").isNotNull()))
                # one row per person: the one whose content hashes lowest (combined
                # map-side, so a person with very many rows costs no more)
                content = ["gender", "occupation", "adjectives", "nouns"]
                chosen = F.min_by(F.struct(*content), F.xxhash64(*content))
                return rows.groupBy("id").agg(chosen.alias("_r")).select("id", "_r.*")
            top = F.broadcast(self.top_occupations(k).select("occupation"))
            rows = records.explode_strata(terms)
            return rows.join(top, "occupation", "left_semi").select(
                "id", "gender", "occupation", "adjectives", "nouns")
        suffix = "_first" if one_per_person else ""
        return self.stage(f"model_rows_{k}{suffix}", make)

    def gender_labels(self) -> DataFrame:
        return self.table("gender_labels").select(
            F.col("code").alias("_code"), F.col("label").alias("_label"))

    def labelled(self, df: DataFrame, col: str = "gender") -> DataFrame:
        """Replace gender codes in ``col`` by their labels (unlisted codes: 'other')."""
        g = self.gender_labels()
        return (df.join(g, df[col] == g["_code"], "left")
                .withColumn(col, F.coalesce(F.col("_label"), F.lit("other")))
                .drop("_code", "_label"))


def audit(df: DataFrame, stage: str, id_col: str = "id", gender_col: str = "gender") -> DataFrame:
    """One row: stage, rows, distinct ids, distinct gender values (a list is one value)."""
    return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(id_col).alias("ids"),
                  F.count_distinct(gender_col).alias("genders"))


GENDERS = [FEMALE, MALE]


# -- the same stages in SQL, for checking with an independent engine ---------
# DuckDB SQL over the raw tables registered as views under their names.  The
# markup rewrites come from the same list as the Spark build (RE2's '.' already
# stops only at '\n', so the Java-only '(?d)' flag is dropped).
def sql_clean(expr: str) -> str:
    from leadlens.functions.wikitext import CLEAN_PASSES, MARKUP_REWRITES
    out = expr
    for _ in range(CLEAN_PASSES):
        for pattern, replacement in MARKUP_REWRITES:
            pat = pattern.replace("(?d)", "").replace("'", "''")
            rep = replacement.replace("$1", "\\1")
            out = f"regexp_replace({out}, '{pat}', '{rep}', 'g')"
    return out


def _sql_split(col: str) -> str:
    parts = f"string_split(coalesce({col}, ''), '|')"
    return f"list_slice({parts}, 1, len({parts}) - 1)"


CORPUS_CTES = f"""
idx AS (
  SELECT qid, {_sql_split('gender')} AS gender, {_sql_split('occupation')} AS occupation
  FROM person_index WHERE strpos(site_links, 'enwiki') > 0 AND gender IS NOT NULL
),
ents AS (SELECT title, revision.text._VALUE AS v FROM entity_pages),
good_ents AS (
  SELECT title, json_extract_string(v, '$.labels.en.value') AS name,
         json_extract_string(v, '$.sitelinks.enwiki.title') AS wiki_title
  FROM ents
  WHERE CASE WHEN v IS NULL OR NOT json_valid(v) THEN false
             WHEN json_type(v) <> 'OBJECT' THEN false
             WHEN json_exists(v, '$.redirect') THEN false
             WHEN coalesce(json_type(v, '$.sitelinks'), '') <> 'OBJECT' THEN false
             WHEN NOT json_exists(v, '$.sitelinks.enwiki') THEN false
             WHEN coalesce(json_type(v, '$.labels'), '') <> 'OBJECT' THEN false
             WHEN NOT json_exists(v, '$.labels.en') THEN false
             ELSE coalesce(json_extract_string(v, '$.id') = title, false) END
),
people AS (
  SELECT i.qid AS id, i.gender, i.occupation, e.name, e.wiki_title
  FROM idx i JOIN good_ents e ON i.qid = e.title
),
arts AS (
  SELECT title AS wiki_title, page_id, revision.id AS revision_id, revision.text._VALUE AS text
  FROM article_pages WHERE redirect IS NULL
),
bios AS (
  SELECT p.id, p.gender, p.occupation, p.name, p.wiki_title, a.page_id, a.revision_id, a.text
  FROM people p JOIN arts a ON p.wiki_title = a.wiki_title
),
leads AS (
  SELECT *, CASE WHEN strpos(text, '==') > 0 THEN left(text, strpos(text, '==') - 1)
                 WHEN strpos(text, '[[Category:') > 0 THEN left(text, strpos(text, '[[Category:') - 1)
                 ELSE text END AS lead
  FROM bios WHERE text IS NOT NULL
),
overviews_all AS (
  SELECT id, gender, occupation, name, wiki_title, page_id, revision_id,
         {sql_clean('lead')} AS overview
  FROM leads
),
overviews AS (SELECT * FROM overviews_all WHERE overview <> ''),
corpus AS (
  SELECT id, gender[1] AS gender, occupation, name, wiki_title, overview FROM overviews
  WHERE len(gender) = 1 AND gender[1] IN ('Q6581097', 'Q6581072')
)"""

TERM_CTES = CORPUS_CTES + r""",
toks AS (SELECT id, gender, overview, unnest(regexp_extract_all(overview, '\p{L}+')) AS token
         FROM corpus),
tagged AS (
  SELECT t.id, t.gender, t.overview, t.token, w.lemma, w.pos, w.is_stop
  FROM toks t JOIN word_tags w ON lower(t.token) = w.form
),
terms AS (
  SELECT DISTINCT id, gender, overview, 'ADJ' AS pos, token AS term FROM tagged
  WHERE pos = 'ADJ' AND NOT is_stop AND token IN (SELECT word FROM subjectivity_lexicon)
  UNION
  SELECT DISTINCT t.id, t.gender, t.overview, 'NOUN' AS pos, coalesce(n.neutral, t.lemma) AS term
  FROM tagged t LEFT JOIN neutral_nouns n ON t.lemma = n.noun
  WHERE t.pos = 'NOUN' AND NOT t.is_stop
),
term_counts AS (
  SELECT gender, pos, term, count(DISTINCT id) AS count FROM terms GROUP BY gender, pos, term
),
doc_arrays AS (
  SELECT overview,
         list_sort(list(term) FILTER (WHERE pos = 'ADJ')) AS adjectives,
         list_sort(list(term) FILTER (WHERE pos = 'NOUN')) AS nouns
  FROM (SELECT DISTINCT overview, pos, term FROM terms) GROUP BY overview
),
doc_terms AS (
  SELECT c.*, d.adjectives, d.nouns
  FROM (SELECT DISTINCT * FROM corpus) c JOIN doc_arrays d ON c.overview = d.overview
  WHERE len(d.adjectives) > 0 AND len(d.nouns) > 0
),
occ_rows AS (
  SELECT id, gender, occupation FROM (SELECT id, gender, unnest(occupation) AS occupation
                                      FROM corpus) WHERE occupation <> ''
),
occ_counts AS (SELECT occupation, count(DISTINCT id) AS people FROM occ_rows GROUP BY occupation),
top_occ AS (
  SELECT (row_number() OVER (ORDER BY people DESC, occupation))::INTEGER AS rank, occupation, people
  FROM occ_counts QUALIFY rank <= 100
),
model_rows AS (
  SELECT id, gender, occupation, adjectives, nouns
  FROM (SELECT id, gender, unnest(occupation) AS occupation, adjectives, nouns FROM doc_terms)
  WHERE occupation <> '' AND occupation IN (SELECT occupation FROM top_occ)
),
lex AS (
  SELECT word, arg_max(strength, entry_no) AS strength, arg_max(subj, entry_no) AS subj
  FROM subjectivity_lexicon GROUP BY word
),
glabel AS (SELECT code, label FROM gender_labels)"""


def sql_with(ctes: str, final: str) -> str:
    """A full statement: the given CTE chain followed by ``final``."""
    return f"WITH {ctes}\n{final}"
