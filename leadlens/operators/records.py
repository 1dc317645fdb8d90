"""Row-level operators of the corpus build: filters, parsing and projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.hashing import uniform
from leadlens.functions.lists import split_terminated
from leadlens.functions.wikitext import clean_markup, lead_section, overview_of


def filter_index(index: DataFrame, site: str = "enwiki") -> DataFrame:
    """Index rows linked to ``site`` (a substring test) with a gender; lists split.

    Returns (qid, gender array, occupation array).  Nothing is deduplicated.
    """
    return (index.where(F.col("site_links").contains(site) & F.col("gender").isNotNull())
            .select("qid", split_terminated("gender").alias("gender"),
                    split_terminated("occupation").alias("occupation")))


def entity_person(value: Column, title: Column, site: str = "enwiki", lang: str = "en") -> Column:
    """(reason, name, wiki_title) of an entity payload.

    ``reason`` is the first one for which the payload yields no person, or 'ok'.
    Only the label and site asked for are read, so faults under other languages
    or sites do no harm; text after the closing brace makes a payload unparsable.
    """
    whole = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    keys = F.when(whole, F.json_object_keys(value))
    labels, links = F.get_json_object(value, "$.labels"), F.get_json_object(value, "$.sitelinks")

    def lacks(part: Column, key: str) -> Column:
        return ~F.coalesce(F.array_contains(F.json_object_keys(part), key), F.lit(False))
    reason = (F.when(value.isNull(), "null")
              .when(keys.isNull(), "unparsable")
              .when(F.array_contains(keys, "redirect"), "redirect")
              .when(lacks(links, site), "no_enwiki")
              .when(lacks(labels, lang), "no_en_label")
              .when(~F.coalesce(F.get_json_object(value, "$.id") == title, F.lit(False)), "id_mismatch")
              .otherwise("ok"))
    return F.struct(reason.alias("reason"), F.get_json_object(labels, f"$.{lang}.value").alias("name"),
                    F.get_json_object(links, f"$.{site}.title").alias("wiki_title"))


def parse_entities(pages: DataFrame, site: str = "enwiki", lang: str = "en") -> DataFrame:
    """Entity pages with (title, reason, name, wiki_title) parsed from the payload."""
    person = entity_person(F.col("revision.text._VALUE"), F.col("title"), site, lang)
    return pages.select("title", F.explode(F.array(person)).alias("p")).select("title", "p.*")


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies in ``_copies``.

    The count is combined map-side, so a row repeated very many times costs
    a join no more than any other row.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Undo :func:`collapse_copies`: repeat each row ``_copies`` times."""
    cols = [c for c in df.columns if c != "_copies"]
    return df.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_c")) \
        .drop("_c")


def link_entities(index: DataFrame, pages: DataFrame, site: str = "enwiki",
                  lang: str = "en") -> DataFrame:
    """Join filtered index rows to qualifying entity pages on qid = title.

    Returns (id, gender, occupation, name, wiki_title), one row per
    (index row, page) pair.  A page qualifies when its payload is a JSON
    object with no 'redirect' key, 'sitelinks' holding ``site``, 'labels'
    holding ``lang`` and an 'id' equal to the title.  The join runs on the
    raw payload, so only pages of indexed people are parsed, and each payload
    is parsed once (inside a one-element explode, which keeps the optimizer
    from copying the parse into pushed-down filters).
    """
    ents = pages.select("title", F.col("revision.text._VALUE").alias("payload"))
    distinct_index = collapse_copies(index.select("qid", "gender", "occupation"))
    joined = distinct_index.join(ents, distinct_index["qid"] == ents["title"])
    parsed = joined.select("qid", "gender", "occupation", "_copies", F.explode(F.array(
        entity_person(F.col("payload"), F.col("qid"), site, lang))).alias("p"))
    people = parsed.where("p.reason = 'ok'").select(
        F.col("qid").alias("id"), "gender", "occupation", "p.name", "p.wiki_title", "_copies")
    return expand_copies(people)


def article_texts(pages: DataFrame) -> DataFrame:
    """Non-redirect article pages as (wiki_title, page_id, revision_id, text)."""
    return (pages.where(F.col("redirect").isNull())
            .select(F.col("title").alias("wiki_title"), "page_id",
                    F.col("revision.id").alias("revision_id"),
                    F.col("revision.text._VALUE").alias("text")))


PEOPLE_COLUMNS = ["id", "gender", "occupation", "name", "wiki_title"]


def attach_articles(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Every (person, non-redirect page) pair with an exactly equal title."""
    return join_texts(people, article_texts(pages))


def join_texts(people: DataFrame, texts: DataFrame) -> DataFrame:
    """People with the ``page_id, revision_id, text`` of each row of ``texts`` titled like their article.

    Repeated people rows are joined once and repeated afterwards.
    """
    joined = collapse_copies(people.select(*PEOPLE_COLUMNS)).join(texts, "wiki_title")
    return expand_copies(joined.select(*PEOPLE_COLUMNS, "page_id", "revision_id", "text",
                                       "_copies"))


def attach_leads(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Like :func:`attach_articles`, but carrying only each article's lead as ``text``.

    The lead is cut on the article side before the join, so the shuffle moves
    leads rather than whole articles; cleaning then gives the same overviews.
    """
    return join_texts(people, article_texts(pages).withColumn("text", lead_section("text")))


def cut_overviews(bios: DataFrame, text: str = "text", is_lead: bool = False) -> DataFrame:
    """Replace ``text`` by the cleaned lead ``overview``; drop null and '' overviews.

    With ``is_lead`` the text is already cut to its lead (see :func:`attach_leads`).

    The cleaning is evaluated once per row: the overview is wrapped in a
    one-element array, filtered there and exploded, so no separate filter on
    it can be pushed below (and recompute) the rewrites.
    """
    cols = [c for c in bios.columns if c != text]
    cleaned = clean_markup(text) if is_lead else overview_of(text)
    kept = F.filter(F.array(cleaned), lambda o: o.isNotNull() & (o != ""))
    return bios.select(*cols, F.explode(kept).alias("overview"))


def keep_single_valued(df: DataFrame, col: str, values: list[str] | None = None) -> DataFrame:
    """Keep rows whose list ``col`` has one element (in ``values``, if given), unwrapped."""
    one = F.get(F.col(col), 0)
    cond = F.size(col) == 1
    if values is not None:
        cond = cond & one.isin(values)
    return df.where(cond).withColumn(col, one)


def select_two_genders(overviews: DataFrame) -> DataFrame:
    """The corpus: rows with exactly one gender code, male or female."""
    return keep_single_valued(overviews, "gender", [MALE, FEMALE]).select(
        "id", "gender", "occupation", "name", "wiki_title", "overview")


def first_listed(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = the first element of list ``col`` (null for an empty list)."""
    return df.withColumn(out, F.get(F.col(col), 0))


def explode_strata(df: DataFrame, col: str = "occupation") -> DataFrame:
    """One row per non-empty element of list ``col``; repeats kept."""
    return (df.withColumn(col, F.explode(col)).where(F.col(col) != ""))


def with_copy_numbers(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """Number identical rows 1..m, so every row has a distinct identity.

    Copies are counted with a map-side combined aggregation, so a group of
    copies holding a large share of all rows costs no more than any other.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    return (counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias(name)))


def sample_rows(df: DataFrame, fraction: float = 0.003, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The decision for a row is a hash of the seed, the row and its copy
    number, so the sample does not depend on partitioning or task retries,
    and each copy of a repeated row is decided on its own.

    Only rows of which some copy is kept are shuffled.  A first copy is decided where it is
    read; whether a later one of a repeated row is kept follows from counts per row hash.
    """
    cols = df.columns
    rows = df.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.hash(*cols))

    def kept(copy: Column) -> Column:
        return uniform(F.lit(seed), F.col("_h1"), F.col("_h2"), copy.cast("long")) < fraction
    first = kept(F.lit(1))
    counts = rows.where(~first).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > 1)
    later = counts.where(F.exists(F.sequence(F.lit(2), F.col("_m")), kept)).select("_h1", "_h2")
    some = rows.where(first).unionAll(rows.where(~first).join(later, ["_h1", "_h2"], "left_semi").select(rows.columns))
    return with_copy_numbers(some).where(kept(F.col("copy_no"))).select(*cols)
