"""Keeping a corpus up to date from deliveries of article pages.

A new dump changes few articles, so the corpus is not built anew: biographies whose page
was delivered in a later revision are replaced, and all others stay as they are.
Deliveries may overlap and come in any order.  Of every page only the rows with the
highest revision ever delivered count, so the result is that of one build over all
deliveries together, and a delivery applied twice changes nothing.

Each update writes a new snapshot beside the old one: ``corpus``, the biographies with
their page; ``pages``, the revision known of every delivered page; and ``report``.  A
failed update leaves the snapshot before it untouched.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.wikitext import lead_section
from leadlens.operators import records
from leadlens.plans.build import CORPUS_COLUMNS
from leadlens.sources.stages import read_stage, write_stage

log = logging.getLogger("leadlens")

NO_REVISION = -(1 << 63)  # a page without a revision id, below every other


def snapshot_corpus(spark: SparkSession, snapshot: str) -> DataFrame:
    """The corpus of a snapshot, with the columns of every built corpus."""
    return read_stage(spark, f"{snapshot}/corpus").select(*CORPUS_COLUMNS)


def latest_leads(pages: DataFrame) -> DataFrame:
    """Delivered pages in their highest revision: page_id, revision, row, wiki_title, is_redirect, text.

    ``text`` is the article's lead and ``row`` a hash of the whole delivered row, by which
    different rows of one revision are told apart.  Equal rows count once.
    """
    leads = pages.select(
        "page_id", F.coalesce("revision.id", F.lit(NO_REVISION)).alias("revision"), F.xxhash64(*pages.columns).alias("row"),
        F.col("title").alias("wiki_title"), F.col("redirect").isNotNull().alias("is_redirect"),
        lead_section("revision.text._VALUE").alias("text"))
    highest = leads.groupBy("page_id").agg(F.max("revision").alias("revision"))
    return leads.join(highest, ["page_id", "revision"]).dropDuplicates(["page_id", "revision", "row"])


def update_corpus(spark: SparkSession, people: DataFrame, delivery: DataFrame, snapshot: str,
                  before: str | None = None) -> DataFrame:
    """Write ``snapshot``: the one at ``before``, or an empty one, brought up to date with a delivery.

    ``people`` has ``id, gender, occupation, name, wiki_title`` and decides on delivered pages
    only; ``delivery`` has the columns of ``article_pages``.  A page that became a redirect loses
    its biographies, and a renamed one counts under its new title.  Returns one row with how
    many people were ``added``, ``changed`` and ``removed``.
    """
    if before:
        corpus, pages = read_stage(spark, f"{before}/corpus"), read_stage(spark, f"{before}/pages")
    else:
        schema = ", ".join(f"{c} {'array<string>' if c == 'occupation' else 'string'}" for c in CORPUS_COLUMNS)
        corpus = spark.createDataFrame([], f"{schema}, page_id long")
        pages = spark.createDataFrame([], "page_id long, revision long, rows array<long>")

    known = pages.select("page_id", F.col("revision").alias("known"), "rows")
    later = F.col("known").isNull() | (F.col("revision") > F.col("known"))
    another = (F.col("revision") == F.col("known")) & ~F.array_contains("rows", F.col("row"))
    write_stage(latest_leads(delivery).join(known, "page_id", "left").where(later | another)
                .select("page_id", "revision", "row", "wiki_title", "is_redirect", "text", later.alias("replaces")),
                f"{snapshot}/changes")
    changes = read_stage(spark, f"{snapshot}/changes")

    texts = changes.where(~F.col("is_redirect")).select("wiki_title", "page_id", F.col("revision").alias("revision_id"), "text")
    leads = records.cut_overviews(records.join_texts(people, texts), is_lead=True)
    write_stage(records.keep_single_valued(leads, "gender", [MALE, FEMALE]).select(*CORPUS_COLUMNS, "page_id"),
                f"{snapshot}/arrived")
    arrived = read_stage(spark, f"{snapshot}/arrived")
    replaced = changes.where("replaces").select("page_id").distinct()
    write_stage(corpus.join(replaced, "page_id", "left_anti").select(arrived.columns).unionAll(arrived), f"{snapshot}/corpus")

    changed = changes.groupBy("page_id").agg(F.max("revision").alias("new_revision"), F.collect_set("row").alias("new_rows"),
                                             F.bool_or("replaces").alias("replaces"))
    write_stage(pages.join(changed, "page_id", "full").select(
        "page_id", F.coalesce("new_revision", "revision").alias("revision"),
        F.when(F.col("replaces"), F.col("new_rows")).otherwise(F.array_union(
            F.coalesce("rows", F.array()), F.coalesce("new_rows", F.array()))).alias("rows")), f"{snapshot}/pages")

    left = corpus.join(replaced, "page_id", "left_semi")
    write_stage(_people_changed(corpus, read_stage(spark, f"{snapshot}/corpus"), left, arrived), f"{snapshot}/report")
    report = read_stage(spark, f"{snapshot}/report")
    for r in report.collect():
        log.info("corpus updated: %d people added, %d changed, %d removed", r.added, r.changed, r.removed)
    return report


def _people_changed(before: DataFrame, after: DataFrame, left: DataFrame, arrived: DataFrame) -> DataFrame:
    """How many people were added, changed and removed, given the rows that left and arrived."""
    # two independent hashes stand for a row, so that its text is not shuffled
    content = ["id", F.xxhash64(*CORPUS_COLUMNS).alias("h1"), F.hash(*CORPUS_COLUMNS).alias("h2")]
    rows = left.select(*content, F.lit(-1).alias("n")).unionAll(arrived.select(*content, F.lit(1).alias("n")))
    touched = rows.groupBy("id", "h1", "h2").agg(F.sum("n").alias("n")).where("n != 0").select("id").distinct()
    was = before.select("id", F.lit(True).alias("was")).distinct()
    now = after.select("id", F.lit(True).alias("now")).distinct()
    return touched.join(was, "id", "left").join(now, "id", "left").agg(
        F.count_if(F.col("was").isNull()).alias("added"), F.count_if(F.col("was") & F.col("now")).alias("changed"),
        F.count_if(F.col("now").isNull()).alias("removed"))
