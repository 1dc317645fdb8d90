"""Document fingerprints by winnowing.

The text's overlapping runs of ``gram`` words are hashed; of every ``window``
consecutive hashes the least is chosen, the rightmost of equals, and kept with its
place.  Any passage of ``gram + window - 1`` words that two texts share leaves a
common hash in both fingerprints.  Everything runs inside Spark's expressions: the
rolling hashes and the minima are built by joining each array with itself, shifted
by one, two, four ... places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, ids_are_unique, numbered, written

SPACES = r"[\x20\x09-\x0D]+"
PLACE_BITS = 31


def _rolled(values: Column, shift: int, join) -> Column:
    """``join`` of each entry with the one ``shift`` further on; a shorter array keeps one joined entry."""
    n = F.greatest(F.size(values) - shift, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, shift + 1, n), join)


def winnowed(rows: DataFrame, text: str, name: str, gram: int = 4, window: int = 8) -> DataFrame:
    """``rows`` with ``name``: the fingerprint of ``text``, an array of longs in order of place.

    Each long holds a 32-bit hash above the 31-bit place of its first word.  A text
    with fewer than ``gram`` words is hashed as one run and one with fewer than
    ``window`` runs is one window; null and wordless texts have an empty
    fingerprint.  ``gram`` and ``window`` must be powers of two.
    """
    if gram & (gram - 1) or window & (window - 1):
        raise ValueError("gram and window must be powers of two")
    step = f"{name}_"
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACES), "")
    rows = rows.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    whole = F.when(F.size(step) > 0, F.array(F.xxhash64(step))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn(name, F.when(F.size(step) < gram, whole))
    shift = 1
    while shift < gram:
        rows = rows.withColumn(step, _rolled(F.col(step), shift, lambda a, b: F.xxhash64(a, b)))
        shift *= 2
    rows = rows.withColumn(step, F.transform(F.coalesce(name, step), lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, 32), PLACE_BITS).bitwiseOR((F.lit((1 << PLACE_BITS) - 1) - i).cast("long"))))
    rows = rows.withColumn(name, F.when(F.size(step) < window, F.array_compact(F.array(F.array_min(step)))))
    shift = 1
    while shift < window:
        rows = rows.withColumn(step, _rolled(F.col(step), shift, lambda a, b: F.least(a, b)))
        shift *= 2
    chosen = F.array_distinct(F.coalesce(name, step))
    return rows.withColumn(name, chosen).drop(step)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS)))


def places(fingerprint: Column) -> Column:
    """The word positions at which a fingerprint's hashes begin."""
    mask = (1 << PLACE_BITS) - 1
    return F.transform(fingerprint, lambda x: (F.lit(mask) - x.bitwiseAND(F.lit(mask))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def following(rows: DataFrame, id: str) -> DataFrame:
    """``rows`` with ``next_id``, the next larger ``id``; the last row's is the first.

    The rows are dealt out by ranges of ``id``, ordered inside each, and each
    range's last row is given the first id of the next range.
    """
    ranges = written(rows.repartitionByRange(id).withColumn("range_", F.spark_partition_id()), "ranges")
    firsts = ranges.groupBy("range_").agg(F.min(id).alias("first_"))
    every = Window.partitionBy(F.lit(0)).orderBy("range_")
    firsts = firsts.select("range_", F.coalesce(F.lead("first_").over(every), F.min("first_").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("first_"))
    inside = F.lead(id).over(Window.partitionBy("range_").orderBy(id))
    return ranges.withColumn("next_id", inside).join(firsts, "range_").withColumn(
        "next_id", F.coalesce("next_id", "first_")).drop("range_", "first_")


def fingerprint_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, beside that of an edited text and the next document's.

    In the edited text the last quarter of the characters is replaced by the
    beginning of the next document by ``doc_id``.  Null texts are empty.  Every row is a
    document of its own, also where ``doc_id`` is null (these come last) or repeated.
    """
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if ids_are_unique(docs):
        return edited_fingerprints(docs)
    rows = numbered(docs)
    found = edited_fingerprints(rows.select(F.col("row").alias("doc_id"), "text"))
    return found.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row").select(found.columns)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """The columns of :func:`fingerprint_robustness` for documents with unique ids and no null."""
    short = lambda c: F.transform(hashes(F.col(c)), lambda h: F.shiftright(h, 1).cast("int"))  # half the size to move
    own = written(winnowed(docs.withColumn("n_chars", F.length("text").cast("long")), "text", "marks")
                  .select("doc_id", "n_chars", short("marks").alias("marks")), "marks")
    links = following(own.select("doc_id", "n_chars"), "doc_id").select(
        F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    # Both sides read the same joined texts and marks, which Spark then moves only once.
    texts = docs.join(own.select("doc_id", "marks"), "doc_id")
    heads = texts.join(links, "doc_id").select(
        F.col("for_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("quarter")).alias("head"), F.col("marks").alias("next_marks"))
    n = F.length("text")
    edited = texts.join(heads, "doc_id").select("doc_id", n.cast("long").alias("n_chars"), "marks", "next_marks", F.concat(
        F.substring("text", F.lit(1), (n - F.floor(n / 4)).cast("int")), "head").alias("edited"))
    digest = winnowed(edited, "edited", "edited_marks").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "marks", "next_marks", short("edited_marks").alias("edited_marks"))
    line = lambda c: F.concat_ws(" ", F.transform(c, lambda h: F.hex(h)))
    return digest.select("doc_id", "n_chars", "edited_sha256", line(F.col("marks")).alias("fingerprint"),
                         line(F.col("edited_marks")).alias("edited_fingerprint"),
                         likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                         likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
