"""Quality rules whose cutoffs carry a guarantee on labelled documents.

Each rule measures one flaw as a share between 0 and 1 and rejects a text above
a cutoff.  Cutoffs are set per stratum (a language): on all labelled good texts,
every cutoff of a fixed list is tested, from the mildest on, until the exact
binomial test no longer proves that it rejects less than the allowed share of
good texts.  Testing in a fixed order needs no correction along the list; the
error level is divided over the rules and strata, and the allowed rejection over
the rules, so that with the stated confidence no stratum loses more good texts
than allowed.  A stratum with too few labels gets no cutoff and rejects nothing.

Everything runs as DataFrame expressions; only counts per stratum, rule and
cutoff reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import documents, written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEVELS = 20
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _pairs(left: Column, right: Column, shift: int) -> Column:
    """Hash of each entry of ``left`` with the one of ``right`` that stands ``shift`` further on."""
    n = F.size(right) - shift
    return F.zip_with(F.slice(left, 1, F.greatest(n, F.lit(0))), F.slice(right, shift + 1, F.greatest(n, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _gaps(places: Column) -> Column:
    """Words that the windows beginning at sorted ``places`` cover together."""
    steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda n, step: n + step)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``BASE`` counts and the flaw shares ``symbols, repeats, lines, capitals, bars``.

    A null text counts as empty; an empty one has zero counts and shares.
    Columns of ``docs`` with these names are replaced.
    """
    names = docs.columns
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    once = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.explode(F.array(F.struct(
        body.alias("body"), words.alias("words")))).alias("t"))
    body, words = F.col("t.body"), F.col("t.words")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    two = _pairs(F.col("h"), F.col("h"), 1)
    four = _pairs(F.col("two"), F.col("two"), 2)
    grams = (once.withColumn("h", F.when(F.size(words) > WINDOW, hashes)).withColumn("two", two)
             .withColumn("grams", _pairs(four, F.col("h"), 4)))
    # Only texts in which a window repeats sort them to find where: hash bits above, the place in the low bits.
    grams = grams.withColumn("bits", F.length(F.bin(F.size("grams")))).withColumn("placed", F.expr("""
        CASE WHEN size(array_distinct(grams)) < size(grams)
             THEN sort_array(transform(grams, (g, i) -> shiftleft(g, bits) | i)) END"""))
    places = F.expr("""sort_array(transform(
        filter(placed, (p, i) -> shiftright(p ^ get(placed, i - 1), bits) = 0 OR shiftright(p ^ get(placed, i + 1), bits) = 0),
        p -> CAST(p & (shiftleft(1L, bits) - 1) AS INT)))""")
    grams = grams.withColumn("places", places)
    repeats = F.when(F.col("places").isNotNull(), _gaps(F.col("places"))).otherwise(0)
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    symbols = F.regexp_count(body, F.lit(f"[{SYMBOLS}]"))
    letters = F.regexp_replace(body, r"[^A-Z]+", "")
    counts = grams.select(
        "row", F.size(words).cast("long").alias("n_words"), F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), F.explode(F.array(lines)).alias("lines"),
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"), F.length(letters).alias("n_capitals"),
        (F.size(words) - F.size(F.array_remove(words, "|"))).alias("n_bars"))
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = counts.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    shares = {"symbols": F.col("n_symbols") / chars, "repeats": F.col("n_repeat_words") / n,
              "lines": F.col("n_dup_lines") / F.greatest(F.size("lines"), F.lit(1)), "capitals": F.col("n_capitals") / chars,
              "bars": F.col("n_bars") / n}
    new = {*BASE, *shares}
    return measured.select(*(F.col(f"row.`{c}`") for c in names if c not in new), *BASE,
                           *(F.least(v, F.lit(1.0)).alias(k) for k, v in shares.items()))


RULES = ["symbols", "repeats", "lines", "capitals", "bars"]


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, id: str, stratum: str,
                 rejection: float = 0.05, error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """For each stratum, the lowest proven cutoff of every rule that has one.

    ``labels`` holds ``id`` and ``quality`` (1: good).  With a chance of ``error``
    at most, some stratum's rules together reject more than ``rejection`` of its
    good texts.  Only strata with a labelled good text appear.
    """
    good = measured.join(labels.where("quality = 1").select(F.col(id)).distinct(), id)
    level = F.stack(F.lit(len(RULES)), *(x for r in RULES for x in (F.lit(r), F.ceil(F.col(r) * LEVELS).cast("int")))).alias("rule", "level")
    counts = good.select(F.col(stratum).alias("stratum"), level).groupBy("stratum", "rule", "level").count().collect()
    tables: dict = {}
    for row in counts:
        tables.setdefault(row["stratum"], {}).setdefault(row["rule"], {})[row["level"]] = row["count"]
    tests = len(RULES) * max(1, len(tables))
    cutoffs: dict = {}
    for name, rules in tables.items():
        for rule, by_level in rules.items():
            n, rejected = sum(by_level.values()), 0
            for cut in range(LEVELS - 1, 0, -1):  # rejects shares above cut / LEVELS
                rejected += by_level.get(cut + 1, 0)
                if binomial_tail(rejected, n, rejection / len(RULES)) > error / tests:
                    break
                cutoffs.setdefault(name, {})[rule] = cut / LEVELS
    return cutoffs


def apply_rules(measured: DataFrame, labels: DataFrame, id: str = "doc_id", stratum: str = "lang",
                rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """``measured`` (rows of ``text_measures``, best stored) with ``base_failed`` and ``kept`` instead of the shares.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in a window of
    five that occurs twice.  Other texts are kept unless a rule with a proven
    cutoff for their stratum rejects them; a stratum may be null.
    """
    cutoffs = safe_cutoffs(measured, labels, id, stratum, rejection, error)
    rejects = F.lit(False)
    for name, rules in sorted(cutoffs.items(), key=str):
        above = F.lit(False)
        for rule, cut in rules.items():
            above = above | (F.col(rule) > cut)
        rejects = rejects | (F.col(f"`{stratum}`").eqNullSafe(F.lit(name)) & above)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejects)
            .drop(*RULES))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rules' counts and verdict for every document, with cutoffs proven on all labels."""
    measured = written(text_measures(documents(spark, root).select("doc_id", "lang", "text")).drop("text"), "measures")
    return apply_rules(measured, spark.read.parquet(f"{root}/labels.parquet")).select("doc_id", *BASE, "base_failed", "kept")
