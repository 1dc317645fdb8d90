"""Exact matching on a stratum: equal numbers of each group, split train/test.

For every stratum (an occupation) ``n`` is the smaller group's row count,
``n_train = round_half_even(0.7 * n)`` and ``n_test = n - n_train``; strata
where either part is empty are skipped.  Each group then gives ``n_train``
rows to training and ``n_test`` other rows to testing, drawn without
replacement; the rest of the larger group is left out.

Draws rank rows by a hash of (seed, run, row key), where the row key hashes
the stratum, the row and its copy number once; a draw is reproducible
whatever the partitioning, and many runs are drawn in one job.  The hash range
of a (run, stratum, group) is cut into about as many buckets as the square root
of its size, those far from both ends of the draw joined.  Rows are counted per bucket, and only the buckets that hold the last
training row and the last test row are ranked; every other row is compared with these
two, so no task ever sorts a whole group and no row is shuffled for each run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.hashing import uniform
from leadlens.operators.records import with_copy_numbers

TRAIN_SHARE = 0.7


def split_plan(rows: DataFrame, stratum: list[str], group: str = "gender",
               groups: tuple[str, str] = (FEMALE, MALE),
               train: float = TRAIN_SHARE) -> DataFrame:
    """Per stratum: group sizes ``size_a``, ``size_b``, and ``n``, ``n_train``, ``n_test``.

    Only strata where both parts are non-empty are returned.
    """
    g = F.col(group)
    counts = rows.groupBy(*stratum).agg(
        F.sum(F.when(g == groups[0], 1).otherwise(0)).cast("bigint").alias("size_a"),
        F.sum(F.when(g == groups[1], 1).otherwise(0)).cast("bigint").alias("size_b"))
    n = F.least("size_a", "size_b")
    plan = (counts.withColumn("n", n)
            .withColumn("n_train", F.bround(F.lit(float(train)) * F.col("n"), 0).cast("bigint"))
            .withColumn("n_test", F.col("n") - F.col("n_train")))
    return plan.where((F.col("n_train") > 0) & (F.col("n_test") > 0))


def split_sizes(plan: DataFrame, stratum: list[str], group: str = "gender",
                groups: tuple[str, str] = (FEMALE, MALE)) -> DataFrame:
    """Rows per (stratum, group, split) implied by a split plan."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(gv).alias(group), F.lit(s).alias("split"), F.col(c).alias("rows"))
        for gv in groups for s, c in (("train", "n_train"), ("test", "n_test"))]))
    return plan.select(*stratum, parts.alias("p")).select(*stratum, "p.*")


TRAIN, TEST, LEFT_OUT = 0, 1, 2
NEAR = 4  # buckets on each side of a cut's expected place that are counted one by one


def bucket_near(u: Column, size: Column, cuts: list[str]) -> Column:
    """The bucket of ``u`` (in [0, 1)) among about as many as the square root of ``size``; it never falls as ``u`` rises.

    As ``u`` is spread evenly, a cut lies within a few buckets of its share of ``size``.  Buckets
    further away count as one, so their number does not grow with the rows.  A cut that
    lies there all the same is found in the joined bucket.
    """
    buckets = F.ceil(F.sqrt(size))
    from_cut = [F.floor(u * buckets) - F.floor(F.col(c) / size * buckets) for c in cuts]
    return reduce(Column.__add__, [F.greatest(F.lit(-NEAR), F.least(F.lit(NEAR), d)) for d in from_cut])


def cuts_passed(rows: DataFrame, keys: list[str], size: Column, runs: int, u: Callable[[Column], Column],
                order: list[str], cuts: list[str]) -> DataFrame:
    """``rows`` with ``_passed``: for each run 0..runs-1, how many of ``cuts`` lie before the row's place.

    Places count from 1 within ``keys``, by ``u(run)`` (in [0, 1)) and then ``order``; ``cuts`` are columns
    with one value for all rows of a group.  Rows are only counted per bucket of ``u``, and those of the
    bucket that holds a cut are ranked to find the row at the cut.  Every row is then compared with
    these few, so rows are not shuffled once for every run.
    ``size`` is about the number of rows of a group.
    """
    place = lambda run: F.struct(u(run).alias("_u"), *order)
    group = [*keys, "_run"]
    each = rows.withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))).withColumn("_u", u(F.col("_run"))) \
        .withColumn("_bucket", bucket_near(F.col("_u"), size, cuts))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (each.groupBy(*group, *cuts, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    held = [(F.col(c) > F.col("_before")) & (F.col(c) <= F.col("_before") + F.col("_rows")) for c in cuts]
    buckets = buckets.where(reduce(Column.__or__, held)).select(*group, "_bucket", "_before")
    within = Window.partitionBy(*group, "_bucket").orderBy("_u", *order)
    ranked = each.join(F.broadcast(buckets), [*group, "_bucket"]).withColumn("_rn", F.col("_before") + F.row_number().over(within))
    at = [F.max(F.when(F.col("_rn") == F.col(c), F.struct("_u", *order))).alias(f"_at{i}") for i, c in enumerate(cuts)]
    ends = ranked.groupBy(*group).agg(*at).groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct("_run", *[f"_at{i}" for i in range(len(cuts))]))).alias("_ends"))
    passed = F.transform("_ends", lambda e: reduce(Column.__add__, [
        (place(e["_run"]) > e[f"_at{i}"]).cast("tinyint") for i in range(len(cuts))]))
    return rows.join(F.broadcast(ends), keys).withColumn("_passed", passed).drop("_ends")


def matched_parts(rows: DataFrame, stratum: list[str], runs: int = 1, seed: int = 0,
                  group: str = "gender", groups: tuple[str, str] = (FEMALE, MALE),
                  train: float = TRAIN_SHARE) -> DataFrame:
    """Rows of matched strata with ``parts``: for each run, whether the row is in TRAIN, in TEST or LEFT_OUT.

    Repeated input rows are separate rows.
    """
    cols = rows.columns
    others = [c for c in cols if c not in stratum]
    plan = F.broadcast(split_plan(rows, stratum, group, groups, train))
    size = F.when(F.col(group) == groups[0], F.col("size_a")).otherwise(F.col("size_b"))
    keyed = (with_copy_numbers(rows.where(F.col(group).isin(*groups))).join(plan, stratum)
             .withColumn("_rk", F.xxhash64(*stratum, *others, "copy_no")))
    order = list(dict.fromkeys(["_rk", *others, "copy_no"]))
    return cuts_passed(keyed, list(dict.fromkeys([*stratum, group])), size, runs, lambda run: uniform(F.lit(seed), run, F.col("_rk")),
                       order, ["n_train", "n"]).select(*cols, F.col("_passed").alias("parts"))


def drawn_rows(parted: DataFrame) -> DataFrame:
    """The rows of :func:`matched_parts` once for every run that draws them, with ``run`` and ``split``."""
    others = [c for c in parted.columns if c != "parts"]
    return (parted.select(*others, F.posexplode("parts").alias("run", "_part")).where(F.col("_part") != LEFT_OUT)
            .select(*others, "run", F.when(F.col("_part") == TRAIN, "train").otherwise("test").alias("split")))


def matched_split(rows: DataFrame, stratum: list[str], runs: int = 1, seed: int = 0,
                  group: str = "gender", groups: tuple[str, str] = (FEMALE, MALE),
                  train: float = TRAIN_SHARE) -> DataFrame:
    """Rows drawn for each run 0..runs-1, with ``run`` and ``split`` ('train'/'test').

    Repeated input rows are separate rows.  Columns: the input columns, run,
    split.
    """
    return drawn_rows(matched_parts(rows, stratum, runs, seed, group, groups, train))


def dealt_labels(rows: DataFrame, within: list[str], times: int, seed: int = 0, label: str = "label") -> DataFrame:
    """``rows`` with ``labels`` in place of their label: first their own, then one for each of ``times`` deals.

    Labels are 0 or 1.  Each deal keeps how many rows of every group ``within`` have
    label 1; which do depends on a hash of the seed, the deal and the row.  Repeated rows
    are separate rows.
    """
    others = [c for c in rows.columns if c not in (*within, label)]
    sizes = rows.groupBy(*within).agg(F.count(F.lit(1)).alias("_size"), F.sum(label).alias("_ones"))
    # A row's own label must not decide its place, so copies are numbered without it.
    copies = rows.groupBy(*within, *others).agg(F.count(F.lit(1)).alias("_m"), F.sum(label).alias("_own"))
    numbered = (copies.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_m")))).drop("_m")
                .join(F.broadcast(sizes), within).withColumn("_cut", F.greatest("_ones", F.lit(1))))
    placed = cuts_passed(numbered, within, F.col("_size"), times, lambda deal: uniform(
        F.lit(seed), deal + 1, *within, *others, F.col("copy_no")), [*others, "copy_no"], ["_cut"])
    own = F.array((F.col("copy_no") <= F.col("_own")).cast("int"))
    dealt = F.transform("_passed", lambda passed: ((passed == 0) & (F.col("_ones") > 0)).cast("int"))
    return placed.select(*within, *others, F.concat(own, dealt).alias("labels"))


def permuted_labels(rows: DataFrame, within: list[str], times: int, seed: int = 0, label: str = "label") -> DataFrame:
    """``rows`` once as they are (``run`` 0) and ``times`` times with their labels dealt out anew (see :func:`dealt_labels`)."""
    return each_deal(dealt_labels(rows, within, times, seed, label), label)


def each_deal(dealt: DataFrame, label: str = "label") -> DataFrame:
    """The rows of :func:`dealt_labels` once for every ``run``, with the label they have in it."""
    return dealt.select(*[c for c in dealt.columns if c != "labels"], F.posexplode("labels").alias("run", label)).select(
        *[c for c in dealt.columns if c != "labels"], label, "run")


def split_overlap(drawn: DataFrame, id_col: str = "id", by: list[str] | None = None) -> DataFrame:
    """Per run (and ``by``): people drawn into both training and test rows.

    A person listed under two occupations is matched in each, so the same
    person can be trained on and tested on; this counts how often it happens.
    """
    by = by or []
    # a bit for each of 60 runs, so that a person's rows are combined before they are shuffled
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("run") % 60).cast("int"))
    per = drawn.groupBy(*by, id_col, F.floor(F.col("run") / 60).alias("_block")).agg(
        F.bit_or(F.when(F.col("split") == "train", bit).otherwise(0)).alias("_tr"),
        F.bit_or(F.when(F.col("split") == "test", bit).otherwise(0)).alias("_te"))
    runs = per.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(59))))
    has = lambda c: F.call_function("getbit", c, F.col("_bit"))
    runs = runs.where(has(F.col("_tr").bitwiseOR(F.col("_te"))) == 1)
    return runs.groupBy(*by, (F.col("_block") * 60 + F.col("_bit")).cast("int").alias("run")).agg(
        F.count(F.lit(1)).alias("people"),
        F.sum(has(F.col("_tr").bitwiseAND(F.col("_te")))).cast("bigint").alias("in_both"))
