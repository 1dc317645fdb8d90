"""Matched splits: sizes, exactness, multiplicity and independence from partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.functions.hashing import uniform
from leadlens.operators import matching
from leadlens.operators.records import with_copy_numbers

# Smaller group size -> (training, test) rows per group; None when skipped.
SIZES = {0: None, 1: None, 2: (1, 1), 3: (2, 1), 5: (4, 1), 10: (7, 3), 15: (10, 5),
         35: (24, 11), 45: (31, 14), 85: (59, 26)}


def _rows(spark, sizes, extra=3):
    rows = []
    for n in sizes:
        s = f"s{n}"
        rows += [(f"f{s}_{i}", FEMALE, s) for i in range(n)]
        rows += [(f"m{s}_{i}", MALE, s) for i in range(n + extra)]
    # repeated rows: one female and one male row appear twice in s10
    rows += [("fs10_0", FEMALE, "s10"), ("ms10_1", MALE, "s10")]
    return spark.createDataFrame(rows, "id string, gender string, occupation string")


def test_split_plan_sizes(spark):
    plan = matching.split_plan(_rows(spark, SIZES, extra=0), ["occupation"])
    got = {r.occupation: (r.n_train, r.n_test) for r in plan.collect()}
    for n, want in SIZES.items():
        if n == 10:
            want = (8, 3)  # the two repeats make 11 rows per gender
        assert got.get(f"s{n}") == want


@pytest.mark.parametrize("extra", [3, 400])
def test_draw_is_exact_and_within_input(spark, extra):
    rows = _rows(spark, SIZES, extra)
    drawn = matching.matched_split(rows, ["occupation"], runs=3, seed=7)
    plan = {r.occupation: (r.n_train, r.n_test)
            for r in matching.split_plan(rows, ["occupation"]).collect()}
    counts = Counter((r.run, r.occupation, r.gender, r.split) for r in drawn.collect())
    for run in range(3):
        for occ, (tr, te) in plan.items():
            for g in (FEMALE, MALE):
                assert counts[(run, occ, g, "train")] == tr
                assert counts[(run, occ, g, "test")] == te
    have = Counter((r.id, r.gender, r.occupation) for r in rows.collect())
    for run in range(3):
        used = Counter((r.id, r.gender, r.occupation) for r in drawn.where(F.col("run") == run)
                       .collect())
        assert all(used[k] <= have[k] for k in used)


def test_draw_ignores_partitioning(spark):
    rows = _rows(spark, SIZES)
    a = matching.matched_split(rows, ["occupation"], runs=2, seed=3)
    b = matching.matched_split(rows.repartition(7, "id"), ["occupation"], runs=2, seed=3)
    key = ["run", "id", "gender", "occupation", "split"]
    assert Counter(tuple(r) for r in a.select(*key).collect()) == \
        Counter(tuple(r) for r in b.select(*key).collect())


def test_runs_differ(spark):
    drawn = matching.matched_split(_rows(spark, {85: 0}), ["occupation"], runs=2, seed=1)
    sets = [set(r.id for r in drawn.where((F.col("run") == i) & (F.col("split") == "train"))
                .collect()) for i in range(2)]
    assert sets[0] != sets[1]


def test_parts_are_places_by_hash_and_come_once_for_all_runs(spark):
    rows = _rows(spark, [2, 10, 35, 85], extra=40)
    parted = matching.matched_parts(rows, ["occupation"], runs=4, seed=5)
    plan = {r.occupation: (r.n_train, r.n) for r in matching.split_plan(rows, ["occupation"]).collect()}
    keyed = with_copy_numbers(rows).withColumn("key", F.xxhash64("occupation", "id", "gender", "copy_no"))
    want = Counter()
    for run in range(4):
        groups = {}
        for r in keyed.withColumn("u", uniform(F.lit(5), F.lit(run), F.col("key"))).collect():
            groups.setdefault((r.occupation, r.gender), []).append((r.u, r.id))
        for (occupation, _), placed in groups.items():
            for place, (_, person) in enumerate(sorted(placed), 1):
                want[run, person, sum(place > cut for cut in plan[occupation])] += 1
    got = parted.collect()
    assert len(got) == rows.count()
    assert Counter((run, r.id, part) for r in got for run, part in enumerate(r.parts)) == want


def test_counts_of_a_draw_do_not_grow_with_its_rows(spark):
    for size in (10_000, 1_000_000):
        df = spark.range(size // 10).select((F.col("id") * 10 / size).alias("u"), F.lit(size).alias("size"),
                                            F.lit(size // 5).alias("first"), F.lit(size // 2).alias("second"))
        buckets = df.select("u", matching.bucket_near(F.col("u"), F.col("size"), ["first", "second"]).alias("bucket"))
        ends = buckets.groupBy("bucket").agg(F.min("u").alias("low"), F.max("u").alias("high")).orderBy("bucket").collect()
        assert len(ends) == 4 * matching.NEAR + 1
        assert all(a.high < b.low for a, b in zip(ends, ends[1:]))


def test_overlap_counts_people_in_both_parts_of_a_run(spark):
    rows = [(run, person, split) for run in (0, 59, 60, 130) for person, split in
            [("a", "train"), ("a", "test"), ("b", "train"), ("b", "train"), ("c", "test")][:run % 7 + 1]]
    drawn = spark.createDataFrame(rows, "run int, id string, split string")
    got = {r.run: (r.people, r.in_both) for r in matching.split_overlap(drawn).collect()}
    assert got == {0: (1, 0), 59: (2, 1), 60: (3, 1), 130: (3, 1)}
