"""Jobs that must not shuffle full texts more than once, and what they return."""

import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from leadlens.operators import records
from leadlens.plans import models
from leadlens.plans.build import Build


def shuffled(df):
    """The columns that each shuffle of a plan carries; ``first`` is a text kept once per key."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return [set(re.findall(r"(\w+)#", inputs)) for inputs in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)]


def test_document_terms_shuffle_overviews_once(spark):
    carried = shuffled(Build(spark, data_dir("sf0.01")).doc_terms_plan())
    assert len(carried) > 2 and sum(bool(c & {"overview", "first"}) for c in carried) == 1


def test_terms_stay_where_they_are_found(spark):
    assert not any("pos" in c for c in shuffled(Build(spark, data_dir("sf0.01")).term_rows_plan()))


def test_people_are_shuffled_once_for_all_their_terms(spark):
    carried = shuffled(Build(spark, data_dir("sf0.01")).term_counts_plan())
    assert carried and not any({"id", "term"} <= c for c in carried)


def test_people_are_shuffled_once_a_field(spark):
    carried = shuffled(models.field_term_counts(Build(spark, data_dir("sf0.01"))))
    assert carried and not any({"id", "term"} <= c for c in carried)


def test_a_term_counts_once_for_each_person(spark):
    b = Build(spark, data_dir("sf0.01"))
    # two leads of one person, the second stored twice, and one of another
    leads = [("Q1", 1, "law"), ("Q1", 2, "law"), ("Q1", 2, "law"), ("Q1", 2, "art"), ("Q2", 3, "law")]
    b.term_rows = lambda: spark.createDataFrame([(i, "F", key, key, "NOUN", t) for i, key, t in leads],
                                                "id string, gender string, okey1 long, okey2 int, pos string, term string")
    assert sorted(map(tuple, b.term_counts_plan().collect())) == [("F", "NOUN", "art", 1), ("F", "NOUN", "law", 2)]


def test_rows_of_repeated_draws_are_fitted_where_they_are(spark):
    parted = spark.createDataFrame([("law", [1], 1, [0, 2]), ("law", [], 0, [1, 0])], "field string, features array<int>, label int, parts array<tinyint>")
    counts = models.training_counts(parted, ["field"])
    assert not shuffled(counts) and [r.copies for r in counts.orderBy("label").collect()] == [[0, 1], [1, 0]]


@pytest.fixture
def rows(spark):
    """20,000 single rows, one row repeated 3,000 times and 500 rows repeated four times."""
    single = spark.range(20_000).select(F.concat(F.lit("a"), "id").alias("t"))
    many = spark.range(3_000).select(F.lit("b").alias("t"))
    some = spark.range(2_000).select(F.concat(F.lit("c"), F.col("id") % 500).alias("t"))
    return single.unionAll(many).unionAll(some)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_each_copy_is_sampled_on_its_own(rows, seed):
    def kept(df):
        return sorted(r.t for r in records.sample_rows(df, 0.1, seed).collect())
    got = kept(rows)
    assert got == kept(rows.repartition(13))
    for letter, n in (("a", 20_000), ("b", 3_000), ("c", 2_000)):
        found = sum(t[0] == letter for t in got)
        assert abs(found - 0.1 * n) < 5 * (0.09 * n) ** 0.5
    assert max(got.count(t) for t in got if t[0] != "b") <= 4
