"""Models on whole biographies, and the permutation test of the adjective model."""

import pytest
from conftest import assert_same, data_dir, duck, scales
from pyspark.sql import functions as F

from leadlens.operators import matching
from leadlens.plans import models, whole_biographies
from leadlens.plans.build import Build


@pytest.mark.parametrize("scale", scales())
def test_words_of_whole_biographies_match_sql(spark, scale):
    vocabulary = whole_biographies.body_vocabulary(Build(spark, data_dir(scale)))
    assert_same(vocabulary, scale, whole_biographies.BODY_VOCABULARY_SQL)


def test_model_is_matched_on_occupation_and_decade(spark):
    runs = whole_biographies.full_biography_bias_model(spark, data_dir("sf0.01"), runs=3).collect()
    want = duck("sf0.01").execute(whole_biographies.BODY_SPLIT_SIZES_SQL).fetchone()
    assert sorted(r.run for r in runs) == [0, 1, 2] and {(r.n_train, r.n_test) for r in runs} == {want}
    assert all(0 <= r.accuracy <= 1 and 0 <= r.auc <= 1 for r in runs)


def test_decade_is_read_from_the_first_birth_category(spark):
    texts = ["a [[Category:People]] [[Category:1954 births]] [[Category:1961 births]]", "born 1954", "[[Category:195 births]]", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(whole_biographies.birth_decade("t")).collect()] == ["195", None, None, None, None]


def test_permuted_labels_keep_their_numbers(spark):
    rows = [("ab"[i % 2], i // 4, int(i % 7 < 2)) for i in range(400)] + [("c", 1, 1)] * 30 + [("c", 1, 0)] * 10 + [("d", 1, 1)]
    df = spark.createDataFrame(rows, "part string, x int, label int")
    dealt = matching.permuted_labels(df, ["part"], 40, seed=3)
    sums = dealt.groupBy("run", "part").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()
    want = {(r.part, r.n, r.ones) for r in sums if r.run == 0}
    assert len(want) == 4 and len(sums) == 41 * 4 and {(r.part, r.n, r.ones) for r in sums} == want
    assert dealt.where("run = 0").drop("run").exceptAll(df).isEmpty()
    # over many deals every row has label 1 about as often, whatever its own label is
    means = dealt.where("run > 0 AND part < 'c'").join(df.withColumnRenamed("label", "own").distinct(), ["part", "x"]) \
        .groupBy("own").agg(F.avg("label").alias("mean")).collect()
    assert abs(means[0].mean - means[1].mean) < 0.05


def test_labels_are_dealt_on_one_row_for_all_deals(spark):
    rows = [("a", i // 2, i % 2) for i in range(60)] + [("none", i, 0) for i in range(5)] + [("all", 1, 1)] * 4
    dealt = matching.dealt_labels(spark.createDataFrame(rows, "part string, x int, label int"), ["part"], 9, seed=2).collect()
    assert sorted((r.part, r.x, r.labels[0]) for r in dealt) == sorted(rows)
    for part, ones in (("a", 30), ("none", 0), ("all", 4)):
        assert [sum(deal) for deal in zip(*(r.labels for r in dealt if r.part == part))] == [ones] * 10


def test_permuted_genders_are_predicted_by_chance_only(spark):
    r = models.bias_permutation_test(spark, data_dir("sf0.01")).first()
    sizes = models.adjective_bias_model(spark, data_dir("sf0.01"), runs=1).first()
    assert (r.permutations, r.n_train, r.n_test) == (100, sizes.n_train, sizes.n_test)
    assert abs(r.mean_permuted - 0.5) < 0.3 / r.n_test ** 0.5
    assert r.observed_accuracy > r.mean_permuted + 3 * r.std_permuted  # the made-up leads do differ by gender
    assert round(r.p_value * 101, 6) == 1


def test_nothing_matched_gives_no_row(spark, tmp_path):
    for table in ("person_index", "entity_pages", "article_pages", "word_tags", "subjectivity_lexicon", "neutral_nouns"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert models.bias_permutation_test(spark, str(tmp_path)).collect() == []
    assert whole_biographies.full_biography_bias_model(spark, str(tmp_path), runs=2).collect() == []
