"""Jobs whose values depend on random draws or approximation: checked by their properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from leadlens.operators import model
from leadlens.plans import describe, models, study
from leadlens.plans.build import Build

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def split_totals(spark):
    sizes = models.split_sizes(spark, data_dir(ROOT)).collect()
    return (sum(r.rows for r in sizes if r.split == "train"),
            sum(r.rows for r in sizes if r.split == "test"))


def _check_runs(rows, n_train, n_test, runs=50):
    assert sorted(r.run for r in rows) == list(range(runs))
    assert {(r.n_train, r.n_test) for r in rows} == {(n_train, n_test)}
    assert all(0 <= r.accuracy <= 1 and 0 <= r.auc <= 1 for r in rows)


def test_adjective_model(spark, split_totals):
    rows = models.adjective_bias_model(spark, data_dir(ROOT)).collect()
    _check_runs(rows, *split_totals)
    assert np.mean([r.accuracy for r in rows]) > 0.5


def test_mixed_model(spark, split_totals):
    rows = models.mixed_bias_model(spark, data_dir(ROOT)).collect()
    _check_runs(rows, *split_totals)
    assert np.mean([r.accuracy for r in rows]) > 0.5


def test_field_model_sizes_follow_the_split_rules(spark):
    root = data_dir(ROOT)
    rows = models.field_bias_model(spark, root).collect()
    fields = describe.assign_fields(spark, root).select("occupation", "field").distinct()
    sizes = models.split_sizes(spark, root).join(fields, "occupation")
    want = {}
    for r in sizes.collect():
        if r.field != "other":
            t = want.setdefault(r.field, [0, 0])
            t[0 if r.split == "train" else 1] += r.rows
    for field, (tr, te) in want.items():
        _check_runs([r for r in rows if r.field == field], tr, te)
    assert {r.field for r in rows} == set(want)


def test_fit_is_at_the_optimum(spark):
    b = Build(spark, data_dir(ROOT))
    res = models.holdout_runs(b, "adjectives", runs=1)
    coef = {r.term: r.coefficient for r in res["coefficients"].collect()}
    vocab = sorted(r.term for r in b.read("vocab_adjectives").collect())
    w = np.array([coef[t] for t in vocab] + [coef[model.INTERCEPT]])
    train = b.read("split_adjectives_1_0").where(F.col("split") == "train")
    x, y = [], []
    for r in train.select("features", "label").collect():
        row = np.zeros(len(vocab) + 1)
        row[r.features] = 1
        row[-1] = 1
        x.append(row)
        y.append(r.label)
    x, y = np.array(x), np.array(y)
    p = 1 / (1 + np.exp(-(x @ w)))
    grad = x.T @ (p - y) + np.r_[w[:-1], 0]
    start = np.max(np.abs(x.T @ (0.5 - y)))
    assert np.max(np.abs(grad)) <= 1e-4 * max(1.0, start)


def test_box_stats_match_numpy(spark):
    root = data_dir(ROOT)
    runs = models.field_bias_model(spark, root).collect()
    stats = {(r.field, r.metric): r for r in models.metric_box_stats(spark, root).collect()}
    for (field, metric), s in stats.items():
        v = np.array([getattr(r, metric) for r in runs if r.field == field])
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        assert (s.q1, s.median, s.q3) == pytest.approx((q1, med, q3))
        assert (s.lower_whisker, s.upper_whisker) == pytest.approx((inside.min(), inside.max()))
        assert s.outliers == int(((v < inside.min()) | (v > inside.max())).sum())


def test_study_resumes(spark):
    root = data_dir(ROOT)
    first = sorted(map(tuple, study.run_study(spark, root, name="study-test").collect()))
    again = sorted(map(tuple, study.run_study(spark, root, name="study-test").collect()))
    assert first == again
    by = {(r[0], r[1]): r for r in first}
    assert all(r[2] == 50 for r in first)
    assert by[("adjectives", "all")][3] > 0.5 and by[("mixed", "all")][3] > 0.5


def test_approx_occupation_counts(spark):
    root = data_dir(ROOT)
    exact = {r.occupation: r.people for r in describe.occupation_counts(spark, root).collect()}
    approx = {r.occupation: r.people for r in
              describe.approx_occupation_counts(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert approx[k] == v if v <= 100 else abs(approx[k] - v) <= 0.05 * v


def test_approx_density_quantiles(spark):
    root = data_dir(ROOT)
    dens = describe._density_pct(spark, root).collect()
    for r in describe.approx_density_quantiles(spark, root).collect():
        v = np.sort([d.pct for d in dens if d.gender == r.gender])
        n = len(v)
        assert r.rows == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            pos = np.flatnonzero(np.isclose(v, q, rtol=0, atol=1e-12)) + 1
            assert pos.size and np.min(np.abs(pos - math.ceil(p * n))) <= 0.01 * n + 1


def test_one_stratum_per_person_removes_overlap(spark):
    b = Build(spark, data_dir(ROOT))
    rows = b.model_rows(one_per_person=True)
    assert rows.count() == rows.select("id").distinct().count()
    assert rows.select("id").distinct().count() == b.model_rows().select("id").distinct().count()
    res = models.holdout_runs(b, "adjectives", runs=3, one_per_person=True)
    drawn = b.read("split_adjectives_3_0_first")
    both = drawn.groupBy("run", "id").agg(F.countDistinct("split").alias("s"))
    assert both.where(F.col("s") > 1).count() == 0
    assert res["runs"].count() == 3


def test_presence_in_distinct_people(spark):
    root = data_dir(ROOT)
    rows = {r.term: r for r in models.term_presence(spark, root).collect()}
    people = {r.term: r for r in models.term_presence(spark, root, distinct_people=True).collect()}
    assert set(people) <= set(rows)
    assert all(people[t].count_female <= rows[t].count_female for t in people)


def test_studies_of_other_sizes_do_not_share_answers(spark):
    root = data_dir("sf0.001")
    one = study.run_study(spark, root, runs=1, name="study-sizes").collect()
    two = study.run_study(spark, root, runs=2, name="study-sizes").collect()
    assert {r.runs for r in one} == {1} and {r.runs for r in two} == {2}


def test_cooccurrence_of_many_terms(spark):
    rows = models.term_jaccard(spark, data_dir("sf0.01"), k=40).collect()
    terms = {r.term_a for r in rows}
    assert len(terms) > 62 and len(rows) == 2 * len(terms) ** 2
    assert all(r.jaccard == 0 for r in rows if r.term_a == r.term_b)


def test_unfinished_fit_is_an_error(spark):
    rows = spark.createDataFrame([("m", [0], 1), ("m", [], 0), ("m", [0], 0)] * 20, "key string, features array<int>, label int")
    with pytest.raises(RuntimeError, match="did not converge"):
        model.fit_logistic(rows, lambda key: 1, max_iter=1)
