"""The many-model logistic regression and the metrics, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.operators import model


def _newton(x, y, c=1.0):
    """Plain single-machine Newton on the same objective, for comparison."""
    n, d1 = x.shape
    w = np.zeros(d1)
    ridge = np.ones(d1)
    ridge[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = c * x.T @ (p - y) + ridge * w
        h = c * (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def _synthetic(seed, n, d):
    rng = np.random.default_rng(seed)
    true = rng.normal(0, 1.5, d)
    feats = [sorted(rng.choice(d, size=rng.integers(0, min(d, 4) + 1), replace=False).tolist())
             for _ in range(n)]
    z = np.array([true[f].sum() for f in feats]) - 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    return feats, y


def test_fit_matches_single_machine_newton(spark):
    data = {"a": _synthetic(1, 400, 6), "b": _synthetic(2, 250, 9)}
    dims = {"a": 6, "b": 9}
    rows = [(k, f, int(l)) for k, (fs, ys) in data.items() for f, l in zip(fs, ys)]
    df = spark.createDataFrame(rows, "key string, features array<int>, label int")
    fitted = model.fit_logistic(df, lambda k: dims[k])
    for k, (fs, ys) in data.items():
        x = np.zeros((len(fs), dims[k] + 1))
        x[:, -1] = 1
        for i, f in enumerate(fs):
            x[i, f] = 1
        want = _newton(x, ys)
        assert np.allclose(fitted[k], want, atol=1e-6)
        p = 1 / (1 + np.exp(-(x @ fitted[k])))
        grad = x.T @ (p - ys) + np.r_[fitted[k][:-1], 0]
        assert np.max(np.abs(grad)) < 1e-6


def test_fit_without_a_matrix_reaches_the_same_weights(spark, monkeypatch):
    data = {"a": _synthetic(1, 400, 6), "b": _synthetic(2, 250, 9)}
    rows = [(k, f, int(l)) for k, (fs, ys) in data.items() for f, l in zip(fs, ys)]
    df = spark.createDataFrame(rows, "key string, features array<int>, label int")
    newton = model.fit_logistic(df, {"a": 6, "b": 9}.get)
    monkeypatch.setattr(model, "DENSE_TERMS", 5)
    followed = model.fit_logistic(df, {"a": 6, "b": 9}.get)
    assert all(np.allclose(newton[k], followed[k], atol=1e-6) for k in data)


@pytest.mark.parametrize("dense_terms", [500, 5])
def test_draws_of_the_same_rows_reach_the_weights_of_their_own_fits(spark, monkeypatch, dense_terms):
    monkeypatch.setattr(model, "DENSE_TERMS", dense_terms)
    data, dims, draws = {"a": _synthetic(1, 400, 6), "b": _synthetic(2, 250, 9)}, {"a": 7, "b": 9}, 4
    copies = {k: np.random.default_rng(3).integers(0, 3, (len(ys), draws)) for k, (_, ys) in data.items()}
    rows = [(k, f, int(l), n.tolist()) for k, (fs, ys) in data.items() for f, l, n in zip(fs, ys, copies[k])]
    df = spark.createDataFrame(rows, "key string, features array<int>, label int, copies array<int>")
    fitted = model.fit_draws(df.repartition(3), dims)
    assert set(fitted) == {(k, i) for k in data for i in range(draws)}
    for (k, i), w in fitted.items():
        fs, ys = data[k]
        x = np.zeros((len(fs), dims[k] + 1))
        x[:, -1] = 1
        for row, f in enumerate(fs):
            x[row, f] = 1
        assert np.allclose(w, _newton(np.repeat(x, copies[k][:, i], axis=0), np.repeat(ys, copies[k][:, i])), atol=1e-6)
        assert k == "b" or w[6] == 0.0  # no row has this term


def test_twenty_thousand_terms_fit(spark):
    d = 20_000
    feats, y = _synthetic(4, 3000, d)
    rows = spark.createDataFrame([("k", f, int(l)) for f, l in zip(feats, y)], "key string, features array<int>, label int")
    w = model.fit_logistic(rows, lambda k: d)["k"]
    p = np.array([1 / (1 + np.exp(-(w[-1] + w[f].sum()))) for f in feats])
    grad = np.append(w[:-1], 0.0)
    for f, off in zip(feats, p - y):
        grad[f] += off
        grad[-1] += off
    assert len(w) == d + 1 and np.max(np.abs(grad)) < 1e-5


def test_a_failed_line_search_is_an_error():
    s = model._KeyState(dim=1, w=np.zeros(2))
    step = np.ones(2)
    with pytest.raises(RuntimeError, match="no step lowers"):
        for k in range(40):  # an objective that only ever rises
            model._advance(s, 1.0 + k, 5.0, 1.0, step, 1e-8)


def test_planted_terms_get_their_signs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(600):
        label = int(rng.random() < 0.5)
        f = [0] if label and rng.random() < 0.6 else []
        f += [1] if not label and rng.random() < 0.6 else []
        f += [2] if rng.random() < 0.5 else []
        rows.append(("k", sorted(f), label))
    df = spark.createDataFrame(rows, "key string, features array<int>, label int")
    w = model.fit_logistic(df, lambda k: 3)["k"]
    assert w[0] > 1 and w[1] < -1 and abs(w[2]) < 0.5


def test_auc_and_accuracy_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(-3, 4, 300).astype(float) / 4  # many ties
    labels = (rng.random(300) < 0.4).astype(int)
    df = spark.createDataFrame([(float(s), int(l), int(s > 0)) for s, l in zip(scores, labels)],
                               "score double, label int, prediction int")
    r = model.accuracy_auc(df).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert r.auc == pytest.approx(want, abs=1e-12)
    assert r.accuracy == pytest.approx(np.mean((scores > 0).astype(int) == labels))
    assert r.rows == 300 and r.positives == labels.sum()


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(0.5, 1, 1), (0.1, 1, 1)], "score double, label int, prediction int")
    assert model.accuracy_auc(df).first().auc is None


def test_confusion_is_zero_filled(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    got = {(r.actual, r.predicted): r["count"] for r in model.confusion(df).collect()}
    assert got == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_encode_positions(spark):
    vocab = model.vocabulary_index(spark.createDataFrame(
        [("b",), ("a",), ("C",), ("a",)], "term string"))
    rows = spark.createDataFrame([(["c", "b", "a", "b"],), ([],), (None,), (["C"],)],
                                 "words array<string>")
    got = [r.features for r in model.encode(rows, vocab, "words").collect()]
    # code-point order puts 'C' (0) before 'a' (1) and 'b' (2)
    assert got == [[1, 2], [], [], [0]]


def test_score_sums_present_weights(spark):
    weights = spark.createDataFrame([([0.5, -0.25, 1.0], 0.125)], "w array<double>, b double")
    rows = spark.createDataFrame([([0, 2],), ([],), ([1],)], "features array<int>")
    got = [round(r.score, 6) for r in model.score(rows, weights).collect()]
    assert got == [1.625, 0.125, -0.125]
    assert model.score(rows, weights).where(F.col("prediction") == 1).count() == 2
