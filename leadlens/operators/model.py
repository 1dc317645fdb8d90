"""Binary bag-of-words features, a many-model logistic regression, and scoring.

Fitting.  The objective of each model is
    1/2 * sum_j w_j^2 + C * sum_rows log(1 + exp(-y * (b + sum_j w_j x_j)))
with y = +1/-1 for label 1/0 and an unpenalised intercept b.  Many models
(one per run, or per field and run) are fitted together by Newton's method
with a backtracking line search.  In each iteration every task sums, per
model, the gradient and Hessian of its rows (dense (d+1)^2, d <= a few
hundred vocabulary terms); a shuffle brings the partial sums of a model
together, a grouped task solves the Newton system, and only the step of
length d+1 per model reaches the driver.  Rows are spread over tasks by
(model, salt), so no task has to hold a whole model's rows.

Models of more than ``DENSE_TERMS`` terms are fitted by L-BFGS instead: tasks sum
gradients only, and each step follows from the last few changes of the gradient.
It reaches the same weights in more, lighter iterations without any matrix.

Repeated draws of the same rows are fitted by :func:`fit_draws`, which never moves the rows.
Their models differ little in curvature, so tasks send one matrix for all draws of a group,
twice in a fit, and otherwise gradients; L-BFGS makes up for the difference.

Scoring and metrics are plain Spark expressions and aggregations.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import FEMALE
from leadlens.functions.hashing import stand_in_weight
from leadlens.session import checkpointed, spread

log = logging.getLogger("leadlens")

INTERCEPT = "(intercept)"
ROWS_PER_TASK = 500_000
ROWS_AT_ONCE = 1000  # rows of repeated draws that a task lays out as a matrix at a time
SCORE_RANGES = 1024
DENSE_TERMS = 500
REMEMBERED = 10  # changes of the gradient that an L-BFGS step follows from
GRID = 2.0 ** -26
CURVED = (0, 3)  # iterations of repeated draws in which their shared curvature is taken: at the start and near the end


# -- features ---------------------------------------------------------------
def vocabulary_index(terms: DataFrame, keys: list[str] | None = None,
                     term: str = "term") -> DataFrame:
    """(keys..., term, idx): terms numbered from 0 in ascending code-point order per key."""
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy(F.col(term))
    return terms.select(*keys, term).distinct().withColumn(
        "idx", (F.row_number().over(w) - 1).cast("int"))


def encode(rows: DataFrame, vocab: DataFrame, words: str, keys: list[str] | None = None,
           out: str = "features") -> DataFrame:
    """Add ``out``: ascending vocabulary positions of the terms present in ``words``.

    Presence only, each position at most once; rows without a vocabulary
    term keep [].  The vocabulary (bounded by construction: top-k terms per
    group) reaches each task as one map per key.
    """
    keys = keys or []
    maps = vocab.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "idx"))).alias("_vmap"))
    if keys:
        joined = rows.join(F.broadcast(maps), keys)
        vmap = F.col("_vmap")
    else:
        joined = rows.withColumn("_vmap", maps.select("_vmap").scalar())
        vmap = F.col("_vmap")
    found = F.filter(F.transform(F.coalesce(F.col(words), F.array().cast("array<string>")),
                                 lambda t: F.try_element_at(vmap, t)),
                     lambda x: x.isNotNull())
    return joined.withColumn(out, F.array_sort(F.array_distinct(found))).drop("_vmap")


def female_label(gender: str = "gender") -> F.Column:
    return F.when(F.col(gender) == FEMALE, 1).otherwise(0).cast("int")


# -- fitting ----------------------------------------------------------------
@dataclass
class _KeyState:
    dim: int
    w: np.ndarray
    w_acc: np.ndarray | None = None
    obj_acc: float = math.inf
    step_acc: np.ndarray | None = None
    gdot_acc: float = 0.0
    t: float = 1.0
    g0: float | None = None
    gnorm: float = math.inf
    done: bool = False
    grad_acc: np.ndarray | None = None
    changes: list = field(default_factory=list)


def _partials(weights: dict[str, np.ndarray], c: float):
    def run(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for key, g in pdf.groupby("key", sort=False):
                w = weights[key]
                d1 = len(w)
                n = len(g)
                x = np.zeros((n, d1))
                x[:, d1 - 1] = 1.0
                lens = g["f"].map(len).to_numpy()
                if lens.sum():
                    x[np.repeat(np.arange(n), lens), np.concatenate(g["f"].to_numpy())] = 1.0
                y, copies = g["y"].to_numpy().astype(float), c * g["n"].to_numpy()
                z = x @ w
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                loss = float(copies @ np.logaddexp(0.0, -(2.0 * y - 1.0) * z))
                grad = x.T @ (copies * (p - y))
                hess = (x * (copies * p * (1.0 - p))[:, None]).T @ x
                if key in acc:
                    a = acc[key]
                    a[0] += grad
                    a[1] += hess
                    a[2] += loss
                else:
                    acc[key] = [grad, hess, loss]
        if acc:
            yield pd.DataFrame({
                "key": list(acc.keys()),
                "grad": [a[0].tolist() for a in acc.values()],
                "hess": [a[1][np.triu_indices(len(a[1]))].tolist() for a in acc.values()],
                "loss": [a[2] for a in acc.values()]})
    return run


def _newton(weights: dict[str, np.ndarray]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["key"].iloc[0]
        w = weights[key]
        d1 = len(w)
        grad = np.sum(np.stack([np.asarray(g) for g in pdf["grad"]]), axis=0)
        hess = np.zeros((d1, d1))
        for upper in pdf["hess"]:  # a Hessian is symmetric, so half of it was sent
            hess[np.triu_indices(d1)] += upper
        hess += np.triu(hess, 1).T
        ridge = np.ones(d1)
        ridge[-1] = 0.0
        grad = grad + ridge * w
        hess = hess + np.diag(ridge)
        hess[-1, -1] += 1e-12
        obj = float(pdf["loss"].sum()) + 0.5 * float(np.sum((ridge * w) ** 2))
        step = np.linalg.solve(hess, grad)
        return pd.DataFrame({"key": [key], "obj": [obj], "gnorm": [float(np.max(np.abs(grad)))],
                             "gdot": [float(grad @ step)], "step": [step.tolist()]})
    return run


def _gradients(weights: dict[str, np.ndarray], c: float):
    """Per model, the gradient and loss of a task's rows, from the present terms alone."""
    def run(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for key, g in pdf.groupby("key", sort=False):
                w = weights[key]
                lens = g["f"].map(len).to_numpy()
                row = np.repeat(np.arange(len(g)), lens)
                terms = np.concatenate([*g["f"], np.empty(0)]).astype(np.int64)
                y, copies = g["y"].to_numpy().astype(float), c * g["n"].to_numpy()
                z = w[-1] + np.bincount(row, w[terms], len(g))
                off = copies * (0.5 * (1.0 + np.tanh(0.5 * z)) - y)
                grad = np.append(np.bincount(terms, off[row], len(w) - 1), off.sum())
                sums = acc.setdefault(key, [np.zeros(len(w)), 0.0])
                sums[0] += grad
                sums[1] += float(copies @ np.logaddexp(0.0, -(2.0 * y - 1.0) * z))
        if acc:
            yield pd.DataFrame({"key": list(acc), "grad": [a[0].tolist() for a in acc.values()], "loss": [a[1] for a in acc.values()]})
    return run


def _summed(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(pdf["grad"].iloc[0]))
    for g in pdf["grad"]:
        total += g
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "grad": [total.tolist()], "loss": [float(pdf["loss"].sum())]})


def _follow_gradient(s: _KeyState, grad: np.ndarray, loss: float, tol: float, inverse: np.ndarray | None = None) -> None:
    """One L-BFGS step of a model whose rows have this gradient and loss at ``s.w``.

    ``inverse`` is that of a matrix near the model's Hessian, if one is known.
    """
    unseen = (grad == 0.0) & (s.w == 0.0)  # terms of no row must keep the weight 0 exactly, or equal scores would differ
    ridge = np.append(s.w[:-1], 0.0)
    grad = grad + ridge
    changes = s.changes
    if s.w_acc is not None:
        moved, turned = s.w - s.w_acc, grad - s.grad_acc
        if moved @ turned > 1e-14 * (turned @ turned):
            changes = [*changes, (moved, turned)][-REMEMBERED:]
    step, shares = grad.copy(), []
    for moved, turned in reversed(changes):
        shares.append(moved @ step / (moved @ turned))
        step -= shares[-1] * turned
    if inverse is not None:
        step = np.where(unseen, 0.0, np.einsum("ij,j->i", inverse, step))
    else:
        step *= changes[-1][0] @ changes[-1][1] / (changes[-1][1] @ changes[-1][1]) if changes else 1.0 / max(1.0, float(np.linalg.norm(grad)))
    for moved, turned in changes:
        step += (shares.pop() - turned @ step / (moved @ turned)) * moved
    tried = s.w
    _advance(s, loss + 0.5 * float(ridge @ ridge), float(np.max(np.abs(grad))), float(grad @ step), step, tol)
    if np.array_equal(s.w_acc, tried):
        s.grad_acc, s.changes = grad, changes


def _counted(rows: DataFrame, key: str, features: str, label: str, cut_lineage: bool) -> DataFrame:
    """Stored rows (key, f, y, n), each distinct one once with its count ``n``, spread by model."""
    data = rows.select(F.col(key).cast("string").alias("key"), F.col(features).alias("f"),
                       F.col(label).cast("int").alias("y")).groupBy("key", "f", "y").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["key"]: r["n"] for r in data.groupBy("key").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    salts = max(1, math.ceil(max(sizes.values(), default=1) / ROWS_PER_TASK))
    parts = max(1, math.ceil(sum(sizes.values()) / ROWS_PER_TASK),
                min(len(sizes) * salts, 2 * rows.sparkSession.sparkContext.defaultParallelism))
    salt = F.pmod(F.xxhash64("key", "f", "y"), F.lit(salts)) if salts > 1 else F.lit(0)
    data = data.repartition(parts, "key", salt)
    return checkpointed(data) if cut_lineage else data.persist(StorageLevel.MEMORY_AND_DISK)


def fit_logistic(rows: DataFrame, dims: Callable[[str], int], c: float = 1.0, key: str = "key",
                 features: str = "features", label: str = "label", max_iter: int | None = None,
                 tol: float = 1e-8, cut_lineage: bool = True) -> dict[str, np.ndarray]:
    """Fit one L2 logistic regression per ``key``; returns key -> [w_0..w_{d-1}, b].

    ``dims(key)`` is the vocabulary size of that model.  Convergence: the
    largest gradient component is at most ``tol`` times that at zero weights
    (and at least 1).

    Rows with equal features and label are counted once and weighted, so frequent
    feature sets do not gather in one task.  A fit that has not converged after
    ``max_iter`` iterations (60 by default, 1,000 for more than ``DENSE_TERMS`` terms), or
    whose line search fails away from the optimum, raises ``RuntimeError``.

    The rows are read once per iteration.  With ``cut_lineage`` they are first
    checkpointed to the shared folder; callers whose rows come straight from
    a written table pass ``False`` and the rows are only persisted, since a
    lost partition is then re-read from that table.
    """
    data = _counted(rows, key, features, label, cut_lineage)
    keys = [r["key"] for r in data.select("key").distinct().collect()]
    state = {k: _KeyState(dim=dims(k), w=np.zeros(dims(k) + 1)) for k in keys}
    dense = max((x.dim for x in state.values()), default=0) <= DENSE_TERMS
    max_iter = max_iter or (60 if dense else 1000)
    for it in range(max_iter):
        live = {k: s.w for k, s in state.items() if not s.done}
        if not live:
            break
        started = time.perf_counter()
        rows_left = data.where(F.col("key").isin(list(live)))
        if dense:
            part = rows_left.mapInPandas(_partials(live, c), "key string, grad array<double>, hess array<double>, loss double")
            steps = part.groupBy("key").applyInPandas(
                _newton(live), "key string, obj double, gnorm double, gdot double, step array<double>")
            for r in steps.collect():
                _advance(state[r["key"]], r["obj"], r["gnorm"], r["gdot"], np.asarray(r["step"]), tol)
        else:
            sums = "key string, grad array<double>, loss double"
            for r in rows_left.mapInPandas(_gradients(live, c), sums).groupBy("key").applyInPandas(_summed, sums).collect():
                _follow_gradient(state[r["key"]], np.asarray(r["grad"]), r["loss"], tol)
        log.info("iteration %d: %d models in %.2fs", it, len(live), time.perf_counter() - started)
    if not cut_lineage:
        data.unpersist()
    return _finished(state, max_iter)


def _finished(state: dict, max_iter: int) -> dict:
    """The weights of every model; an error if one has not converged."""
    open_models = [s for s in state.values() if not s.done]
    if open_models:
        raise RuntimeError(f"{len(open_models)} of {len(state)} models did not converge in {max_iter} iterations; "
                           f"largest gradient {max(s.gnorm for s in open_models):.3g}")
    return {k: (s.w_acc if s.w_acc is not None else s.w) for k, s in state.items()}


def _draw_sums(weights: dict[str, tuple[list[int], np.ndarray]], c: float, curved: bool):
    """Per group, the gradients and losses of its draws over a task's rows and, if ``curved``, their mean Hessian."""
    def run(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for key, group in pdf.groupby("key", sort=False):
                if key not in weights:
                    continue
                runs, w = weights[key]
                sums = acc.setdefault(key, [np.zeros(w.shape), np.zeros(len(w)), np.zeros((w.shape[1],) * 2 if curved else (0, 0))])
                for start in range(0, len(group), ROWS_AT_ONCE):
                    g = group.iloc[start:start + ROWS_AT_ONCE]
                    present, at = np.unique(np.concatenate([*g["f"], [w.shape[1] - 1]]).astype(np.int64), return_inverse=True)
                    x = np.zeros((len(g), len(present)))  # only terms that these rows have, and the intercept
                    x[np.repeat(np.arange(len(g)), g["f"].map(len)), at[:-1]] = 1.0
                    x[:, -1] = 1.0
                    y, copies = g["y"].to_numpy(float)[:, None], c * np.stack(g["n"].to_numpy())[:, runs]
                    z = x @ w[:, present].T
                    p = 0.5 * (1.0 + np.tanh(0.5 * z))
                    sums[0][:, present] += (copies * (p - y)).T @ x
                    sums[1] += (copies * np.logaddexp(0.0, -(2.0 * y - 1.0) * z)).sum(axis=0)
                    if curved:
                        sums[2][np.ix_(present, present)] += (x * (copies * p * (1.0 - p)).mean(axis=1)[:, None]).T @ x
        if acc:
            yield pd.DataFrame({"key": list(acc), "grad": [a[0].ravel() for a in acc.values()], "loss": [a[1] for a in acc.values()],
                                "hess": [a[2][np.triu_indices(len(a[2]))] for a in acc.values()]})
    return run


def _draw_totals():
    """Add up what tasks found for a group; ``hess`` becomes the inverse of the group's Hessian with its penalty."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        total = {name: np.sum(np.stack(pdf[name].to_numpy()), axis=0) for name in ("grad", "loss", "hess")}
        if len(total["hess"]):
            size = math.isqrt(2 * len(total["hess"]))
            hess = np.zeros((size, size))
            hess[np.triu_indices(size)] = total["hess"]
            hess += np.triu(hess, 1).T
            total["hess"] = np.linalg.inv(hess + np.diag(np.append(np.ones(size - 1), 1e-12))).ravel()
        return pd.DataFrame({"key": [pdf["key"].iloc[0]]} | {name: [value] for name, value in total.items()})
    return run


def fit_draws(rows: DataFrame, dims: dict[str, int], c: float = 1.0, max_iter: int = 1000,
              tol: float = 1e-11) -> dict[tuple[str, int], np.ndarray]:
    """Fit a model to every draw of each group's rows; returns (key, draw) -> [w_0..w_{d-1}, b].

    ``rows`` has ``key`` (the group), ``features``, ``label`` and ``copies``: how often each draw has the
    row.  ``dims`` holds the vocabulary size of each group.  The objective and the rule of
    convergence are those of :func:`fit_logistic`.  Weights are rounded to multiples of ``GRID``, far
    above their error, so that scores that should be equal, or 0, are so exactly.
    """
    data = spread(rows.select("key", F.col("features").alias("f"), F.col("label").cast("int").alias("y"), F.col("copies").alias("n"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    draws = {r["key"]: r["draws"] for r in data.groupBy("key").agg(F.max(F.size("n")).alias("draws")).collect()}
    state = {(k, i): _KeyState(dim=dims[k], w=np.zeros(dims[k] + 1)) for k, n in draws.items() for i in range(n)}
    dense = max((s.dim for s in state.values()), default=0) <= DENSE_TERMS
    sums = "key string, grad array<double>, loss array<double>, hess array<double>"
    inverse: dict[str, np.ndarray] = {}
    for it in range(max_iter):
        runs = {k: live for k, n in draws.items() if (live := [i for i in range(n) if not state[k, i].done])}
        if not runs:
            break
        started = time.perf_counter()
        weights = {k: (live, np.stack([state[k, i].w for i in live])) for k, live in runs.items()}
        part = data.mapInPandas(_draw_sums(weights, c, dense and it in CURVED), sums)
        for r in part.groupBy("key").applyInPandas(_draw_totals(), sums).collect():
            k = r["key"]
            if dense and it in CURVED:
                inverse[k] = np.reshape(r["hess"], (dims[k] + 1, dims[k] + 1))
            for i, grad, loss in zip(runs[k], np.reshape(r["grad"], (len(runs[k]), -1)), r["loss"]):
                _follow_gradient(state[k, i], grad, loss, tol, inverse.get(k))
        log.info("iteration %d: %d models in %.2fs", it, sum(map(len, runs.values())), time.perf_counter() - started)
    data.unpersist()
    return {k: np.round(w / GRID) * GRID for k, w in _finished(state, max_iter).items()}


def _advance(s: _KeyState, obj: float, gnorm: float, gdot: float, step: np.ndarray,
             tol: float) -> None:
    """Accept or backtrack one model's Newton step (Armijo rule on the objective).

    Near the optimum the objective changes by less than its rounding error,
    so a decrease within that noise counts as no increase, and a model stops
    when its gradient is small relative to the start or its step vanishes.
    """
    if s.g0 is None:
        s.g0 = max(1.0, gnorm)
    noise = 1e-12 * max(1.0, abs(s.obj_acc)) if s.w_acc is not None else 0.0
    armijo = s.w_acc is None or obj <= s.obj_acc - 1e-4 * s.t * s.gdot_acc + noise
    if armijo:
        s.w_acc, s.obj_acc, s.step_acc, s.gdot_acc, s.t = s.w.copy(), obj, step, gdot, 1.0
        s.gnorm = gnorm
        small_step = float(np.max(np.abs(step), initial=0.0)) <= 1e-12 * max(
            1.0, float(np.max(np.abs(s.w_acc), initial=0.0)))
        if gnorm <= tol * s.g0 or small_step:
            s.done = True
            return
        s.w = s.w_acc - step
    else:
        s.t *= 0.5
        if s.t < 1e-6:
            if s.gnorm > 1e-5 * s.g0:
                raise RuntimeError(f"no step lowers a model's objective, although its gradient is {s.gnorm:.3g}")
            s.done = True
            return
        s.w = s.w_acc - s.t * s.step_acc


# -- scoring and metrics ----------------------------------------------------
def score(rows: DataFrame, weights: DataFrame, keys: list[str] | None = None,
          features: str = "features") -> DataFrame:
    """Add score = b + sum of w over present features, probability and prediction.

    ``weights`` holds (keys..., w, b), one row per model (bounded: models x
    vocabulary), and is broadcast.
    """
    keys = keys or []
    if keys:
        joined = rows.join(F.broadcast(weights), keys)
        w, b = F.col("w"), F.col("b")
    else:
        joined = (rows.withColumn("w", weights.select("w").scalar())
                  .withColumn("b", weights.select("b").scalar()))
        w, b = F.col("w"), F.col("b")
    total = F.aggregate(F.col(features), b.cast("double"),
                        lambda acc, i: acc + F.element_at(w, i + 1))
    out = joined.withColumn("score", total)
    out = out.withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("score"))))
    out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return out.drop(*[c for c in ("w", "b") if c in out.columns and c not in rows.columns])


def stand_in_weights(vocab: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """A fixed linear model over an indexed vocabulary: w from the term hash, b = 0."""
    keys = keys or []
    wt = vocab.withColumn("weight", stand_in_weight("term"))
    return wt.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "weight"))),
                    lambda s: s["weight"]).alias("w"), F.lit(0.0).alias("b"))


def accuracy_auc(scored: DataFrame, keys: list[str] | None = None, label: str = "label",
                 score_col: str = "score") -> DataFrame:
    """Per key: rows, positives, accuracy and exact ROC area (ties count one half).

    Rows are first counted per distinct score.  Scores are ordered within
    ``SCORE_RANGES`` ranges, each of which starts from the count below it, so no
    task orders all of a model's scores.  AUC is null when a class is absent.
    """
    keys = keys or []
    y = F.col(label)
    per = scored.groupBy(*keys, score_col).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).alias("_neg"),
        F.sum(F.when(F.col("prediction") == y, 1).otherwise(0)).alias("_hit"))
    place = F.floor(SCORE_RANGES / (1.0 + F.exp(-F.col(score_col))))
    per = per.withColumn("_range", F.coalesce(place, F.lit(-1)))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per.groupBy(*keys, "_range").agg(F.sum("_neg").alias("_all")).select(
        *keys, "_range", F.coalesce(F.sum("_all").over(lower), F.lit(0)).alias("_start"))
    below = Window.partitionBy(*keys, "_range").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    per = per.join(ranges, [*keys, "_range"]).withColumn(
        "_neg_below", F.col("_start") + F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = per.groupBy(*keys).agg(
        F.sum(F.col("_pos") + F.col("_neg")).cast("bigint").alias("rows"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("_n"),
        F.sum("_hit").alias("_hits"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_u"))
    return agg.select(
        *keys, "rows", "positives",
        (F.col("_hits") / F.col("rows")).alias("accuracy"),
        F.when((F.col("positives") > 0) & (F.col("_n") > 0),
               F.col("_u") / (F.col("positives").cast("double") * F.col("_n"))).alias("auc"))


def confusion(scored: DataFrame, label: str = "label") -> DataFrame:
    """(actual, predicted, count) over {0,1} x {0,1}, zeros included."""
    counts = scored.groupBy(F.col(label).alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = counts.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                               "actual int, predicted int")
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def extremes(weights: DataFrame, k: int = 5, term: str = "term",
             weight: str = "weight") -> DataFrame:
    """(side, rank, term, weight): the k largest ('high') and k smallest ('low') weights."""
    from leadlens.operators.vocabulary import top_k
    high = top_k(weights.select(term, weight), k, [F.desc(weight), F.asc(term)]) \
        .withColumn("side", F.lit("high"))
    low = top_k(weights.select(term, weight), k, [F.asc(weight), F.asc(term)]) \
        .withColumn("side", F.lit("low"))
    return high.unionByName(low).select("side", F.col("rank").cast("int"), term, weight)
