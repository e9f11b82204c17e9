"""Logistic regression on all groups but one, for every group at once.

All models are fitted by Newton's method in the same passes: a pass gives the loss, its
slope and its curvature at every model's present coefficients, as sums over the rows. A
row counts for all models but that of its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.operators.sums import add_up, matrix

#: Newton steps at most, and the largest change of a coefficient that ends them.
STEPS, CHANGE = 100, 1e-9
#: Numbers held at a time per task: rows by models.
HELD = 2_000_000


def group_statistics(rows: DataFrame, cols: Sequence[str], group: str, label: str):
    """Per group, in order: name, rows by class, and for each column mean, squared deviations, least and greatest."""
    figures = [f(F.col(c).cast("double")) for c in cols for f in (F.avg, F.var_pop, F.min, F.max)]
    found = rows.groupBy(F.col(group).alias("group")).agg(
        F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1), *figures).orderBy("group").collect()
    counts = np.array([r[1:3] for r in found], float).reshape(-1, 2)
    own = np.array([r[3:] for r in found], float).reshape(len(found), len(cols), 4)
    own[:, :, 1] *= counts.sum(axis=1)[:, None]
    return [r[0] for r in found], counts, own


def pooled(counts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each column over several groups; a constant column gets 1."""
    n = counts.sum(axis=1)[:, None]
    mean = (n * own[:, :, 0]).sum(axis=0) / n.sum()
    deviation = np.sqrt((own[:, :, 1] + n * (own[:, :, 0] - mean) ** 2).sum(axis=0) / n.sum())
    return mean, np.where(own[:, :, 2].min(axis=0) == own[:, :, 3].max(axis=0), 1.0, deviation)


def fit_without_each(rows: DataFrame, cols: Sequence[str], group: str, label: str = S.LABEL, c: float = 1.0) -> DataFrame:
    """Coefficients of one model per group, learnt from the rows of all other groups.

    Each minimizes 0.5 |w|^2 + c * (class-balanced logistic loss) on columns scaled by the
    statistics of its own training rows; the intercept is free. Returned are ``group``,
    ``intercept`` and ``coefficients`` for unscaled columns. Groups without which a class
    would be missing have no model. Columns must not hold nulls.
    """
    names, counts, own = group_statistics(rows, cols, group, label)
    others = [np.arange(len(names)) != i for i in range(len(names))]
    fitted = [i for i, o in enumerate(others) if (counts[o].sum(axis=0) > 0).all()]
    schema = "group string, intercept double, coefficients array<double>"
    if not fitted:
        return rows.sparkSession.createDataFrame([], schema)
    center, spread = pooled(counts, own)
    size, models = len(cols) + 1, len(fitted)
    weights = np.empty((models, 2))  # by model and class
    views = np.zeros((models, size, size))  # from a model's own scale to the common one
    for m, i in enumerate(fitted):
        by_class = counts[others[i]].sum(axis=0)
        weights[m] = by_class.sum() / (2 * by_class)
        mean, deviation = pooled(counts[others[i]], own[others[i]])
        views[m] = np.diag([1.0, *(spread / deviation)])
        views[m, 0, 1:] = (center - mean) / deviation
    model_of = {names[i]: m for m, i in enumerate(fitted)}
    upper = np.triu_indices(size)

    def figures(by: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Loss, slope and curvature of every model at the coefficients ``by``, over some rows."""
        x = np.column_stack([np.ones(batch.num_rows), (matrix(batch, 2) - center) / spread])
        groups = batch.column(0).dictionary_encode()
        y = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        w = weights[:, y]
        own = np.array([model_of.get(g, -1) for g in [*groups.dictionary.to_pylist(), None]])
        unseen = own[groups.indices.fill_null(-1).to_numpy()]
        w[unseen[unseen >= 0], np.flatnonzero(unseen >= 0)] = 0
        margin = by @ x.T
        p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        log = np.maximum(margin, 0) - np.log(np.maximum(p, 1 - p))  # of 1 + exp(margin)
        loss = (w * (log - y * margin)).sum(axis=1)
        return np.column_stack([loss, (w * (p - y)) @ x, (w * p * (1 - p)) @ (x[:, upper[0]] * x[:, upper[1]])]).ravel()

    data = rows.select(F.col(group).alias("group"), F.col(label).cast("int").alias("label"), *cols)
    penalty = np.diag([0.0] + [1.0] * len(cols))
    at, last, lowest = np.zeros((models, size)), np.zeros((models, size)), np.full(models, np.inf)
    for _ in range(STEPS):
        by = np.einsum("mij,mj->mi", views, at)
        width = 1 + size + len(upper[0])
        found = c * add_up(data, models * width, lambda batch, by=by: figures(by, batch), max(1, HELD // models)).reshape(models, width)
        curvature = np.zeros((models, size, size))
        curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = found[:, 1 + size:]
        following = at.copy()
        for m in range(models):
            loss = found[m, 0] + 0.5 * at[m] @ penalty @ at[m]
            if loss > lowest[m] * (1 + 1e-12):  # stepped too far: go half the way back
                following[m] = (at[m] + last[m]) / 2
                continue
            slope = views[m].T @ found[m, 1:1 + size] + penalty @ at[m]
            following[m] = at[m] - np.linalg.solve(views[m].T @ curvature[m] @ views[m] + penalty, slope)
            last[m], lowest[m] = at[m], loss
        change, at = np.abs(following - at).max(), following
        if change <= CHANGE:
            break
    else:
        raise RuntimeError(f"the fits did not settle in {STEPS} steps")
    by = np.einsum("mij,mj->mi", views, at)
    slopes = by[:, 1:] / spread
    return rows.sparkSession.createDataFrame(
        [(names[i], float(by[m, 0] - slopes[m] @ center), slopes[m].tolist()) for m, i in enumerate(fitted)], schema)


def score_unseen(rows: DataFrame, models: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """Add ``score``, the probability by the model that never saw the row's group; rows without one are left out."""
    known = F.broadcast(models.withColumnRenamed("group", group))  # one row per group
    terms = F.zip_with(F.array(*[F.col(c).cast("double") for c in cols]), "coefficients", lambda x, w: x * w)
    margin = F.aggregate(terms, F.col("intercept"), lambda total, t: total + t)
    return rows.join(known, group).withColumn("score", 1 / (1 + F.exp(-margin))).drop("intercept", "coefficients")
