"""Trainers: the stump against brute force, booster laws, forest save and load."""

from __future__ import annotations

import numpy as np
import pytest
from riskframe.plans import preparation as PR
from riskframe.plans import training as TRN


def brute_stump(x: np.ndarray, y: np.ndarray, names):
    g = 0.5 - y
    G, N = g.sum(), len(y)
    best = None
    for j, name in enumerate(names):
        vals = np.unique(x[:, j][~np.isnan(x[:, j])])
        for a, b in zip(vals, vals[1:]):
            t = (a + b) / 2
            left = x[:, j] <= t
            gl, nl = g[left].sum(), left.sum()
            gr, nr = G - gl, N - nl
            gain = gl ** 2 / (0.25 * nl + 1) + gr ** 2 / (0.25 * nr + 1) - G ** 2 / (0.25 * N + 1)
            if gain > 0 and (best is None or gain > best[0] + 1e-12):
                best = (gain, name, t, -gl / (0.25 * nl + 1), -gr / (0.25 * nr + 1), nl, nr)
    return best


def test_stump_matches_brute_force(spark, sf001):
    got = TRN.boosting_stump(spark, sf001).first()
    rows = PR.cleaned(spark, sf001).toPandas()
    from riskframe import schema as S

    want = brute_stump(rows[S.FEATURES].to_numpy(float), rows["label"].to_numpy(float), S.FEATURES)
    assert got["feature"] == want[1] and got["threshold"] == want[2]
    assert abs(got["gain"] - want[0]) < 1e-6
    assert abs(got["left_value"] - want[3]) < 1e-12 and got["left_rows"] == want[5]


def forest_rows(spark, n=3_000):
    rng = np.random.default_rng(5)
    x = rng.integers(-30, 30, (n, 4)) / 10
    y = (x[:, 0] * x[:, 1] + rng.normal(scale=0.3, size=n) > 0).astype(int)
    columns = [f"f{i}" for i in range(4)]
    rows = [(i, *map(float, r), int(t), 1.5 if t else 0.75) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, f"row_id long, {', '.join(f'{c} double' for c in columns)}, label int, weight double"), columns, x, y


def plain_booster(x, y, w, p):
    """Margins after exhaustive split search over all midpoint-free thresholds, without sampling."""
    margins = np.zeros(len(y))
    for _ in range(p.trees):
        q = 1 / (1 + np.exp(-margins))
        g, h = w * (q - y), w * q * (1 - q)

        def score(rows):
            return g[rows].sum() ** 2 / (h[rows].sum() + p.leaf_penalty)

        def grow(rows, depth):
            best = (p.min_gain, None)
            for f in range(x.shape[1] if depth < p.max_depth else 0):
                for t in np.unique(x[rows, f])[:-1]:
                    left, right = rows & (x[:, f] <= t), rows & (x[:, f] > t)
                    gain = score(left) + score(right) - score(rows)
                    if min(h[left].sum(), h[right].sum()) >= p.min_child_hessian and gain > best[0] + 1e-9:
                        best = (gain, (left, right))
            if best[1]:
                for side in best[1]:
                    grow(side, depth + 1)
            else:
                margins[rows] -= p.learning_rate * g[rows].sum() / (h[rows].sum() + p.leaf_penalty)

        grow(np.ones(len(y), bool), 0)
    return margins
