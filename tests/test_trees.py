"""Tree scoring and path-dependent attributions against brute force on tiny trees."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

from riskframe.operators import trees as TR


def tiny_nodes(spark):
    # Two depth-2 trees over features a and b; covers add up from the leaves.
    rows = [
        (0, 0, "a", 0.5, 1, 2, 10.0, None), (0, 1, "b", 1.5, 3, 4, 6.0, None), (0, 2, None, None, None, None, 4.0, 0.9),
        (0, 3, None, None, None, None, 2.0, 0.1), (0, 4, None, None, None, None, 4.0, 0.4),
        (1, 0, "b", 0.5, 1, 2, 10.0, None), (1, 1, None, None, None, None, 5.0, -0.3),
        (1, 2, "a", 2.5, 3, 4, 5.0, None), (1, 3, None, None, None, None, 3.0, 0.2),
        (1, 4, None, None, None, None, 2.0, 0.7),
    ]
    return spark.createDataFrame(rows, TR_NODE_SCHEMA)


TR_NODE_SCHEMA = "tree int, node int, feature string, threshold double, left int, right int, cover double, value double"


def tree_value(nodes: pd.DataFrame, x: dict, known: set) -> float:
    """Expected tree output when only ``known`` features are seen, unknown ones averaged by cover."""
    by = {r.node: r for r in nodes.itertuples()}

    def walk(i):
        r = by[i]
        if pd.isna(r.feature):
            return r.value
        if r.feature in known:
            return walk(int(r.left) if x[r.feature] <= r.threshold else int(r.right))
        lc, rc = by[int(r.left)].cover, by[int(r.right)].cover
        return (lc * walk(int(r.left)) + rc * walk(int(r.right))) / r.cover
    return walk(0)


def brute_shap(nodes: pd.DataFrame, x: dict, features: list[str]) -> list[float]:
    n = len(features)
    out = []
    for f in features:
        rest = [g for g in features if g != f]
        phi = 0.0
        for k in range(n):
            for s in itertools.combinations(rest, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                total = 0.0
                for _, t in nodes.groupby("tree"):
                    total += tree_value(t, x, set(s) | {f}) - tree_value(t, x, set(s))
                phi += w * total
        out.append(phi)
    return out


def test_attributions_match_enumeration(spark):
    nodes = tiny_nodes(spark)
    ens = TR.ensemble_from_nodes(nodes, ["a", "b"], "boosted", 0.25)
    pts = [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 3.0, 2.0), (4, 0.5, 1.5), (5, 2.5, 0.5)]
    rows = spark.createDataFrame(pts, "row_id long, a double, b double")
    got = TR.explain(rows, ens).toPandas().set_index("row_id")
    pn = nodes.toPandas()
    for rid, a, b in pts:
        want = brute_shap(pn, {"a": a, "b": b}, ["a", "b"])
        np.testing.assert_allclose(got.loc[rid, "phi"], want, atol=1e-12)
        # Additivity: base + sum(phi) equals the margin.
        assert abs(got.loc[rid, "base"] + sum(got.loc[rid, "phi"]) - got.loc[rid, "margin"]) < 1e-12


def test_scores_match_a_walk_down_the_trees(spark):
    nodes = tiny_nodes(spark)
    trees = [t for _, t in nodes.toPandas().groupby("tree")]
    rows = spark.createDataFrame([(i, i / 3.0, (7 - i) / 2.0, f"s{i}") for i in range(8)],
                                 "row_id long, a double, b double, site string")
    for kind in ("forest", "boosted"):
        ens = TR.ensemble_from_nodes(nodes, ["a", "b"], kind, 0.1)
        got = TR.scored(rows, ens, carry=["site"]).collect()
        assert len(got) == 8 and got[0].__fields__ == ["row_id", "site", "score"]
        for r in got:
            x = {"a": r.row_id / 3.0, "b": (7 - r.row_id) / 2.0}
            out = [tree_value(t, x, {"a", "b"}) for t in trees]
            want = sum(out) / 2 if kind == "forest" else 1 / (1 + math.exp(-0.1 - sum(out)))
            assert abs(r.score - want) < 1e-15 and r.site == f"s{r.row_id}"


def test_stored_model_attributions_add_up(spark, sf001):
    from riskframe.plans import stored_models as SM

    ex = SM.explained(spark, sf001, SM.BOOSTED).toPandas()
    total = ex["base"] + ex["phi"].apply(sum)
    np.testing.assert_allclose(total, ex["margin"], atol=1e-9)
    scores = SM.predict_probability(spark, sf001).toPandas()
    boost = scores[scores.model_name == SM.BOOSTED].set_index("row_id")["score"]
    prob = 1 / (1 + np.exp(-ex.set_index("row_id")["margin"]))
    np.testing.assert_allclose(prob.loc[boost.index].values, boost.values, atol=1e-12)



def test_outcomes_of_a_leaf_serve_all_batches():
    rng = np.random.default_rng(4)
    # One leaf on nine features and one on two: the shares of the second are kept.
    paths = TR.LeafPaths(
        np.array([0.7, -0.4]), np.array([range(9), [2, 0] + [-1] * 7]), np.where([[True] * 9, [True] * 2 + [False] * 7], 0.3, 1.0),
        np.array([range(9), [2, 0] + [0] * 7]), np.zeros((2, 9)), np.ones((2, 9), bool),
        np.array([range(9), [0, 1] + [9] * 7]), 0.0)
    x = rng.normal(size=(60, 9))
    x[::7, 0] = np.nan
    together = TR.shap_values(paths, x, 9)
    kept = paths.shares[1]
    apart = np.concatenate([TR.shap_values(paths, x[:25], 9), TR.shap_values(paths, x[25:], 9)])
    assert paths.shares[1] is kept and list(paths.shares) == [1]
    np.testing.assert_array_equal(together, apart)
    met = x <= 0
    output = 0.7 * np.where(met, 1, 0).prod(axis=1) - 0.4 * (met[:, 2] & met[:, 0])
    np.testing.assert_allclose(together.sum(axis=1), output - 0.7 * 0.3 ** 9 + 0.4 * 0.3 ** 2, atol=1e-12)
