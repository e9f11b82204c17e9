"""Split, folds, weights and scaling: quota laws, balance and independence of partitioning."""

from __future__ import annotations

import math

import numpy as np

from riskframe import schema as S
from riskframe.operators import sampling as SP
from riskframe.plans import preparation as PR


def test_quota_rule():
    # 0.2 * 10353 = 2070.6 and 0.2 * 9064 = 1812.8: both remainders win a row.
    assert SP.test_quotas({0: 10353, 1: 9064}, 0.2) == {0: 2071, 1: 1813}
    # Equal fractional parts: the lower label first.
    assert SP.test_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    # 2.2 and 1812.2 have equal parts, which floating point would not see.
    assert SP.test_quotas({0: 11, 1: 9061}, 0.2) == {0: 3, 1: 1812}


def test_split_sizes_and_seed_stability(spark, sf001):
    rows = PR.cleaned(spark, sf001)
    a = SP.stratified_split(rows).select("row_id", "label", "split").toPandas()
    b = SP.stratified_split(rows.repartition(7)).select("row_id", "split").toPandas()
    n = len(a)
    assert (a["split"] == "test").sum() == math.ceil(0.2 * n - 1e-9)
    merged = a.merge(b, on="row_id", suffixes=("", "_b"))
    assert len(merged) == n and (merged["split"] == merged["split_b"]).all()
    quota = SP.test_quotas(a.groupby("label").size().to_dict(), 0.2)
    for c, q in quota.items():
        assert ((a["label"] == c) & (a["split"] == "test")).sum() == q


def test_ranks_cross_buckets(spark, sf001, monkeypatch):
    rows = PR.cleaned(spark, sf001)
    whole = SP.ranked_in_class(rows).select("row_id", "draw_rank").toPandas()
    monkeypatch.setattr(SP, "BUCKET_ROWS", 50)
    bucketed = SP.ranked_in_class(rows).select("row_id", "draw_rank").toPandas()
    m = whole.merge(bucketed, on="row_id")
    assert (m["draw_rank_x"] == m["draw_rank_y"]).all()


def test_folds_balanced(spark, sf001):
    folds = PR.stratified_folds(spark, sf001).toPandas()
    assert folds["fold"].between(0, 4).all()
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    per_class = folds.groupby(["label", "fold"]).size().unstack()
    assert ((per_class.max(axis=1) - per_class.min(axis=1)) <= 1).all()


def test_weights_and_positive_ratio(spark, sf001):
    w = PR.balanced_weights(spark, sf001).toPandas()
    n = w["rows"].sum()
    assert abs((w["rows"] * w["weight"]).sum() - n) < 1e-9
    pw = PR.positive_weight(spark, sf001).first()
    assert abs(pw["weight"] - pw["negatives"] / pw["positives"]) < 1e-12


def test_standardize_has_unit_scale(spark, sf001):
    z = PR.standardize(spark, sf001).toPandas()
    for f in S.FEATURES:
        if z[f].std(ddof=0) > 0:
            assert abs(z[f].mean()) < 1e-9
            assert abs(z[f].std(ddof=0) - 1) < 1e-9


def test_constant_feature_gets_unit_scale(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, None)], "row_id long, age double")
    stats = SP.fit_scaler(df, ["age"]).first()
    assert stats["mean"] == 3.0 and stats["scale"] == 1.0


def test_candidates_distinct_and_in_grid(spark, sf001):
    cands = PR.sample_candidates(spark, sf001).toPandas()
    grids = {p: set(g) for p, g, _ in PR.search_grids(spark, sf001)}
    assert cands["candidate"].tolist() == list(range(1, 26))
    params = list(grids)
    assert not cands.duplicated(subset=params).any()
    for p in params:
        assert set(cands[p]).issubset(grids[p])


def test_candidates_capped_by_space(spark):
    grids = [("a", [1.0, 2.0], 1.0), ("b", [5.0], 5.0)]
    out = PR.draw_candidates(spark, grids, 25, 42).toPandas()
    assert len(out) == 2 and sorted(out["a"]) == [1.0, 2.0]
    assert np.all(out["b"] == 5.0)
