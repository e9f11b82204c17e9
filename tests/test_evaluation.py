"""Classification metrics of stored scores against brute-force definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskframe.plans import evaluation


def labelled(folder: str) -> pd.DataFrame:
    s = pd.read_parquet(f"{folder}/risk_scores.parquet")
    s = s[s["score"].notna() & s["label"].notna()].copy()
    boost = s["model_name"].str.startswith("boost")
    s["predicted"] = np.where(boost, s["score"] >= 0.5, s["score"] > 0.5).astype(int)
    return s


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_roc_auc_equals_pair_count(spark, sf001):
    got = evaluation.roc_auc(spark, sf001).toPandas().set_index("model_name")["auc"]
    for name, g in labelled(sf001).groupby("model_name"):
        assert abs(got[name] - pairwise_auc(g["score"].values, g["label"].values)) < 1e-12


def test_confusion_matrix_counts(spark, odd):
    got = evaluation.confusion_matrix(spark, odd).toPandas()
    want = labelled(odd).groupby(["model_name", "label", "predicted"]).size()
    for r in got.itertuples():
        assert r.rows == want.get((r.model_name, r.label, r.predicted), 0)


def test_compare_models_metrics(spark, sf001):
    got = evaluation.compare_models(spark, sf001).toPandas().set_index("model_name")
    for name, g in labelled(sf001).groupby("model_name"):
        tp = ((g.label == 1) & (g.predicted == 1)).sum()
        fp = ((g.label == 0) & (g.predicted == 1)).sum()
        fn = ((g.label == 1) & (g.predicted == 0)).sum()
        assert abs(got.loc[name, "accuracy"] - (g.label == g.predicted).mean()) < 1e-12
        assert abs(got.loc[name, "precision"] - (tp / (tp + fp) if tp + fp else 0.0)) < 1e-12
        assert abs(got.loc[name, "recall"] - (tp / (tp + fn) if tp + fn else 0.0)) < 1e-12


def test_roc_curve_ends_at_one(spark, sf001):
    got = evaluation.roc_curve(spark, sf001).toPandas()
    for _, g in got.groupby("model_name"):
        g = g.sort_values("point")
        assert g.iloc[0]["fpr"] == 0 and g.iloc[0]["tpr"] == 0
        assert abs(g.iloc[-1]["fpr"] - 1) < 1e-12 and abs(g.iloc[-1]["tpr"] - 1) < 1e-12
        assert (np.diff(g["fpr"]) >= -1e-15).all() and (np.diff(g["tpr"]) >= -1e-15).all()
