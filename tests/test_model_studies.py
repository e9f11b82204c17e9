"""Recalibration, partial dependence and unseen groups, each against a plain version on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.operators import dependence as D
from riskframe.operators import trees as TR
from riskframe.operators import unseen as U
from riskframe.plans import evaluation, stored_models, training
from riskframe.sources.tables import read_models, read_tree_nodes


@pytest.fixture
def many_partitions(spark):
    """Keep small shuffles in several tasks."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def isotonic_values(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best rising fit at each distinct score, by its definition as a maximum of minima of means."""
    at, place = np.unique(scores, return_inverse=True)
    sums, n = np.bincount(place, labels), np.bincount(place)
    means = {(a, b): sums[a:b + 1].sum() / n[a:b + 1].sum() for a in range(len(at)) for b in range(a, len(at))}
    return at, np.array([max(min(means[a, b] for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))])


def test_recalibrated_scores_keep_order_and_mean(spark, sf001):
    rows = evaluation.recalibrate_scores(spark, sf001).toPandas().dropna()
    known = evaluation._labelled(spark, sf001).select("score_id", "label").toPandas()
    for _, own in rows.groupby("model_name"):
        assert own.sort_values(["score", "calibrated"]).calibrated.is_monotonic_increasing
        fitted = own.merge(known, on="score_id")
        assert abs(fitted.calibrated.mean() - fitted.label.mean()) < 1e-9


def test_partial_dependence_equals_scoring_every_value(spark, sf001):
    rows = stored_models.C.clean_exams(stored_models.read_exams(spark, sf001)).limit(150).toPandas()
    rows.loc[3, "chol"] = None
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(),
                                  "row_id long, " + ", ".join(f"{f} double" for f in S.FEATURES) + ", label int")
    models = {name: TR.stored_ensemble(read_models(spark, sf001), read_tree_nodes(spark, sf001), name)
              for name in ("forest_v1", "boost_v1")}
    got = {(r.model_name, r.feature, r.value): (r.rows, r.mean_risk)
           for r in D.partial_dependence(table.repartition(3), models, S.FEATURES).collect()}
    x = rows[S.FEATURES].to_numpy(float)
    expected = 0
    for name, ens in models.items():
        for f, feature in enumerate(S.FEATURES):
            for value in np.unique(x[~np.isnan(x[:, f]), f]):
                changed = x.copy()
                changed[:, f] = value
                n, risk = got[name, feature, value]
                assert n == (x[:, f] == value).sum() and abs(risk - TR.probability(ens, changed).mean()) < 1e-12
                expected += 1
    assert len(got) == expected


def test_groups_without_which_a_class_is_missing_have_no_model(spark):
    rows = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 0), ("b", 3.0, 1), ("b", 1.5, 1)], "g string, x double, label int")
    assert [r.group for r in U.fit_without_each(rows, ["x"], "g").collect()] == ["b"]
    assert U.fit_without_each(rows.limit(0), ["x"], "g").count() == 0


def test_every_site_is_validated(spark, sf001):
    rows = training.clean_rows(training.read_exams(spark, sf001), carry=["site"])
    expected = {r.site: (r.n, r.p) for r in rows.groupBy("site").agg(F.count("*").alias("n"), F.sum("label").alias("p")).collect()}
    got = training.validate_on_unseen_sites(spark, sf001).collect()
    assert {r.site: (r.rows, r.positives) for r in got} == expected
    assert all((r.auc is None) == (r.positives in (0, r.rows)) and 0 <= r.accuracy <= 1 for r in got)
