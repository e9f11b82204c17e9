"""Cleaning and profiling against plain pandas over the same Parquet files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskframe import schema as S
from riskframe.operators import clean as C
from riskframe.operators import versions as V
from riskframe.plans import cleaning
from riskframe.sources.tables import read_exams


def exams_pd(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/exams.parquet")


def current_pd(ex: pd.DataFrame) -> pd.DataFrame:
    return ex.sort_values("loaded_at").groupby("exam_id", as_index=False).tail(1)


def cleaned_pd(ex: pd.DataFrame) -> pd.DataFrame:
    cur = current_pd(ex).copy()
    cur["label"] = (cur["target"] > 0).astype(int)
    cur = cur.sort_values("exam_id")
    dedup = cur.drop_duplicates(subset=S.FEATURES + ["label"])
    med = dedup[S.FEATURES].median()
    return dedup.assign(**{f: dedup[f].fillna(med[f]) for f in S.FEATURES}).rename(columns={"exam_id": "row_id"})


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_current_versions_keep_latest_load(spark, which, request):
    folder = request.getfixturevalue(which)
    got = V.current_versions(read_exams(spark, folder)).toPandas().sort_values("exam_id")
    want = current_pd(exams_pd(folder)).sort_values("exam_id")
    assert got["exam_id"].tolist() == want["exam_id"].tolist()
    assert (got["loaded_at"].values == want["loaded_at"].values).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_exams_matches_pandas(spark, which, request):
    folder = request.getfixturevalue(which)
    got = C.clean_exams(read_exams(spark, folder)).toPandas().sort_values("row_id").reset_index(drop=True)
    want = cleaned_pd(exams_pd(folder)).sort_values("row_id").reset_index(drop=True)
    assert got["row_id"].tolist() == want["row_id"].tolist()
    for f in S.FEATURES:
        np.testing.assert_allclose(got[f].astype(float), want[f].astype(float), rtol=0, atol=1e-12, equal_nan=True)
    assert got["label"].tolist() == want["label"].tolist()


def test_disease_rate_by_chest_pain(spark, sf001):
    got = cleaning.disease_rate_by_chest_pain(spark, sf001).toPandas()
    want = cleaned_pd(exams_pd(sf001)).groupby("cp")["label"].mean()
    assert got["cp"].tolist() == sorted(want.index.tolist())
    np.testing.assert_allclose(got["rate"], want.sort_index().values, atol=1e-12)


def test_correlation_matrix_matches_pandas(spark, sf001):
    got = cleaning.correlation_matrix(spark, sf001).toPandas()
    cols = [*S.FEATURES, "label"]
    want = cleaned_pd(exams_pd(sf001))[cols].astype(float).corr()
    for r in got.itertuples():
        w = want.loc[r.col_a, r.col_b]
        if np.isnan(w):
            assert r.r is None or np.isnan(r.r)
        else:
            assert abs(r.r - w) < 1e-9


def test_drop_duplicate_rows_counts_copies(spark, odd):
    got = cleaning.drop_duplicate_rows(spark, odd).toPandas()
    ex = exams_pd(odd)
    assert got["copies"].sum() == len(ex)
    assert len(got) == len(ex.drop_duplicates())


def test_load_audit_totals(spark, odd):
    got = cleaning.exam_load_audit(spark, odd).toPandas()
    ex = exams_pd(odd)
    assert got["rows"].sum() == len(ex)
    assert got["exams"].sum() == ex.groupby(["site", "exam_id"]).ngroups


def test_cleaned_rows_are_sorted_out_once_and_read_from_files(spark, sf001):
    from riskframe.plans import cleaning, preparation
    from riskframe.session import new_run_dir

    rows = cleaning.cleaned_once(spark, sf001, new_run_dir(spark, "test"), carry=["site"])
    assert "Exchange" not in rows._jdf.queryExecution().toString()
    lazy = preparation.cleaned(spark, sf001)
    assert sorted(rows.drop("site").collect()) == sorted(lazy.collect())
