"""Request handling: dedup, validation, defaults, words, scoring and notes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from riskframe import schema as S
from riskframe.operators.clean import clean_exams
from riskframe.plans import serving as SV
from riskframe.plans.stored_models import BOOSTED, FOREST
from riskframe.sources.tables import read_exams


def requests_frame(spark, rows):
    """Scoring requests made up for the test: (request_id, minutes after start, site, model, overrides)."""
    base = dt.datetime(2024, 1, 1)
    good = {"age": 61, "sex": 1, "cp": 4, "trestbps": 140, "chol": 260, "fbs": 0, "restecg": 2,
            "thalach": 120, "exang": 1, "oldpeak": 2.5, "slope": 2, "ca": 2, "thal": 7}
    out = []
    for rid, minute, site, model, over in rows:
        vals = {**good, **over}
        out.append((rid, base, base + dt.timedelta(minutes=minute), site, model,
                    *[vals[f] for f in S.FEATURES]))
    return spark.createDataFrame(out, S.SCORE_REQUESTS)


def test_first_copy_and_cast(spark):
    df = requests_frame(spark, [(1, 5, "ST101", None, {}), (1, 1, "ST101", None, {}), (2, 0, "x", "boost_v1", {})])
    got = SV.first_copies(df).toPandas().set_index("request_id")
    assert len(got) == 2
    assert got.loc[1, "received_at"] == pd.Timestamp(2024, 1, 1, 0, 1)
    assert got["age"].dtype == float


def test_violations_and_defaults(spark):
    df = requests_frame(spark, [
        (1, 0, " st101", None, {"age": 150, "cp": 5, "thal": None}),
        (2, 0, "ST102", "boost_v1", {"oldpeak": 10.0, "chol": 100}),
        (3, 0, "ST103", "forest_v1", {"slope": 0, "ca": None}),
    ])
    firsts = SV.first_copies(df)
    v = firsts.select("request_id", SV.violations().alias("v")).toPandas().set_index("request_id")["v"]
    assert list(v[1]) == ["age", "cp"]
    assert list(v[2]) == []
    assert list(v[3]) == ["slope"]
    filled = SV.with_defaults(firsts).toPandas().set_index("request_id")
    assert filled.loc[1, "site"] == "ST101" and filled.loc[1, "model_name"] == S.DEFAULT_MODEL
    assert filled.loc[1, "thal"] == 3.0 and filled.loc[3, "ca"] == 0.0


def test_decoded_words(spark):
    df = requests_frame(spark, [(1, 0, "a", None, {"sex": 0, "cp": 2, "thal": 1})])
    words = SV.decoded(SV.with_defaults(SV.first_copies(df))).first()
    assert words["sex_text"] == "female" and words["cp_text"] == "atypical angina"
    assert words["thal_text"] is None


def test_scoring_rejects_and_ranks(spark, sf001):
    ens = SV.stored_ensembles(spark, sf001)
    df = requests_frame(spark, [
        (1, 0, "a", FOREST, {}), (2, 0, "a", BOOSTED, {}), (3, 0, "a", "unknown_v9", {}),
        (4, 0, "a", None, {"age": 0}),
    ])
    got = SV.score_requests(SV.first_copies(df), ens).toPandas().set_index("request_id")
    assert got.loc[1, "status"] == "scored" and got.loc[2, "status"] == "scored"
    assert got.loc[3, "status"] == "rejected" and list(got.loc[3, "violations"]) == []
    assert got.loc[4, "status"] == "rejected" and list(got.loc[4, "violations"]) == ["age"]
    for rid in (1, 2):
        d = got.loc[rid, "drivers"]
        assert len(d) == 5
        mags = [abs(x["phi"]) for x in d]
        assert mags == sorted(mags, reverse=True)
        assert got.loc[rid, "band"] == ("high" if got.loc[rid, "risk"] > 0.5 else "low")


def test_notes_keep_failures(spark, tmp_path, sf001):
    prompts = spark.createDataFrame([(1, "ok prompt"), (2, "bad prompt")], "request_id long, prompt string")

    def flaky(p: str) -> str:
        if p.startswith("bad"):
            raise RuntimeError("service unavailable")
        return p.upper()

    out = SV.generate_with(prompts, flaky, str(tmp_path / "notes")).toPandas().set_index("request_id")
    assert out.loc[1, "note"] == "OK PROMPT" and pd.isna(out.loc[1, "error"])
    assert pd.isna(out.loc[2, "note"]) and "service unavailable" in out.loc[2, "error"]
    again = SV.generate_with(prompts, flaky, str(tmp_path / "notes")).toPandas()
    assert len(again) == 2


@pytest.mark.parametrize("which", ["sf001"])
def test_prompts_carry_required_parts(spark, which, request):
    folder = request.getfixturevalue(which)
    p = SV.note_prompts(spark, folder).limit(20).toPandas()
    for text in p["prompt"]:
        assert "not medical advice" in text
        assert ("increased risk" in text) or ("decreased risk" in text)
        assert "%" in text


def test_drift_matches_brute_force(spark, sf001):
    got = SV.feature_drift_by_site(spark, sf001).toPandas()
    base = clean_exams(read_exams(spark, sf001)).toPandas()
    req = SV.with_defaults(SV.request_table(spark, sf001)).toPandas()
    req["month"] = req["requested_at"].dt.to_period("M").dt.to_timestamp()
    groups = dict(list(req.groupby(["site", "month"])))
    assert len(got) == len(groups) * len(S.FEATURES)
    for r in got.itertuples():
        v, n = np.sort(base[r.feature].to_numpy()), len(base)
        cuts = np.unique([v[-(-k * n // 256) - 1] for k in range(1, 256)])
        size = len(cuts) + 1
        p = (np.bincount(np.searchsorted(cuts, v), minlength=size) + 0.5) / (n + size / 2)
        x = groups[r.site, r.month][r.feature].to_numpy()
        q = (np.bincount(np.searchsorted(cuts, x), minlength=size) + p * size / 2) / (len(x) + size / 2)
        assert r.rows == len(x) and abs(r.chance - (size - 1) / len(x)) < 1e-12
        assert abs(r.psi - np.sum((q - p) * np.log(q / p))) < 1e-9
