"""Spark jobs against their reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from riskframe.plans import cleaning, evaluation, ingest, serving, training

TABLES = ["exams", "exam_lines", "score_requests", "risk_scores"]

CASES = [
    ("disease_rate_by_chest_pain", cleaning.disease_rate_by_chest_pain, cleaning.DISEASE_RATE_BY_CHEST_PAIN_SQL, ["cp"]),
    ("disease_rate_by_site", cleaning.disease_rate_by_site, cleaning.DISEASE_RATE_BY_SITE_SQL, ["site"]),
    ("class_counts", cleaning.class_counts, cleaning.CLASS_COUNTS_SQL, ["label"]),
    ("confusion_matrix", evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL, ["model_name", "label", "predicted"]),
    ("accuracy", evaluation.accuracy, evaluation.ACCURACY_SQL, ["model_name"]),
    ("precision", evaluation.precision, evaluation.PRECISION_SQL, ["model_name"]),
    ("recall", evaluation.recall, evaluation.RECALL_SQL, ["model_name"]),
    ("roc_auc", evaluation.roc_auc, evaluation.ROC_AUC_SQL, ["model_name"]),
    ("score_calibration", evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL, ["model_name", "decile"]),
    ("choose_threshold", evaluation.choose_threshold, evaluation.CHOOSE_THRESHOLD_SQL, ["model_name"]),
    ("request_table", serving.request_table, serving.REQUEST_TABLE_SQL, ["request_id"]),
    ("validate_requests", serving.validate_requests, serving.VALIDATE_REQUESTS_SQL, ["request_id"]),
    ("fill_request_defaults", serving.fill_request_defaults, serving.FILL_REQUEST_DEFAULTS_SQL, ["request_id"]),
    ("decode_labels", serving.decode_labels, serving.DECODE_LABELS_SQL, ["request_id"]),
    ("exam_line_rejects", ingest.exam_line_rejects, ingest.EXAM_LINE_REJECTS_SQL, ["row_id"]),
    ("parse_exam_lines", ingest.parse_exam_lines, ingest.PARSE_EXAM_LINES_SQL, ["row_id"]),
    ("boosting_stump", training.boosting_stump, training.BOOSTING_STUMP_SQL, ["gain"]),
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def normalized(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.sort_values(keys).reset_index(drop=True)
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = out[c].map(lambda v: tuple(v) if v is not None else None)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, which, request, name, job, sql, keys):
    folder = request.getfixturevalue(which)
    got = normalized(job(spark, folder).toPandas(), keys)
    want = normalized(duck(folder, sql), keys)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            np.testing.assert_allclose(g.astype(float), w.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(g):
            assert (pd.to_datetime(g).values == pd.to_datetime(w).values).all()
        else:
            assert [None if pd.isna(x) else x for x in g.tolist()] == [None if pd.isna(x) else x for x in w.tolist()], c
