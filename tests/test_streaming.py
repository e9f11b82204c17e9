"""Streams end equal to their batch jobs, also when restarted on the same progress."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskframe.operators import versions as V
from riskframe.plans import cleaning, ingest, serving
from riskframe.sources.tables import read_exams, read_risk_scores
from riskframe.streaming import jobs


def frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_upsert_stream_equals_batch_and_restarts(spark, odd, tmp_path):
    out = str(tmp_path / "upsert")
    first = frame(jobs.run_upsert_exams(spark, odd, out), "exam_id")
    again = frame(jobs.run_upsert_exams(spark, odd, out), "exam_id")
    want = frame(V.current_versions(read_exams(spark, odd)), "exam_id")
    pd.testing.assert_frame_equal(first, want[first.columns], check_dtype=False)
    pd.testing.assert_frame_equal(again, first)


def test_ingest_stream_equals_batch(spark, sf001, tmp_path):
    got = jobs.run_ingest_exam_files(spark, sf001, str(tmp_path / "s"))
    want = ingest.ingest_lines(ingest.read_exam_lines(spark, sf001), str(tmp_path / "b"))
    a, b = frame(got["exams"], "row_id"), frame(want["exams"], "row_id")
    pd.testing.assert_frame_equal(a, b[a.columns], check_dtype=False)
    assert frame(got["rejects"], "row_id")["row_id"].tolist() == frame(want["rejects"], "row_id")["row_id"].tolist()


def test_request_stream_equals_batch(spark, sf001, tmp_path):
    ens = serving.stored_ensembles(spark, sf001)
    got = frame(jobs.run_score_requests(spark, sf001, str(tmp_path / "r"), ens), "request_id")
    want = frame(serving.score_requests(serving.request_table(spark, sf001), ens), "request_id")
    assert got["request_id"].is_unique
    assert got["request_id"].tolist() == want["request_id"].tolist()
    assert got["status"].tolist() == want["status"].tolist()
    pd.testing.assert_series_equal(got["risk"], want["risk"])


def test_metrics_stream_equals_batch(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from riskframe.operators import metrics as M

    got = frame(jobs.run_model_metrics(spark, odd, str(tmp_path / "m")), ["model_name", "month"])
    scored = M.labelled_rows(read_risk_scores(spark, odd)).withColumn("month", F.date_trunc("month", "scored_at"))
    want = frame(M.confusion_counts(scored, ["model_name", "month"]), ["model_name", "month"])
    for c in ("tp", "fp", "fn", "tn"):
        assert got[c].tolist() == want[c].tolist()


@pytest.mark.parametrize("job", ["exams", "exam_lines", "score_requests"])
def test_streams_go_on_after_a_stop(spark, sf001, tmp_path, job):
    """Three batches with a stop before the last one; copies and corrections are dealt over all of them."""
    ensembles = serving.stored_ensembles(spark, sf001)
    run, batch_job, key, order = {
        "exams": (jobs.run_upsert_exams, lambda d: V.current_versions(read_exams(spark, d)), "exam_id", "exam_id"),
        "exam_lines": (lambda *a, **k: jobs.run_ingest_exam_files(*a, **k)["exams"],
                       lambda d: ingest.ingest_lines(ingest.read_exam_lines(spark, d), f"{tmp_path}/b")["exams"], "row_id", "line_id"),
        "score_requests": (lambda *a, **k: jobs.run_score_requests(*a, ensembles, **k),
                           lambda d: serving.score_requests(serving.request_table(spark, d), ensembles, ("received_at",)),
                           "request_id", "received_at"),
    }[job]
    rows = pq.read_table(f"{sf001}/{job}.parquet").sort_by(order)
    # Requests arrive in order; the others are dealt out, so that old and new versions mix.
    third = len(rows) // 3 + 1
    parts = [rows[i * third:(i + 1) * third] if job == "score_requests" else rows.take(list(range(i, len(rows), 3)))
             for i in range(3)]
    folder = tmp_path / f"{job}.parquet"
    folder.mkdir()
    for i, part in enumerate(parts):
        if i == 2:
            first = run(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
            assert first.count() == first.select(key).distinct().count() > 0
        pq.write_table(part, folder / f"{i}.parquet")
    got = frame(run(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1), key)
    want = frame(batch_job(str(tmp_path)), key)
    pd.testing.assert_frame_equal(got, want[got.columns], check_dtype=False)


def test_merging_twice_changes_nothing(spark, odd, tmp_path):
    first = frame(cleaning.upsert_exam_versions(spark, odd, str(tmp_path)), "exam_id")
    again = frame(cleaning.upsert_exam_versions(spark, odd, str(tmp_path)), "exam_id")
    pd.testing.assert_frame_equal(again, first)
    assert cleaning.exam_versions_table(spark, str(tmp_path)).batches() == [0, 1]
