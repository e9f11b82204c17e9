"""Raw exam lines: tokens, reasons and the latest-delivery rule."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from riskframe.plans import ingest
from riskframe.sources import exam_files as X

# A made-up exam.
GOOD = "48.0,0.0,3.0,131.0,207.0,0.0,1.0,166.0,0.0,0.7,2.0,0.0,6.0,0"


def lines_frame(spark, rows):
    """Raw lines made up for the test: (line_id, file_name, line_no, day, text)."""
    return spark.createDataFrame(
        [(i, f, n, dt.datetime(2021, 3, d), t) for i, f, n, d, t in rows],
        "line_id long, file_name string, line_no int, received_at timestamp, text string",
    )


def test_parse_rules(spark):
    rows = [
        (1, "a", 1, 1, GOOD),
        (2, "a", 2, 1, GOOD.replace("0.0,6.0,0", " ?, NA,2") + "\r"),
        (3, "a", 3, 1, ""),
        (4, "a", 4, 1, "age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,num"),
        (5, "a", 5, 1, GOOD.replace("131.0", "x131.0")),
        (6, "a", 6, 1, GOOD + ",1"),
        (7, "a", 7, 1, "   \r"),
        (8, "a", 8, 1, GOOD.replace(",0", ",-1", 1)),
        (9, "a", 9, 1, GOOD[:-1] + "1.5"),
        (10, "a", 10, 1, GOOD + "\r\r"),
        (11, "a", 11, 1, GOOD.replace("131.0,", "131.0\r,")),
    ]
    got = X.parse_lines(lines_frame(spark, rows)).toPandas().set_index("row_id")
    assert got.loc[1, "ok"] and got.loc[1, "age"] == 48.0 and got.loc[1, "target"] == 0
    assert got.loc[2, "ok"] and pd.isna(got.loc[2, "ca"]) and pd.isna(got.loc[2, "thal"])
    assert got.loc[2, "target"] == 2
    assert got.loc[3, "reason"] == "empty" and got.loc[7, "reason"] == "empty"
    assert got.loc[4, "reason"] == "header"
    assert got.loc[5, "reason"] == "bad_token"
    assert got.loc[6, "reason"] == "field_count"
    assert got.loc[8, "ok"] and got.loc[8, "sex"] == -1.0
    assert got.loc[9, "reason"] == "bad_token"
    assert got.loc[10, "reason"] == "bad_token" and got.loc[11, "reason"] == "bad_token"
    assert got[~got["ok"]]["age"].isna().all()


def test_latest_delivery_only(spark, tmp_path):
    rows = [
        (1, "f1", 1, 1, GOOD), (2, "f1", 2, 1, GOOD),
        (3, "f1", 1, 5, GOOD), (4, "f2", 1, 2, "junk"),
    ]
    out = ingest.ingest_lines(lines_frame(spark, rows), str(tmp_path / "ingest"))
    assert sorted(r["row_id"] for r in out["exams"].collect()) == [3]
    assert [r["row_id"] for r in out["rejects"].collect()] == [4]


def test_every_kept_line_lands_once(spark, sf001):
    lines = ingest.read_exam_lines(spark, sf001)
    kept = X.latest_deliveries(lines).count()
    exams = ingest.X.typed_rows(X.parse_lines(X.latest_deliveries(lines))).count()
    rejects = ingest.exam_line_rejects(spark, sf001).count()
    assert exams + rejects == kept
