"""Batch jobs over delivered exam files: parse, keep latest deliveries, quarantine.

``ingest_exam_files`` writes the typed table and the quarantine with overwrite
to folders of its own run, so rerunning it or restarting it after a stop always
ends with exactly one copy of each kept line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import new_run_dir, report, write_table
from riskframe.sources import exam_files as X
from riskframe.sources.tables import read_exam_lines

PARSED_COLUMNS = ["row_id", "file_name", "line_no", "ok", *X.TYPED_COLUMNS]


def parse_exam_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line parsed: ok flag and the 14 typed values (null unless ok)."""
    return X.parse_lines(read_exam_lines(spark, data_dir)).select(*PARSED_COLUMNS)


def ingest_lines(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse the latest delivery of each file; write typed rows and rejects below ``out_dir``.

    The parse runs once: both outputs read one written table of parsed lines.
    """
    parsed = write_table(X.parse_lines(X.latest_deliveries(lines)), f"{out_dir}/parsed", "overwrite")
    return {
        "exams": write_table(X.typed_rows(parsed), f"{out_dir}/exams", "overwrite"),
        "rejects": write_table(X.rejected_rows(parsed), f"{out_dir}/rejects", "overwrite"),
    }


def ingest_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "exam_files")
    out = ingest_lines(read_exam_lines(spark, data_dir), run)
    report("ingest_exam_files", path=run)
    return out["exams"]


def exam_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of latest deliveries that fail to parse, with the first reason."""
    return X.rejected_rows(X.parse_lines(X.latest_deliveries(read_exam_lines(spark, data_dir))))


# Reference SQL (DuckDB dialect) for the quarantine: lines of each file's latest
# delivery that fail to parse, with the first reason that applies.
EXAM_LINE_REJECTS_SQL = r"""
WITH kept AS (
    SELECT * FROM exam_lines
    QUALIFY received_at = max(received_at) OVER (PARTITION BY file_name)
), split AS (
    SELECT *, regexp_replace(text, '\r$', '') AS stripped,
           list_transform(string_split(regexp_replace(text, '\r$', ''), ','), lambda f: trim(f, ' ')) AS fields
    FROM kept
), judged AS (
    SELECT *,
           len(fields) = 14
           AND len(list_filter(fields[1:13], lambda f: NOT (f IN ('?', 'NA', '') OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')))) = 0
           AND (fields[14] IN ('?', 'NA', '') OR regexp_full_match(fields[14], '[0-9]+')) AS ok
    FROM split
)
SELECT line_id AS row_id, file_name, line_no,
       CASE WHEN trim(stripped, ' ') = '' THEN 'empty'
            WHEN len(fields) <> 14 THEN 'field_count'
            WHEN lower(fields[1]) = 'age' THEN 'header'
            ELSE 'bad_token' END AS reason,
       text
FROM judged WHERE NOT ok
"""

_PARSED_VALUES = ",\n       ".join(
    f"CASE WHEN ok AND fields[{i + 1}] NOT IN ('?', 'NA', '') THEN fields[{i + 1}]::{'INTEGER' if c == 'target' else 'DOUBLE'} END AS {c}"
    for i, c in enumerate(X.TYPED_COLUMNS)
)

# Reference SQL (DuckDB dialect) for the parse of every raw line.
PARSE_EXAM_LINES_SQL = r"""
WITH split AS (
    SELECT *, list_transform(string_split(regexp_replace(text, '\r$', ''), ','), lambda f: trim(f, ' ')) AS fields
    FROM exam_lines
), judged AS (
    SELECT *,
           len(fields) = 14
           AND len(list_filter(fields[1:13], lambda f: NOT (f IN ('?', 'NA', '') OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')))) = 0
           AND (fields[14] IN ('?', 'NA', '') OR regexp_full_match(fields[14], '[0-9]+')) AS ok
    FROM split
)
SELECT line_id AS row_id, file_name, line_no, ok,
       """ + _PARSED_VALUES + """
FROM judged
"""
