"""Delivered exam files: parse raw comma-separated lines into typed exam rows.

A line holds 13 feature values and the severity, comma-separated, with '?',
'NA' or an empty field for a missing value. Parsing is one projection of
built-in string functions (split, trim, regular-expression tests, casts), so it
stays inside generated code and scales with the scan. A file can be delivered
again; only each file's latest delivery counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import schema as S

NULL_TOKENS = ["?", "NA", ""]
FIELDS = len(S.FEATURES) + 1
# \z is the very end of the text; $ would also match before a last line break.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
COUNT = r"^[0-9]+\z"
TYPED_COLUMNS = [*S.FEATURES, S.SEVERITY]


def _stripped(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def _fields(text: Column) -> Column:
    return F.transform(F.split(_stripped(text), ",", -1), lambda f: F.trim(f))


def _is_null_token(f: Column) -> Column:
    return f.isin(*NULL_TOKENS)


def _token_ok(f: Column, pattern: str) -> Column:
    return _is_null_token(f) | f.rlike(pattern)


def parse_columns(text: Column) -> dict[str, Column]:
    """``ok``, ``reason`` and the 14 typed values of a raw line, as expressions.

    The reason is the first that applies: 'empty', 'field_count', 'header',
    'bad_token'; null when the line parses. Values are null unless it parses.
    """
    fields = _fields(text)
    n = F.size(fields)
    value_ok = F.forall(F.slice(fields, 1, FIELDS - 1), lambda f: _token_ok(f, NUMBER))
    label_ok = _token_ok(F.try_element_at(fields, F.lit(FIELDS)), COUNT)
    ok = (n == FIELDS) & value_ok & label_ok
    reason = (
        F.when(F.trim(_stripped(text)) == "", F.lit("empty"))
        .when(n != FIELDS, F.lit("field_count"))
        .when(F.lower(F.try_element_at(fields, F.lit(1))) == "age", F.lit("header"))
        .when(~ok, F.lit("bad_token"))
    )
    out: dict[str, Column] = {"ok": ok, "reason": reason}
    for i, name in enumerate(TYPED_COLUMNS):
        f = F.try_element_at(fields, F.lit(i + 1))
        typ = "int" if name == S.SEVERITY else "double"
        out[name] = F.when(ok & ~_is_null_token(f), f.try_cast(typ)).cast(typ)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with row_id = line_id, ok, reason and the typed values."""
    cols = parse_columns(F.col("text"))
    return lines.select(
        F.col("line_id").alias("row_id"), "file_name", "line_no", "received_at", "text",
        *[c.alias(name) for name, c in cols.items()],
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery only.

    The latest arrival per file is a partial aggregation (one row per file); a
    left-semi join keeps the matching lines. A file of many lines is a skewed
    join key, which adaptive execution splits.
    """
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return lines.join(latest, ["file_name", "received_at"], "left_semi")


EXAM_FILE_COLUMNS = ["row_id", "file_name", "line_no", "received_at", *S.FEATURES, S.SEVERITY]
REJECT_COLUMNS = ["row_id", "file_name", "line_no", "reason", "text"]


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).select(*EXAM_FILE_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select(*REJECT_COLUMNS)
