"""Exam load history: current versions, exact copies and a load audit.

An exam can be loaded many times: exact repeats, and corrections with a later
``loaded_at``. The current version of an exam is its row with the greatest
``loaded_at``; rows equal in (exam_id, loaded_at) are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schema as S
from riskframe.functions.columns import missing


def current_versions(exams: DataFrame, key: str = "exam_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest version, all columns unchanged.

    ``max_by`` combines map-side, so a hot key is reduced in every task before
    the shuffle and never lands whole in one task. Each column has its own, so
    Spark reads and aggregates only the columns that a job uses.
    """
    latest = [F.max_by(c, version).alias(c) for c in exams.columns if c != key]
    return exams.groupBy(key).agg(*latest).select(*exams.columns)


def copy_counts(exams: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (null equals null, NaN equals NaN).

    Spark's grouping treats nulls as equal and normalizes NaN and -0.0 in keys.
    """
    return exams.groupBy(*exams.columns).agg(F.count(F.lit(1)).alias("copies"))


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def missing_expr(df: DataFrame, name: str):
    """Null test for any column, counting NaN as missing in floating columns."""
    c = F.col(name)
    return missing(c) if _is_float(df.schema[name].dataType) else c.isNull()


def load_audit(exams: DataFrame, late_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Per site: rows, distinct exams, exact repeats, corrected exams, late loads, null cells.

    Two aggregation levels, each combining map-side: first per (site, exam_id,
    loaded_at), which is one group of identical copies, then per site.
    """
    value_cols = S.FEATURES + [S.SEVERITY]
    null_cells = sum(
        (F.when(missing_expr(exams, c), 1).otherwise(0) for c in value_cols), F.lit(0)
    )
    late = (F.unix_micros("loaded_at") - F.unix_micros("exam_time")) > F.lit(late_seconds * 1_000_000).cast("bigint")
    per_load = exams.groupBy("site", "exam_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("late"),
        F.sum(null_cells).alias("nulls"),
    )
    per_exam = per_load.groupBy("site", "exam_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("late").alias("late"),
        F.sum("nulls").alias("nulls"),
    )
    return per_exam.groupBy("site").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("exams"),
        (F.sum("n") - F.sum("versions")).cast("bigint").alias("repeat_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("corrected_exams"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.sum("nulls").cast("bigint").alias("null_cells"),
    )
