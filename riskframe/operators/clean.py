"""Cleaning in the workflow's order: binary label, whole-row dedup, median imputation.

Each imputer is split into a fit (one aggregation whose result is a handful of
scalars, one per column) and a transform (``coalesce`` with literals), like an
MLlib ``Imputer``: the statistics are model-sized, so no join is needed to apply
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.functions.columns import nan_to_null
from riskframe.operators.versions import current_versions


def severity_levels(df: DataFrame, label: str = S.SEVERITY) -> int:
    """Number of distinct non-null values of the severity column."""
    return df.agg(F.count_distinct(label)).first()[0]


def binarize_label(df: DataFrame, levels: int, source: str = S.SEVERITY,
                   label: str = S.LABEL) -> DataFrame:
    """Map the severity to 0/1 only when it has more than two levels.

    With more than two levels, ``source > 0`` is class 1 and anything else,
    null included, is class 0. Otherwise the column is kept as it is.
    """
    c = F.col(source)
    if levels > 2:
        expr = F.when(c > 0, 1).otherwise(0)
    else:
        expr = c
    return df.withColumn(label, expr.cast("int"))


def nan_as_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def collapse_rows(df: DataFrame, cols: Sequence[str], id_col: str, row_id: str = "row_id",
                  carry: Sequence[str] = ()) -> DataFrame:
    """Collapse rows equal in ``cols`` into one, keeping the smallest id.

    ``carry`` columns are taken from the row with that smallest id (``min_by``),
    so attributes of the surviving row need no join back. The aggregation is
    partial, so a group holding a large share of rows is reduced map-side.
    """
    aggs = [F.min(id_col).alias(row_id), F.count(F.lit(1)).alias("copies")]
    aggs += [F.min_by(F.col(c), F.col(id_col)).alias(c) for c in carry]
    return df.groupBy(*cols).agg(*aggs)


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count).

    Spark's ``median`` keeps a value-to-count map per column, combined map-side,
    so its memory follows the number of distinct values, which measurement
    resolution bounds for these features. ``fit_approx_medians`` is the path for
    unbounded cardinality.
    """
    row = df.agg(*[F.median(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians of rank error at most ``1 / accuracy`` of the count.

    Each fill value is one of the column's present values (a quantile sketch).
    """
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls by fitted values; a column whose value is None stays as it is."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
         for c, v in values.items() if v is not None}
    )


def fit_mode(df: DataFrame, col: str):
    """Most frequent non-null value, the smallest (binary order) on a tie.

    Counts per distinct value are aggregated map-side; only the top row of the
    ordered counts reaches the driver.
    """
    top = (
        df.where(F.col(col).isNotNull())
        .groupBy(col).count()
        .orderBy(F.desc("count"), F.asc(col))
        .first()
    )
    return None if top is None else top[0]


def cleaned_unfilled(exams: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Current versions, binary label and whole-row dedup, before imputation.

    The label is 1 when the severity is above 0 and 0 otherwise, a missing
    severity included. Rows equal in the 13 features and the label collapse into
    one whose ``row_id`` is the smallest ``exam_id``.
    """
    cur = nan_as_null(current_versions(exams), S.FEATURES)
    labelled = cur.withColumn(S.LABEL, F.when(F.col(S.SEVERITY) > 0, 1).otherwise(0).cast("int"))
    return collapse_rows(labelled, S.FEATURES + [S.LABEL], "exam_id", carry=carry)


def clean_exams(exams: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The cleaned training table: row_id, the 13 features, label (and ``carry``).

    Medians are taken over the collapsed rows, as in the workflow, and fill
    every missing feature; a feature with no value at all stays null.
    """
    collapsed = cleaned_unfilled(exams, carry)
    medians = fit_medians(collapsed, S.FEATURES)
    out = fill_values(collapsed, medians)
    return out.select("row_id", *S.FEATURES, S.LABEL, *carry)
