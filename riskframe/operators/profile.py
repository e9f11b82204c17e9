"""Profiling: shapes, missing counts, distinct counts, class counts, rates and correlations.

Every operator is one or two aggregations; wide per-column statistics are
computed in long form (one row per column or column pair) so that the work is
spread by key instead of one very wide aggregate.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import nan_to_null, ratio_or_null
from riskframe.operators.versions import missing_expr

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, type name, numeric flag."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), isinstance(f.dataType, NUMERIC))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, type string, numeric boolean"
    )


def row_count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column, zeros included."""
    agg = df.agg(*[F.count_if(missing_expr(df, c)).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    out = agg.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, missing)")
    out = out.withColumn("missing", F.col("missing").cast("bigint"))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def _normalized(df: DataFrame, c: str):
    """A column with NaN as null and -0.0 as 0.0, for exact distinct counting."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return nan_to_null(col) + F.lit(0.0)
    return col


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column.

    Values are unpivoted as text (an exact rendering for every column type)
    with their column's position, then counted distinct per column in two
    aggregation levels, each combined map-side; no single aggregation row has
    to hold a distinct set for every column.
    """
    keyed = F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), _normalized(df, c).cast("string").alias("v"))
        for i, c in enumerate(df.columns)
    ]))
    values = df.select(keyed).where(F.col("v").isNotNull()).select("position", "v").distinct()
    counts = values.groupBy("position").agg(F.count(F.lit(1)).alias("distinct"))
    names = F.array(*[F.lit(c) for c in df.columns])
    every = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("position"))
    return every.join(counts, "position", "left").select(
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
    ).orderBy("position")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per column (relative standard deviation ``rsd``).

    Each value is hashed to a long with its column's position, unpivoted, and
    the sketch is kept per column group: one sketch buffer per group instead of
    one aggregation row holding a sketch for every column, and the partial
    sketches combine map-side.
    """
    keyed = F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.xxhash64(_normalized(df, c)).alias("h"),
                 _normalized(df, c).isNull().alias("missing"))
        for i, c in enumerate(df.columns)
    ]))
    names = F.array(*[F.lit(c) for c in df.columns])
    est = (
        df.select(keyed).where(~F.col("missing"))
        .groupBy("position").agg(F.approx_count_distinct("h", rsd).alias("distinct"))
    )
    every = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("position"))
    return every.join(est, "position", "left").select(
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
    ).orderBy("position")


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Frequency of each label value, nulls not counted, ascending label."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(label)
    )


def distinct_values(df: DataFrame, col: str, order_col: str = "row_id") -> DataFrame:
    """Distinct values in order of first appearance (null is a value).

    The window runs over the grouped distinct values, whose number is the
    column's cardinality, not over rows.
    """
    firsts = df.groupBy(col).agg(F.min(order_col).alias("first_row"))
    w = Window.orderBy("first_row")
    return firsts.select(F.row_number().over(w).cast("int").alias("position"), col, "first_row")


def group_rate(df: DataFrame, key: str, label: str = "label") -> DataFrame:
    """Rows, positives and positive rate per non-null key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
        )
        .withColumn("rate", F.col("positives") / F.col("rows"))
    )


_MOMENTS = T.StructType([
    T.StructField("pair", T.IntegerType()), T.StructField("n", T.DoubleType()),
    T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()), T.StructField("syy", T.DoubleType()),
    T.StructField("sxy", T.DoubleType()),
])


def _pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per column pair: pairwise-complete co-moments sxx, syy, sxy.

    Values are shifted by their column mean first (one cheap pass), so plain
    sums of squares and products stay well conditioned. Each Arrow batch is
    reduced inside its task to one row of partial sums per pair with matrix
    products over the presence mask (numpy), and one aggregation by pair adds
    the partial sums; only pairs x batches rows are shuffled.
    """
    import numpy as np
    import pyarrow as pa

    cols = sorted({c for pair in pairs for c in pair})
    index = {c: i for i, c in enumerate(cols)}
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shifted = [
        (F.col(c).cast("double") - F.lit(means[c] if means[c] is not None else 0.0)).alias(c) for c in cols
    ]
    ia = np.array([index[a] for a, _ in pairs])
    ib = np.array([index[b] for _, b in pairs])

    def partial(batches):
        for batch in batches:
            x = np.column_stack([
                batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(len(cols))
            ]) if batch.num_rows else np.zeros((0, len(cols)))
            mask = ~np.isnan(x)
            m = mask.astype(np.float64)
            xc = np.where(mask, x, 0.0)
            n = m.T @ m
            s = xc.T @ m          # s[i, j]: sum of column i over rows where i and j are present
            q = (xc * xc).T @ m
            p = xc.T @ xc
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(n[ia, ib]),
                 pa.array(s[ia, ib]), pa.array(s[ib, ia]), pa.array(q[ia, ib]), pa.array(q[ib, ia]),
                 pa.array(p[ia, ib])],
                names=[f.name for f in _MOMENTS.fields],
            )

    sums = (
        df.select(*shifted).mapInArrow(partial, _MOMENTS)
        .groupBy("pair").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    )
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    name = F.element_at(names, F.col("pair") + 1)
    n = F.when(F.col("n") > 0, F.col("n"))
    return sums.select(
        name["a"].alias("col_a"), name["b"].alias("col_b"),
        (F.col("sxx") - F.col("sx") * F.col("sx") / n).alias("sxx"),
        (F.col("syy") - F.col("sy") * F.col("sy") / n).alias("syy"),
        (F.col("sxy") - F.col("sx") * F.col("sy") / n).alias("sxy"),
    )


def _r(m: DataFrame) -> DataFrame:
    # try_divide gives null for a constant column (zero variance) or fewer than two rows.
    return m.select("col_a", "col_b", F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (self-pairs included) over pairwise-complete rows."""
    pairs = [(a, b) for a, b in itertools.combinations_with_replacement(cols, 2)]
    half = _r(_pair_moments(df, pairs))
    mirrored = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"
    )
    return half.unionByName(mirrored)


def rank_correlations(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """Every column by signed r with the label, descending, nulls last, then by name."""
    pairs = [(c, label) for c in cols]
    r = _r(_pair_moments(df, pairs)).select(F.col("col_a").alias("column_name"), "r")
    w = Window.orderBy(F.desc_nulls_last("r"), F.asc("column_name"))
    return r.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "r")


def pair_distribution(df: DataFrame, cols: Sequence[str], label: str = "label", bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts for each column pair and label."""
    stats = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).first()

    def bin_of(c):
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            return F.lit(1)
        raw = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)) + 1
        return F.least(F.lit(bins).cast("long"), raw).cast("int")

    binned = df.select(label, *[F.when(F.col(c).isNotNull(), bin_of(c)).alias(c) for c in cols])
    pairs = list(itertools.combinations(cols, 2))
    long = binned.select(
        label,
        F.inline(F.array(*[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                     F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
            for a, b in pairs
        ])),
    ).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("col_a", "col_b", label, "bin_a", "bin_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def class_density(df: DataFrame, cols: Sequence[str], label: str = "label", grid: int = 200) -> DataFrame:
    """Gaussian kernel density per column and class, scaled by class share.

    Bandwidth is the class's sample deviation times n_c^(-1/5). Values are first
    counted per (column, class, value); each distinct value then meets the fixed
    grid of its (column, class), so the work follows distinct values times grid.
    """
    long = df.select(
        label,
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])),
    ).where(F.col("v").isNotNull() & F.col(label).isNotNull())
    n_total = df.where(F.col(label).isNotNull()).count()
    stats = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n_c"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    )
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n_c").cast("double"), F.lit(-0.2))).where(
        F.col("h").isNotNull() & (F.col("h") > 0)
    )
    # One row per (feature, class, k): a fixed-size grid generated on each group's row.
    grid_df = stats.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))).withColumn(
        "x",
        (F.col("lo") - 3 * F.col("h"))
        + F.col("k") * ((F.col("hi") - F.col("lo")) + 6 * F.col("h")) / F.lit(grid - 1),
    )
    counts = long.groupBy("feature", label, "v").agg(F.count(F.lit(1)).alias("cnt"))
    joined = grid_df.join(counts, ["feature", label])
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = joined.groupBy("feature", label, "k", "x", "h", "n_c").agg(
        F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("s")
    )
    return dens.select(
        "feature",
        F.col(label).cast("int").alias(label),
        "k",
        "x",
        (F.col("s") / (F.lit(float(n_total)) * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def preview(df: DataFrame, n: int = 5, order_col: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order_col`` with a rank; a distributed top-k."""
    top = df.orderBy(order_col).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order_col)).cast("int").alias("rank"), *df.columns)
