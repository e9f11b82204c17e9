"""Seeded stratified split, class-balanced folds, class weights and scaling.

The split ranks the rows of each class by a seeded 64-bit hash of their id, so
it does not depend on partitioning or input order, and every row of a class is
equally likely to land in test. Ranking a whole class with one window would put
half the table in one task; instead the hash range is cut into buckets of a
bounded size, bucket counts (a small table) give each bucket's offset, and rows
are ranked only within their bucket. A uniform hash keeps buckets balanced, so
no bucket is hot however large one class is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import schema as S

# At most this many rows share one ranking window.
BUCKET_ROWS = 1_000_000


def class_sizes(df: DataFrame, label: str = S.LABEL) -> dict[int, int]:
    """Rows per label value: one row per class."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def test_quotas(sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in all, by largest remainder.

    Each class first gets floor(share * n_c); the rows left over go one each
    to the classes with the largest fractional parts, lower label first on a tie.
    """
    share = Fraction(str(test_share))  # exact, so that equal parts compare equal
    total = math.ceil(share * sum(sizes.values()))
    exact = {c: share * k for c, k in sizes.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:max(left, 0)]:
        quota[c] += 1
    return quota


def _draw_key(id_col: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(id_col))


def ranked_in_class(df: DataFrame, label: str = S.LABEL, id_col: str = "row_id", seed: int = 42,
                    sizes: dict[int, int] | None = None) -> DataFrame:
    """Add ``draw_rank``: 1-based position of each row in its class's seeded order.

    The order is the seeded hash, then the id. The hash range maps onto
    ``buckets`` equal slices, so bucket order follows hash order; a row's rank
    is the rows of its class in earlier buckets plus its rank in its bucket.
    """
    sizes = sizes or class_sizes(df, label)
    largest = max(sizes.values(), default=0)
    buckets = max(1, math.ceil(largest / BUCKET_ROWS))
    key = _draw_key(id_col, seed)
    # Map the signed 64-bit hash onto [0, 1) and cut it into equal slices.
    unit = key.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    keyed = df.withColumns({
        "_key": key,
        "_bucket": F.least(F.floor(unit * buckets).cast("int"), F.lit(buckets - 1)),
    })
    per_bucket = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        label, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # label x bucket rows: at most classes x (rows / BUCKET_ROWS), small by construction.
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_key", id_col)
    return (
        keyed.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("draw_rank", (F.col("_offset") + F.row_number().over(in_bucket)).cast("bigint"))
        .drop("_key", "_bucket", "_offset")
    )


def stratified_split(df: DataFrame, label: str = S.LABEL, id_col: str = "row_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``draw_rank`` to every row.

    The first quota rows of each class in the seeded order are the test rows.
    """
    sizes = class_sizes(df, label)
    quota = test_quotas(sizes, test_share)
    ranked = ranked_in_class(df, label, id_col, seed, sizes)
    q = F.create_map(*[x for c, v in sorted(quota.items(), key=lambda kv: (kv[0] is None, kv[0])) if c is not None
                       for x in (F.lit(c), F.lit(v))])
    limit = F.coalesce(q[F.col(label)], F.lit(0)) if quota else F.lit(0)
    return ranked.withColumn("split", F.when(F.col("draw_rank") <= limit, "test").otherwise("train"))


def stratified_folds(split: DataFrame, label: str = S.LABEL, k: int = 5) -> DataFrame:
    """Fold 0..k-1 for the training rows of ``stratified_split``, null for test rows.

    Training rows are dealt round-robin in the seeded order, class after class,
    with each class starting where the previous one stopped: fold sizes then
    differ by at most one within each class and over all rows.
    """
    train = split.where(F.col("split") == "train")
    firsts = train.groupBy(label).agg(
        F.min("draw_rank").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    # One row per class: the window over it is tiny.
    starts = firsts.select(label, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    pos = F.col("_start") + F.col("draw_rank") - F.col("_first")
    return (
        split.join(F.broadcast(starts), label, "left")
        .withColumn("fold", F.when(F.col("split") == "train", F.pmod(pos, F.lit(k)).cast("int")))
        .drop("_first", "_start")
    )


def balanced_weights(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """One row per label: rows and weight n / (classes * rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("bigint").alias("rows"),
        (F.sum("rows").over(total) / (F.count(F.lit(1)).over(total) * F.col("rows"))).cast("double").alias("weight"),
    )


def with_class_weight(df: DataFrame, label: str = S.LABEL, weight: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (a join with one row per class)."""
    w = balanced_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(F.broadcast(w), label)


def positive_weight(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Negatives, positives and their ratio (null without positives)."""
    neg = F.count_if(F.col(label) == 0).cast("bigint")
    pos = F.count_if(F.col(label) == 1).cast("bigint")
    return df.agg(neg.alias("negatives"), pos.alias("positives")).select(
        "negatives", "positives", F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("weight")
    )


def fit_scaler(df: DataFrame, cols: Sequence[str] = S.FEATURES) -> DataFrame:
    """Mean and population deviation per column; a zero or undefined deviation is 1.

    One aggregation over the fitting rows; the result has one row per column.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"m_{c}").cast("double").alias("mean"), F.col(f"s_{c}").cast("double").alias("_sd"))
        for i, c in enumerate(cols)
    ]))
    return row.select(stack).select(
        F.col("position").cast("int").alias("position"), "feature", "mean",
        F.when((F.col("_sd").isNull()) | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
    )


def scaler_values(stats: DataFrame) -> dict[str, tuple[float | None, float]]:
    """The fitted statistics as {feature: (mean, scale)}; one row per feature."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}


def standardize(df: DataFrame, values: dict[str, tuple[float | None, float]], prefix: str = "") -> DataFrame:
    """(x - mean) / scale for every fitted column; nulls stay null.

    With a ``prefix`` the scaled columns are added beside the raw ones.
    """
    out = {}
    for c, (mean, scale) in values.items():
        m = F.lit(mean).cast("double")
        out[f"{prefix}{c}"] = ((F.col(c).cast("double") - m) / F.lit(float(scale))).alias(f"{prefix}{c}")
    return df.withColumns(out)
