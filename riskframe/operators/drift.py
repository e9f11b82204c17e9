"""How far the values of one table have shifted from those of another, per feature.

Both tables are first counted per distinct value. The baseline's counts give at
most 255 cut points a feature; the population stability index then compares the
shares of the bins between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_totals

BINS = 256


def value_counts(df: DataFrame, features: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Rows per group, feature and non-null value."""
    long = df.unpivot(list(groups), list(features), "feature", "value").where(F.col("value").isNotNull())
    return long.groupBy(*groups, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def _bin(cuts: Column, value: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c < value))


def baseline_bins(counts: DataFrame, bins: int = BINS) -> DataFrame:
    """Per feature: ``cuts``, the values at equal steps of its rows, and the smoothed ``shares`` of the bins.

    A bin reaches up to its cut point; the last one lies above them all.
    """
    totals = counts.groupBy("feature").agg(F.sum("n").alias("_all"))
    # A bucket that rises with the value, so that no feature is ranked in one task.
    bucket = F.floor(F.asinh("value") * 64)
    ranked = running_totals(counts, ["feature"], [F.asc("value")], bucket, {"n": F.col("n")}).join(totals, "feature")

    def steps(rows: Column) -> Column:
        return F.least(F.floor(F.lit(bins) * rows / F.col("_all")), F.lit(bins - 1))

    is_cut = steps(F.col("cum_n")) > steps(F.col("cum_n") - F.col("n"))
    cuts = ranked.where(is_cut).groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("cuts"))
    per_bin = counts.join(F.broadcast(cuts), "feature").groupBy(
        "feature", "cuts", _bin(F.col("cuts"), F.col("value")).alias("bin")).agg(F.sum("n").alias("n"))
    filled = per_bin.groupBy("feature", "cuts").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_n"), F.sum("n").alias("_all"))
    size = F.size("cuts") + 1
    return filled.select("feature", "cuts", F.transform(
        F.sequence(F.lit(0), F.size("cuts")),
        lambda b: (F.coalesce(F.try_element_at("_n", b), F.lit(0)) + 0.5) / (F.col("_all") + size / 2),
    ).alias("shares"))


def drift(counts: DataFrame, baseline: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Stability index per group and feature, and about what chance alone would give."""
    # One row per feature, each with fewer than 256 cut points.
    per_bin = counts.join(F.broadcast(baseline.select("feature", "cuts")), "feature").groupBy(
        *groups, "feature", _bin(F.col("cuts"), F.col("value")).alias("bin")).agg(F.sum("n").alias("n"))
    filled = per_bin.groupBy(*groups, "feature").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_n"), F.sum("n").alias("rows"))
    size = F.size("shares")

    def term(p: Column, b: Column) -> Column:
        n = F.coalesce(F.try_element_at("_n", b), F.lit(0))
        q = (n + p * size / 2) / (F.col("rows") + size / 2)
        return (q - p) * F.log(q / p)

    return filled.join(F.broadcast(baseline), "feature").select(
        *groups, "feature", "rows",
        F.aggregate(F.transform("shares", term), F.lit(0.0), lambda a, x: a + x).alias("psi"),
        ((size - 1) / F.col("rows")).alias("chance"),
    )
