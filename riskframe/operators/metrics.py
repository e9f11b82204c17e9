"""Classification metrics over scored rows, for any grouping (model, fold, site).

Input rows carry ``label`` (0/1), ``predicted`` (0/1) and ``score``. Counting
metrics are one aggregation of four conditional counts per group, combined
map-side. Curve metrics first collapse rows to one per (group, distinct score),
whose number is bounded by the score resolution, and run their running totals
through the bucketed helper in ``ranking``, so no group is ever one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import predicted_class, ratio, ratio_or_null
from riskframe.operators.ranking import next_in_order, running_totals, unit_bucket


def labelled_rows(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with a known score and label, with the stored models' class rule."""
    return scores.where(F.col("score").isNotNull() & F.col("label").isNotNull()).withColumn(
        "predicted", predicted_class(F.col("score"), F.col("model_name"), threshold)
    )


def confusion_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """tp, fp, fn, tn and rows per group."""
    y, p = F.col("label"), F.col("predicted")
    return scored.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def accuracy_of(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    return ratio(tp + tn, tp + fp + fn + tn)


def precision_of(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall_of(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f_beta_of(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    b2 = float(beta) ** 2
    return ratio(F.lit(1 + b2) * tp, F.lit(1 + b2) * tp + F.lit(b2) * fn + fp)


def counts_metrics(counts: DataFrame) -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": accuracy_of(tp, fp, fn, tn),
        "precision": precision_of(tp, fp),
        "recall": recall_of(tp, fn),
        "f1": f_beta_of(tp, fp, fn, 1.0),
        "f2": f_beta_of(tp, fp, fn, 2.0),
    }


def confusion_matrix(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Four rows per group, one per (label, predicted), empty cells as 0."""
    counts = confusion_counts(scored, groups)
    cells = F.array(
        *[
            F.struct(F.lit(y).alias("label"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
            for y, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*groups, F.inline(cells))


def classification_report(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(scored, groups)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = F.col("rows")
    # Class 0 as the positive class swaps the roles of the cells.
    p1, r1, f1 = precision_of(tp, fp), recall_of(tp, fn), f_beta_of(tp, fp, fn, 1.0)
    p0, r0, f0 = precision_of(tn, fn), recall_of(tn, fp), f_beta_of(tn, fn, fp, 1.0)
    s1, s0 = (tp + fn), (tn + fp)

    def wavg(a, b):
        return ratio(a * s0 + b * s1, n)

    def row(item, p, r, f, s):
        return F.struct(
            F.lit(item).alias("item"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    items = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, accuracy_of(tp, fp, fn, tn), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(*groups, F.inline(items))


def score_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("pos"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("neg"),
    )


def _descending_totals(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Running tp and fp at each distinct score, scores taken in descending order."""
    return running_totals(
        counts, groups, [F.desc("score")], unit_bucket(F.col("score")),
        {"tp": F.col("pos"), "fp": F.col("neg")}, descending_buckets=True,
    ).withColumnsRenamed({"cum_tp": "tp", "cum_fp": "fp"})


def auc_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact ROC area from per-score counts: ties count half (Mann-Whitney)."""
    cum = _descending_totals(counts, groups)
    # Positives strictly above this score, plus half of those tied with it.
    above = F.col("tp") - F.col("pos")
    return cum.groupBy(*groups).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).select(*groups, ratio_or_null(F.col("_num"), F.col("_p") * F.col("_n")).alias("auc"))


def roc_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    return auc_from_counts(score_counts(scored, groups), groups)


def approx_roc_auc(scored: DataFrame, groups: Sequence[str], bins: int = 100_000) -> DataFrame:
    """ROC area from scores binned to ``1 / bins``: memory bounded by bins per group.

    Pairs whose scores fall in one bin count half, so the error is at most half
    the share of (positive, negative) pairs sharing a bin with different scores.
    """
    binned = scored.withColumn("score", F.floor(F.col("score") * bins) / F.lit(float(bins)))
    counts = score_counts(binned, groups)
    auc = auc_from_counts(counts, groups)
    totals = counts.groupBy(*groups).agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives")
    )
    return totals.join(auc, list(groups)).select(*groups, "positives", "negatives", "auc")


def roc_curve(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """ROC points at every distinct score, collinear inner points dropped, origin first."""
    counts = score_counts(scored, groups)
    cum = _descending_totals(counts, groups)
    bucket = unit_bucket(F.col("score"))
    nxt = next_in_order(cum, groups, [F.desc("score")], bucket, ["pos", "neg"], descending_buckets=True)
    # The second difference of the running counts is the change in per-score counts;
    # the first point has no predecessor and the last no successor, and both stay.
    first = F.col("tp") == F.col("pos")
    first = first & (F.col("fp") == F.col("neg"))
    last = F.col("next_pos").isNull()
    keep = first | last | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    kept = nxt.where(keep)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    numbered = running_totals(
        kept, groups, [F.desc("score")], unit_bucket(F.col("score")), {"point": F.lit(1)},
        descending_buckets=True,
    ).join(totals, list(groups))
    points = numbered.select(
        *groups,
        F.col("cum_point").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        ratio_or_null(F.col("fp"), F.col("_N")).alias("fpr"),
        ratio_or_null(F.col("tp"), F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        *groups,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def compare_models(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Counts, accuracy, precision, recall, F1 and exact AUC per group."""
    counts = confusion_counts(scored, groups)
    m = counts_metrics(counts)
    table = counts.select(*groups, "rows", *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")])
    return table.join(roc_auc(scored, groups), list(groups), "left")


def metric_series(comparison: DataFrame, groups: Sequence[str],
                  metrics: Sequence[str] = ("accuracy", "precision", "recall", "f1", "auc")) -> DataFrame:
    """Long form of a comparison: one (group, metric, score) row per metric."""
    return comparison.unpivot(list(groups), list(metrics), "metric", "score")


def best_threshold(scored: DataFrame, groups: Sequence[str], beta: float = 2.0) -> DataFrame:
    """Per group the score from which on class 1 should be predicted: ``threshold`` and its ``best``, the greatest F-beta.

    Every distinct score is a candidate; of equally good ones the greatest is taken.
    """
    reached = _descending_totals(score_counts(scored, groups), groups)
    positives = scored.groupBy(*groups).agg(F.count_if(F.col("label") == 1).alias("_P"))
    value = f_beta_of(F.col("tp"), F.col("fp"), F.col("_P") - F.col("tp"), beta)
    best = reached.join(positives, list(groups)).groupBy(*groups).agg(
        F.max(F.struct(value.alias("best"), F.col("score").alias("threshold"))).alias("_b"))
    return best.select(*groups, "_b.threshold", "_b.best")


def fold_recalls(scored: DataFrame, groups: Sequence[str], fold: str = "fold") -> DataFrame:
    """Recall per (group, fold), then per group the recalls in fold order and their plain mean."""
    per_fold = confusion_counts(scored, [*groups, fold]).select(
        *groups, fold, recall_of(F.col("tp"), F.col("fn")).alias("recall")
    )
    collected = per_fold.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct(F.col(fold).alias("f"), F.col("recall").alias("r")))).alias("_fr"),
        F.avg("recall").alias("mean_recall"),
        F.count(F.lit(1)).cast("int").alias("folds"),
    )
    return collected.select(
        *groups, "folds", F.transform("_fr", lambda s: s["r"]).alias("fold_recalls"), "mean_recall"
    )


def calibration(scored: DataFrame, groups: Sequence[str], parts: int = 10) -> DataFrame:
    """Rows, positives, mean score and observed rate per group and score decile.

    A row's decile follows from the number of rows with a smaller score, so equal
    scores share one, and a decile can be missing.
    """
    counts = score_counts(scored.where(~F.isnan("score")), groups).withColumn("n", F.col("pos") + F.col("neg"))
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("_all"))
    ranked = running_totals(counts, groups, [F.asc("score")], unit_bucket(F.col("score")), {"n": F.col("n")})
    smaller = F.col("cum_n") - F.col("n")
    decile = (F.floor(F.lit(parts) * smaller / F.col("_all")) + 1).cast("int")
    return ranked.join(totals, list(groups)).groupBy(*groups, decile.alias("decile")).agg(
        F.sum("n").alias("rows"), F.sum("pos").alias("positives"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        (F.sum("pos") / F.sum("n")).alias("observed_rate"),
    )
