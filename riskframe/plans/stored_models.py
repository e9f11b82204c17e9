"""Jobs that score and explain the cleaned exams with the stored tree models.

Scoring compiles each stored model into one Spark expression; attributions run
the per-leaf closed form of ``operators.trees`` inside ``mapInArrow``. Both are
narrow: every row is scored and explained where it lies, with no shuffle. The
ranking of attributions per row (top drivers, waterfall) uses array functions
on the row's own 13 values, so it needs no window or shuffle either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.functions.columns import short_decimal
from riskframe.operators import clean as C
from riskframe.operators import dependence as D
from riskframe.operators import trees as TR
from riskframe.plans.cleaning import cleaned_once
from riskframe.session import new_run_dir, write_table
from riskframe.sources.tables import read_exams, read_models, read_tree_nodes

FOREST = "forest_v1"
BOOSTED = "boost_v1"


def stored(spark: SparkSession, data_dir: str, model_name: str) -> TR.TreeEnsemble:
    return TR.stored_ensemble(read_models(spark, data_dir), read_tree_nodes(spark, data_dir), model_name)


def model_names(spark: SparkSession, data_dir: str, limit: int = 1000) -> list[str]:
    """Names of the stored models (a small fixed table; its size is checked)."""
    models = read_models(spark, data_dir)
    n = models.count()
    if n > limit:
        raise ValueError(f"{n} stored models; at most {limit} are scored in one job")
    return [r["model_name"] for r in models.select("model_name").orderBy("model_name").collect()]


def score_with(rows: DataFrame, ens: TR.TreeEnsemble, name: str, carry: Sequence[str] = ()) -> DataFrame:
    return TR.scored(rows, ens, "row_id", carry).select("row_id", *carry, F.lit(name).alias("model_name"), "score")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every cleaned row under each stored model."""
    rows = C.clean_exams(read_exams(spark, data_dir))
    out = None
    for name in model_names(spark, data_dir):
        scored = score_with(rows, stored(spark, data_dir, name), name)
        out = scored if out is None else out.unionByName(scored)
    return out


def site_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and stored model: rows scored, high-risk rows, mean risk, positives.

    The site of a cleaned row is that of its smallest exam, carried through the
    dedup aggregation, so no join back to the exams is needed.
    """
    rows = C.clean_exams(read_exams(spark, data_dir), carry=["site"])
    parts = []
    for name in model_names(spark, data_dir):
        ens = stored(spark, data_dir, name)
        parts.append(score_with(rows, ens, name, carry=["site", S.LABEL]).select("site", S.LABEL, "model_name", "score"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.groupBy("site", "model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("score") > 0.5).cast("bigint").alias("high"),
        F.avg("score").alias("mean_risk"),
        F.count_if(F.col(S.LABEL) == 1).cast("bigint").alias("positives"),
    )


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.expected_values(read_models(spark, data_dir), read_tree_nodes(spark, data_dir))


def explained(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Per cleaned row: base, margin, feature values and attributions (arrays)."""
    rows = cleaned_once(spark, data_dir, new_run_dir(spark, "explained"))
    return TR.explain(rows, stored(spark, data_dir, model_name))


def explain_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.long_attributions(explained(spark, data_dir, BOOSTED), S.FEATURES)


def explain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.long_attributions(explained(spark, data_dir, FOREST), S.FEATURES)


def mean_abs_attribution(attr: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Mean |phi| per feature, ranked (ties to the earlier training position).

    A partial aggregation per feature; only 13 rows reach the final window.
    """
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    means = attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("mean_abs_phi"), order)
    return means.select("feature", "mean_abs_phi", F.row_number().over(w).cast("int").alias("rank"))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_abs_attribution(explain_boosted(spark, data_dir))


def feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each boosted attribution with its raw value and place between p05 and p95.

    The percentiles are exact (linear interpolation) and model-sized: 13 pairs,
    attached to every row as literals.
    """
    rows = C.clean_exams(read_exams(spark, data_dir))
    q = rows.agg(*[F.percentile(F.col(f), F.array(F.lit(0.05), F.lit(0.95))).alias(f) for f in S.FEATURES]).first()
    p05 = F.create_map(*[x for f in S.FEATURES for x in (F.lit(f), F.lit(q[f][0] if q[f] else None))])
    p95 = F.create_map(*[x for f in S.FEATURES for x in (F.lit(f), F.lit(q[f][1] if q[f] else None))])
    attr = TR.long_attributions(TR.explain(rows, stored(spark, data_dir, BOOSTED)), S.FEATURES)
    lo, hi = p05[F.col("feature")], p95[F.col("feature")]
    place = F.when(hi == lo, F.lit(0.5)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("value") - lo) / (hi - lo)))
    )
    return attr.select("row_id", "feature", "value", "phi", place.alias("place"))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk over all cleaned rows under each stored model, one feature set to each of its values."""
    rows = write_table(C.clean_exams(read_exams(spark, data_dir)), f"{new_run_dir(spark, 'dependence')}/rows")
    models = {name: stored(spark, data_dir, name) for name in model_names(spark, data_dir)}
    return D.partial_dependence(rows, models, S.FEATURES)


def explain_rows(rows: DataFrame, chosen: DataFrame, ens: TR.TreeEnsemble) -> DataFrame:
    """Base, contributions, margin and probability of the chosen rows.

    ``chosen`` holds the wanted ``row_id`` values; a left-semi join keeps only
    those rows before any attribution work is done.
    """
    picked = rows.join(chosen.select("row_id").distinct(), "row_id", "left_semi")
    ex = TR.explain(picked, ens)
    margin = F.col("base") + F.aggregate("phi", F.lit(0.0), lambda a, b: a + b)
    return ex.select(
        "row_id", "base", F.col("phi").alias("contributions"), margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
    )


def ranked_drivers(phi: Column, vals: Column, features: Sequence[str] = S.FEATURES) -> Column:
    """The 13 (feature, value, phi) of a row by |phi| descending, ties in training order."""
    entries = F.arrays_zip(
        F.transform(phi, lambda p: F.lit(0.0) - F.abs(p)).alias("key"),
        F.sequence(F.lit(1), F.lit(len(features))).alias("position"),
        F.array(*[F.lit(f) for f in features]).alias("feature"),
        vals.alias("value"),
        phi.alias("phi"),
    )
    return F.transform(
        F.array_sort(entries),
        lambda e: F.struct(e["feature"].alias("feature"), e["value"].alias("value"), e["phi"].alias("phi")),
    )


def top_drivers_of(explained_rows: DataFrame, k: int = 5) -> DataFrame:
    """(row_id, drivers): the first ``k`` ranked drivers per row, as an array."""
    return explained_rows.select(
        "row_id", F.slice(ranked_drivers(F.col("phi"), F.col("vals")), 1, k).alias("drivers")
    )


def top_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    tops = top_drivers_of(explained(spark, data_dir, FOREST), k)
    return tops.select(
        "row_id",
        F.inline(F.arrays_zip(F.sequence(F.lit(1), F.size("drivers")).alias("rank"), F.col("drivers").alias("d"))),
    ).select("row_id", F.col("rank").cast("int").alias("rank"), "d.feature", "d.value", "d.phi")


def driver_lines(drivers: Column) -> Column:
    """One line per driver: '<feature> = <value>: increased risk' or '...: decreased risk'."""
    return F.array_join(
        F.transform(
            drivers,
            lambda d: F.concat(
                d["feature"], F.lit(" = "), short_decimal(d["value"]), F.lit(": "),
                F.when(d["phi"] > 0, F.lit("increased risk")).otherwise(F.lit("decreased risk")),
            ),
        ),
        "\n",
    )


def driver_text(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    tops = top_drivers_of(explained(spark, data_dir, FOREST), k)
    return tops.select("row_id", driver_lines(F.col("drivers")).alias("text"))


def waterfall_of(explained_rows: DataFrame, max_display: int = 10) -> DataFrame:
    """Steps from base to output: the largest contributions, then the rest merged."""
    shown = max_display - 1
    ranked = ranked_drivers(F.col("phi"), F.col("vals"))
    n_rest = len(S.FEATURES) - shown
    steps = F.concat(
        F.array(F.struct(F.lit("base").alias("item"), F.col("base").alias("contribution"))),
        F.transform(F.slice(ranked, 1, shown), lambda d: F.struct(d["feature"].alias("item"), d["phi"].alias("contribution"))),
        F.array(
            F.struct(
                F.lit(f"{n_rest} other features").alias("item"),
                F.aggregate(F.slice(ranked, shown + 1, n_rest), F.lit(0.0), lambda a, d: a + d["phi"]).alias("contribution"),
            )
        ),
    )
    with_steps = explained_rows.select("row_id", steps.alias("steps"))
    cumulative = F.transform(
        "steps",
        lambda s, i: F.struct(
            i.cast("int").alias("step"), s["item"].alias("item"), s["contribution"].alias("contribution"),
            F.aggregate(F.slice("steps", 1, i + 1), F.lit(0.0), lambda a, e: a + e["contribution"]).alias("cumulative"),
        ),
    )
    return with_steps.select("row_id", F.inline(cumulative))


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return waterfall_of(explained(spark, data_dir, FOREST))
