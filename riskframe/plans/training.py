"""Training jobs: baseline logistic regression and forest, the boosted model, and their evaluation.

Every job starts from the written train and test tables of
``preparation.prepared_tables``. Logistic regression is an MLlib estimator, the
forest that of ``operators.forest``; the booster is the level-wise histogram
trainer of ``operators.boosting``. Trained trees become node tables, so scoring and
attribution share the code paths of the stored models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.functions.columns import predicted_class
from riskframe.operators import boosting as B
from riskframe.operators import learners as L
from riskframe.operators import metrics as M
from riskframe.operators import sampling as SP
from riskframe.operators import trees as TR
from riskframe.operators import unseen as U
from riskframe.operators.clean import clean_exams as clean_rows
from riskframe.plans import preparation as PR
from riskframe.plans.cleaning import cleaned_once
from riskframe.session import new_run_dir, report, write_table
from riskframe.sources.tables import read_exams

SCALED = [PR.SCALED_PREFIX + f for f in S.FEATURES]
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_tuned"


def prepared(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    from riskframe.plans.cleaning import clean_exams

    return PR.prepared_tables(spark, clean_exams(spark, data_dir), f"{run}/data")


# ---------------------------------------------------------------- logistic regression

def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on all cleaned rows, scaled by their own statistics."""
    rows = cleaned_once(spark, data_dir, new_run_dir(spark, "logistic"))
    values = SP.scaler_values(SP.fit_scaler(rows, S.FEATURES))
    scaled = SP.with_class_weight(SP.standardize(rows, values))
    model = L.fit_logistic(scaled, S.FEATURES)
    return L.logistic_terms(spark, model, S.FEATURES)


def validate_on_unseen_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how well a logistic regression learnt from all other sites does there.

    Accuracy, recall and ROC area are null where the other sites lack a class, and the
    area also where the site itself has one class only.
    """
    run = new_run_dir(spark, "unseen_sites")
    rows = cleaned_once(spark, data_dir, run, carry=["site"])
    models = write_table(U.fit_without_each(rows, S.FEATURES, "site"), f"{run}/models")
    scored = U.score_unseen(rows, models, S.FEATURES, "site").withColumn(
        "predicted", predicted_class(F.col("score"), F.lit(LOGISTIC)))
    sites = rows.groupBy("site").agg(
        F.count("*").alias("rows"), F.count_if(F.col(S.LABEL) == 1).alias("positives"))
    found = M.compare_models(scored, ["site"]).select("site", "accuracy", "recall", "auc")
    return sites.join(found, "site", "left")


# ---------------------------------------------------------------- forest

def train_forest(train: DataFrame, path: str):
    """Fit the balanced forest on raw training features and save it at ``path``."""
    model = L.fit_forest(SP.with_class_weight(train), S.FEATURES)
    L.save_forest(model, path)
    return model


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced 300-tree forest as a node table, saved below the run folder."""
    run = new_run_dir(spark, "forest")
    tables = prepared(spark, data_dir, run)
    train_forest(tables["train"], f"{run}/model")
    return L.saved_forest_nodes(spark, f"{run}/model", S.FEATURES)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forest at a fixed path twice (the second replaces the first) and read it back."""
    run = new_run_dir(spark, "saved_forest")
    tables = prepared(spark, data_dir, run)
    path = f"{run}/model"
    model = L.fit_forest(SP.with_class_weight(tables["train"]), S.FEATURES)
    L.save_forest(model, path)
    L.save_forest(model, path)
    return L.saved_forest_nodes(spark, path, S.FEATURES)


def load_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score the cleaned rows with a saved forest; without a path, train and save one first."""
    if path is None:
        run = new_run_dir(spark, "loaded_forest")
        tables = prepared(spark, data_dir, run)
        path = f"{run}/model"
        train_forest(tables["train"], path)
    model = L.load_forest(spark, path)
    return L.class1_probability(model, PR.cleaned(spark, data_dir), S.FEATURES)


# ---------------------------------------------------------------- baseline job

def scored_by(model, df: DataFrame, cols, name: str) -> DataFrame:
    """Test scores of a baseline model, with label and predicted class."""
    s = L.class1_probability(model, df, cols, keep=("row_id", S.LABEL))
    return s.select(
        "row_id", F.lit(name).alias("model_name"), "score", F.col(S.LABEL).alias("label"),
        predicted_class(F.col("score"), F.lit(name)).alias("predicted"),
    )


def evaluation_table(scored: DataFrame) -> DataFrame:
    counts = M.confusion_counts(scored, ["model_name"])
    m = M.counts_metrics(counts)
    return counts.select(
        "model_name", "tp", "fp", "fn", "tn", *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")]
    ).join(M.roc_auc(scored, ["model_name"]), "model_name", "left")


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and scale, fit the two baselines, evaluate them on the test rows, save the forest.

    Writes the scaler statistics (with the split tables), confusion matrices,
    ROC curves, classification reports and the forest below the run folder.
    """
    run = new_run_dir(spark, "baseline")
    tables = prepared(spark, data_dir, run)
    train, test = tables["train"], tables["test"]
    weighted = SP.with_class_weight(train)
    logistic = L.fit_logistic(weighted.select("row_id", S.LABEL, "weight", *SCALED), SCALED)
    forest = train_forest(train, f"{run}/forest")
    scored = write_table(
        scored_by(logistic, test, SCALED, LOGISTIC).unionByName(scored_by(forest, test, S.FEATURES, FOREST)),
        f"{run}/test_scores",
    )
    write_table(M.confusion_matrix(scored, ["model_name"]), f"{run}/confusion")
    write_table(M.roc_curve(scored, ["model_name"]), f"{run}/roc")
    write_table(M.classification_report(scored, ["model_name"]), f"{run}/report")
    out = write_table(evaluation_table(scored), f"{run}/metrics")
    report("train_baseline_models", path=run)
    return out


# ---------------------------------------------------------------- boosting

def boosting_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single split of the cleaned rows from margin 0 (g = 0.5 - y, h = 0.25, penalty 1).

    Per feature and distinct value, one aggregation gives G and H; running sums
    over the distinct values of each feature give every candidate's left side.
    The window runs over distinct values, not rows, so its size is bounded by
    the features' resolution.
    """
    rows = PR.cleaned(spark, data_dir)
    lam = 1.0
    g = F.lit(0.5) - F.col(S.LABEL)
    long = rows.select(
        g.alias("g"),
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                                    F.col(f).cast("double").alias("x")) for i, f in enumerate(S.FEATURES)])),
    ).where(F.col("x").isNotNull())
    per_value = long.groupBy("position", "feature", "x").agg(
        F.sum("g").alias("g"), F.count(F.lit(1)).alias("n")
    )
    # Two scalars over all rows, used as literals in the candidate expressions.
    tot = rows.agg(F.sum(g).alias("G"), F.count(F.lit(1)).alias("N")).first()
    G, N = float(tot["G"] or 0.0), int(tot["N"])
    w = Window.partitionBy("feature").orderBy("x")
    cum = per_value.select(
        "position", "feature", "x",
        F.sum("g").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("GL"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("NL"),
        F.lead("x").over(w).alias("x_next"),
    ).where(F.col("x_next").isNotNull())

    def score(gs: Column, ns: Column) -> Column:
        return gs * gs / (ns * F.lit(0.25) + F.lit(lam))

    gl, nl = F.col("GL"), F.col("NL")
    gr, nr = F.lit(G) - gl, F.lit(N) - nl
    cand = cum.select(
        "position", "feature", ((F.col("x") + F.col("x_next")) / 2).alias("threshold"),
        (score(gl, nl) + score(gr, nr) - F.lit(G * G / (N * 0.25 + lam))).alias("gain"),
        (-gl / (nl * F.lit(0.25) + F.lit(lam))).alias("left_value"),
        (-gr / (nr * F.lit(0.25) + F.lit(lam))).alias("right_value"),
        nl.cast("bigint").alias("left_rows"), nr.cast("bigint").alias("right_rows"),
    )
    best = cand.where(F.col("gain") > 0).orderBy(F.desc("gain"), "position", "threshold").limit(1)
    chosen = best.select("feature", "threshold", "gain", "left_value", "right_value", "left_rows", "right_rows")
    none = rows.sparkSession.createDataFrame(
        [(None, None, 0.0, -G / (N * 0.25 + lam), None, N, 0)],
        "feature string, threshold double, gain double, left_value double, right_value double, "
        "left_rows bigint, right_rows bigint",
    )
    # One row: the best split, or the single-leaf answer when no split gains.
    return chosen if chosen.take(1) else none


def positive_weights(train: DataFrame) -> DataFrame:
    """Training rows with weight = negatives / positives on positive rows, 1 otherwise."""
    pw = SP.positive_weight(train).first()["weight"]
    return train.withColumn(
        "weight", F.when(F.col(S.LABEL) == 1, F.lit(1.0 if pw is None else float(pw))).otherwise(F.lit(1.0))
    )


def train_booster(spark: SparkSession, train: DataFrame, store: str,
                  params: B.BoostParams | None = None) -> DataFrame:
    """Fit the booster on scaled training columns; return its node table (features by name)."""
    trees = B.fit_boosted(positive_weights(train), SCALED, store, params=params)
    return B.node_table(spark, trees, S.FEATURES)


def fixed_params(spark: SparkSession, data_dir: str) -> B.BoostParams:
    return B.BoostParams.from_values({p: fixed for p, _, fixed in PR.search_grids(spark, data_dir)})


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default booster (400 trees, depth 3) as a node table, written below the run folder."""
    run = new_run_dir(spark, "boosted")
    tables = prepared(spark, data_dir, run)
    nodes = train_booster(spark, tables["train"], f"{run}/work", B.BoostParams())
    return write_table(nodes, f"{run}/model")


def booster_ensemble(nodes: DataFrame) -> TR.TreeEnsemble:
    return TR.ensemble_from_nodes(nodes, S.FEATURES, "boosted", 0.0)


def score_booster(ens: TR.TreeEnsemble, df: DataFrame, name: str) -> DataFrame:
    return TR.scored(df, ens, carry=[S.LABEL], feature_cols=SCALED).select(
        "row_id", F.lit(name).alias("model_name"), "score", F.col(S.LABEL).alias("label"),
    ).withColumn("predicted", predicted_class(F.col("score"), F.lit(name)))


# Reference SQL (DuckDB dialect) for the boosting stump over the cleaned rows:
# every midpoint between consecutive distinct values of every feature, best
# gain first, ties to the earlier feature and then the smaller threshold.
def _stump_sql() -> str:
    from riskframe.plans.cleaning import CLEANED_ROWS_SQL

    unions = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{f}' AS feature, {f}::DOUBLE AS x, 0.5 - label AS g FROM clean"
        for i, f in enumerate(S.FEATURES)
    )
    return f"""
WITH clean AS ({CLEANED_ROWS_SQL}),
tot AS (SELECT sum(0.5 - label) AS G, count(*) AS N FROM clean),
long AS ({unions}),
per_value AS (SELECT position, feature, x, sum(g) AS g, count(*) AS n FROM long WHERE x IS NOT NULL GROUP BY ALL),
cum AS (
    SELECT position, feature, x,
           sum(g) OVER (PARTITION BY feature ORDER BY x) AS GL,
           sum(n) OVER (PARTITION BY feature ORDER BY x) AS NL,
           lead(x) OVER (PARTITION BY feature ORDER BY x) AS x_next
    FROM per_value
),
cand AS (
    SELECT position, feature, (x + x_next) / 2 AS threshold, GL, NL, G - GL AS GR, N - NL AS NR, G, N
    FROM cum, tot WHERE x_next IS NOT NULL
),
scored AS (
    SELECT *, GL * GL / (0.25 * NL + 1) + GR * GR / (0.25 * NR + 1) - G * G / (0.25 * N + 1) AS gain FROM cand
),
best AS (SELECT * FROM scored WHERE gain > 0 ORDER BY gain DESC, position, threshold LIMIT 1)
SELECT feature, threshold, gain, -GL / (0.25 * NL + 1) AS left_value, -GR / (0.25 * NR + 1) AS right_value,
       NL::BIGINT AS left_rows, NR::BIGINT AS right_rows FROM best
UNION ALL
SELECT NULL, NULL, 0.0, -G / (0.25 * N + 1), NULL, N::BIGINT, 0::BIGINT FROM tot
WHERE NOT EXISTS (SELECT 1 FROM best)
"""


BOOSTING_STUMP_SQL = _stump_sql()
