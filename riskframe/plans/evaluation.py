"""Jobs that evaluate the outside models' stored scores (the ``risk_scores`` table).

Every model is evaluated in the same pass: the grouping key is ``model_name``
(plus ``site`` or ``fold`` where asked), never a loop over models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import percent_text, predicted_class, risk_band as band_of
from riskframe.operators import metrics as M
from riskframe.operators.isotonic import apply_isotonic, fit_isotonic
from riskframe.operators.versions import current_versions
from riskframe.sources.tables import read_exams, read_risk_scores

MODEL = ["model_name"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.labelled_rows(read_risk_scores(spark, data_dir))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard class of every stored score (null score gives null)."""
    s = read_risk_scores(spark, data_dir)
    return s.select(
        "score_id", "model_name", "score", "label",
        predicted_class(F.col("score"), F.col("model_name")).alias("predicted"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_labelled(spark, data_dir), MODEL)


def _counts_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    counts = M.confusion_counts(_labelled(spark, data_dir), MODEL)
    return counts.select("model_name", M.counts_metrics(counts)[name].alias(name))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts_metric(spark, data_dir, "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts_metric(spark, data_dir, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts_metric(spark, data_dir, "recall")


def f_beta(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    counts = M.confusion_counts(_labelled(spark, data_dir), MODEL)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("model_name", M.f_beta_of(tp, fp, fn, beta).alias("f_beta"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_labelled(spark, data_dir), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_labelled(spark, data_dir), MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_labelled(spark, data_dir), MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(_labelled(spark, data_dir), MODEL)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.compare_models(_labelled(spark, data_dir), MODEL)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_series(compare_models(spark, data_dir), MODEL)


def evaluate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (site, model): rows, positives, accuracy, recall and exact AUC.

    Scores are joined to current exam versions on exam_id (an equi-join both
    sides shuffle on; only exam_id and site of the exams are read).
    """
    sites = current_versions(read_exams(spark, data_dir).select("exam_id", "loaded_at", "site")).select(
        "exam_id", "site"
    )
    scored = _labelled(spark, data_dir).join(sites, "exam_id")
    groups = ["site", "model_name"]
    counts = M.confusion_counts(scored, groups)
    m = M.counts_metrics(counts)
    table = counts.select(
        *groups, "rows", (F.col("tp") + F.col("fn")).alias("positives"), m["accuracy"].alias("accuracy"),
        m["recall"].alias("recall"),
    )
    return table.join(M.roc_auc(scored, groups), groups, "left")


def cv_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _labelled(spark, data_dir).where(F.col("fold").isNotNull())
    return M.fold_recalls(scored, MODEL)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed outcome rate in each model's score deciles."""
    return M.calibration(_labelled(spark, data_dir), MODEL)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the threshold of greatest F2 on its cross-validation rows, judged on its held-out rows.

    ``default_f2`` is what the usual threshold of 0.5 gives there.
    """
    scored = _labelled(spark, data_dir).where(~F.isnan("score"))
    chosen = M.best_threshold(scored.where(F.col("fold").isNotNull()), MODEL)
    held_out = scored.where(F.col("fold").isNull())
    moved = held_out.join(F.broadcast(chosen), MODEL).withColumn("predicted", (F.col("score") >= F.col("threshold")).cast("int"))
    counts, usual = M.confusion_counts(moved, MODEL), M.confusion_counts(held_out, MODEL)
    values = M.counts_metrics(counts)
    found = counts.select("model_name", *[values[k].alias(k) for k in ("precision", "recall", "f2")])
    default = usual.select("model_name", M.counts_metrics(usual)["f2"].alias("default_f2"))
    return chosen.withColumnRenamed("best", "cv_f2").join(found, MODEL, "left").join(default, MODEL, "left")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score with the outcome rate that its model's scores stand for, their order kept."""
    scores = read_risk_scores(spark, data_dir)
    return apply_isotonic(scores.select("score_id", "model_name", "score"), fit_isotonic(scores))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_risk_scores(spark, data_dir)
    return s.select("score_id", "score", band_of(F.col("score")).alias("band"))


def format_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_risk_scores(spark, data_dir)
    return s.select("score_id", F.round("score", 3).alias("score_3"), percent_text(F.col("score")).alias("risk_text"))


# Reference SQL (DuckDB dialect) for the metrics of stored scores; boosted
# models count a score of exactly 0.5 as class 1, the others as class 0.
LABELLED_SCORES_SQL = """
SELECT model_name, score, label,
       CASE WHEN starts_with(model_name, 'boost') THEN (score >= 0.5)::INT ELSE (score > 0.5)::INT END AS predicted
FROM risk_scores WHERE score IS NOT NULL AND label IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
models AS (SELECT DISTINCT model_name FROM s),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, predicted))
SELECT m.model_name, c.label, c.predicted, count(s.model_name) AS rows
FROM models m CROSS JOIN cells c
LEFT JOIN s ON s.model_name = m.model_name AND s.label = c.label AND s.predicted = c.predicted
GROUP BY ALL
"""

ACCURACY_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL})
SELECT model_name, avg((label = predicted)::INT) AS accuracy FROM s GROUP BY model_name
"""

PRECISION_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL})
SELECT model_name, coalesce(sum(label * predicted) / nullif(sum(predicted), 0), 0.0) AS precision
FROM s GROUP BY model_name
"""

RECALL_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL})
SELECT model_name, coalesce(sum(label * predicted) / nullif(sum(label), 0), 0.0) AS recall
FROM s GROUP BY model_name
"""

ROC_AUC_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_name, score),
r AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM c
)
SELECT model_name, sum(pos * (neg_below + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc
FROM r GROUP BY model_name
"""

SCORE_CALIBRATION_SQL = """
WITH s AS (
    SELECT model_name, score, label,
           1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score) - 1)
               // count(*) OVER (PARTITION BY model_name) AS decile
    FROM risk_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL
)
SELECT model_name, decile, count(*) AS rows, sum(label) AS positives, avg(score) AS mean_score,
       avg(label) AS observed_rate
FROM s GROUP BY model_name, decile
"""

CHOOSE_THRESHOLD_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL.replace("score, label,", "score, label, fold,")} AND NOT isnan(score)),
c AS (SELECT DISTINCT model_name, score AS t FROM s WHERE fold IS NOT NULL),
f AS (
    SELECT c.model_name, t, 5.0 * sum(label * (score >= t)::INT) / nullif(4 * sum(label) + sum((score >= t)::INT), 0) AS f2
    FROM c JOIN s ON s.model_name = c.model_name AND s.fold IS NOT NULL GROUP BY ALL
),
b AS (SELECT model_name, t, coalesce(f2, 0.0) AS f2 FROM f
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY coalesce(f2, 0.0) DESC, t DESC) = 1),
h AS (
    SELECT b.model_name, count(*) AS n, sum(label) AS p, sum((score >= t)::INT) AS said,
           sum(label * (score >= t)::INT) AS tp, sum(predicted) AS said_5, sum(label * predicted) AS tp_5
    FROM b JOIN s ON s.model_name = b.model_name AND s.fold IS NULL GROUP BY ALL
)
SELECT b.model_name, b.t AS threshold, b.f2 AS cv_f2,
       CASE WHEN n > 0 THEN coalesce(tp / nullif(said, 0), 0.0) END AS precision,
       CASE WHEN n > 0 THEN coalesce(tp / nullif(p, 0), 0.0) END AS recall,
       CASE WHEN n > 0 THEN coalesce(5.0 * tp / nullif(4 * p + said, 0), 0.0) END AS f2,
       CASE WHEN n > 0 THEN coalesce(5.0 * tp_5 / nullif(4 * p + said_5, 0), 0.0) END AS default_f2
FROM b LEFT JOIN h USING (model_name)
"""
