"""Jobs that turn the cleaned exams into the train and test tables of the trainers.

The split is stratified and seeded, folds follow the split's seeded order, and
the scaler is fitted on training rows only and applied to both splits. Every
step is an aggregation over a few keys plus narrow column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.operators import clean as C
from riskframe.operators import sampling as SP
from riskframe.session import new_run_dir, report, write_table
from riskframe.sources.tables import read_exams, read_search_space

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
SCALED_PREFIX = "z_"


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_exams(read_exams(spark, data_dir))


def split_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows with split, draw rank and fold."""
    return SP.stratified_folds(SP.stratified_split(rows, S.LABEL, "row_id", TEST_SHARE, SEED), S.LABEL, FOLDS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its split: a fifth in test, by class quota and seeded draw."""
    return SP.stratified_split(cleaned(spark, data_dir), S.LABEL, "row_id", TEST_SHARE, SEED).select(
        "row_id", S.LABEL, "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the training rows."""
    return (
        split_rows(cleaned(spark, data_dir))
        .where(F.col("split") == "train")
        .select("row_id", S.LABEL, "fold")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.stratified_split(cleaned(spark, data_dir), S.LABEL, "row_id", TEST_SHARE, SEED).where(
        F.col("split") == "train"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (classes * n_c) of the training rows."""
    return SP.balanced_weights(training_rows(spark, data_dir), S.LABEL).orderBy(S.LABEL)


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives among the training rows."""
    return SP.positive_weight(training_rows(spark, data_dir), S.LABEL)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler statistics fitted on all cleaned rows."""
    return SP.fit_scaler(cleaned(spark, data_dir), S.FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows scaled by statistics fitted on themselves."""
    rows = cleaned(spark, data_dir)
    values = SP.scaler_values(SP.fit_scaler(rows, S.FEATURES))
    return SP.standardize(rows, values).select("row_id", *S.FEATURES, S.LABEL)


def prepared_tables(spark: SparkSession, clean: DataFrame, run: str) -> dict[str, DataFrame]:
    """Write the train table, the test table and the scaler statistics below ``run``.

    ``clean`` should be a written table: the split reads it several times.
    Returns the three tables as read back from their files.
    """
    split = write_table(split_rows(clean), f"{run}/split")
    train = split.where(F.col("split") == "train")
    stats = write_table(SP.fit_scaler(train, S.FEATURES), f"{run}/scaler")
    values = SP.scaler_values(stats)
    cols = ["row_id", "split", "fold", S.LABEL, *S.FEATURES, *[SCALED_PREFIX + f for f in S.FEATURES]]
    scaled = SP.standardize(split, values, SCALED_PREFIX).select(*cols)
    out = {
        "train": write_table(scaled.where(F.col("split") == "train"), f"{run}/train"),
        "test": write_table(scaled.where(F.col("split") == "test"), f"{run}/test"),
        "scaler": stats,
    }
    return out


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fold and scale the cleaned rows; write train, test and scaler tables."""
    from riskframe.plans.cleaning import clean_exams

    run = new_run_dir(spark, "training_data")
    tables = prepared_tables(spark, clean_exams(spark, data_dir), run)
    report("prepare_training_data", path=run)
    return tables["train"].unionByName(tables["test"])


def search_grids(spark: SparkSession, data_dir: str, limit: int = 64) -> list[tuple[str, list[float], float]]:
    """The search space as (param, grid, fixed) in table order (a small fixed table)."""
    rows = read_search_space(spark, data_dir).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"search space has more than {limit} parameters")
    return [(r["param"], list(r["grid"]), r["fixed"]) for r in rows]


def draw_candidates(spark: SparkSession, grids: list[tuple[str, list[float], float]],
                    n: int = 25, seed: int = SEED) -> DataFrame:
    """``n`` distinct combinations of the grids, drawn without replacement.

    Combination i is decoded in mixed radix (last parameter fastest). The draw
    orders all indexes by a seeded hash and keeps the first n, which Spark runs
    as a per-partition top-n, so even a huge space is never materialized whole.
    """
    sizes = [len(g) for _, g, _ in grids]
    total = 1
    for s in sizes:
        total *= s
    idx = spark.range(total).select(F.col("id").alias("combo"), F.xxhash64(F.lit(seed), F.col("id")).alias("_key"))
    chosen = idx.orderBy("_key", "combo").limit(min(n, total))
    cols = []
    stride = total
    for (param, grid, _), size in zip(grids, sizes):
        stride //= size
        digit = F.floor(F.col("combo") / F.lit(stride)) % F.lit(size)
        cols.append(F.element_at(F.array(*[F.lit(float(v)) for v in grid]), (digit + 1).cast("int")).alias(param))
    from pyspark.sql import Window

    order = Window.orderBy("_key", "combo")
    return chosen.select(F.row_number().over(order).cast("int").alias("candidate"), *cols)


def sample_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 seeded, distinct parameter combinations of the boosted trainer."""
    return draw_candidates(spark, search_grids(spark, data_dir), 25, SEED)
