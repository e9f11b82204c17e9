"""Jobs over the exam table: current versions, cleaning and the cleaned table's profile.

Every function here takes ``(spark, data_dir)``, reads the exam table below
``data_dir`` and returns a DataFrame. ``clean_exams`` and ``eda_report`` also
write their tables below the shared storage folder; the others stay lazy so a
caller can compose them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.operators import clean as C
from riskframe.operators import profile as P
from riskframe.operators import versions as V
from riskframe.session import new_run_dir, report, write_table
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_exams, read_requests, table_path

CLEAN_COLUMNS = ["row_id", *S.FEATURES, S.LABEL]
FIRST_FOUR = S.FEATURES[:4]


def current_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every exam (lazy)."""
    return V.current_versions(read_exams(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training table (lazy apart from the median fit)."""
    return C.clean_exams(read_exams(spark, data_dir))


def cleaned_once(spark: SparkSession, data_dir: str, run: str, carry: Sequence[str] = ()) -> DataFrame:
    """The cleaned training table for jobs that read it several times.

    The collapsed rows are written below ``run``, so that versions and copies are sorted out a single time.
    """
    collapsed = write_table(C.cleaned_unfilled(read_exams(spark, data_dir), carry), f"{run}/collapsed")
    return C.fill_values(collapsed, C.fit_medians(collapsed, S.FEATURES)).select(*CLEAN_COLUMNS, *carry)


def clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned training table and log the rows dropped as duplicates.

    The collapsed rows are written once; the medians, the fill and the dropped
    count all read those files, so the dedup shuffle runs a single time.
    """
    run = new_run_dir(spark, "clean_exams")
    collapsed = write_table(C.cleaned_unfilled(read_exams(spark, data_dir)), f"{run}/collapsed")
    medians = C.fit_medians(collapsed, S.FEATURES)
    counts = collapsed.agg(F.sum("copies").alias("current"), F.count(F.lit(1)).alias("clean")).first()
    out = write_table(C.fill_values(collapsed, medians).select(*CLEAN_COLUMNS), f"{run}/clean")
    report("clean_exams", current_rows=counts["current"], clean_rows=counts["clean"],
           dropped=(counts["current"] or 0) - counts["clean"], path=f"{run}/clean")
    return out


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label for every distinct load, only when the severity has more than two levels."""
    exams = read_exams(spark, data_dir).select("exam_id", "loaded_at", S.SEVERITY)
    loads = exams.dropDuplicates(["exam_id", "loaded_at"])
    levels = C.severity_levels(exams)
    return C.binarize_label(loads, levels)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct exam row once, with its number of copies."""
    return V.copy_counts(read_exams(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions with every missing feature filled by its exact median."""
    cur = C.nan_as_null(current_exams(spark, data_dir), S.FEATURES)
    return C.fill_values(cur, C.fit_medians(cur, S.FEATURES)).select("exam_id", *S.FEATURES)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``impute_median`` with sketch medians (rank error within 0.1%) for huge tables."""
    cur = C.nan_as_null(current_exams(spark, data_dir), S.FEATURES)
    return C.fill_values(cur, C.fit_approx_medians(cur, S.FEATURES, 10_000)).select("exam_id", *S.FEATURES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with a missing model name filled by the most frequent name."""
    req = read_requests(spark, data_dir)
    mode = C.fit_mode(req, "model_name")
    loads = req.select("request_id", "received_at", "model_name").dropDuplicates(["request_id", "received_at"])
    return C.fill_values(loads, {"model_name": mode})


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and numeric flag of every column that the exam files hold."""
    return P.column_types(spark, spark.read.parquet(table_path(data_dir, "exams")))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair view's columns: row_id, the first four features and the label."""
    return cleaned(spark, data_dir).select("row_id", *FIRST_FOUR, S.LABEL)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as loaded, as current versions and cleaned."""
    exams = read_exams(spark, data_dir)
    raw = P.row_count(exams, "raw")
    cur = P.row_count(V.current_versions(exams), "current")
    clean = P.row_count(C.clean_exams(exams), "clean")
    return raw.unionByName(cur).unionByName(clean)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw table and of the cleaned table."""
    exams = read_exams(spark, data_dir)
    return P.null_counts(exams, "raw").unionByName(P.null_counts(C.clean_exams(exams), "clean"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cleaned rows with the smallest row_id."""
    return P.preview(cleaned(spark, data_dir), 5)


def exam_versions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The stored table of current exam versions below ``out_dir``."""
    return KeyedTable(spark, f"{out_dir}/versions", S.EXAMS, "exam_id")


def upsert_exam_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all exam loads into the current-version table below ``out_dir``, or into a new one, and return it.

    Loads that the table has, or has later ones of, change nothing.
    """
    table = exam_versions_table(spark, out_dir or new_run_dir(spark, "exam_versions"))
    table.merge(read_exams(spark, data_dir), V.current_versions)
    return table.read()


def exam_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site data-quality counts of the exam loads."""
    return V.load_audit(read_exams(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column of the current versions."""
    return P.distinct_counts(current_exams(spark, data_dir))


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates (1% target error) of the same counts."""
    return P.approx_distinct_counts(current_exams(spark, data_dir), 0.01)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned label."""
    return P.class_counts(cleaned(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chest-pain codes in order of first appearance."""
    return P.distinct_values(cleaned(spark, data_dir), "cp")


def disease_rate_by_chest_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease rate per chest-pain type over the cleaned rows."""
    return P.group_rate(cleaned(spark, data_dir), "cp").orderBy("cp")


def disease_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease rate per site of the cleaned rows.

    The site of a cleaned row is the site of its smallest exam, which the dedup
    carries along with ``min_by``; there is no join back to the exams.
    """
    rows = C.clean_exams(read_exams(spark, data_dir), carry=["site"])
    return P.group_rate(rows, "site").select("site", "rows", "positives", "rate")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the features and the label."""
    return P.correlation_matrix(cleaned(spark, data_dir), [*S.FEATURES, S.LABEL])


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by signed correlation with the label."""
    return P.rank_correlations(cleaned(spark, data_dir), [*S.FEATURES, S.LABEL])


def pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten bin counts for each pair of the first four features, per class."""
    return P.pair_distribution(cleaned(spark, data_dir), FIRST_FOUR, S.LABEL, 10)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the first four features per class on a 200-point grid."""
    return P.class_density(cleaned(spark, data_dir), FIRST_FOUR, S.LABEL, 200)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling job as one long (section, item, value) table, written out.

    The cleaned table is written first and every section reads it, so cleaning
    runs once.
    """
    exams = read_exams(spark, data_dir)
    clean = clean_exams(spark, data_dir)

    def section(df: DataFrame, name: str, item, value) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.alias("item"), value.cast("double").alias("value"))

    shape = (
        section(P.row_count(exams, "raw"), "shape", F.lit("raw_rows"), F.col("rows"))
        .unionByName(section(P.row_count(exams, "raw"), "shape", F.lit("raw_columns"), F.col("columns")))
        .unionByName(section(P.row_count(clean, "clean"), "shape", F.lit("clean_rows"), F.col("rows")))
        .unionByName(section(P.row_count(clean, "clean"), "shape", F.lit("clean_columns"), F.col("columns")))
    )
    missing_raw = section(P.null_counts(exams), "missing_raw", F.col("column_name"), F.col("missing"))
    missing_clean = section(P.null_counts(clean), "missing_clean", F.col("column_name"), F.col("missing"))
    # Rows of current versions minus cleaned rows, as one signed sum of two counts.
    signed = V.current_versions(exams).select(F.lit(1).alias("n")).unionByName(clean.select(F.lit(-1).alias("n")))
    dup = section(signed.agg(F.sum("n").alias("n")), "duplicates", F.lit("dropped"), F.col("n"))
    classes = section(P.class_counts(clean), "class", F.col(S.LABEL).cast("string"), F.col("rows"))
    corr = section(P.rank_correlations(clean, [*S.FEATURES, S.LABEL]), "label_corr", F.col("column_name"), F.col("r"))
    rates = section(P.group_rate(clean, "cp"), "cp_rate", F.col("cp").cast("bigint").cast("string"), F.col("rate"))
    out = shape.unionByName(missing_raw).unionByName(missing_clean).unionByName(dup).unionByName(classes).unionByName(corr).unionByName(rates)
    return write_table(out, f"{new_run_dir(spark, 'eda_report')}/profile")


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# cleaning jobs return; the tests compare the Spark jobs with it.
_FEATURE_LIST = ", ".join(S.FEATURES)
_NAN_TO_NULL = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in S.FEATURES)
_FILLED = ", ".join(f"coalesce({f}, (SELECT median({f}) FROM collapsed)) AS {f}" for f in S.FEATURES)

CLEANED_ROWS_SQL = f"""
WITH cur AS (
    SELECT * FROM exams QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) = 1
), lab AS (
    SELECT exam_id, site, {_NAN_TO_NULL}, CASE WHEN target > 0 THEN 1 ELSE 0 END AS label FROM cur
), collapsed AS (
    SELECT min(exam_id) AS row_id, arg_min(site, exam_id) AS site, {_FEATURE_LIST}, label
    FROM lab GROUP BY {_FEATURE_LIST}, label
)
SELECT row_id, site, {_FILLED}, label FROM collapsed
"""

DISEASE_RATE_BY_CHEST_PAIN_SQL = f"""
WITH clean AS ({CLEANED_ROWS_SQL})
SELECT cp, count(*) AS rows, sum(label) AS positives, avg(label) AS rate
FROM clean WHERE cp IS NOT NULL GROUP BY cp ORDER BY cp
"""

DISEASE_RATE_BY_SITE_SQL = f"""
WITH clean AS ({CLEANED_ROWS_SQL})
SELECT site, count(*) AS rows, sum(label) AS positives, avg(label) AS rate
FROM clean WHERE site IS NOT NULL GROUP BY site
"""

CLASS_COUNTS_SQL = f"""
WITH clean AS ({CLEANED_ROWS_SQL})
SELECT label, count(*) AS rows FROM clean GROUP BY label ORDER BY label
"""
