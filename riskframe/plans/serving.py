"""Scoring requests as a table: defaults, validation, scoring, explanation and notes.

A scoring form is one request at a time; here every request of a table (or of
a stream's micro-batch) goes through the same steps in one job. Each step is a
per-row expression, apart from the dedup of resent requests (a partial
aggregation by request_id) and the model lookup (a join with the small stored
model table). Scoring and attribution run where the rows lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schema as S
from riskframe.functions.columns import percent_text, risk_band, utc_month_start
from riskframe.operators.clean import clean_exams
from riskframe.operators.drift import baseline_bins, drift, value_counts
from riskframe.operators import trees as TR
from riskframe.plans.stored_models import driver_lines, model_names, ranked_drivers, stored
from riskframe.session import new_run_dir, report, write_table
from riskframe.sources.tables import read_exams, read_requests

DRIVERS = 5

DRIVER_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("phi", T.DoubleType()),
    ])
)


def first_copies(requests: DataFrame, *more: Column) -> DataFrame:
    """One row per request_id: its earliest arrival, features as doubles in training order.

    ``min_by`` combines map-side, so resends of a hot request collapse in every
    task before the shuffle. ``more`` holds further aggregates over a request's copies.
    """
    cols = ["requested_at", "site", "model_name", *S.FEATURES]
    first = requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("_r"), *more,
    )
    return first.select(
        "request_id", "_r.requested_at", "received_at", "_r.site", "_r.model_name",
        *[F.col(f"_r.{f}").cast("double").alias(f) for f in S.FEATURES], *first.columns[3:],
    )


def violations(cols: dict[str, Column] | None = None) -> Column:
    """Names of fields outside the form's inclusive ranges or code sets, in training order."""
    checks = []
    for f in S.FEATURES:
        c = cols[f] if cols else F.col(f)
        rule = S.FORM_RULES[f]
        if isinstance(rule, tuple):
            bad = ~c.between(float(rule[0]), float(rule[1]))
        else:
            bad = ~c.isin(*[float(v) for v in sorted(rule)])
        checks.append(F.when(c.isNotNull() & bad, F.lit(f)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_defaults(df: DataFrame) -> DataFrame:
    """Unset fields take the form defaults; site trimmed and upper-cased; model defaulted."""
    return df.withColumns({
        **{f: F.coalesce(F.col(f), F.lit(float(S.FORM_DEFAULTS[f]))) for f in S.FEATURES},
        "site": F.upper(F.trim(F.col("site"))),
        "model_name": F.coalesce(F.col("model_name"), F.lit(S.DEFAULT_MODEL)),
    })


def decoded(df: DataFrame) -> DataFrame:
    """Words for the seven coded fields; an unknown code gives null."""
    out = []
    for f, book in S.CODEBOOK.items():
        m = F.create_map(*[x for code, word in sorted(book.items()) for x in (F.lit(float(code)), F.lit(word))])
        out.append(F.try_element_at(m, F.col(f).cast("double")).alias(f"{f}_text"))
    return df.select("request_id", *out)


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_copies(read_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    v = violations()
    return request_table(spark, data_dir).select("request_id", v.alias("violations"), (F.size(v) == 0).alias("valid"))


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_defaults(request_table(spark, data_dir)).select("request_id", "site", "model_name", *S.FEATURES)


def feature_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each feature of the requests from the cleaned exams, per site and UTC month."""
    baseline = baseline_bins(value_counts(clean_exams(read_exams(spark, data_dir)), S.FEATURES))
    requests = with_defaults(request_table(spark, data_dir)).withColumn("month", utc_month_start(F.col("requested_at")))
    groups = ["site", "month"]
    return drift(value_counts(requests, S.FEATURES, groups), baseline, groups)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(with_defaults(request_table(spark, data_dir)))


def score_requests(requests: DataFrame, ensembles: dict[str, TR.TreeEnsemble],
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Score, band and explain deduplicated requests with their chosen stored model.

    A request is rejected when a field breaks the form's rules (after defaults)
    or its model is unknown. Each model scores only its own requests, in one
    attribution pass: risk follows from the margin (the same arithmetic as the
    scoring expression) and drivers from the attributions.
    """
    filled = with_defaults(requests).withColumn("violations", violations())
    known = F.col("model_name").isin(*sorted(ensembles)) if ensembles else F.lit(False)
    ok = (F.size("violations") == 0) & known
    keep = ["request_id", *carry, "site", "model_name", "violations"]
    filled = filled.withColumn("_ok", ok)
    rejected = filled.where(~F.col("_ok")).select(
        *keep, F.lit("rejected").alias("status"), F.lit(None).cast("double").alias("risk"),
        F.lit(None).cast("string").alias("band"), F.lit(None).cast(DRIVER_TYPE).alias("drivers"),
    )
    parts = [rejected]
    for name, ens in sorted(ensembles.items()):
        mine = filled.where(F.col("_ok") & (F.col("model_name") == name))
        ex = TR.explain(mine.select("request_id", *keep[1:], *S.FEATURES), ens, "request_id", carry=keep[1:])
        risk = TR.output_column(ens, F.col("margin"))
        drivers = F.slice(ranked_drivers(F.col("phi"), F.col("vals")), 1, DRIVERS)
        parts.append(
            ex.select(
                *keep, F.lit("scored").alias("status"), risk.alias("risk"), risk_band(risk).alias("band"),
                drivers.cast(DRIVER_TYPE).alias("drivers"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("request_id", *carry, "site", "model_name", "status", "violations", "risk", "band", "drivers")


def stored_ensembles(spark: SparkSession, data_dir: str) -> dict[str, TR.TreeEnsemble]:
    return {name: stored(spark, data_dir, name) for name in model_names(spark, data_dir)}


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request once; write scored and rejected requests; return both."""
    run = new_run_dir(spark, "scored_requests")
    out = write_table(score_requests(request_table(spark, data_dir), stored_ensembles(spark, data_dir)),
                      f"{run}/all")
    write_table(out.where(F.col("status") == "scored"), f"{run}/scored")
    write_table(out.where(F.col("status") == "rejected"), f"{run}/rejected")
    report("score_requests_batch", path=run)
    return out


# ---------------------------------------------------------------- notes

NOTE_TEMPLATE = (
    "Write a short note for a {age}-year-old {sex} whose estimated heart-disease risk is {risk} "
    "({band} risk). The factors that moved this estimate most were:\n{drivers}\n"
    "Explain the reasoning behind this risk in plain words, give practical lifestyle advice, "
    "suggest one next test to discuss with a doctor, and state clearly that the note is not medical advice."
)


def prompts_of(scored: DataFrame, filled: DataFrame) -> DataFrame:
    """Prompt per scored request, from its filled fields, words, risk, band and drivers."""
    words = decoded(filled)
    rows = (
        scored.where(F.col("status") == "scored")
        .select("request_id", "risk", "band", "drivers")
        .join(filled.select("request_id", "age"), "request_id")
        .join(words.select("request_id", "sex_text"), "request_id")
    )
    prompt = F.format_string(
        NOTE_TEMPLATE.replace("{age}", "%d").replace("{sex}", "%s").replace("{risk}", "%s")
        .replace("{band}", "%s").replace("{drivers}", "%s"),
        F.round("age").cast("int"), F.coalesce(F.col("sex_text"), F.lit("person")),
        percent_text(F.col("risk")), F.col("band"), driver_lines(F.col("drivers")),
    )
    return rows.select("request_id", prompt.alias("prompt"))


def note_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    req = request_table(spark, data_dir)
    scored = score_requests(req, stored_ensembles(spark, data_dir))
    return prompts_of(scored, with_defaults(req))


def generate_with(prompts: DataFrame, generator: Callable[[str], str], out_path: str) -> DataFrame:
    """Run ``generator`` once per prompt not yet answered at ``out_path`` and append the answers.

    Prompts already written are skipped (an anti-join with the written table),
    so rerunning after a failure calls the generator only for the rest. A
    generator error becomes the row's message; the note is then null.
    """
    spark = prompts.sparkSession
    schema = T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("error", T.StringType()),
    ])
    todo = prompts
    if _exists(spark, out_path):
        todo = prompts.join(spark.read.schema(schema).parquet(out_path).select("request_id"), "request_id", "left_anti")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            notes, errors = [], []
            for p in b["prompt"]:
                try:
                    notes.append(str(generator(p)))
                    errors.append(None)
                except Exception as exc:
                    notes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": b["request_id"], "note": notes, "error": errors})

    todo.select("request_id", "prompt").mapInPandas(run, schema).write.mode("append").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def outline_note(prompt: str) -> str:
    """A plain generator that needs no service: it restates the prompt's facts as a note.

    Callers pass their own text generator; this one keeps the job runnable
    where no generator is available.
    """
    head, _, rest = prompt.partition("The factors that moved this estimate most were:\n")
    factors = rest.split("\nExplain", 1)[0].strip()
    return (
        head.replace("Write a short note for a", "Note for a").strip()
        + " Main factors: " + "; ".join(factors.splitlines())
        + ". Keep active, eat well and discuss an exercise stress test with your doctor."
        + " This note is not medical advice."
    )


def generate_notes(spark: SparkSession, data_dir: str,
                   generator: Callable[[str], str] = outline_note) -> DataFrame:
    run = new_run_dir(spark, "notes")
    return generate_with(note_prompts(spark, data_dir), generator, f"{run}/notes")


def risk_report_batch(spark: SparkSession, data_dir: str,
                      generator: Callable[[str], str] = outline_note) -> DataFrame:
    """One report per request: status, risk, band, drivers, their text, prompt and note.

    The scored table is written once, and prompts and notes read it, so scoring
    and attribution run a single time.
    """
    run = new_run_dir(spark, "risk_report")
    req = write_table(request_table(spark, data_dir), f"{run}/requests")
    filled = with_defaults(req)
    scored = write_table(score_requests(req, stored_ensembles(spark, data_dir)), f"{run}/scored")
    prompts = write_table(prompts_of(scored, filled), f"{run}/prompts")
    notes = generate_with(prompts, generator, f"{run}/notes")
    report_df = (
        scored.join(decoded(filled), "request_id", "left")
        .join(prompts, "request_id", "left")
        .join(notes, "request_id", "left")
        .select(
            "request_id", "site", "model_name", "status", "violations", "risk",
            percent_text(F.col("risk")).alias("risk_text"), "band", "drivers",
            driver_lines(F.col("drivers")).alias("driver_text"),
            *[f"{f}_text" for f in S.CODEBOOK], "prompt", "note", "error",
        )
    )
    return write_table(report_df, f"{run}/report")


def explain_rows(spark: SparkSession, data_dir: str, every: int = 1000) -> DataFrame:
    """Base, contributions, margin and probability of chosen cleaned rows (boosted model).

    The rows chosen here are those whose id is a multiple of ``every``; the
    operator itself takes any table of row ids.
    """
    from riskframe.plans.stored_models import BOOSTED
    from riskframe.plans.stored_models import explain_rows as explain_chosen

    rows = clean_exams(read_exams(spark, data_dir))
    chosen = rows.select("row_id").where(F.col("row_id") % every == 0)
    return explain_chosen(rows, chosen, stored(spark, data_dir, BOOSTED))



# Reference SQL (DuckDB dialect) for the request table and its checks.
_FIRST_COPY_FIELDS = ", ".join(f"r.{f}::DOUBLE AS {f}" for f in S.FEATURES)
REQUEST_TABLE_SQL = f"""
SELECT r.request_id, r.requested_at, r.received_at, r.site, r.model_name, {_FIRST_COPY_FIELDS}
FROM score_requests r
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY r.received_at) = 1
"""


def _rule_sql(f: str) -> str:
    rule = S.FORM_RULES[f]
    if isinstance(rule, tuple):
        return f"CASE WHEN {f} IS NOT NULL AND NOT ({f} BETWEEN {float(rule[0])} AND {float(rule[1])}) THEN '{f}' END"
    codes = ", ".join(str(float(v)) for v in sorted(rule))
    return f"CASE WHEN {f} IS NOT NULL AND {f} NOT IN ({codes}) THEN '{f}' END"


_VIOLATIONS_SQL = "list_filter([" + ", ".join(_rule_sql(f) for f in S.FEATURES) + "], lambda x: x IS NOT NULL)"
VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, {_VIOLATIONS_SQL} AS violations, len({_VIOLATIONS_SQL}) = 0 AS valid
FROM ({REQUEST_TABLE_SQL})
"""

_DEFAULTED = ", ".join(f"coalesce({f}, {float(S.FORM_DEFAULTS[f])}) AS {f}" for f in S.FEATURES)
FILL_REQUEST_DEFAULTS_SQL = f"""
SELECT request_id, upper(trim(site)) AS site, coalesce(model_name, '{S.DEFAULT_MODEL}') AS model_name, {_DEFAULTED}
FROM ({REQUEST_TABLE_SQL})
"""


def _words_sql(f: str) -> str:
    cases = " ".join(f"WHEN {float(code)} THEN '{word}'" for code, word in sorted(S.CODEBOOK[f].items()))
    return f"CASE {f} {cases} END AS {f}_text"


DECODE_LABELS_SQL = f"""
SELECT request_id, {", ".join(_words_sql(f) for f in S.CODEBOOK)}
FROM ({FILL_REQUEST_DEFAULTS_SQL})
"""
