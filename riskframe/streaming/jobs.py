"""Structured Streaming versions of the ingest, upsert, scoring and metrics jobs.

Each stream reads a table folder with an explicit schema and keeps its progress in its
folder, so a later run with the same folder goes on where the last one stopped.

* Exams and exam files are merged into a stored table with every micro-batch, by the rule
  of the batch job. A batch rewrites only the buckets of the keys that it brings.
* Requests handled before are known from streaming state, keyed by request. Every batch
  writes its results into a part of its own, which it replaces if it is run again.

``run_*`` functions start a query with ``availableNow`` and wait for it, which
processes everything present and stops; a caller that wants a long-running
stream passes another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema as S
from riskframe.functions.columns import predicted_class, ratio, utc_month_start
from riskframe.operators import trees as TR
from riskframe.operators.versions import current_versions
from riskframe.plans.cleaning import exam_versions_table
from riskframe.plans.serving import first_copies, score_requests, stored_ensembles
from riskframe.session import lasting_dir, new_run_dir, write_table
from riskframe.sources import exam_files as X
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import table_path

BATCH = "batch_id"


def _read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream: a folder named ``<name>.parquet``, or that file in ``data_dir``.

    A file stream watches a folder; a table stored as a single file is picked
    out of its folder by name.
    """
    reader = spark.readStream.schema(S.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log}/{BATCH}={batch_id}")


def _run(query_writer, checkpoint: str, trigger: dict | None) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ---------------------------------------------------------------- exam files

def parsed_lines_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The stored lines of each exam file's latest delivery, parsed or not."""
    schema = X.parse_lines(spark.createDataFrame([], S.EXAM_LINES)).schema
    return KeyedTable(spark, f"{out_dir}/lines", schema, "file_name")


def run_ingest_exam_files(spark: SparkSession, data_dir: str, out_dir: str,
                          trigger: dict | None = None, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Stream exam_lines into a stored table of each file's latest delivery; return its exams and rejects."""
    table = parsed_lines_table(spark, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.merge(X.parse_lines(batch), X.latest_deliveries, batch_id)

    stream = _read_stream(spark, data_dir, "exam_lines", files_per_batch)
    _run(stream.writeStream.foreachBatch(each), f"{out_dir}/checkpoint", trigger)
    kept = table.read()
    return {"exams": X.typed_rows(kept), "rejects": X.rejected_rows(kept)}


# ---------------------------------------------------------------- exam versions

def run_upsert_exams(spark: SparkSession, data_dir: str, out_dir: str,
                     trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream exam loads into the stored table of current versions, and return it."""
    table = exam_versions_table(spark, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, current_versions, batch_id)

    stream = _read_stream(spark, data_dir, "exams", files_per_batch)
    _run(stream.writeStream.foreachBatch(each), f"{out_dir}/checkpoint", trigger)
    return table.read()


# ---------------------------------------------------------------- requests

def new_requests(requests: DataFrame) -> DataFrame:
    """First copies of streamed requests, marked ``new`` in the batch that brings the first one.

    The state holds one row per request. All rows of a batch bear its start time, also if it is
    run again, so a request is new as long as its first and last time are the same.
    """
    timed = requests.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return first_copies(timed, is_new.alias("new"))


def run_score_requests(spark: SparkSession, data_dir: str, out_dir: str,
                       ensembles: dict[str, TR.TreeEnsemble],
                       trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Score each request once as it arrives; return every scored or rejected request."""
    log = f"{out_dir}/scored"

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(score_requests(batch.where("new").drop("new"), ensembles, carry=("received_at",)), log, batch_id)

    stream = new_requests(_read_stream(spark, data_dir, "score_requests", files_per_batch))
    _run(stream.writeStream.outputMode("update").foreachBatch(each), f"{out_dir}/checkpoint", trigger)
    none = first_copies(spark.createDataFrame([], S.SCORE_REQUESTS))
    schema = score_requests(none, ensembles, carry=("received_at",)).schema
    return spark.read.schema(schema).parquet(log).drop(BATCH) if _is_dir(spark, log) else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- metrics

def run_model_metrics(spark: SparkSession, data_dir: str, out_dir: str,
                      trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running confusion counts per outside model and UTC month.

    A streaming aggregation without a watermark: a month stays open for rows
    arriving at any time, and its counts live in the state store of the
    checkpoint. Each batch writes the complete (small) result table.
    """
    result = f"{out_dir}/metrics"
    scores = _read_stream(spark, data_dir, "risk_scores", files_per_batch)
    usable = scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    pred = predicted_class(F.col("score"), F.col("model_name"))
    y = F.col("label")
    counts = usable.groupBy("model_name", utc_month_start(F.col("scored_at")).alias("month")).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(counts.writeStream.outputMode("complete").foreachBatch(each), f"{out_dir}/checkpoint", trigger)
    out = spark.read.parquet(result)
    return out.select(
        "model_name", "month",
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


# ---------------------------------------------------------------- jobs

def stream_ingest_exam_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest exam_lines as a stream; write and return the typed table, and write the quarantine.

    Like the other jobs here it goes on where the last run with ``out_dir`` stopped. By default
    that is one folder for each ``data_dir``; only one run at a time may use it.
    """
    out_dir = out_dir or lasting_dir(spark, "exam_files_stream", data_dir)
    out, run = run_ingest_exam_files(spark, data_dir, out_dir), new_run_dir(spark, "exam_files")
    write_table(out["rejects"], f"{run}/rejects")
    return write_table(out["exams"], f"{run}/exams")


def stream_upsert_exams(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the current version of every exam from a stream of loads."""
    return run_upsert_exams(spark, data_dir, out_dir or lasting_dir(spark, "exam_versions_stream", data_dir))


def score_requests_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score requests as a stream, once each; rejected ones are also written apart."""
    out = run_score_requests(spark, data_dir, out_dir or lasting_dir(spark, "requests_stream", data_dir),
                             stored_ensembles(spark, data_dir))
    write_table(out.where(F.col("status") == "rejected"), f"{new_run_dir(spark, 'rejected_requests')}/rejected")
    return out


def stream_model_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running confusion counts of the outside models."""
    return run_model_metrics(spark, data_dir, out_dir or lasting_dir(spark, "model_metrics_stream", data_dir))
