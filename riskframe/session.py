"""Session helpers: the shared storage folder for checkpoints and job outputs."""

from __future__ import annotations

import logging
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("riskframe")


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream progress and their output tables below it, so
    every executor sees them and a lost executor loses nothing.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared storage folder."""
    return f"{storage_root(spark)}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, *of: object) -> str:
    """The folder in which ``job`` keeps what later runs, also in other sessions, go on with.

    Spark gives every session a folder of its own below ``spark.checkpoint.dir``; this one lies beside them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or storage_root(spark)
    return f"{root.rstrip('/')}/{job}/{sha256(repr(of).encode()).hexdigest()}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading the written files back cuts the lineage: later stages restart from
    the shared files instead of recomputing, which also survives lost executors.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def report(job: str, **values) -> None:
    """Log a job's summary figures (row counts, dropped rows) in one line."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in values.items()))
