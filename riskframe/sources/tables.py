"""Readers for the project's Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(data_dir, name))


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def read_exam_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def read_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_space")
