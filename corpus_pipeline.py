"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, data_dir)``. ``run`` writes the result of each
as Parquet below the shared folder and gives it to the next, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import decontamination, near_duplicates, personal_data, piece_codec, quality
from riskframe.llm.corpus import read_corpus
from riskframe.session import new_run_dir, write_table


def select_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents unlike the good ones."""
    return quality.keep_good_documents(spark, docs, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_class(spark, docs, data_dir)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.drop_leaked_documents(spark, docs, data_dir)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(spark, docs, data_dir)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return piece_codec.encode_corpus(spark, docs, data_dir)


STAGES = [
    ("quality", select_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the documents through all stages."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs
