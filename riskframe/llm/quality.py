"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed features are counted: one on documents
known to be good, one on the whole corpus. A document's weight is the ratio of
its likelihoods under the two, for long texts that of an average stretch of them,
so that length alone never tells against one. Documents are drawn without replacement in
proportion to their weights, by adding Gumbel noise to the log weights and
keeping the largest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices
from riskframe.session import new_run_dir, write_table

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 14
#: Good documents from which the target model is counted, at most.
TARGET_DOCS = 20_000
#: N-grams per bucket in use that the target model borrows from the corpus's, so that few
#: good documents don't make every word that they lack count against a text.
BORROWED = 30
#: Log weight below which a document counts as not wanted; the sample is as large
#: as the number of documents above it.
LEAST_LOG_WEIGHT = -15.0
#: N-grams by which a text is judged: all count, but a longer text weighs as much as so many average ones of its own.
JUDGED_NGRAMS = 600
#: Words kept in a task's cache before it is emptied.
CACHE_WORDS = 250_000

SEED = 7

_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def word_code(word: str) -> int:
    """Hash of a word, and in the low half that of its case, digits and punctuation."""
    shape = "a"
    if not word.islower() or not word.isalpha():
        shape = _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
        shape = _DIGITS.sub("9", shape)
    return crc32(word.encode("utf-8", "replace")) << 32 | crc32(shape.encode("utf-8", "replace"))


class Features:
    """Hashed n-grams of a text: words, pairs of words, and pairs of word shapes."""

    def __init__(self) -> None:
        self.codes: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        known = self.codes
        if len(known) > CACHE_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = word_code(w)
        both = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        again = both[1:] == both[:-1]
        pairs = word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]
        shapes = shape[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + shape[1:] + again
        mixed = np.concatenate([word, pairs, shapes]) * np.uint64(0xFF51AFD7ED558CCD)
        return (mixed >> np.uint64(50)).astype(np.int64)  # 64 - 50 bits: BUCKETS


def fit_log_ratios(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of the target's and the corpus's probability, per bucket.

    ``good`` lists ids of good documents; the ``TARGET_DOCS`` first by hash are
    used, so the table sent to the tasks is bounded. All documents count for
    the corpus's model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            for text, is_target in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = np.bincount(features(text), minlength=BUCKETS)
                raw += found
                if is_target:
                    target += found
        at = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw[at]), pa.array(target[at])],
                                         ["bucket", "raw", "target"])

    ids = (good.select(F.col(id_col).alias("good_id")).dropna().distinct()
           .orderBy(F.xxhash64("good_id"), "good_id").limit(TARGET_DOCS))
    marked = docs.join(F.broadcast(ids), docs[id_col] == ids.good_id, "left").select(
        F.col(text_col).alias("text"), F.col("good_id").isNotNull().alias("is_target"))
    counted = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counted.collect():  # at most BUCKETS rows
        raw[r.bucket] += r.raw
        target[r.bucket] += r.target
    used = raw > 0
    share = raw[used] / raw.sum()
    smoothed = target[used] + BORROWED * used.sum() * share
    ratios = np.zeros(BUCKETS)
    ratios[used] = np.log(smoothed / smoothed.sum()) - np.log(share)
    return ratios


def gumbel(*keys: Column | str, seed: int) -> Column:
    """Gumbel noise that depends only on the row's keys and the seed."""
    share = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(share))


def least_of_largest(keys: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a one-column table, by counting into ever finer bins.

    Only counts reach the driver. Infinity if k is 0.
    """
    name = keys.columns[0]
    low, high = keys.agg(F.min(name), F.max(name)).first()
    if not k or low is None:
        return float("inf")
    while low < high:
        width = (high - low) / bins
        if low + width == low:
            break
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        counted = (keys.where(F.col(name).between(low, high)).groupBy(place.alias("bin"))
                   .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
                   .orderBy(F.desc("bin")).collect())
        for r in counted:
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n
    return low


def log_weight(ratios: np.ndarray, buckets: np.ndarray) -> float:
    """Log weight of a text with these n-grams."""
    return float(ratios[buckets].sum() * min(1.0, JUDGED_NGRAMS / max(len(buckets), 1)))


def text_noise(id_col: str, text_col: str, seed: int) -> Column:
    """Gumbel noise of a row, which stands for its id and text."""
    return gumbel(id_col, F.xxhash64(text_col), seed=seed)


def select_quality(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = SEED) -> DataFrame:
    """Mark the documents that importance resampling draws.

    Returns one row per document: the id, ``log_weight``, ``noise``, ``key`` (their
    sum) and ``kept``. As many are drawn as have a log weight of
    ``LEAST_LOG_WEIGHT`` or more. An empty or null text has weight 1 and is kept.
    Rows with the same id and text share their noise, so they are kept or left
    together. Without any good document nothing can be told apart: all weights
    are 1.
    """
    ratios = fit_log_ratios(docs, good, id_col, text_col)
    if good.isEmpty():
        ratios = np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for part in slices(batches):
            weights = [log_weight(ratios, features(t)) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(weights, pa.float64())],
                                             ["id", "noise", "log_weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       text_noise(id_col, text_col, seed).alias("noise"))
    weighed = write_table(rows.mapInArrow(weigh, f"id {id_type}, noise double, log_weight double"),
                          new_run_dir(docs.sparkSession, "quality-weights"))
    keyed = weighed.withColumn("key", F.col("log_weight") + F.col("noise"))
    drawn = keyed.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    least = least_of_largest(keyed.select("key"), drawn)
    return keyed.select(F.col("id").alias(id_col), "log_weight", "noise", "key", (F.col("key") >= least).alias("kept"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling draws, with their weights."""
    chosen = select_quality(read_corpus(spark, data_dir, "documents"), good_documents(spark, data_dir))
    return chosen.where("kept").drop("kept", "noise")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that resampling draws, with all their columns.

    The weights come back in few bytes a row, so documents are joined to the rows
    that go, which are the fewer. A row goes only for its own text: others with
    the same id, or none, stay.
    """
    chosen = select_quality(docs, good_documents(spark, data_dir))
    rejected = chosen.where(~F.col("kept")).select(F.struct("doc_id", "noise").alias("row")).distinct()
    held = docs.select(F.struct("*").alias("doc"),
                       F.struct("doc_id", text_noise("doc_id", "text", SEED).alias("noise")).alias("row"))
    return held.join(rejected, F.equal_null(held["row"], rejected["row"]), "left_anti").select("doc.*")
