"""Token counts of whole texts under a SentencePiece model.

Lengths are looked up in two tiers inside each task: a small table of frequent
words, broadcast to every task, and a cache of the words the task has met.
Words never travel in a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices, tokenizer_file
from riskframe.llm.pieces import CACHE_WORDS, encode_words, load_model, split_words

#: A word is frequent when it makes up at least this share of all words, so
#: the broadcast table has at most 1 / share entries at any corpus size.
FREQUENT_SHARE = 1 / 20_000


def frequent_words(docs: DataFrame, text_col: str = "text", share: float = FREQUENT_SHARE) -> DataFrame:
    """Words with at least ``share`` of all words of the corpus: (word, n).

    Each task counts its own words and passes on those above the share, at most
    1 / share of them. A word above the share overall is above it in some task.
    Long tasks drop their rarest words now and then, which bounds their memory.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        total = 0
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                words = split_words(text)
                total += len(words)
                counts.update(words)
            if len(counts) > CACHE_WORDS:
                floor = total * share / 4
                counts = Counter({w: n for w, n in counts.items() if n > floor})
        kept = [(w, n) for w, n in counts.items() if n >= total * share]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64()),
             pa.array([total] + [0] * (len(kept) - 1) if kept else [], pa.int64())],
            ["word", "n", "total"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long, total long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = words.agg(F.sum("total").alias("all_words"))
    return words.join(F.broadcast(total), F.col("n") >= F.col("all_words") * share).select("word", "n")


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Size and token count of every row's whole text.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    (no begin or end token) and ``over_limit`` (more than ``limit`` tokens).
    A null text counts as empty, with 0 bytes and 0 tokens; ids may be null or
    repeat. Other columns are left out.
    """
    sp = load_model(model)
    words = [r.word for r in frequent_words(docs, text_col).collect()]
    table = docs.sparkSession.sparkContext.broadcast(
        dict(zip(words, map(len, encode_words(sp, words)))) if words else {})

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = load_model(model)
        known = dict(table.value)
        for part in slices(batches):
            split = [split_words(t) for t in part.column(1).to_pylist()]
            new = list(set().union(*split).difference(known))
            if len(known) + len(new) > CACHE_WORDS:
                known = dict(table.value)
                new = list(set().union(*split).difference(known))
            known.update(zip(new, map(len, encode_words(sp, new))))
            counts = [sum(map(known.__getitem__, ws)) for ws in split]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with those beyond a 4,096-token context marked."""
    return count_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
