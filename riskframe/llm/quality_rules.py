"""Quality rules: plain limits and a learnt judgement of each text.

A text is left out when it is short or mostly repeats itself. What the limits let
pass is judged by logistic regression over hashed n-grams of words and characters,
learnt from documents labelled good or bad. Its scores are calibrated to
probabilities on documents that the scoring model did not learn from.

A text's features are shares, not counts, so long and short texts are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices

#: Limits: fewest words, highest share of repeated words, and lowest probability of being good.
LEAST_WORDS, MOST_REPEATED, LEAST_PROBABILITY = 50, 0.5, 0.5
#: Labelled documents to learn from, at most, and the models that each leave out a part of them.
LABELLED_DOCS, MODELS = 10_000, 5
#: Passes over the labelled documents, step width, and the shares that count as small in a step.
EPOCHS, STEP, SMALL = 6, 2.0, 1e-4
#: Hash buckets of the n-grams, as a power of two.
BUCKET_BITS = 17
#: Characters in an n-gram.
GRAM = 4
#: Words kept in a task's cache before it is emptied.
CACHE_WORDS = 250_000

_WORD = re.compile(r"[^ \t\n\v\f\r]+")
_SYMBOLS = "#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """Buckets of one kind of n-gram for several texts; text i has those from starts[i] to ends[i]."""

    buckets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def windows(codes: np.ndarray, lengths: np.ndarray, size: int) -> Grams:
    """Hash every run of ``size`` codes that lies within one text."""
    mixed = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    return Grams((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), starts, np.maximum(ends - size + 1, starts))


def means(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of the values from each start to each end; 0 where there are none."""
    sums = np.add.reduceat(np.append(values, [0.0, 0.0]), np.column_stack([starts, ends]).ravel())[::2]
    return np.where(ends > starts, sums / np.maximum(ends - starts, 1), 0.0)


class Reader:
    """Words of several texts at once, through a cache of word numbers and hashes."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def read(self, texts: list[str]) -> None:
        self.texts = texts
        split = [_WORD.findall(t) for t in texts]
        self.lengths = np.array([len(ws) for ws in split], np.int64)
        self.word_chars = [sum(map(len, ws)) for ws in split]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        for w in set().union(*split).difference(self.known):
            self.known[w] = len(self.known) << 32 | crc32(w.encode())
        self.words = np.fromiter((self.known[w] for ws in split for w in ws), np.int64, self.lengths.sum())

    def grams(self) -> list[Grams]:
        """Words, pairs of words and character n-grams. A word behind itself makes one pair, whatever the word."""
        hashes = (self.words & 0xFFFFFFFF).astype(np.uint64)
        pairs = windows(hashes, self.lengths, 2)
        pairs.buckets[self.words[1:] == self.words[:-1]] = 0
        chars = np.frombuffer("".join(self.texts).encode("utf-32-le"), "<u4").astype(np.uint64)
        return [windows(hashes, self.lengths, 1), pairs,
                windows(chars, np.array([len(t) for t in self.texts], np.int64), GRAM)]

    def repeated_words(self) -> np.ndarray:
        """Per text, the words that lie in a run of three words found twice or more in it."""
        number, doc = self.words >> 32, np.repeat(np.arange(len(self.lengths)), self.lengths)
        if len(number) < 3:
            return np.zeros(len(self.lengths), np.int64)
        pairs = pd.factorize(number[:-1] << 32 | number[1:])[0]
        runs = pd.factorize(pairs[:-1] << 32 | number[2:])[0]
        own = pd.factorize(doc[2:] << 32 | runs)[0]
        within = doc[2:] == doc[:-2]
        again = within & (np.bincount(own, within)[own] > 1)
        covered = np.zeros(len(number), bool)
        for i in range(3):
            covered[i:len(number) - 2 + i] |= again
        return np.bincount(doc, covered, len(self.lengths)).astype(np.int64)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def margins(weights: np.ndarray, grams: list[Grams]) -> np.ndarray:
    """Score of each text: for every kind of n-gram the mean weight, and the constant in the last place."""
    return weights[-1] + sum(means(weights[g.buckets], g.starts, g.ends) for g in grams)


def learn(texts: pd.Series, labels: np.ndarray) -> np.ndarray:
    """Weights of logistic regression, by stochastic steps that shrink for n-grams already learnt much of.

    Good and bad documents weigh the same as a whole.
    """
    reader, rows = Reader(), []
    for start in range(0, len(texts), 256):
        reader.read(list(texts[start:start + 256]))
        grams = reader.grams()
        for i in range(len(reader.texts)):
            own = [g.buckets[g.starts[i]:g.ends[i]] for g in grams]
            at, place = np.unique(np.concatenate(own), return_inverse=True)
            shares = np.bincount(place, np.concatenate([np.full(len(o), 1 / max(len(o), 1)) for o in own]), len(at))
            rows.append((np.append(at, 1 << BUCKET_BITS), np.append(shares, 1.0)))
    balance = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    weights, seen = np.zeros((1 << BUCKET_BITS) + 1), np.full((1 << BUCKET_BITS) + 1, SMALL ** 2)
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, shares = rows[i]
            slope = balance[labels[i]] * (probability(weights[at] @ shares) - labels[i]) * shares
            seen[at] += slope * slope
            weights[at] -= STEP * slope / np.sqrt(seen[at])
    return weights


def calibrate(found: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn scores into probabilities, by maximum likelihood.

    The labels are drawn in a little, so that scores that part them fully stay finite.
    """
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, by = np.column_stack([found, np.ones(len(found))]), np.zeros(2)

    def loss(by: np.ndarray) -> float:
        m = x @ by
        return float(np.sum(np.logaddexp(0, m) - target * m))

    for _ in range(100):
        p = probability(x @ by)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(2), x.T @ (p - target))
        while np.abs(step).max() > 1e-9 and loss(by - step) > loss(by):
            step /= 2
        by = by - step
        if np.abs(step).max() <= 1e-9:
            break
    return float(by[0]), float(by[1])


def fit_judge(labelled: DataFrame) -> np.ndarray | None:
    """Weights whose scores give calibrated probabilities, from (id, text, good).

    At most ``LABELLED_DOCS`` documents are used, the first by a hash of their ids. Each of
    ``MODELS`` tasks learns from all but its part of them and scores that part; the weights
    are the models' mean. None unless there are good and bad documents.
    """
    chosen = labelled.dropna().orderBy(F.xxhash64("id"), "id", "text").limit(LABELLED_DOCS)
    parts = chosen.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(MODELS)).cast("int")).withColumn(
        "model", F.explode(F.sequence(F.lit(0), F.lit(MODELS - 1))))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "text"])
        own = rows.part == rows.model
        weights = learn(rows.text[~own], rows.good[~own].to_numpy(np.int64))
        reader, found = Reader(), [np.zeros(0)]
        for start in range(0, own.sum(), 256):
            reader.read(list(rows.text[own][start:start + 256]))
            found.append(margins(weights, reader.grams()))
        return pd.DataFrame({"weights": [weights.tobytes()], "scores": [np.concatenate(found).tolist()],
                             "good": [rows.good[own].tolist()]})

    # Each model learns in a task of its own.
    models = parts.repartition(4 * MODELS, "model").groupBy("model").applyInPandas(fit, "weights binary, scores array<double>, good array<int>").collect()
    scores, good = (np.array([x for m in models for x in m[k]]) for k in ("scores", "good"))
    if len(set(good)) < 2:
        return None
    slope, constant = calibrate(scores, good)
    weights = slope * np.mean([np.frombuffer(m.weights) for m in models], axis=0)
    weights[-1] += constant
    return weights


def apply_quality_rules(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures, rules and judgement of every row's whole text.

    ``labelled`` has the id and ``good`` (1 or 0) of some documents. Returns the id, ``n_words``
    (runs without white space), ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or repetitive), ``kept`` and ``score``, the probability of being good.
    A null text counts as empty, which is too short. Null ids and ids that repeat are kept, each row
    judged by its own text. Unless both good and bad documents are labelled, the limits alone decide
    and the score is null. Other columns are left out.
    """
    marks = labelled.select(F.col(id_col).alias("marked"), F.col("good").cast("int").alias("good")).dropna().distinct(
        ).orderBy(F.xxhash64("marked"), "marked", "good").limit(LABELLED_DOCS)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    weights = fit_judge(rows.join(F.broadcast(marks), rows.id == marks.marked).select("id", "text", "good"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            reader.read(texts)
            n, repeated = reader.lengths, reader.repeated_words()
            failed = (n < LEAST_WORDS) | (repeated > MOST_REPEATED * n)
            score = None if weights is None else probability(margins(weights, reader.grams()))
            kept = ~failed if score is None else ~failed & (score >= LEAST_PROBABILITY)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n), pa.array(reader.word_chars, pa.int64()),
                 pa.array([sum(map(t.count, _SYMBOLS)) for t in texts], pa.int64()),
                 pa.array([repeated_lines(t) for t in texts], pa.int64()), pa.array(repeated), pa.array(failed),
                 pa.array(kept), pa.nulls(len(n), pa.float64()) if score is None else pa.array(score)],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"])

    return rows.mapInArrow(judge, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, "
                                  "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
                                  "kept boolean, score double").withColumnRenamed("id", id_col)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents, learnt from those with a quality label."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return apply_quality_rules(read_corpus(spark, data_dir, "documents"), labels)
