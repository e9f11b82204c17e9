"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell toxic from other examples. An
inverted index in blocks, with the largest weight of every term per block, gives
the exact nearest examples by cosine while skipping blocks that cannot hold any.
Their votes, weighted by nearness, make the score, and they serve as its evidence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices

#: Labelled examples from which scores are learnt, at most.
EXAMPLES = 20_000
#: Terms in the index, at most, and the least chi-square value of a term.
TERMS, LEAST_CHI2 = 8192, 20.0
#: Distinct examples that vote, and examples in a block of the index.
NEIGHBOURS, BLOCK = 25, 64
#: Characters that words of the same stem share.
STEM = 5
#: Weight of the share of toxic examples in every vote.
PRIOR = 0.5
CACHE_TEXTS = 100_000

_WORD = re.compile(r"\w+")


def terms_of(text: str | None) -> set[str]:
    """Lower-case words, and the stems of longer ones (marked with a dash)."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) >= STEM}


def telling_terms(examples: Iterable[tuple[str | None, int]]) -> dict[str, float]:
    """Terms found mostly in toxic examples, and more often than chance allows, with their IDF."""
    seen, toxic, n, n_toxic = Counter(), Counter(), 0, 0
    for text, label in examples:
        found = terms_of(text)
        seen.update(found)
        n += 1
        if label:
            toxic.update(found)
            n_toxic += 1
    if not n_toxic or n_toxic == n:
        return {}
    ranked = []
    for term, with_toxic in toxic.items():
        df = seen[term]
        surplus = with_toxic - df * n_toxic / n
        if df > 2 and with_toxic > df / 2 and surplus > 0:
            chi2 = surplus ** 2 * n ** 3 / (df * (n - df) * n_toxic * (n - n_toxic))
            if chi2 >= LEAST_CHI2:
                ranked.append((-chi2, term))
    return {t: np.log((n + 1) / (seen[t] + 1)) + 1 for _, t in sorted(ranked)[:TERMS]}


class ExampleIndex:
    """Exact nearest examples by cosine, through an inverted index in blocks."""

    def __init__(self, examples: list[tuple[int | None, str | None, int]]):
        self.idf = telling_terms((t, y) for _, t, y in examples)
        self.number = {t: i for i, t in enumerate(self.idf)}
        self.weight = np.array(list(self.idf.values()))
        merged: dict[tuple[int, ...], list] = defaultdict(lambda: [0, 0, []])
        for doc_id, text, label in examples:
            entry = merged[self.vector(text)]
            entry[0] += 1
            entry[1] += label
            if doc_id is not None and len(entry[2]) < 3:
                entry[2].append(doc_id)
        self.count, self.toxic = sum(e[0] for e in merged.values()), sum(e[1] for e in merged.values())
        self.without = merged.pop((), [0, 0, []])
        vectors = sorted(merged)  # neighbours in this order share terms, so a block has few of them
        self.votes = np.array([merged[v][:2] for v in vectors], float).reshape(-1, 2)
        self.ids = [merged[v][2] for v in vectors]
        self.postings: dict[tuple[int, int], list] = defaultdict(lambda: [[], []])
        self.blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((len(self.number), self.blocks), np.float32)
        for i, v in enumerate(vectors):
            for t, w in zip(v, self.unit(v)):
                places, weights = self.postings[t, i // BLOCK]
                places.append(i % BLOCK)
                weights.append(w)
                self.most[t, i // BLOCK] = max(self.most[t, i // BLOCK], np.nextafter(np.float32(w), np.float32(2)))
        self.postings = {k: (np.array(p), np.array(w)) for k, (p, w) in self.postings.items()}

    def vector(self, text: str | None) -> tuple[int, ...]:
        return tuple(sorted(self.number[t] for t in terms_of(text) if t in self.number))

    def unit(self, vector: tuple[int, ...]) -> np.ndarray:
        w = self.weight[list(vector)]
        return w / np.sqrt(w @ w)

    def nearest(self, vector: tuple[int, ...], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest distinct examples that share a term."""
        unit = self.unit(vector)
        bound = unit @ self.most[list(vector)]
        places, cosines = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(cosines) == k and bound[b] < cosines[-1]:
                break
            found = np.zeros(BLOCK)
            for t, w in zip(vector, unit):
                if (at := self.postings.get((t, int(b)))) is not None:
                    found[at[0]] += w * at[1]
            some = np.flatnonzero(found)
            places, cosines = np.append(places, some + b * BLOCK), np.append(cosines, found[some])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def score(self, vector: tuple[int, ...]) -> tuple[float, list[int]]:
        """Share of toxic votes, and ids of the nearest examples."""
        base = (self.toxic + 0.5) / (self.count + 1)
        if not vector:
            n, toxic, ids = self.without
            return (toxic + PRIOR * base) / (n + PRIOR), ids
        places, cosines = self.nearest(vector)
        n, toxic = (cosines ** 4 @ self.votes[places]) if len(places) else (0.0, 0.0)
        return float((toxic + PRIOR * base) / (n + PRIOR)), [i for p in places[:3] for i in self.ids[p][:1]]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every row's whole text.

    ``labels`` (doc_id, toxic) marks examples. Only documents whose id's checksum
    modulo 5 is not 0 are learnt from, and of these at most ``EXAMPLES``, chosen
    by hash; the rest is held out. Returns ``doc_id``, ``held_out``, ``score``,
    ``predicted`` (score of 0.5 or more) and ``evidence`` (ids of near examples).
    A null text counts as empty. A row with a null id is scored but never learnt
    from, and not held out. If an id has several labels the larger holds. Without
    examples of both kinds every score is the smoothed share of toxic ones. Other
    columns are left out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):  # a text's distinct words are all that is learnt from
            texts = [" ".join(sorted(set(_WORD.findall((t or "").lower())))) for t in part.column(1).to_pylist()]
            yield part.set_column(1, "text", pa.array(texts, pa.string()))

    examples = rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        compact, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, toxic int")
    index = ExampleIndex(sorted((tuple(r) for r in examples.toLocalIterator()), key=lambda r: r[:2]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, ...], tuple[float, list[int]]] = {}
        for part in slices(batches):
            found = []
            for text in part.column(1).to_pylist():
                vector = index.vector(text)
                if vector not in known:
                    if len(known) > CACHE_TEXTS:
                        known.clear()
                    known[vector] = index.score(vector)
                found.append(known[vector])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, evidence array<long>")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_toxicity(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
