"""Documents that hold passages of a benchmark, also reworded ones.

Passages of the corpus and benchmark items are TF-IDF vectors over the
benchmark's words. A distributed randomised SVD finds the corpus's latent space,
in which passages near an item become candidates. So do passages that hold a run
of words from the item, which finds verbatim items however common they are. A
candidate counts when the item's words appear in it in order (longest common
subsequence), and those of its answer too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices
from riskframe.session import new_run_dir, write_table

#: Words of half a passage; passages overlap by half.
HALF = 32
#: Dimensions of the latent space.
RANK = 96
#: Successive words of an item that make a passage a candidate; shorter items count as a whole.
RUN_WORDS = 8
#: Least cosine of a candidate, and least shares of the item's and the answer's words found in order.
NEAR, COVERED, ANSWERED = 0.4, 0.7, 0.5
#: Benchmark items compared at a time, which bounds what each task holds.
BLOCK_ITEMS = 2000
#: Passages that are projected at a time.
AT_ONCE = 256

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, over the bits of an integer."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    rest = full
    for w in text.tolist():
        if w in masks:
            hit = rest & masks[w]
            rest = (rest + hit | rest - hit) & full
    return len(item) - rest.bit_count()


class Benchmark:
    """A block of items as word numbers, with the answer part of each."""

    def __init__(self, items: list[tuple]):
        split = [(i, words_of(t), words_of(a)) for i, t, a in items]
        self.number = {w: n for n, w in enumerate(sorted({w for _, t, a in split for w in t + a}), 1)}
        self.ids, self.words, self.answers, self.texts = [], [], [], []
        for item_id, text, answer in split:
            if text or answer:
                self.ids.append(item_id)
                self.words.append(np.array([self.number[w] for w in text + answer]))
                # without an answer of its own, an item's last quarter stands for it
                own = [self.number[w] for w in answer or text[-(-len(text) * 3 // 4):] or text]
                self.answers.append(np.array(own))
                self.texts.append(np.array([self.number[w] for w in text or answer]))

    def vectors(self, weight: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.words), len(weight)))
        for row, words in zip(out, self.words):
            row[words] = weight[words]
        return out


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` successive words."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        out = (out ^ codes[i:i + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


class Runs:
    """Finds the items' rarest runs of words. A text that holds an item verbatim holds its run."""

    def __init__(self, texts: list[np.ndarray], weight: np.ndarray):
        found: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(texts):
            size = min(RUN_WORDS, len(words))
            start = int(np.convolve(weight[words], np.ones(size), "valid").argmax())
            found.setdefault(size, []).append((int(run_hashes(words[start:start + size], size)[0]), item))
        self.by_size = {size: (np.array([h for h, _ in sorted(runs)], np.uint64), np.array([i for _, i in sorted(runs)]))
                        for size, runs in found.items()}

    def __call__(self, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, first word and item of each run in the texts."""
        flat = np.concatenate([*codes, np.zeros(0, np.int32)])
        sizes = np.array([len(c) for c in codes], np.int64)
        ends = np.cumsum(sizes)
        out = [np.zeros((3, 0), np.int64)]
        for size, (hashes, items) in self.by_size.items():
            here = run_hashes(flat, size)
            at = np.flatnonzero(np.isin(here, hashes))
            text = np.searchsorted(ends, at, "right")
            inside = at + size <= ends[text]
            at, text = at[inside], text[inside]
            low, high = np.searchsorted(hashes, here[at]), np.searchsorted(hashes, here[at], "right")
            n = high - low
            item = items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)]
            out.append(np.stack([np.repeat(text, n), np.repeat(at - (ends - sizes)[text], n), item]))
        return tuple(np.concatenate(out, axis=1))


def parts_of(codes: list[np.ndarray], weight: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct weighted words of every ``size`` words of each text: (part, word), and each text's first part."""
    parts = np.array([-(-len(c) // size) for c in codes])
    first = np.concatenate([[0], np.cumsum(parts)])
    flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
    part = np.concatenate([np.arange(len(c)) // size + f for c, f in zip(codes, first)] or [np.zeros(0, np.int64)])
    use = weight[flat] > 0
    both = np.unique(part[use] * len(weight) + flat[use])
    return both // len(weight), both % len(weight), first


def in_dense_blocks(part: np.ndarray, word: np.ndarray, value: np.ndarray, parts: int,
                    words: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The (part, word) matrix a few parts at a time; ``part`` ascends. Dense products take less time than sums of chosen rows."""
    for start in range(0, parts, AT_ONCE):
        own = slice(start, min(start + AT_ONCE, parts))
        low, high = np.searchsorted(part, [own.start, own.stop])
        block = np.zeros((own.stop - own.start, words), np.float32)
        block[part[low:high] - start, word[low:high]] = value[low:high]
        yield own, block


def word_weights(coded: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of each benchmark word over all passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, passages, every = np.zeros(words + 1, np.int64), 0, np.ones(words + 1)
        every[0] = 0
        for part in slices(batches):
            _, word, first = parts_of(unpack(part.column(1)), every, 2 * HALF)
            found += np.bincount(word, minlength=words + 1)
            passages += int(first[-1])
        found[0] = passages
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["word", "n"])

    df = np.zeros(words + 1)
    for r in coded.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        df[r.word] = r.n
    passages = df[0]
    weight = np.log((passages + 1) / (df + 1)) + 1
    weight[0] = 0
    return weight


def latent_space(coded: DataFrame, weight: np.ndarray, items: np.ndarray, seed: int = 11) -> np.ndarray:
    """Orthonormal basis (words x rank) of the leading directions of passages and items.

    A random projection of the word space is sent through the passage matrix and
    back. Tasks sum their own passages; only sums per word are shuffled. The items
    count as further passages, as often as the corpus's passages are many, so that
    the space has room for items that the corpus hardly holds.
    """
    words, rank = len(weight), min(RANK, len(weight))
    start = np.random.default_rng(seed).standard_normal((words, rank)).astype(np.float32)

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = np.zeros((words, rank), np.float32)
        for part in slices(batches):
            row, word, first = parts_of(unpack(part.column(1)), weight, 2 * HALF)
            if not len(row):
                continue
            norm = np.sqrt(np.bincount(row, weight[word] ** 2))
            for _, block in in_dense_blocks(row, word, weight[word] / norm[row], int(first[-1]), words):
                back += block.T @ (block @ start)
        at = np.flatnonzero(back.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(back[at]), pa.list_(pa.float32()))],
                                         ["word", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part in slices(batches):
            for word, more in zip(part.column(0).to_pylist(), part.column(1)):
                sums[word] = sums.get(word, 0) + np.asarray(more.values, np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["word", "sums"])

    total = np.random.default_rng(seed + 1).standard_normal((words, rank)) * 1e-6
    partial = coded.mapInArrow(through, "word long, sums array<float>")
    for r in partial.repartition("word").mapInArrow(add, "word long, sums array<double>").toLocalIterator():
        total[r.word] += r.sums
    back = items.T @ (items @ start)
    total += back * (np.linalg.norm(total) / max(np.linalg.norm(back), 1e-12))
    return np.linalg.qr(total)[0].astype(np.float32)


def unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, np.int32) for b in column.to_pylist()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold benchmark items.

    ``benchmark`` has item_id, text and, if known, answer. Returns one row per
    input row and item found in it: the id, ``item_id``, ``similarity`` (cosine of
    the nearest passage), ``covered`` and ``answered`` (shares of the item's and
    the answer's words found in order) and ``at`` (the passage's first word). Null
    texts and items without words match nothing; repeated rows are each reported;
    rows with a null id are searched like others.
    """
    run_dir = new_run_dir(docs.sparkSession, "leaks")
    id_type = docs.schema[id_col].dataType.simpleString()
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        own = Benchmark(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                        .orderBy("item_id", "text").collect())
        if own.ids:
            coded = write_table(code_words(docs, own, id_col, text_col), f"{run_dir}/words-{block}")
            found.append(search(coded, own, items.schema["item_id"].dataType.simpleString()))
    out = docs.sparkSession.createDataFrame([], f"id {id_type}, item_id {items.schema['item_id'].dataType.simpleString()}, "
                                            "similarity double, covered double, answered double, at long")
    for part in found:
        out = out.union(part)
    return out.withColumnRenamed("id", id_col)


def code_words(docs: DataFrame, own: Benchmark, id_col: str, text_col: str) -> DataFrame:
    """Every text as 32-bit word numbers, 0 for words that no item has: (id, codes)."""
    number = own.number

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = [words_of(t) for t in part.column(1).to_pylist()]
            codes = [np.fromiter(map(number.get, w, repeat(0)), np.int32, len(w)).tobytes() for w in split]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes, pa.binary())], ["id", "codes"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        code, f"id {id_type}, codes binary")


def search(coded: DataFrame, own: Benchmark, item_type: str) -> DataFrame:
    weight = word_weights(coded, len(own.number))
    items = own.vectors(weight)
    items /= np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-12)
    basis = latent_space(coded, weight, items)
    near_items = items @ basis
    near_items = (near_items / np.maximum(np.linalg.norm(near_items, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    project, longest = basis * weight[:, None].astype(np.float32), max(map(len, own.words))
    runs = Runs(own.texts, weight)
    id_type = coded.schema["id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            codes = unpack(part.column(1))
            row, word, first = parts_of(codes, weight, HALF)
            halves = np.zeros((int(first[-1]) + 1, project.shape[1]), np.float32)
            for own_parts, block in in_dense_blocks(row, word, np.ones(len(word)), int(first[-1]), len(weight)):
                halves[own_parts] = block @ project
            of = np.repeat(np.arange(len(codes)), np.diff(first))
            passages = halves[:-1].copy()
            joined = np.flatnonzero(of[:-1] == of[1:])
            passages[joined] += halves[joined + 1]
            norm = np.linalg.norm(passages, axis=1)
            text_of_run, start, item_of_run = runs(codes)
            holds = first[text_of_run] + start // HALF
            use = norm > 1e-6
            use[holds] = True
            some = np.flatnonzero(use)
            cosines = (passages[some] / np.maximum(norm[some, None], 1e-6)) @ near_items.T
            candidates = cosines >= NEAR
            candidates[np.searchsorted(some, holds), item_of_run] = True
            best: dict[tuple[int, int], tuple] = {}
            last, there = -1, np.zeros(len(weight), bool)
            for i, item in zip(*(x.tolist() for x in np.nonzero(candidates))):
                words = own.words[item]
                if i != last:
                    last, passage, text = i, int(some[i]), int(of[some[i]])
                    at = (passage - int(first[text])) * HALF
                    there[:] = False
                    there[codes[text][max(0, at - longest):at + 2 * HALF + longest]] = True
                if np.count_nonzero(there[words]) < COVERED * len(words):
                    continue  # words that are missing cannot be in order
                near = codes[text][max(0, at - len(words)):at + 2 * HALF + len(words)]
                covered = common_in_order(words, near) / len(words)
                if covered >= COVERED:
                    answered = common_in_order(own.answers[item], near) / len(own.answers[item])
                    if answered >= ANSWERED:
                        rank = (covered, float(cosines[i, item]), answered, -at)
                        best[text, item] = max(best.get((text, item), rank), rank)
            keys = list(best)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array([t for t, _ in keys], pa.int64())),
                 pa.array([own.ids[i] for _, i in keys], item_arrow),
                 *(pa.array([sign * best[k][n] for k in keys], kind) for n, sign, kind in
                   ((1, 1, pa.float64()), (0, 1, pa.float64()), (2, 1, pa.float64()), (3, -1, pa.int64())))],
                ["id", "item_id", "similarity", "covered", "answered", "at"])

    item_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    return coded.mapInArrow(look, f"id {id_type}, item_id {item_type}, similarity double, covered double, "
                                  "answered double, at long")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = F.unhex(F.md5("text"))
    leaked = find_leaks(docs.select(key.alias("key"), "text"), read_corpus(spark, data_dir, "benchmark"), "key")
    held = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return held.join(leaked.select(F.col("key")).distinct(), "key", "left_anti").select("doc.*")
