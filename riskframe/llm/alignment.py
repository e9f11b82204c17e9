"""Alignment of two tokenizers' tokens over the same texts.

Both token rows of a text cover the same bytes, so they fall into groups between
the places where tokens of both end. Within a stretch of one-to-one groups the two
rows of ends run along one diagonal: equal values at a constant shift of the index.
Such stretches are jumped by doubling the compared length; only the irregular groups
between them are resolved end by end, and each changes the shift.

Tokens that end together are linked. Counted over a corpus, links tell which token
of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices, tokenizer_file
from riskframe.llm.pieces import SPACE, load_model
from riskframe.session import new_run_dir, write_table

#: Rows handed to Python at a time; token ids take much more memory than their text.
SLICE_ROWS = 64
#: Linked pairs with at least this share of all links go to every task: at most 1 / share of them.
FREQUENT_SHARE = 1 / 500_000
#: Different pairs that a task counts before it hands them on.
COUNTED_PAIRS = 1_000_000
#: Tokens whose spelling is put together at a time.
SPELLED = 1_000_000

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """Token ids of a text by both tokenizers, and the number of tokens up to each group's end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


NO_TOKENS = Aligned(*[np.zeros(0, np.int32)] * 4)


def group_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens up to the end of each group, in both rows, from the byte offsets at which tokens end.

    Both rows rise and have the same last offset.
    """
    starts: list[int] = []
    stops: list[int] = []
    shifts: list[int] = []
    i, shift, n = 0, 0, len(a)
    while i < n:
        j = i + shift
        while a[i] != b[j]:  # an irregular group: look for its end, which sets the shift
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        shift = j - i
        end, step = i + 1, 4
        while end + step <= n and a[end:end + step] == b[end + shift:end + shift + step]:
            end, step = end + step, 2 * step
        while step > 4:  # the run ends within the last step
            step //= 2
            if end + step <= n and a[end:end + step] == b[end + shift:end + shift + step]:
                end += step
        while end < n and a[end] == b[end + shift]:
            end += 1
        starts.append(i)
        stops.append(end)
        shifts.append(shift)
        i = end
    sizes = np.array(stops, np.int64) - starts
    a_ends = np.arange(1, sizes.sum() + 1) + np.repeat(np.array(starts, np.int64) - np.cumsum(sizes) + sizes, sizes)
    return a_ends, a_ends + np.repeat(np.array(shifts, np.int64), sizes)


def byte_level_encoder(tokenizer: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a JSON file, without its special tokens.

    Ids rise in the order of merges, so they serve as ranks.
    """
    content, alphabet = json.loads(tokenizer), byte_alphabet()
    if content["model"]["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
        raise ValueError("the first tokenizer must be a byte-level one without normalization")
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the byte-level vocabulary must hold every byte, so that no text is lost")
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Encodes texts with a byte-level and a SentencePiece tokenizer and aligns their tokens.

    The first one gets a space before the text, as the second one puts one there.
    """

    def __init__(self, byte_level: bytes, model: bytes):
        self.encoder, self.sp = byte_level_encoder(byte_level), load_model(model)
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.sp.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.sp.id_to_piece, range(self.sp.get_piece_size())))]
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.a_sizes = np.zeros(self.encoder.max_token_value + 1, np.int64)
        for token in self.encoder.token_byte_values():
            self.a_sizes[self.encoder.encode_single_token(token)] = len(token)

    def align(self, text: str | None) -> Aligned:
        if not text:
            return NO_TOKENS
        a, b, raw = self.encoder.encode_ordinary(" " + text), self.sp.encode(text), (" " + text).encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw:  # the other one never loses a byte
            return NO_TOKENS
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        ends = group_ends(np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist())
        return Aligned(a, b, *(e.astype(np.int32) for e in ends))


def int_lists(values: list[np.ndarray]) -> pa.ListArray:
    """Arrays of integers as one Arrow column of lists."""
    ends = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32))


def align_tokens(docs: DataFrame, byte_level: bytes, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every row's whole text by both tokenizers, and how they fall into groups.

    Returns the id, ``a`` and ``b`` (ids by the byte-level and by the SentencePiece tokenizer),
    ``a_ends`` and ``b_ends`` (tokens up to the end of each group). Null and empty texts have no
    tokens, nor have texts that do not come back whole from both tokenizers. Rows with null or
    repeated ids are kept; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, model)
        for part in slices(batches, SLICE_ROWS):
            found = map(aligner.align, part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), *map(int_lists, zip(*found))], ["id", *Aligned._fields])

    ints = ", ".join(f"{f} array<int>" for f in Aligned._fields)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, {ints}").withColumnRenamed("id", id_col)


def spelled_ids(n: int) -> np.ndarray:
    """Numbers below ``n``, each with a comma, a bar and a semicolon behind it: a row of bytes each, filled with 0."""
    names = np.array([b"%d%c" % (i, end) for i in range(n) for end in b",|;"])
    return names.view(np.uint8).reshape(len(names), -1)


def digest_groups(found: Aligned, names: np.ndarray) -> str:
    """SHA-256 of the groups as text, ``a1,a2|b1;a3|b2,b3``; empty without tokens.

    All tokens are put in the order in which they are written: behind a token of the
    first row's group stand as many of the second row as its earlier groups have.
    """
    a, b, a_ends, b_ends = found
    if not len(a):
        return ""
    codes = np.zeros(len(a) + len(b), np.int64)
    a_codes, b_codes = a * 3, b * 3
    a_codes[a_ends - 1] += 1
    b_codes[b_ends - 1] += 2
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    codes[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_codes
    digest = sha256()
    for start in range(0, len(codes), SPELLED):
        spelled = names[codes[start:start + SPELLED]].ravel()
        written = spelled[spelled != 0].tobytes()
        digest.update(written if start + SPELLED < len(codes) else written[:-1])
    return digest.hexdigest()


class PairCode(NamedTuple):
    """How a linked pair is written as one number: the first id times ``count``, plus the second; packed as ``width``."""

    count: int
    width: type

    @classmethod
    def for_sizes(cls, a: int, b: int) -> "PairCode":
        return cls(b, np.uint32 if a * b <= 1 << 32 else np.int64)

    def pack(self, found: Aligned) -> bytes:
        pairs = found.a[found.a_ends - 1].astype(np.int64) * self.count + found.b[found.b_ends - 1]
        return pairs.astype(self.width).tobytes()

    def unpack(self, column: pa.Array) -> np.ndarray:
        """The pairs of several rows, one after the other."""
        return np.frombuffer(b"".join(column.to_pylist()), self.width)


def linked_pairs(docs: DataFrame, byte_level: bytes, model: bytes, code: PairCode, id_col: str,
                 text_col: str) -> DataFrame:
    """Per row: number of tokens and groups, a hash of the groups, and the packed linked pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, model)
        names = spelled_ids(max(len(aligner.a_sizes), len(aligner.b_sizes)))
        for part in slices(batches, SLICE_ROWS):
            found = list(map(aligner.align, part.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array([len(f[k]) for f in found], pa.int64()) for k in range(3)),
                 pa.array([digest_groups(f, names) for f in found]), pa.array(map(code.pack, found), pa.binary())],
                ["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
             "groups_sha256 string, pairs binary")


def count_pairs(links: DataFrame, code: PairCode) -> DataFrame:
    """How often each pair is linked: (pair, n). Tasks add up their own links first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in slices(batches, 16_384):
            more, n = np.unique(code.unpack(part.column(0)), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, more.astype(np.int64)]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return links.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment_statistics(docs: DataFrame, byte_level: bytes, model: bytes, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """How each row's two token rows align, and how usual their links are in the corpus.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is the most frequent one of its SentencePiece token, or ties with it),
    ``count_sum`` (how often the links' pairs are linked in the whole corpus, added up) and
    ``groups_sha256``. Rows without tokens have zeros and an empty hash; see ``align_tokens``
    for those and other odd rows.

    Frequent pairs are looked up in every task. The others, of which each is rare, are joined.
    """
    run_dir = new_run_dir(docs.sparkSession, "alignment")
    aligner = Aligner(byte_level, model)
    code = PairCode.for_sizes(len(aligner.a_sizes), len(aligner.b_sizes))
    aligned = linked_pairs(docs, byte_level, model, code, id_col, text_col)
    links = write_table(aligned.withColumn("row", F.monotonically_increasing_id()), f"{run_dir}/links")
    counted = write_table(count_pairs(links, code), f"{run_dir}/pairs")
    token = F.col("pair") % code.count
    best = {r.b: r.n for r in counted.groupBy(token.alias("b")).agg(F.max("n").alias("n")).collect()}  # one per token
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where(F.col("n") >= total * FREQUENT_SHARE).orderBy("pair").toPandas()
    highest = np.zeros(max(best, default=0) + 1, np.int64)
    highest[list(best)] = list(best.values())
    table = docs.sparkSession.sparkContext.broadcast((frequent.pair.to_numpy(np.int64), frequent.n.to_numpy(np.int64), highest))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, highest = table.value
        for part in slices(batches, 16_384):
            pairs = code.unpack(part.column(1)).astype(np.int64)
            sizes = pc.binary_length(part.column(1)).to_numpy() // np.dtype(code.width).itemsize
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            n = np.where(found, counts[place], 0) if len(known) else np.zeros(len(pairs), np.int64)
            is_best = found & (n == highest[pairs % code.count])
            before = np.concatenate([[0], np.cumsum(sizes)])

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[before])

            rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~found)])[before].astype(np.int32), pairs[~found])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(per_row(is_best)), pa.array(per_row(n)), rare],
                ["row", "n_best", "count_sum", "rare"])

    common = write_table(links.select("row", "pairs").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rare array<long>"), f"{run_dir}/common")
    tops = docs.sparkSession.createDataFrame(list(best.items()), "b long, top long")
    rare = common.select("row", F.explode("rare").alias("pair")).join(counted, "pair").join(
        F.broadcast(tops), token == F.col("b"))
    scores = common.select("row", "n_best", "count_sum").union(
        rare.select("row", (F.col("n") == F.col("top")).cast("long"), "n")).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return links.drop("pairs").join(scores, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece vocabulary over all documents."""
    return alignment_statistics(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                tokenizer_file("piece_bpe_32k.model"))
