"""SentencePiece encoding and decoding of texts of any length.

Ordinary texts are encoded in one go. A giant text is split into chunks that are
encoded in parallel. A piece may lie across the cut between two chunks, so every
chunk first works out which pieces at its end can follow which pieces at its
start. These transfer matrices (over max and plus, with weights 0 and minus
infinity) combine associatively; the scan over them settles the piece at every
cut, and each chunk then traces its own path back.

Byte-pair merging fits this form because a row of pieces is a text's encoding
exactly if each pair of neighbours, encoded together, stays as it is.
"""

from __future__ import annotations

import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices, tokenizer_file
from riskframe.llm.pieces import CACHE_WORDS, SPACE, encode_words, load_model, split_words
from riskframe.session import new_run_dir, write_table

#: Characters of a chunk; longer texts are split.
CHUNK_CHARS = 1 << 15

Piece = tuple[int, int]  # start and end in the text
START: Piece = (-1, 0)  # stands before the first piece


class Lattice:
    """The pieces a text can be cut into, and which of them can stand side by side."""

    def __init__(self, model: bytes):
        self.sp = load_model(model)
        size = self.sp.get_piece_size()
        special = [self.sp.is_control, self.sp.is_unknown, self.sp.is_byte, self.sp.is_unused]
        self.pieces = {self.sp.id_to_piece(i) for i in range(size) if not any(f(i) for f in special)}
        self.longest = max(map(len, self.pieces))
        self.ids: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode(self, piece: str) -> list[int]:
        """Ids of a string as it stands, without the space that the model puts first."""
        if piece not in self.ids:
            if len(self.ids) > CACHE_WORDS:
                self.ids.clear()
            self.ids[piece] = self.sp.encode("\n" + piece)[2:]  # a line break never merges
        return self.ids[piece]

    def fits(self, left: str, right: str) -> bool:
        if not left or right[0] == SPACE != left[-1]:
            return True
        if (left, right) not in self.pairs:
            if len(self.pairs) > CACHE_WORDS:
                self.pairs.clear()
            self.pairs[left, right] = self.encode(left + right) == self.encode(left) + self.encode(right)
        return self.pairs[left, right]

    def at(self, text: str, start: int) -> Iterator[int]:
        """Ends of the pieces that begin at ``start``; any one character is a piece."""
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            piece = text[start:end]
            if end == start + 1 or piece in self.pieces and len(self.encode(piece)) == 1:
                yield end

    def across(self, text: str, cut: int) -> list[Piece]:
        """Pieces that begin before a cut and end at or behind it."""
        return [(s, e) for s in range(max(0, cut - self.longest), cut) for e in self.at(text, s) if e >= cut]

    def follow(self, text: str, entries: list[Piece], stop: int) -> dict[int, dict[int, tuple[int, int]]]:
        """Pieces that can be reached from the entries up to ``stop``.

        Per end and start of a piece: the entries that lead to it, as bits, and the
        start of one piece before it.
        """
        reached: dict[int, dict[int, tuple[int, int]]] = {}
        for i, (s, e) in enumerate(entries):
            reached.setdefault(e, {})[s] = (1 << i, -2)
        for at in range(min(reached, default=stop), stop):
            before = [(text[s:at] if s >= 0 else "", s, bits) for s, (bits, _) in reached.get(at, {}).items()]
            if before:
                for end in self.at(text, at):
                    piece, own, last = text[at:end], 0, -2
                    for left, s, bits in before:
                        if self.fits(left, piece):
                            own, last = own | bits, s
                    if own:
                        reached.setdefault(end, {})[at] = (own, last)
        return reached

    def trace(self, text: str, entry: Piece, leave: Piece | int) -> list[Piece]:
        """The pieces behind ``entry`` up to and with ``leave``, a piece or the place where one ends."""
        stop = leave if isinstance(leave, int) else max(leave[0] + 1, entry[1])
        if leave == entry or leave == entry[1]:
            return []
        reached = self.follow(text, [entry], stop)
        start, end = leave if isinstance(leave, tuple) else (next(iter(reached[leave])), leave)
        path = []
        while (start, end) != entry:
            path.append((start, end))
            start, end = reached[end][start][1], start
        return path[::-1]


def sure_cuts(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """First and last place within the range where a word ends before a space; no piece lies across it."""
    first = next((i for i in range(begin + 1, end) if text[i] == SPACE != text[i - 1]), None)
    if first is None:
        return None
    return first, next(i for i in range(end - 1, first - 1, -1) if text[i] == SPACE != text[i - 1])


def transfers(lattice: Lattice, text: str, begin: int, end: int, is_first: bool) -> list[tuple[Piece, Piece]]:
    """Which pieces across the end of the chunk can follow which across its beginning."""
    entries = [START] if is_first else lattice.across(text, begin)
    sure = sure_cuts(text, begin + lattice.longest, end)
    if sure:
        reached = lattice.follow(text, entries, sure[0]).get(sure[0], {})
        able = 0
        for bits, _ in reached.values():
            able |= bits
        entries_able = [e for i, e in enumerate(entries) if able >> i & 1]
        reached = lattice.follow(text, [(sure[1] - 1, sure[1])], end)
    else:
        entries_able, reached = entries, lattice.follow(text, entries, end)
    out = []
    for e, starts in reached.items():
        for s, (bits, _) in starts.items():
            if s < end <= e:
                out += [(entry, (s, e)) for i, entry in enumerate(entries_able) if sure or bits >> i & 1]
    return out


def encode_chunk(lattice: Lattice, text: str, begin: int, end: int, entry: Piece, leave: Piece) -> list[int]:
    """Ids of the pieces that begin in a chunk, given those at both ends."""
    sure = sure_cuts(text, begin + lattice.longest, end)
    if not sure:
        return sum((lattice.encode(text[s:e]) for s, e in lattice.trace(text, entry, leave)), [])
    head = lattice.trace(text, entry, sure[0])
    tail = lattice.trace(text, (sure[1] - 1, sure[1]), leave)
    middle = lattice.sp.encode(text[sure[0] + 1:sure[1]]) if sure[0] < sure[1] else []
    ids = [lattice.encode(text[s:e]) for s, e in head] + [middle] + [lattice.encode(text[s:e]) for s, e in tail]
    return sum(ids, [])


def settle(matrices: list[dict[Piece, set[Piece]]], length: int) -> list[Piece]:
    """The piece at every cut, from the transfer matrices in order."""
    reach = [{START}]
    for m in matrices:
        reach.append({leave for entry in reach[-1] for leave in m.get(entry, ())})
    path = [next(p for p in reach[-1] if p[1] == length)]
    for m, able in zip(matrices[::-1], reach[-2::-1]):
        path.append(next(p for p in sorted(able) if path[-1] in m.get(p, ())))
    return path[::-1]


def encode_giant(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode texts chunk by chunk: (id, ids) from (id, text)."""
    run_dir, id_type = new_run_dir(docs.sparkSession, "pieces"), docs.schema["id"].dataType.simpleString()
    size, margin = CHUNK_CHARS, Lattice(model).longest

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            row, text = part.column(1)[0].as_py(), SPACE + part.column(2)[0].as_py().replace(" ", SPACE)
            for n, begin in enumerate(range(0, len(text), size)):
                offset = max(0, begin - margin)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row], pa.int64()), pa.array([n], pa.int64()),
                     pa.array([len(text)], pa.int64()), pa.array([offset], pa.int64()),
                     pa.array([text[offset:begin + size + margin]])], ["id", "row", "n", "length", "offset", "text"])

    def ends(chunk: dict) -> tuple[int, int]:
        begin = chunk["n"] * size
        return begin - chunk["offset"], min(begin + size, chunk["length"]) - chunk["offset"]

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None  # most tasks may have no giant text
        for part in slices(batches, 16):
            lattice = lattice or Lattice(model)
            for chunk in part.to_pylist():
                found = [[p + chunk["offset"] if p >= 0 else p for p in (*a, *b)] if a != START else
                         [*START, *(p + chunk["offset"] for p in b)]
                         for a, b in transfers(lattice, chunk["text"], *ends(chunk), chunk["n"] == 0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk[c]], pa.int64()) for c in ("row", "n", "length")]
                    + [pa.array([found], pa.list_(pa.list_(pa.int64())))], ["row", "n", "length", "transfers"])

    def scan(chunks: pd.DataFrame) -> pd.DataFrame:
        matrices = []
        for found in chunks.sort_values("n").transfers:
            matrices.append({})
            for a, b, c, d in found:
                matrices[-1].setdefault((int(a), int(b)), set()).add((int(c), int(d)))
        path = settle(matrices, int(chunks.length.iloc[0]))
        return pd.DataFrame({"row": chunks.row.iloc[0], "n": range(len(matrices)),
                             "cuts": [[*a, *b] for a, b in zip(path, path[1:])]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None  # most tasks may have no giant text
        for part in slices(batches, 16):
            lattice = lattice or Lattice(model)
            for chunk in part.to_pylist():
                a, b, c, d = chunk["cuts"]
                entry = START if (a, b) == START else (a - chunk["offset"], b - chunk["offset"])
                leave = (c - chunk["offset"], d - chunk["offset"])
                ids = encode_chunk(lattice, chunk["text"], *ends(chunk), entry, leave)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk["row"]], pa.int64()), pa.array([chunk["n"]], pa.int64()),
                     pa.array([ids], pa.list_(pa.int32()))], ["row", "n", "ids"])

    numbered = docs.select("id", F.monotonically_increasing_id().alias("row"), "text")
    chunks = write_table(numbered.mapInArrow(
        split, f"id {id_type}, row long, n long, length long, offset long, text string"), f"{run_dir}/chunks")
    dealt = chunks.repartition("row", "n")
    cuts = dealt.mapInArrow(transfer, "row long, n long, length long, transfers array<array<long>>").groupBy(
        "row").applyInPandas(scan, "row long, n long, cuts array<long>")
    encoded = dealt.join(cuts, ["row", "n"]).mapInArrow(trace, "row long, n long, ids array<int>")
    whole = encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("chunks"))
    return chunks.where("n = 0").select("id", "row").join(whole, "row").select(
        "id", F.flatten("chunks.ids").alias("ids"))


def encoded_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, ids), through a cache of words."""
    sp, known = None, {}
    for part in slices(batches):
        sp = sp or load_model(model)
        split = [split_words(t) for t in part.column(1).to_pylist()]
        if len(known) > CACHE_WORDS:
            known.clear()
        new = list(set().union(*split).difference(known))
        known.update((w, array.array("i", ids).tobytes()) for w, ids in zip(new, encode_words(sp, new)))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
            ["id", "ids"])


def decoded_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """(id, ids) to (id, ids, text)."""
    sp = None
    for part in slices(batches):
        sp = sp or load_model(model)
        ids = part.column(1).flatten().to_numpy().tolist()  # much faster than Arrow's own lists
        ends = np.cumsum([0] + part.column(1).value_lengths().fill_null(0).to_pylist())
        texts = sp.decode([ids[a:b] for a, b in zip(ends, ends[1:])])
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])


def ordinary_and_giant(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, text) of the texts encoded in one go, and of those that are split."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_giant = F.length("text") >= CHUNK_CHARS
    return rows.where(~is_giant), rows.where(is_giant)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every row's whole text: the id and ``ids``.

    The ids are those of the SentencePiece library, without begin or end. A null
    or empty text has none. Rows with null or repeated ids are kept; other columns
    are left out.
    """
    ordinary, giant = ordinary_and_giant(docs, id_col, text_col)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>"
    return ordinary.mapInArrow(lambda b: encoded_batches(b, model), schema).union(
        encode_giant(giant, model)).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """Texts from piece ids: the id, ``ids`` and ``text``. Null ids give an empty text."""
    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(
        lambda b: decoded_batches(b, model), f"id {id_type}, ids array<int>, text string").withColumnRenamed("id", id_col)


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents, with length and checksum of the text that they decode to.

    Ordinary texts are encoded and decoded in the same task, which needs one
    Python process instead of two.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    ordinary, giant = ordinary_and_giant(docs, "doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string"
    decoded = ordinary.mapInArrow(lambda b: decoded_batches(encoded_batches(b, model), model), schema).union(
        decode_documents(encode_giant(giant, model), model, "id"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.length("text").cast("long").alias("n_chars"),
                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_corpus(spark, read_corpus(spark, data_dir, "documents"), data_dir)
