"""Token ids of a corpus as flat binary files that training jobs memory-map.

A folder holds, per part, ``part-NNNNN.ids`` (all ids one after another as
little-endian unsigned integers) and ``part-NNNNN.index`` (64-bit integers: the
document ids, then the start of each document within the part, then the part's
length). ``manifest.json`` names the integer type and, for each part, its
documents, ids and base: the number of ids in all parts before it.
"""

from __future__ import annotations

import array
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.corpus import read_corpus, slices, tokenizer_file
from riskframe.session import new_run_dir

#: Entries kept in a task's caches before they are emptied.
CACHE_WORDS = 600_000
#: Documents read back at a time.
READ_DOCS = 4096

#: Up to here Unicode versions agree on what is a letter, and no character is a combining mark.
LAST_LATIN = "\u024f"

_LETTERS = re.compile(r"([^\W\d_]+)")


class Known(dict):
    """A dictionary that works out missing values once."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


class WordEncoder:
    """Encodes texts with a tokenizer that splits at spaces, through caches.

    The tokenizer must drop white space and cut between letters and everything
    else. A text is then encoded exactly by joining the ids of its parts between
    spaces, and those from the ids of their letter runs. Parts with an apostrophe,
    a special token, a character beyond extended Latin or a dotted capital I (which
    becomes a letter and a mark) go to the tokenizer whole.
    """

    def __init__(self, tokenizer: bytes, dtype: str):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.model = self.tokenizer.model
        self.code = np.dtype(dtype).char
        self.parts, self.runs = Known(self.part), Known(self.run)

    def pack(self, ids: list[int]) -> bytes:
        return array.array(self.code, ids).tobytes()

    def whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def run(self, run: str) -> bytes:
        if run.isascii() and run.isalpha():
            return self.pack([t.id for t in self.model.tokenize(run.lower())])
        return self.whole(run)

    def part(self, part: str) -> bytes:
        if part.isascii():
            if part.isalpha():
                return self.runs[part]
            if part[:-1].isalpha() and part[-1] in ".,":
                return self.runs[part[:-1]] + self.runs[part[-1]]
        if "'" in part or "<|" in part or "İ" in part or max(part, default="") > LAST_LATIN:
            return self.whole(part)
        return b"".join([self.runs[r] for r in _LETTERS.split(part) if r])

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self.parts) > CACHE_WORDS or len(self.runs) > CACHE_WORDS:
            self.parts.clear()
            self.runs.clear()
        return ids


def write_token_files(docs: DataFrame, tokenizer: bytes, out_dir: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Encode every whole text and write the files in ascending id order.

    ``end_id`` closes each document. A null text is an empty document, holding
    just the end id. Rows with a null id come first and are stored as the
    smallest 64-bit integer; rows with equal ids stay next to each other, ordered
    by their text. Files are written under a temporary name and then renamed, so
    a task that runs twice leaves one good file. An empty table gives an empty
    manifest. Returns the manifest.
    """
    size = Tokenizer.from_str(tokenizer.decode()).get_vocab_size(with_added_tokens=True)
    dtype = "uint16" if max(size, end_id + 1) <= 1 << 16 else "uint32"
    fs.FileSystem.from_uri(out_dir)[0].create_dir(fs.FileSystem.from_uri(out_dir)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        name = f"part-{TaskContext.get().partitionId():05d}"
        own = f"{folder}/_{name}-{uuid.uuid4().hex}"
        encoder = WordEncoder(tokenizer, dtype)
        end, width = encoder.pack([end_id]), np.dtype(dtype).itemsize
        doc_ids, starts, at = array.array("q"), array.array("q"), 0
        with store.open_output_stream(f"{own}.ids") as out:
            for part in slices(batches):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    out.write(ids)
                    doc_ids.append(doc_id)
                    starts.append(at)
                    at += len(ids) // width
        with store.open_output_stream(f"{own}.index") as out:
            out.write(doc_ids.tobytes())
            out.write(starts.tobytes())
            out.write(array.array("q", [at]).tobytes())
        for kind in ("ids", "index"):
            store.move(f"{own}.{kind}", f"{folder}/{name}.{kind}")
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([len(doc_ids)], pa.int64()), pa.array([at], pa.int64())],
            ["part", "docs", "ids"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    parts = sorted(ordered.mapInArrow(write, "part string, docs long, ids long").collect())
    bases = np.cumsum([0] + [p.ids for p in parts])
    manifest = {"dtype": dtype, "parts": [
        {"name": p.part, "docs": p.docs, "ids": p.ids, "base": int(b)} for p, b in zip(parts, bases) if p.docs]}
    store, folder = fs.FileSystem.from_uri(out_dir)
    with store.open_output_stream(f"{folder}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def open_part(out_dir: str, name: str, docs: int, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, starts (one more than documents) and ids of one part.

    On a mounted folder the ids are memory-mapped; other stores are read.
    """
    store, folder = fs.FileSystem.from_uri(out_dir)

    def buffer(kind: str) -> pa.Buffer:
        path = f"{folder}/{name}.{kind}"
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        with source:
            return source.read_buffer()

    index = np.frombuffer(buffer("index"), "<i8")
    return index[:docs], index[docs:], np.frombuffer(buffer("ids"), np.dtype(dtype).newbyteorder("<"))


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where each document lies in the files, and a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    store, folder = fs.FileSystem.from_uri(out_dir)
    with store.open_input_file(f"{folder}/manifest.json") as f:
        manifest = json.loads(f.read())
    dtype, parts = manifest["dtype"], manifest["parts"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                doc_ids, starts, ids = open_part(out_dir, p["name"], p["docs"], dtype)
                for a in range(0, p["docs"], READ_DOCS):
                    b = min(a + READ_DOCS, p["docs"])
                    crc = [zlib.crc32(ids[starts[i]:starts[i + 1]].astype("<u4").tobytes()) for i in range(a, b)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[a:b]), pa.array(starts[a:b] + p["base"]),
                         pa.array(np.diff(starts[a:b + 1])), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(p["name"], p["docs"], p["base"]) for p in parts],
                                   "name string, docs long, base long")
    found = listed.repartition(max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids below the shared folder and list them from the files."""
    out = new_run_dir(spark, "token-files")
    out = out if ":/" in out else f"file://{out}"
    write_token_files(read_corpus(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), out, end_id=2)
    return read_token_files(spark, out)
