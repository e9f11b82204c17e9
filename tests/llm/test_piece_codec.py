"""SentencePiece encoding in chunks against the library, and the corpus pipeline."""

from __future__ import annotations

import random
import zlib

import sentencepiece as spm
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from riskframe.llm import piece_codec as pc
from riskframe.llm.corpus import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
SP = spm.SentencePieceProcessor(model_proto=MODEL)
LATTICE = pc.Lattice(MODEL)


def in_chunks(text: str, size: int) -> list[int]:
    text = pc.SPACE + text.replace(" ", pc.SPACE)
    cuts = [(b, min(b + size, len(text))) for b in range(0, len(text), size)]
    matrices = []
    for b, e in cuts:
        matrices.append({})
        for entry, leave in pc.transfers(LATTICE, text, b, e, b == 0):
            matrices[-1].setdefault(entry, set()).add(leave)
    path = pc.settle(matrices, len(text))
    return sum((pc.encode_chunk(LATTICE, text, b, e, i, o) for (b, e), i, o in zip(cuts, path, path[1:])), [])


@given(st.text(alphabet="abeinrst hoingx \né", min_size=1, max_size=200), st.integers(20, 60))
@settings(max_examples=300, deadline=None)
def test_chunks_encode_like_the_library(text, size):
    assert in_chunks(text, size) == SP.encode(text)


def test_documents_encode_and_decode_exactly(spark, monkeypatch):
    monkeypatch.setattr(pc, "CHUNK_CHARS", 100)
    rng = random.Random(1)
    texts = ["", None, " ", "a", "short text", "word " * 500, "aaaa" * 300, "nospaceshere" * 100, "   " * 200,
             "中文字" * 200, "same " * 60, "same " * 60, "x▁y", "\n" * 300]
    texts += ["".join(rng.choices("aeinrst  hoé\n", k=rng.randrange(90, 700))) for _ in range(30)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    decoded = pc.decode_documents(pc.encode_documents(df.repartition(3), MODEL), MODEL)
    got = {r.doc_id: r for r in decoded.collect()}
    for i, t in enumerate(texts):
        assert got[i].ids == SP.encode(t or ""), t
        assert got[i].text == (t or "").replace(pc.SPACE, " ")
    assert pc.encode_documents(df.limit(0), MODEL).count() == 0


def test_job_round_trips_all_documents(spark, odd):
    docs = sorted(((r.doc_id or -1, zlib.crc32((r.text or "").encode()))
                   for r in spark.read.parquet(f"{odd}/documents.parquet").collect()))
    assert sorted((r.doc_id or -1, r.text_crc32) for r in pc.document_pieces(spark, odd).collect()) == docs


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd)
        assert after.dtypes == docs.dtypes
        assert 0.7 * before.count() < after.count() <= before.count()
        before = after
    assert corpus_pipeline.run(spark, odd).count() > 0.5 * docs.count()


def test_pipeline_takes_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
