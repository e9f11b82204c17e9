"""Token counts and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import sentencepiece as spm
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import pieces, token_counts, token_files
from riskframe.llm.corpus import tokenizer_file

# Made-up texts with the odd cases: spaces, accents, apostrophes, special strings, long runs.
TEXTS = ["", None, " ", "  ", "a", " a  b ", "It's O'Neill's 'store", "café café J̌ İ ΣΣ",
         "<|endoftext|> x<|startoftext|>y <s></s>", "one\ntwo\n\nthree\tfour", "...!,½12_3 a.b,c", "x" * 5000,
         "▁a ▁ b▁", "word " * 6000, "中文字 \U0001f600", "a\x00b\x1cc", "same", "same"]


@given(st.text(alphabet="ab \n▁.'é́<|x", max_size=40))
@settings(max_examples=300, deadline=None)
def test_words_encode_like_whole_texts(text):
    sp = spm.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    words = pieces.split_words(text)
    assert sum(pieces.encode_words(sp, words), []) == sp.encode(text)


ENCODER = token_files.WordEncoder(tokenizer_file("word_bpe_49k.json"), "uint32")


@given(st.text(max_size=30) | st.text(alphabet="aB s\n.'É́̌J<|1_İ", max_size=40))
@settings(max_examples=500, deadline=None)
def test_cached_parts_encode_like_whole_texts(text):
    assert ENCODER.encode(text) == ENCODER.whole(text)


def frame(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_counts_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    sp = spm.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, TEXTS), model).collect()}
    for i, t in enumerate(TEXTS):
        n = len(sp.encode(t or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 4096)


def test_counts_of_an_empty_table(spark):
    out = token_counts.count_tokens(frame(spark, TEXTS).limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert out.count() == 0


def test_files_hold_every_document_in_order(spark, tmp_path):
    data = tokenizer_file("word_bpe_49k.json")
    tok = Tokenizer.from_str(data.decode())
    out = f"file://{tmp_path}/files"
    manifest = token_files.write_token_files(frame(spark, TEXTS), data, out, end_id=2)
    got = sorted(token_files.read_token_files(spark, out).collect())
    start = 0
    for i, (row, t) in enumerate(zip(got, TEXTS, strict=True)):
        ids = np.array(tok.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert start == sum(p["ids"] for p in manifest["parts"])


def test_files_of_odd_ids(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (3, "a"), (3, "a"), (None, None)], "doc_id long, text string")
    out = f"file://{tmp_path}/odd"
    token_files.write_token_files(rows, tokenizer_file("word_bpe_49k.json"), out, end_id=2)
    got = token_files.read_token_files(spark, out).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 3, 3]
    out = f"file://{tmp_path}/none"
    token_files.write_token_files(rows.limit(0), tokenizer_file("word_bpe_49k.json"), out, end_id=2)
    assert token_files.read_token_files(spark, out).count() == 0


@pytest.mark.parametrize("job", [token_counts.document_token_counts, token_files.document_token_files])
def test_jobs_cover_all_documents(spark, sf001, job):
    assert job(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
