"""Alignment of two tokenizers against the libraries' own ids and a plain search for common ends."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece as spm
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import alignment
from riskframe.llm.corpus import tokenizer_file

BYTE_LEVEL, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TOKENIZER, SP = Tokenizer.from_str(BYTE_LEVEL.decode()), spm.SentencePieceProcessor(model_proto=PIECES)
TOKENIZER.encode_special_tokens = True
ALPHABET = alignment.byte_alphabet()
ALIGNER = alignment.Aligner(BYTE_LEVEL, PIECES)


def plain(text):
    """Ids by both libraries and groups by their sets of ends; None without tokens."""
    if not text:
        return None
    a, b = TOKENIZER.encode(" " + text, add_special_tokens=False).ids, SP.encode(text)
    a_bytes = [bytes(ALPHABET[c] for c in TOKENIZER.id_to_token(t)) for t in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if SP.is_byte(t) else p.replace("▁", " ").encode()
               for t, p in zip(b, map(SP.id_to_piece, b))]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = (list(accumulate(map(len, parts))) for parts in (a_bytes, b_bytes))
    common = sorted(set(a_ends) & set(b_ends))
    return a, b, [a_ends.index(e) + 1 for e in common], [b_ends.index(e) + 1 for e in common]


@given(st.text(max_size=30) | st.text(alphabet="ab \n\t\x1c▁.'é́<|0s　", max_size=40))
@settings(max_examples=500, deadline=None)
def test_alignment_equals_a_plain_search(text):
    assert tuple(x.tolist() for x in ALIGNER.align(text)) == (plain(text) or ([], [], [], []))


@given(st.lists(st.integers(0, 60), max_size=40), st.lists(st.integers(0, 60), max_size=40), st.integers(0, 300))
def test_groups_end_where_both_rows_do(a, b, run):
    a, b = (sorted({*x, *range(61, 62 + run)}) for x in (a, b))
    common = sorted(set(a) & set(b))
    ends = [x.tolist() for x in alignment.group_ends(a, b)]
    assert ends == [[a.index(e) + 1 for e in common], [b.index(e) + 1 for e in common]]


# Made-up texts with the odd cases: nulls, repeats, special strings, unusual spaces, long runs.
TEXTS = ["", None, " ", "the cat sat", "the cat sat", "a▁b", "<|endoftext|> x</s>", "tokenization\n\n  of  it ", "né 中文 \U0001f600",
         "x" * 3000, "unbelievable stories " * 2000]


@pytest.mark.parametrize("share, spelled", [(alignment.FREQUENT_SHARE, 7), (0.01, 1), (2, alignment.SPELLED)])
def test_statistics_equal_plain_counting(spark, monkeypatch, share, spelled):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    monkeypatch.setattr(alignment, "SPELLED", spelled)
    docs = spark.createDataFrame([(i % 10, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, row string")
    got = alignment.alignment_statistics(docs.repartition(3), BYTE_LEVEL, PIECES).collect()
    found = [plain(t) for t in TEXTS]
    links = [[(f[0][m - 1], f[1][n - 1]) for m, n in zip(f[2], f[3])] if f else [] for f in found]
    counts = Counter(p for ls in links for p in ls)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = []
    for i, (f, ls) in enumerate(zip(found, links)):
        digest, at = "", (0, 0)
        if f:
            groups = []
            for m, n in zip(f[2], f[3]):
                groups.append(",".join(map(str, f[0][at[0]:m])) + "|" + ",".join(map(str, f[1][at[1]:n])))
                at = (m, n)
            digest = sha256(";".join(groups).encode()).hexdigest()
        expected.append((i % 10, len(f[0]) if f else 0, len(f[1]) if f else 0, len(ls), len(ls),
                         sum(counts[p] == best[p[1]] for p in ls), sum(counts[p] for p in ls), digest))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_tokens_of_rows_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a cat"), (1, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert tuple(rows[None])[1:] == plain("a cat") and rows[1].a == []
    assert alignment.alignment_statistics(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
