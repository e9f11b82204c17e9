"""Quality rules: figures against plain counting, the judgement on documents it did not learn from."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import quality_rules as Q

# Made-up texts with the odd cases: nulls, lone white space, repeats, unusual spaces, symbols.
ODD = [None, "", " \n\t", "one", "a b", "a a a a", "x y z\n\nx y z\n x y z", "# $5 * % & | < >", "né\x1c中 　 \U0001f600 a",
       "a b c " * 400, "line\nline\n\nline \n" * 30]


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    lines = (text or "").split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, again, len(repeated)


@given(st.lists(st.text(alphabet="ab \n\x0b#é", max_size=40), min_size=1, max_size=6))
@settings(max_examples=300, deadline=None)
def test_figures_equal_plain_counting(texts):
    reader = Q.Reader()
    reader.read(texts)
    got = zip(reader.lengths, reader.word_chars, reader.repeated_words(), map(Q.repeated_lines, texts))
    for text, (words, chars, repeated, lines) in zip(texts, got, strict=True):
        expected = plain_figures(text)
        assert (words, chars, lines, repeated) == (*expected[:2], *expected[3:])


def test_scores_do_not_depend_on_neighbours_or_length():
    weights = np.random.default_rng(1).normal(size=(1 << Q.BUCKET_BITS) + 1)

    def score(texts):
        reader = Q.Reader()
        reader.read(texts)
        return Q.margins(weights, reader.grams())

    texts = [t or "" for t in ODD]
    assert np.array_equal(score(texts), [score([t])[0] for t in texts])
    assert abs(score(["good words here. " * 50]) - score(["good words here. " * 5000])) < 0.05


def test_calibration_gives_observed_rates():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=40_000)
    labels = (rng.random(40_000) < Q.probability(2 * scores - 1)).astype(int)
    assert np.allclose(Q.calibrate(scores, labels), (2, -1), atol=0.1)
    assert np.isfinite(Q.calibrate(np.array([-1.0, 1.0]), np.array([0, 1]))).all()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(i if i else None, t, True) for i, t in enumerate(ODD)], "doc_id int, text string, kept boolean")
    labels = spark.createDataFrame([(1, 1), (None, 0), (99, 0)], "doc_id long, good int")
    got = Q.apply_quality_rules(docs.repartition(3), labels).collect()
    assert len(got) == len(ODD)
    for r in got:
        n, chars, symbols, lines, repeated = plain_figures(ODD[r.doc_id or 0])
        assert tuple(r)[1:6] == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) == (not r.kept) and r.score is None
    assert Q.apply_quality_rules(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("repeats", [1, 8])
def test_judges_documents_it_did_not_learn_from(spark, sf01, repeats):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").selectExpr("doc_id", "quality AS good")
    held_out = labels.where("doc_id % 3 = 0")
    longer = docs.selectExpr("doc_id", f"repeat(text || '\\n', if(doc_id % 3 = 0, {repeats}, 1)) AS text")
    found = Q.apply_quality_rules(longer, labels.where("doc_id % 3 != 0")).join(held_out, "doc_id").toPandas()
    judged = found.score >= Q.LEAST_PROBABILITY
    assert judged[found.good == 1].mean() > 0.98 and judged[found.good == 0].mean() < 0.1
