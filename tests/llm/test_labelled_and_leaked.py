"""Toxicity scores and benchmark leaks on small tables built here."""

from __future__ import annotations

import random
import zlib

import numpy as np

from riskframe.llm import decontamination as dc
from riskframe.llm import toxicity


def common_words(seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.choice([2, 3, 5, 7]))) for _ in range(800)]


def test_nearest_examples_equal_brute_force():
    rng, words = random.Random(5), [f"bad{i}" for i in range(40)]
    examples = [(i, " ".join(rng.sample(words, 5)) if i % 3 == 0 else f"fine {i}", int(i % 3 == 0)) for i in range(900)]
    index = toxicity.ExampleIndex(examples)
    vectors = sorted({index.vector(t) for _, t, _ in examples} - {()})
    dense = np.zeros((len(vectors), len(index.number)))
    for row, v in zip(dense, vectors):
        row[list(v)] = index.unit(v)
    assert index.blocks > 3
    for v in vectors[::20]:
        all_cosines = dense @ dense[vectors.index(v)]
        _, cosines = index.nearest(v)
        np.testing.assert_allclose(cosines, np.sort(all_cosines)[::-1][:len(cosines)])
        assert len(cosines) == min(toxicity.NEIGHBOURS, (all_cosines > 0).sum())


def test_toxicity_holds_out_a_fifth_and_ranks_it_well(spark):
    # Made-up insults stand for toxic words.
    rng, words = random.Random(2), common_words()
    rows = [(i, " ".join(rng.choices(words, k=60) + (["grotwit"] if i % 5 == 0 else []))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    rows += [(None, "grotwit"), (9001, None), (9002, ""), (9002, "")]
    df = spark.createDataFrame([(i, t, 2.0) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    got = toxicity.score_toxicity(df, labels).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.predicted == int(r.doc_id is None or r.doc_id < 600 and r.doc_id % 5 == 0)
        assert 0 <= r.score <= 1
    assert toxicity.score_toxicity(df.limit(0), labels).count() == 0
    assert {r.predicted for r in toxicity.score_toxicity(df, labels.limit(0)).collect()} <= {0, 1}


def test_longest_common_subsequence():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        return row[-1]

    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in "ab")
        assert dc.common_in_order(np.array(a), np.array(b)) == plain(a, b)


def test_leaks_are_found_also_when_reworded(spark):
    rng, words = random.Random(4), common_words()
    items = [(i, " ".join(rng.choices(words, k=rng.choice([16, 40, 59])))) for i in range(30)]
    rows, leaked = [], {}
    for i in range(300):
        text = rng.choices(words, k=rng.choice([20, 200, 900]))
        if i % 4 == 0:
            item = items[i % 30][1].split()
            if i % 8 == 0:  # every eighth word is replaced
                item = [rng.choice(words) if n % 8 == 3 else w for n, w in enumerate(item)]
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() + "," for w in item]
            leaked[i] = i % 30
        rows.append((i, " ".join(text)))
    rows += [(None, None), (900, ""), (901, "!!")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame(items + [(77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.find_leaks(df, benchmark).collect()}
    assert got == set(leaked.items())
    clean = dc.find_leaks(df, benchmark.limit(0))
    assert clean.count() == 0 and dc.find_leaks(df.limit(0), benchmark).count() == 0


def test_an_item_that_many_passages_hold_is_found_in_each(spark):
    rng, words = random.Random(6), common_words()
    item = " ".join(rng.choices(words, k=20))
    texts = [" ".join(rng.choices(words, k=30)) + (f" {item}" if i % 40 == 0 else "") for i in range(12_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dc.find_leaks(df, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 12_000, 40))


def test_runs_of_words_are_found_within_texts_only():
    runs = dc.Runs([np.arange(1, 13), np.array([3, 4])], np.ones(20))
    texts = [np.array(t, np.int32) for t in ([0, *range(1, 13)], [], [3], [4, 3, 4], list(range(1, 8)), [8, 9])]
    assert sorted(zip(*(x.tolist() for x in runs(texts)))) == [(0, 1, 0), (0, 3, 1), (3, 1, 1), (4, 2, 1)]
    assert [len(x) for x in runs([])] == [0, 0, 0]


def test_stage_drops_leaked_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    leaks = {r.doc_id for r in dc.document_leaks(spark, sf001).collect()}
    kept = dc.drop_leaked_documents(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - leaks


def test_every_passage_is_in_one_block_of_the_word_matrix():
    parts, words = 2 * dc.AT_ONCE + 3, 7
    part, word = np.divmod(np.flatnonzero(np.random.default_rng(4).random(parts * words) < 0.3), words)
    whole = np.zeros((parts, words), np.float32)
    whole[part, word] = value = np.arange(len(part)) % 50 + 1
    blocks = list(dc.in_dense_blocks(part, word, value, parts, words))
    assert [len(block) for _, block in blocks] == [dc.AT_ONCE, dc.AT_ONCE, 3]
    assert all((whole[own] == block).all() for own, block in blocks)
