"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskframe.llm import near_duplicates as nd


def made_up_texts(seed=3):
    """Invented word lists with exact copies, near copies of growing distance, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([30, 120, 400]))
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 3, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, "", "!!", "one two", "One, two!", "three", "word " * 300, "word " * 290]
    return texts


def sets(texts):
    of, h, w = nd.Shingler()(texts)
    return [(h[of == i], w[of == i]) for i in range(len(texts))]


def test_signatures_estimate_the_similarity():
    texts = [t for t in made_up_texts() if t and len(t) > 200]
    s = sets(texts)
    sig = np.concatenate([nd.signatures(*nd.Shingler()([t] * 1), 1) for t in texts])
    errors = [(sig[i] == sig[j]).mean() - nd.probability_jaccard(s[i], s[j])
              for i in range(len(texts)) for j in range(i)]
    assert np.abs(errors).max() < 0.3 and abs(np.mean(errors)) < 0.01


def test_similarity_of_plain_sets_is_jaccard():
    a, b = (np.arange(0, 10), np.ones(10)), (np.arange(2, 12), np.ones(10))
    assert nd.probability_jaccard(a, b) == pytest.approx(8 / 12)


def test_classes_equal_brute_force(spark):
    texts = made_up_texts()
    s, root = sets(texts), list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or len(s[i][0]) and len(s[j][0]) and \
                    nd.probability_jaccard(s[i], s[j]) >= nd.SIMILARITY:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(df.repartition(3)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    kept = nd.keep_one_of_each_class(spark, df, "")
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.node) for r in kept.collect()) == sorted((i, "x") for i in {find(i) for i in range(len(texts))})


def test_copies_that_only_resemble_their_original_form_one_class(spark):
    # Invented words: each copy replaces four others of the original's 200 words.
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = [" ".join(base)]
    for _ in range(400):
        copy = list(base)
        for at in rng.sample(range(8, 192, 8), 4):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    s = sets(texts)
    assert all(nd.probability_jaccard(s[0], x) >= nd.SIMILARITY for x in s)
    assert np.mean([nd.probability_jaccard(s[i], s[i + 1]) < nd.SIMILARITY for i in range(1, 400)]) > 0.9
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.class_id for r in nd.duplicate_classes(df).collect()} == {0}


def test_near_copies_among_texts_that_share_a_long_passage(spark):
    # Invented words: 600 texts share 150 of 250 words; every second one differs from the one before in two words.
    rng = random.Random(5)
    shared, texts = [f"s{i}" for i in range(150)], []
    for _ in range(300):
        own = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        texts.append(" ".join(shared + own))
        for at in (30, 70):
            own[at] = "other"
        texts.append(" ".join(shared + own))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.class_id for r in nd.duplicate_classes(df).collect()} == {i: i // 2 * 2 for i in range(600)}


def test_no_link_is_lost_among_many_texts_just_below_the_threshold(spark):
    # Invented words: 300 texts replace 7 to 12 of 600 words, so that most pairs are a little less than similar.
    rng = random.Random(2)
    base, texts = [f"s{i}" for i in range(600)], []
    for _ in range(300):
        text = list(base)
        for at in rng.sample(range(5, 595, 5), rng.randint(7, 12)):
            text[at] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    s = sets(texts)
    classes = np.arange(300)
    for i in range(300):
        for j in range(i):
            if classes[i] != classes[j] and nd.probability_jaccard(s[i], s[j]) >= nd.SIMILARITY:
                classes[np.isin(classes, classes[[i, j]])] = min(classes[i], classes[j])
    assert 20 < len(set(classes)) < 290
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.class_id for r in nd.duplicate_classes(df).collect()} == dict(enumerate(classes.tolist()))
    assert {r.doc_id for r in nd.keep_one_of_each_class(spark, df, "").collect()} == set(classes.tolist())


def test_bounds_of_similarity_are_never_too_low():
    rng = np.random.default_rng(1)
    one, *others = [(np.sort(rng.choice(60, n, replace=False)), rng.choice([1.0, 1.7, 2.1], n)) for n in (40, 30, 50, 1, 60)]
    x = np.zeros(60)
    x[one[0]] = one[1]
    starts = np.cumsum([0] + [len(h) for h, _ in others[:-1]])
    bounds = nd.most_similar(x, starts, *(np.concatenate(c) for c in zip(*others)), one[1].sum())
    assert all(b >= nd.probability_jaccard(one, o) - 1e-12 for b, o in zip(bounds, others))


def test_a_forest_joins_what_its_links_join():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 80, 60), rng.integers(0, 80, 60)
    taken, tree = nd.spanning_forest(a, b, np.arange(80))
    plain = list(range(80))
    needed = []
    for n, (x, y) in enumerate(zip(a, b)):
        if plain[x] != plain[y]:
            needed.append(n)
            plain = [plain[x] if p == plain[y] else p for p in plain]
    assert taken.tolist() == needed
    assert ((tree[:, None] == tree) == (np.array(plain)[:, None] == plain)).all()


def test_odd_tables(spark, odd):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert nd.duplicate_classes(none).count() == 0
    same = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, "g"), (4, None), (4, None),
                                  (4, "h")], none.schema)
    assert sorted(str(r.class_id) for r in nd.duplicate_classes(same).collect()) == ["4"] * 3 + ["None"] * 3
    assert nd.keep_one_of_each_class(spark, same, "").count() == 4
    assert nd.document_duplicates(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_chains_are_connected(spark, tmp_path):
    chain = [(bytes([i]), bytes([i + 1])) for i in range(60)] + [(b"x1", b"x2")]
    got = nd.connect(spark.createDataFrame(chain, "a binary, b binary"), f"file://{tmp_path}/chain").collect()
    assert {bytes(r.node): bytes(r.root) for r in got} == {bytes([i]): b"\0" for i in range(1, 61)} | {b"x2": b"x1"}
