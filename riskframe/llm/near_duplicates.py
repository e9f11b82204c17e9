"""Near-duplicate documents by weighted shingles.

Every text becomes a set of five-word shingles, weighted by how often they occur.
ProbMinHash draws a signature whose parts agree with the probability Jaccard
similarity of two texts. Texts that share a band of their signatures are sorted by
the parts that follow, so that similar ones lie close together, and neighbours whose
signatures agree become candidates. Candidates are verified on the whole texts, and
connected texts form a class. Texts of one band that were not all held against each
other, and ended up in different classes, are then compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices
from riskframe.session import new_run_dir, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts at the similarity threshold share a band with probability 1 - (1 - 0.8^5)^20 = 0.9996.
BANDS, BAND_PARTS = 20, 5
PARTS = BANDS * BAND_PARTS
#: At first, every text is held against so many sorted neighbours of its group on either side, and against the few
#: texts of the group that resemble their neighbours most. This joins most classes; the rest of a larger group follows.
WINDOW, PIVOTS = 64, 4
#: Texts of one group, and shingles of theirs, that are compared in full at a time. A larger group is cut, and every
#: two cuts meet in a task.
CUT_ROWS, CUT_SHINGLES = 8_192, 4_000_000
#: Equal parts, of 100, from which two texts are candidates, and from which they are nearly sure to be similar.
#: A pair at the threshold of similarity has at least the former with probability 0.999998.
LIKELY, SURE = 60, 92
#: Sorted rows compared at a time.
BLOCK_ROWS = 32_768
#: Words kept in a task's cache before it is emptied.
CACHE_WORDS = 250_000

_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Shingler:
    """Weighted shingles of many texts at once."""

    def __init__(self) -> None:
        self.codes: dict[str, int] = {}

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, hash and weight of each distinct shingle, by text.

        A text of fewer than five words has one shingle, one without words none.
        The weight is 1 + ln(count).
        """
        known, flat, sizes = self.codes, [], []
        if len(known) > CACHE_WORDS:
            known.clear()
        for text in texts:
            words = _WORD.findall((text or "").lower())
            for w in set(words).difference(known):
                known[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace"))
            if 0 < len(words) < SHINGLE_WORDS:
                words += [""] * (SHINGLE_WORDS - len(words))
                known[""] = 0
            sizes.append(len(words))
            flat.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        codes = np.concatenate(flat) if flat else np.zeros(0, np.uint64)
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
        of = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        n = len(codes) - SHINGLE_WORDS + 1
        h = np.zeros(n, np.uint64)
        for i in range(SHINGLE_WORDS):
            h = h * _ODD + codes[i:i + n]
        inside = of[:n] == of[SHINGLE_WORDS - 1:]
        keys, counts = np.unique(of[:n][inside] << np.uint64(52) | mixed(h[inside]) >> np.uint64(12),
                                 return_counts=True)
        return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), 1 + np.log(counts)


def signatures(of: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``PARTS`` shingle hashes per text.

    Each shingle arrives at the rate of its weight, every time in a random part
    of the signature; a part keeps the shingle that came first. A shingle is done
    once its next arrival comes after the last part's first one.
    """
    first = np.full(texts * PARTS, np.inf)
    kept = np.zeros(texts * PARTS, np.uint64)
    time, draw = np.zeros(len(shingles)), mixed(shingles + _ODD)
    while len(shingles):
        draw = mixed(draw + _ODD)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weights
        part = of * PARTS + (mixed(draw) % np.uint64(PARTS)).astype(np.int64)
        np.minimum.at(first, part, time)
        won = first[part] == time
        kept[part[won]] = shingles[won]
        on = time < first.reshape(texts, PARTS).max(1)[of]
        of, shingles, weights, time, draw = of[on], shingles[on], weights[on], time[on], draw[on]
    return kept.reshape(texts, PARTS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets (hashes in order, weights)."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])] = a[1]
    y[np.searchsorted(every, b[0])] = b[1]
    pairs, n = np.unique(np.stack([x, y])[:, (x > 0) & (y > 0)], axis=1, return_counts=True)
    return float(sum(k / np.maximum(x / u, y / v).sum() for (u, v), k in zip(pairs.T, n)))


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: id, key of the text, four bytes of each signature part, and one byte of each.

    Texts without words have no signature.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for part in slices(batches):
            of, shingles, weights = shingler(part.column(2).to_pylist())
            signed = mixed(signatures(of, shingles, weights, part.num_rows))
            some = np.isin(np.arange(part.num_rows), of)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1)]
                + [pa.array([p.tobytes() if s else None for p, s in zip(signed.astype(kind), some)], pa.binary())
                   for kind in (np.uint32, np.uint8)],
                ["id", "node", "parts", "marks"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "node", "text").mapInArrow(
        sketch, f"id {id_type}, node binary, parts binary, marks binary")


def neighbouring_pairs(group: np.ndarray, marks: np.ndarray, met: int) -> tuple[np.ndarray, ...]:
    """Pairs of rows of one group that are likely similar, how many parts of their signatures are equal,
    and for every row how many it shares with its neighbours on average.

    Rows are sorted by group; ``marks`` has a row per signature part. The first
    ``met`` rows have been compared with each other before.
    """
    n = len(group)
    pairs, alike, compared = [], np.zeros(n), np.full(n, 1e-9)

    def keep(a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> None:
        near = (equal >= LIKELY) & (np.maximum(a, b) >= met)
        pairs.append((a[near], b[near], equal[near]))

    for shift in range(1, min(WINDOW, n - 1) + 1):
        first = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(first):
            break
        equal = (marks[:, shift:] == marks[:, :-shift]).sum(0, dtype=np.uint8)[first].astype(np.int64)
        for side in (first, first + shift):
            alike[side] += equal
            compared[side] += 1
        keep(first, first + shift, equal)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, np.int64)
    for start, end in zip(starts, np.r_[starts[1:], n]):
        if end - start > WINDOW:
            central = start + np.argsort(-(alike / compared)[start:end], kind="stable")[:PIVOTS]
            for pivot in central:
                rows = np.arange(start, end)
                equal = (marks[:, start:end] == marks[:, pivot:pivot + 1]).sum(0, dtype=np.uint8).astype(np.int64)
                far = np.abs(rows - pivot) > WINDOW
                keep(np.full(far.sum(), pivot), rows[far], equal[far])
    pairs.append((np.zeros(0, np.int64),) * 3)
    return *(np.concatenate(column) for column in zip(*pairs)), alike / compared


def spanning_forest(a: np.ndarray, b: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the links a-b are needed to join all that they connect, the first ones preferred.

    ``tree`` numbers the trees that exist already, by node; the joined ones are returned too.
    """
    taken, left = [np.zeros(0, np.int64)], np.arange(len(a))
    while True:
        ends = tree[a[left]], tree[b[left]]
        apart = ends[0] != ends[1]
        left, ends = left[apart], [e[apart] for e in ends]
        if not len(left):
            return np.unique(np.concatenate(taken)), tree
        best = np.full(len(tree), len(a))
        for end in ends:
            np.minimum.at(best, end, left)
        trees = np.flatnonzero(best < len(a))
        link = best[trees]
        taken.append(link)
        parent = np.arange(len(tree))
        parent[trees] = tree[a[link]] + tree[b[link]] - trees
        top = trees[(parent[parent[trees]] == trees) & (trees < parent[trees])]
        parent[top] = top
        while (parent[parent] != parent).any():
            parent = parent[parent]
        tree = parent[tree]


def needed_pairs(a: np.ndarray, b: np.ndarray, equal: np.ndarray, central: np.ndarray, keys: np.ndarray,
                 tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates to verify first, and those that may be needed if some of these prove wrong.

    A forest of the likeliest pairs comes first. Another one joins the sure
    clusters again through the texts that resemble their neighbours most: where
    many texts resemble one original and not each other, that is the original.
    Ties go by the keys of the texts, so that every group that holds two texts
    chooses alike. ``tree`` numbers the classes that are known already, by text.
    """
    ties = mixed(keys[a] ^ keys[b])
    likeliest = np.lexsort((ties, -equal))
    chosen, _ = spanning_forest(a[likeliest], b[likeliest], tree)
    chosen = likeliest[chosen]
    sure = equal >= SURE
    _, clusters = spanning_forest(a[sure], b[sure], tree)
    others = np.setdiff1d(np.arange(len(a)), chosen)
    others = others[np.lexsort((ties[others], -np.maximum(central[a], central[b])[others]))]
    more, _ = spanning_forest(a[others], b[others], clusters)
    left = np.delete(others, more)
    return np.concatenate([chosen, others[more]]), left[clusters[a[left]] != clusters[b[left]]]


def named(names: np.ndarray) -> pa.Array:
    """Keys of texts as an Arrow column."""
    return pa.array([x.tobytes() for x in names], pa.binary())


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches of short rows to tables of about ``BLOCK_ROWS``."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to verify, among those that share a band of their signatures.

    Texts that were not held against their whole group, or have likely partners
    beyond these pairs, also come with a null ``b`` and their ``group``. The sorted
    rows are dealt out by range, so that a group of any size spreads over tasks;
    the groups at the borders count as not compared.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:

        def found(a: np.ndarray, b: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [named(names[np.concatenate([a, rest])]), pa.concat_arrays([named(names[b]), pa.nulls(len(rest), pa.binary())]),
                 pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(group[rest])])], ["a", "b", "group"])

        group, marks, names, border = np.zeros(0, np.int64), np.zeros((PARTS, 0), np.uint8), np.zeros(0, "V16"), None
        for block in blocks(batches):
            met = len(group)
            group = np.concatenate([group, block.column(0).to_numpy()])
            new = np.frombuffer(b"".join(block.column(1).to_pylist()), np.uint8).reshape(-1, PARTS)
            marks = np.concatenate([marks, new.T], axis=1)
            names = np.concatenate([names, np.frombuffer(b"".join(block.column(2).to_pylist()), "V16")])
            border = group[0] if border is None else border
            a, b, equal, central = neighbouring_pairs(group, marks, met)
            some, left = needed_pairs(a, b, equal, central, names.view(np.uint64)[::2], np.arange(len(group)))
            sizes = np.diff(np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]))
            rest = (np.repeat(sizes, sizes) > WINDOW) | (group == border)
            rest[a[left]] = rest[b[left]] = True
            yield found(a[some], b[some], np.flatnonzero(rest))
            group, marks, names = group[-WINDOW:], marks[:, -WINDOW:], names[-WINDOW:]
        if len(group):
            none = np.zeros(0, np.int64)
            yield found(none, none, np.flatnonzero(group == group[-1]))

    rows = nodes.where("parts IS NOT NULL").select(
        "node", "parts", "marks", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("n"))
    rows = rows.select(
        F.xxhash64("n", F.expr(f"substring(parts, {4 * BAND_PARTS} * n + 1, {4 * BAND_PARTS})")).alias("group"), "marks",
        "node", F.expr(f"substring(concat(marks, marks), {BAND_PARTS} * (n + 1) + 1, 8)").alias("next"))
    rows = rows.repartitionByRange("group", "next").sortWithinPartitions("group", "next")
    found = rows.select("group", "marks", "node").mapInArrow(compare, "a binary, b binary, group long")
    return found.select(F.when(F.col("b").isNull(), F.col("a")).otherwise(F.greatest("a", "b")).alias("a"),
                        F.when(F.col("b").isNotNull(), F.least("a", "b")).alias("b"), "group").distinct()


def by_cuts(rest: DataFrame, roots: DataFrame, texts: DataFrame) -> GroupedData:
    """The texts of every group that has several classes, dealt out so that any two of a group meet.

    ``rest`` has groups, their texts and the ``share`` of a cut that each takes up; ``roots`` the classes so far.
    """
    placed = rest.join(roots, "node", "left").select("group", "node", "share", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("group").agg(F.sum("share").alias("size"), F.min("root").alias("least"), F.max("root").alias("most"))
    groups = groups.where("least != most").select("group", F.ceil("size").alias("cuts"))
    rows = placed.join(groups, "group").join(texts.hint("merge"), "node").withColumn(
        "cut", F.pmod(F.xxhash64("node"), "cuts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    return rows.groupBy("group", F.least("cut", "other").alias("one"), F.greatest("cut", "other").alias("two"))


def partners(rows: pa.Table, marks: np.ndarray, tree: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row with the later ones of other classes that are likely similar, and how many parts all later ones share.

    Rows of two cuts are only held against those of the other cut. ``tree`` numbers the classes; it may change meanwhile.
    """
    cut = rows["cut"].to_numpy()
    whole = (cut == cut[0]).all()
    for i in range(len(cut) - 1):
        if (tree[i + 1:] != tree[i]).any():
            equal = (marks[:, i + 1:] == marks[:, i:i + 1]).sum(0, dtype=np.uint8)
            near = (equal >= LIKELY) & (tree[i + 1:] != tree[i]) & (whole | (cut[i + 1:] != cut[i]))
            yield i, np.flatnonzero(near) + i + 1, equal


def unpacked(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one group by class, the largest last; their keys, marks by part, and the numbers of their classes."""
    root = np.frombuffer(b"".join(rows["root"].to_pylist()), np.uint64).reshape(-1, 2)
    _, tree, sizes = np.unique(root, axis=0, return_inverse=True, return_counts=True)
    order = np.lexsort((tree, sizes[tree]))
    rows = rows.take(pa.array(order)).combine_chunks()
    marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, PARTS).T.copy()
    return rows, np.frombuffer(b"".join(rows["node"].to_pylist()), "V16"), marks, tree[order]


def pairs_between_classes(rest: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (group, a, b) that connect all texts of a group with likely partners in other classes.

    All texts of a group are compared. Every text that has such a partner is in some pair.
    """

    def compare(rows: pa.Table) -> pa.Table:
        group, (rows, names, marks, tree) = rows["group"][0], unpacked(rows)
        alike, pairs = np.zeros(len(names)), [(np.zeros(0, np.int64),) * 3]
        held = 0
        keys, none = names.view(np.uint64)[::2], np.arange(len(names))

        def needed() -> tuple[np.ndarray, ...]:
            a, b, equal = (np.concatenate(column) for column in zip(*pairs))
            some, _ = needed_pairs(a, b, equal, alike, keys, none)
            return a[some], b[some], equal[some]

        for i, near, equal in partners(rows, marks, tree):
            alike[i + 1:] += equal
            alike[i] += equal.sum(dtype=np.int64)
            pairs.append((np.full(len(near), i), near, equal[near - i - 1].astype(np.int64)))
            held += len(near)
            if held > 100 * CUT_ROWS:
                pairs, held = [needed()], 0
        a, b, _ = needed()
        return pa.table({"group": pa.array([group.as_py()] * len(a), pa.int64()), "a": named(names[a]), "b": named(names[b])})

    rows = by_cuts(rest.withColumn("share", F.lit(1 / CUT_ROWS)), roots, nodes.select("node", "marks"))
    return rows.applyInArrow(compare, "group long, a binary, b binary").select(
        "group", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def most_similar(x: np.ndarray, starts: np.ndarray, ids: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Upper bounds of the probability Jaccard similarity of one text and several, exact for equal weights.

    ``x`` has the one text's weight of every shingle and ``total`` their sum; the others' shingles lie one after another.
    """
    own = x[ids]
    both = own > 0
    shared_x, shared_y = np.add.reduceat(own, starts), np.add.reduceat(np.where(both, weights, 0), starts)
    only_x, only_y = total - shared_x, np.add.reduceat(weights, starts) - shared_y
    of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(ids)]))[both]
    u, v = own[both], weights[both]
    least = only_x[of] / u + only_y[of] / v + np.maximum(shared_x[of] / u, shared_y[of] / v)
    return np.bincount(of, 1 / least, len(starts))


def links_between_classes(rest: DataFrame, nodes: DataFrame, shingles: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes with similar texts in one group, found by comparing whole texts."""

    def compare(rows: pa.Table) -> pa.Table:
        rows, names, marks, tree = unpacked(rows)
        hashes, weights = rows["hashes"].combine_chunks(), rows["weights"].combine_chunks()
        ends = np.r_[0, np.cumsum(rows["n"].to_numpy())]
        hashes, weights = hashes.flatten().to_numpy(), weights.flatten().to_numpy().astype(float)
        every, ids = np.unique(hashes, return_inverse=True)
        x, links = np.zeros(len(every)), []
        for i, near, _ in partners(rows, marks, tree):
            if not len(near):
                continue
            own = slice(ends[i], ends[i + 1])
            x[ids[own]] = weights[own]
            sizes = ends[near + 1] - ends[near]
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(ends[near] - starts, sizes)
            able = most_similar(x, starts, ids[at], weights[at], weights[own].sum()) >= SIMILARITY - 1e-6
            x[ids[own]] = 0
            for j in near[able]:
                other = slice(ends[j], ends[j + 1])
                if tree[i] != tree[j] and probability_jaccard(
                        (hashes[own], weights[own]), (hashes[other], weights[other])) >= SIMILARITY:
                    links.append((i, j))
                    tree[tree == tree[j]] = tree[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": named(names[a]), "b": named(names[b])})

    sized = shingles.withColumn("n", F.size("hashes"))
    share = F.greatest(F.lit(1 / CUT_ROWS), F.col("n") / CUT_SHINGLES).alias("share")
    rest = rest.join(sized.select("node", share), "node")
    return by_cuts(rest, roots, sized.join(nodes.select("node", "marks"), "node")).applyInArrow(compare, "a binary, b binary")


def verify_links(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs of whole texts that reach the similarity threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            a, ah, aw, b, bh, bw = part.columns
            sets = [[(np.asarray(h.values, np.int64), np.asarray(w.values)) for h, w in zip(hs, ws)]
                    for hs, ws in ((ah, aw), (bh, bw))]
            same = pa.array([probability_jaccard(x, y) >= SIMILARITY for x, y in zip(*sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(same), b.filter(same)], ["a", "b"])

    def side(name: str) -> DataFrame:
        return shingles.select(F.col("node").alias(name), F.col("hashes").alias(f"{name}_hashes"),
                               F.col("weights").alias(f"{name}_weights"))

    # Nothing bounds the number of shingles, so neither side is broadcast.
    both = pairs.join(side("b").hint("merge"), "b").join(side("a").hint("merge"), "a")
    return both.select("a", "a_hashes", "a_weights", "b", "b_hashes", "b_weights").mapInArrow(
        compare, "a binary, b binary")


def text_shingles(texts: DataFrame) -> DataFrame:
    """Weighted shingles of each text: (node, hashes, weights)."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for part in slices(batches):
            of, hashes, weights = shingler(part.column(1).to_pylist())
            ends = pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(weights.astype(np.float32)))],
                ["node", "hashes", "weights"])

    return texts.select("node", "text").mapInArrow(shingle, "node binary, hashes array<long>, weights array<float>")


def connect(links: DataFrame, run_dir: str) -> DataFrame:
    """Connected components of links (a, b): (node, root), with the smallest node as root.

    Every round points each node's neighbours at the smallest of them, first the
    larger and then the smaller ones. The number of rounds grows with the
    logarithm of the longest chain. Each round is a written table, so a lost
    executor costs one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    for n in range(1000):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        near = links.join(least, "a")
        links = near.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            near.select("a", F.col("root").alias("b"))).distinct()
        links = write_table(links, f"{run_dir}/links-{n}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError("the links did not settle")


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near-duplicate documents for every row.

    Returns the id, ``node`` (a key of the exact text), ``root`` (that of the
    class) and ``class_id``, the smallest id in the class. Exact copies are one text from the start, so a
    text that fills a third of the table is sketched often but compared once.
    Texts are compared with sorted neighbours in each band first. Where that leaves
    out a part of a large group, its texts of different classes are all compared.
    Null texts count as empty; texts without words only
    match exact copies. ``class_id`` is null if all ids of the class are.
    """
    run_dir = new_run_dir(docs.sparkSession, "near-duplicates")
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "node", F.unhex(F.md5("text")))
    rows = write_table(sketches(keyed), f"{run_dir}/sketches")
    nodes = write_table(rows.groupBy("node").agg(
        F.min("id").alias("least"), F.first("parts").alias("parts"), F.first("marks").alias("marks")), f"{run_dir}/nodes")

    found = write_table(candidates(nodes), f"{run_dir}/candidates")
    pairs = found.where("b IS NOT NULL").select("a", "b")
    rest = found.where("b IS NULL").select("group", F.col("a").alias("node"))

    wanted = found.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    texts = keyed.join(wanted.hint("merge"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    shingles = write_table(text_shingles(texts), f"{run_dir}/shingles")
    links = write_table(verify_links(pairs, shingles), f"{run_dir}/verified")
    roots = connect(links, f"{run_dir}/connected")
    more = write_table(pairs_between_classes(rest, nodes, roots), f"{run_dir}/more-pairs")
    links = write_table(verify_links(more.select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"), shingles),
                        f"{run_dir}/more-verified")
    if not links.isEmpty():
        roots = connect(links.union(roots), f"{run_dir}/more-connected")
    rest = more.select("group", F.col("a").alias("node")).union(more.select("group", "b")).distinct()
    links = write_table(links_between_classes(rest, nodes, shingles, roots), f"{run_dir}/last-links")
    if not links.isEmpty():
        roots = connect(links.union(roots), f"{run_dir}/last-connected")
    with_root = nodes.select("node", "least").join(roots, "node", "left").select(
        "node", "least", F.coalesce("root", "node").alias("root"))
    classes = with_root.groupBy("root").agg(F.min("least").alias("class_id"))
    labelled = write_table(with_root.join(classes, "root").select("node", "root", "class_id"), f"{run_dir}/classes")
    return rows.select("id", "node").join(labelled, "node").select(
        F.col("id").alias(id_col), "node", "root", "class_id")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_corpus(spark, data_dir, "documents")).select("doc_id", "class_id")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near duplicates: of each class, the row with the smallest id stays."""
    classes = duplicate_classes(docs)
    chosen = classes.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("one"))
    chosen = chosen.select(F.col("one.node").alias("key"), F.col("one.doc_id").alias("chosen"))
    held = docs.select(F.struct("*").alias("doc"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    kept = held.join(chosen, "key").where(F.equal_null("doc.doc_id", "chosen"))
    return kept.dropDuplicates(["key"]).select("doc.*")
