"""Nearest neighbours by inner product, over vantage-point trees.

Points are dealt into shards of bounded size, and each shard gets one tree. Points
and queries are lifted so that a larger inner product means a smaller distance.
A branch is skipped when the triangle inequality puts all of it beyond the
neighbours found so far. Dividing that reach by a factor above one skips more.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus
from riskframe.session import new_run_dir, write_table

#: Points of a tree and queries searched at a time, about; points in a leaf.
SHARD_POINTS, BLOCK_QUERIES, LEAF_POINTS = 16_384, 2048, 512
#: Candidates kept beyond the neighbours asked for, until exact scores rank them.
SPARE = 8
#: Share of a score below which differences are rounding.
ROUNDING = 1e-12


class VantageTree:
    """A tree over distinct vectors; each keeps the rows that share it, smallest ids first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
        order = np.lexsort((rows, ids))
        self.vectors, first, inverse = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        by_vector = np.argsort(inverse.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(inverse.ravel()))
        # only the k + 1 smallest ids of equal vectors can be among k neighbours other than the query
        self.members = [order[by_vector[a:min(b, a + k + 1)]] for a, b in zip(np.append(0, ends[:-1]), ends)]
        self.members = [(ids[m], rows[m]) for m in self.members]
        self.least = ids[order][first]
        squares = (self.vectors ** 2).sum(1)
        self.reach = float(squares.max())
        lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.reach - squares, 0))])
        self.order, self.nodes = [], []
        self.build(lifted, np.arange(len(lifted)))
        self.order = np.concatenate(self.order)
        self.vectors, self.least = self.vectors[self.order], self.least[self.order]
        self.members = [self.members[i] for i in self.order]

    def build(self, lifted: np.ndarray, at: np.ndarray) -> int:
        """Add the node over the points ``at`` and return its number."""
        number = len(self.nodes)
        self.nodes.append(None)
        begin = sum(map(len, self.order))
        far = lifted[at[np.argmax(((lifted[at] - lifted[at[0]]) ** 2).sum(1))]]
        distance = np.sqrt(((lifted[at] - far) ** 2).sum(1))
        if len(at) <= LEAF_POINTS:
            self.order.append(at)
            self.nodes[number] = (begin, begin + len(at))
            return number
        ranked = np.argsort(distance, kind="stable")
        halves = [ranked[:len(at) // 2], ranked[len(at) // 2:]]
        self.nodes[number] = (far, [(distance[h[0]], distance[h[-1]], self.build(lifted, at[h])) for h in halves])
        return number

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the nearest distinct vectors of each query (place -1: none)."""
        k = k + 1 + SPARE
        norms = (queries ** 2).sum(1)
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        scores, places = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        least = np.full((len(queries), k), np.iinfo(np.int64).max)
        unit = ROUNDING * np.sqrt(np.maximum(norms * self.reach, 1e-300))

        def leaf(active: np.ndarray, begin: int, end: int) -> None:
            found = queries[active] @ self.vectors[begin:end].T
            found = np.round(found / unit[active, None]) * unit[active, None]
            better = found.max(1) >= scores[active, -1]
            active, found = active[better], found[better]
            if len(active):
                shape = (len(active), end - begin)
                s = np.hstack([scores[active], found])
                i = np.hstack([least[active], np.broadcast_to(self.least[begin:end], shape)])
                p = np.hstack([places[active], np.broadcast_to(np.arange(begin, end), shape)])
                best = np.lexsort((i, -s), axis=1)[:, :k]
                scores[active], least[active], places[active] = (np.take_along_axis(x, best, 1) for x in (s, i, p))

        def visit(number: int, active: np.ndarray) -> None:
            node = self.nodes[number]
            if not isinstance(node[1], list):
                leaf(active, *node)
                return
            away = np.sqrt(((lifted[active] - node[0]) ** 2).sum(1))
            near = away < (node[1][0][1] + node[1][1][0]) / 2
            for group, children in ((near, node[1]), (~near, node[1][::-1])):  # each query's own side first
                for low, high, child in children:
                    own, d = active[group], away[group]
                    kept = scores[own, -1]
                    radius = np.sqrt(np.maximum(norms[own] + self.reach - 2 * kept, 0)) * (1 + 1e-9) + 1e-9
                    inside = ~np.isfinite(kept) | (np.maximum(low - d, d - high) * relax <= radius)
                    if inside.any():
                        visit(child, own[inside])

        visit(0, np.arange(len(queries)))
        return places, scores


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(points: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for every row that is a query.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score`` in
    double precision; equal scores rank by the smaller id. A row is never its own
    neighbour, but another row with the same id or vector can be. Rows with a null
    id, and vectors that are null, zero or hold null or non-finite components, take
    no part. Vectors meet only those of their own length. ``relax`` above 1 skips
    more of the trees and may miss neighbours; 1 finds them all.
    """
    run_dir = new_run_dir(points.sparkSession, "neighbours")
    rows = points.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("dim"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), f"{run_dir}/points")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n // SHARD_POINTS)), max(1, -(-n_queries // BLOCK_QUERIES))

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(np.stack(group.vector), group.id.to_numpy(), group.row.to_numpy(), k)
        return pd.DataFrame({"dim": group.dim.iloc[:1], "shard": group.shard.iloc[:1],
                             "tree": [pickle.dumps(tree.__dict__)]})

    trees = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("dim", "shard").applyInPandas(
        plant, "dim int, shard long, tree binary")
    trees = write_table(trees, f"{run_dir}/trees")

    def search(key: tuple, planted: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(planted) and len(queries):
            tree = VantageTree.__new__(VantageTree)
            tree.__dict__.update(pickle.loads(planted.tree.iloc[0]))
            vectors = np.stack(queries.vector)
            places, _ = tree.search(vectors, k, relax)
            for query, row, vector, found in zip(queries.id, queries.row, vectors, places):
                found = found[found >= 0]
                exact = (tree.vectors[found] * vector).sum(1)
                ids, others, scores = [], [], []
                for place, score in zip(found, exact):
                    ids.append(tree.members[place][0])
                    others.append(tree.members[place][1])
                    scores.append(np.full(len(ids[-1]), score))
                ids, others, scores = map(np.concatenate, (ids, others, scores))
                best = np.lexsort((ids, -scores))
                best = best[others[best] != row][:k]
                out.append(pd.DataFrame({"query_row": row, "query_id": query, "id": ids[best], "row": others[best],
                                         "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame(
            {c: pd.Series(dtype=t) for c, t in (("query_row", "int64"), ("query_id", "int64"), ("id", "int64"),
                                                ("row", "int64"), ("score", "float64"))})

    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    queries = rows.where("is_query").withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks))).withColumn(
        "shard", every(shards))
    key = ["dim", "shard", "block"]
    found = trees.withColumn("block", every(blocks)).groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        search, "query_row long, query_id long, id long, row long, score double")
    ranked = found.selectExpr("*", "row_number() OVER (PARTITION BY query_row ORDER BY score DESC, id, row) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
