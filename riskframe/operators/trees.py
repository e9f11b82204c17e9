"""Tree ensembles as node tables: scoring, base values and exact attributions.

A model is a node table (tree, node, feature, threshold, left, right, cover,
value): a row goes to ``left`` when its feature is ``<=`` the threshold, else
to ``right`` (a missing value goes right); leaves carry ``value``. Forests
average leaf values over trees (a probability); boosted models add them to a
base margin (log-odds). Stored and trained models share this form.

The model is model-sized, not data-sized: it is collected once (its node count
is checked against ``MAX_NODES`` first) and shipped to executors as a broadcast
variable, the way MLlib ships its own tree models. Rows are never collected.

Attributions are the path-dependent Shapley values of
f_T(S) = the tree's output when only the features in S are known, with unknown
features averaged over both children by cover. Each leaf's contribution to
f_T(S) is v * prod_j (o_j if j in S else z_j) over the distinct features j on
its path, where z_j is the product of child-to-parent cover ratios at splits on
j and o_j is 1 when the row meets every split on j. The Shapley value of such a
product is (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt, a
polynomial in t of degree below the number of distinct path features k,
integrated exactly by Gauss-Legendre quadrature with ceil(k / 2) points
(Lundberg et al., 2020, in closed form per leaf).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_NODES = 5_000_000
QUAD_POINTS = 16


@dataclass
class TreeEnsemble:
    """A tree model in array form, ready to broadcast."""

    features: list[str]
    kind: str  # 'forest' (mean of leaf values) or 'boosted' (base + sum, logistic)
    base_margin: float
    n_trees: int
    tree: np.ndarray
    node: np.ndarray
    feat: np.ndarray  # feature index, -1 on leaves
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @property
    def leaf_scale(self) -> float:
        return 1.0 / self.n_trees if self.kind == "forest" else 1.0

    @property
    def offset(self) -> float:
        return 0.0 if self.kind == "forest" else float(self.base_margin)


def collect_nodes(nodes: DataFrame, max_nodes: int = MAX_NODES) -> list:
    """Collect a node table after checking that it is model-sized."""
    n = nodes.count()
    if n > max_nodes:
        raise ValueError(f"model has {n} nodes, more than the {max_nodes} that can be broadcast")
    return nodes.select("tree", "node", "feature", "threshold", "left", "right", "cover", "value").collect()


def ensemble_from_nodes(nodes: DataFrame, features: Sequence[str], kind: str,
                        base_margin: float = 0.0, n_trees: int | None = None) -> TreeEnsemble:
    rows = collect_nodes(nodes)
    index = {f: i for i, f in enumerate(features)}
    rows.sort(key=lambda r: (r["tree"], r["node"]))

    def arr(name, dtype, default):
        return np.array([default if r[name] is None else r[name] for r in rows], dtype=dtype)

    feat = np.array([-1 if r["feature"] is None else index[r["feature"]] for r in rows], dtype=np.int64)
    tree = arr("tree", np.int64, 0)
    trees = int(len(np.unique(tree))) if n_trees is None else int(n_trees)
    return TreeEnsemble(
        list(features), kind, float(base_margin), trees, tree, arr("node", np.int64, 0), feat,
        arr("threshold", np.float64, np.nan), arr("left", np.int64, -1), arr("right", np.int64, -1),
        arr("cover", np.float64, 0.0), arr("value", np.float64, 0.0),
    )


def stored_ensemble(models: DataFrame, tree_nodes: DataFrame, model_name: str) -> TreeEnsemble:
    """One stored model (a row of ``models``) with its nodes."""
    m = models.where(F.col("model_name") == model_name).first()
    if m is None:
        raise KeyError(f"no stored model named {model_name!r}")
    nodes = tree_nodes.where(F.col("model_id") == m["model_id"])
    return ensemble_from_nodes(nodes, m["features"], m["kind"], m["base_margin"], m["trees"])


def _trees(ens: TreeEnsemble) -> list[dict]:
    """Per tree: node id -> position in the arrays."""
    out: dict[int, dict[int, int]] = {}
    for i, (t, n) in enumerate(zip(ens.tree.tolist(), ens.node.tolist())):
        out.setdefault(t, {})[n] = i
    return [out[t] for t in sorted(out)]


# ---------------------------------------------------------------- numpy kernels

@dataclass
class LeafPaths:
    """Leaves with their path features, padded to K slots per leaf."""

    value: np.ndarray  # (L,) leaf value times leaf scale
    slot_feat: np.ndarray  # (L, K) feature index per slot, -1 padding
    slot_z: np.ndarray  # (L, K) product of cover ratios, 1 padding
    cond_feat: np.ndarray  # (L, C) feature of each split on the path, 0 padding
    cond_thr: np.ndarray  # (L, C)
    cond_left: np.ndarray  # (L, C) True when the path goes left
    cond_slot: np.ndarray  # (L, C) slot of the split's feature, K for padding
    base: float  # f(empty) = offset + sum of value * prod z
    shares: dict[int, np.ndarray] = field(default_factory=dict)  # of leaves met before, by slot and outcome


def leaf_paths(ens: TreeEnsemble) -> LeafPaths:
    values, slots, conds = [], [], []
    for pos in _trees(ens):
        stack = [(0, [])]
        while stack:
            nid, path = stack.pop()
            i = pos[nid]
            if ens.feat[i] < 0:
                feats: dict[int, list] = {}
                for f, thr, go_left, ratio in path:
                    feats.setdefault(f, []).append((thr, go_left, ratio))
                order = list(feats)
                slots.append([(f, float(np.prod([c[2] for c in feats[f]]))) for f in order])
                conds.append([(f, thr, gl, order.index(f)) for f, thr, gl, _ in path])
                values.append(float(ens.value[i]) * ens.leaf_scale)
                continue
            cov = ens.cover[i]
            for child, go_left in ((int(ens.left[i]), True), (int(ens.right[i]), False)):
                ratio = ens.cover[pos[child]] / cov if cov > 0 else 0.0
                stack.append((child, path + [(int(ens.feat[i]), float(ens.thr[i]), go_left, ratio)]))
    n_leaves = len(values)
    k = max([len(s) for s in slots] + [1])
    c = max([len(x) for x in conds] + [1])
    slot_feat = np.full((n_leaves, k), -1, dtype=np.int64)
    slot_z = np.ones((n_leaves, k))
    cond_feat = np.zeros((n_leaves, c), dtype=np.int64)
    cond_thr = np.zeros((n_leaves, c))
    cond_left = np.ones((n_leaves, c), dtype=bool)
    cond_slot = np.full((n_leaves, c), k, dtype=np.int64)
    for li, (s, cs) in enumerate(zip(slots, conds)):
        for si, (f, z) in enumerate(s):
            slot_feat[li, si], slot_z[li, si] = f, z
        for ci, (f, thr, gl, si) in enumerate(cs):
            cond_feat[li, ci], cond_thr[li, ci], cond_left[li, ci], cond_slot[li, ci] = f, thr, gl, si
    value = np.array(values)
    base = ens.offset + float(np.sum(value * np.prod(slot_z, axis=1)))
    return LeafPaths(value, slot_feat, slot_z, cond_feat, cond_thr, cond_left, cond_slot, base)


def _quadrature(points: int = QUAD_POINTS) -> tuple[np.ndarray, np.ndarray]:
    t, w = np.polynomial.legendre.leggauss(points)
    return (t + 1) / 2, w / 2


def _shares(o: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Shapley values (m, k) of the product of z_j or o_j, for m outcomes ``o`` of k features."""
    m, k = o.shape
    d = o - z
    integral = np.zeros_like(d)
    # The integrand is a polynomial of degree below k (one factor per other feature);
    # Gauss-Legendre with ceil(k / 2) points integrates it exactly.
    for t, w in zip(*_quadrature((k + 1) // 2)):
        fac = z + t * d
        before = np.cumprod(np.hstack([np.ones((m, 1)), fac[:, :-1]]), axis=1)
        after = np.cumprod(np.hstack([np.ones((m, 1)), fac[:, :0:-1]]), axis=1)[:, ::-1]
        integral += w * before * after
    return d * integral


def shap_values(paths: LeafPaths, x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions (n, n_features) for rows ``x`` (n, n_features), NaN for missing.

    What a leaf adds depends only on which of its path features meet all their
    splits. Each such outcome is worked out once and looked up by the rows that
    have it.
    """
    n = x.shape[0]
    phi = np.zeros((n_features, n))
    if n == 0:
        return phi.T
    columns = np.ascontiguousarray(x.T)
    splits: dict[tuple, tuple] = {}  # rows that miss a path to the right and to the left; many leaves share a split
    for leaf, value in enumerate(paths.value):
        feats = paths.slot_feat[leaf]
        feats = feats[feats >= 0]
        k = feats.size
        if k == 0:
            continue
        few = k <= 8  # then every outcome is worked out once for all batches
        missed = np.zeros(n, np.uint8 if few else np.int64)  # one bit per path feature
        for f, thr, left, slot in zip(paths.cond_feat[leaf], paths.cond_thr[leaf], paths.cond_left[leaf],
                                      paths.cond_slot[leaf]):
            if slot < k:  # NaN compares false and goes right
                if (f, thr) not in splits:
                    low = columns[f] <= thr
                    splits[f, thr] = low.view(np.uint8), (~low).view(np.uint8)
                missed |= splits[f, thr][int(left)].astype(missed.dtype, copy=False) << missed.dtype.type(slot)
        if few:
            if leaf not in paths.shares:
                met = 1.0 - ((np.arange(1 << k)[:, None] >> np.arange(k)) & 1)
                paths.shares[leaf] = np.ascontiguousarray((value * _shares(met, paths.slot_z[leaf, :k])).T)
            shares, which = paths.shares[leaf], missed.astype(np.intp)
        else:
            outcomes, which = np.unique(missed, return_inverse=True)
            met = 1.0 - ((outcomes[:, None] >> np.arange(k)) & 1)
            shares = (value * _shares(met, paths.slot_z[leaf, :k])).T
        for slot, f in enumerate(feats):
            phi[f] += shares[slot][which]
    return phi.T


def margins(ens: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """Model output before the link: forest probability or boosted log-odds."""
    n = x.shape[0]
    total = np.zeros(n)
    for pos in _trees(ens):
        ids = np.array(sorted(pos), dtype=np.int64)
        lookup = np.full(ids.max() + 1, -1, dtype=np.int64)
        lookup[ids] = [pos[i] for i in ids]
        cur = np.full(n, lookup[0], dtype=np.int64)
        while True:
            f = ens.feat[cur]
            inner = f >= 0
            if not inner.any():
                break
            xi = x[np.arange(n), np.where(inner, f, 0)]
            go_left = xi <= ens.thr[cur]
            nxt = np.where(go_left, ens.left[cur], ens.right[cur])
            cur = np.where(inner, lookup[np.where(inner, nxt, 0)], cur)
        total += ens.value[cur]
    if ens.kind == "forest":
        return total / float(ens.n_trees)
    return ens.offset + total


def output_column(ens: TreeEnsemble, margin: Column) -> Column:
    """Class-1 probability from a margin column, with Spark's own ``exp``."""
    if ens.kind == "forest":
        return margin
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def probability(ens: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    m = margins(ens, x)
    return m if ens.kind == "forest" else 1.0 / (1.0 + np.exp(-m))


# ---------------------------------------------------------------- Spark jobs

def _features_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    cols = [batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in names]
    return np.column_stack([np.asarray(c, dtype=np.float64) for c in cols]) if cols else np.zeros((batch.num_rows, 0))


def explain(df: DataFrame, ens: TreeEnsemble, id_col: str = "row_id",
            feature_cols: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``base``, ``margin`` (output before the link), and in training
    order the feature values ``vals`` and attributions ``phi`` (arrays).

    Runs in ``mapInArrow``: each Arrow batch becomes one numpy matrix and the
    leaf paths come from a broadcast variable. The values travel with the
    attributions, and ``carry`` columns pass through unchanged, so no join back
    to the rows is needed.
    """
    spark = df.sparkSession
    feature_cols = list(feature_cols or ens.features)
    paths = leaf_paths(ens)
    # Broadcast variables use plain pickle, which stores classes by module name;
    # cloudpickle stores this package's classes by value, so workers need no install.
    shared = spark.sparkContext.broadcast(cloudpickle.dumps((ens, paths)))
    n_features = len(ens.features)
    carry = [c for c in carry if c not in (id_col, *feature_cols)]
    out_schema = T.StructType([
        T.StructField(id_col, T.LongType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("margin", T.DoubleType()),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
        T.StructField("phi", T.ArrayType(T.DoubleType())),
        *[df.schema[c] for c in carry],
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lp = cloudpickle.loads(shared.value)
        for batch in batches:
            x = _features_matrix(batch, feature_cols)
            phi = shap_values(lp, x, n_features)
            m = margins(model, x)
            offsets = pa.array(np.arange(0, (x.shape[0] + 1) * n_features, n_features, dtype=np.int32))
            passed = [batch.column(batch.schema.get_field_index(c)) for c in carry]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index(id_col)).cast(pa.int64()),
                    pa.array(np.full(x.shape[0], lp.base)),
                    pa.array(m),
                    pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1), from_pandas=True)),
                    pa.ListArray.from_arrays(offsets, pa.array(phi.reshape(-1))),
                    *passed,
                ],
                names=[id_col, "base", "margin", "vals", "phi", *carry],
            )

    return df.select(id_col, *feature_cols, *carry).mapInArrow(run, out_schema)


def scored(df: DataFrame, ens: TreeEnsemble, id_col: str = "row_id", carry: Sequence[str] = (),
           feature_cols: Sequence[str] | None = None) -> DataFrame:
    """(id, carry..., score): class-1 probability per row, scored in Arrow batches.

    ``carry`` columns pass through unchanged, so no join back is needed.
    """
    feature_cols = list(feature_cols or ens.features)
    shared = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(ens))
    kept = df.select(id_col, *carry).schema.fields
    schema = T.StructType([*kept, T.StructField("_margin", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cloudpickle.loads(shared.value)
        for batch in batches:
            m = margins(model, _features_matrix(batch, feature_cols))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(f.name)) for f in kept), pa.array(m)], schema.names)

    needed = list(dict.fromkeys([id_col, *carry, *feature_cols]))
    return df.select(*needed).mapInArrow(run, schema).select(
        id_col, *carry, output_column(ens, F.col("_margin")).alias("score"))


def long_attributions(explained: DataFrame, features: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(row_id, position, feature, value, phi): one row per explained row and feature."""
    names = F.array(*[F.lit(f) for f in features])
    return explained.select(
        id_col,
        F.inline(
            F.arrays_zip(
                F.sequence(F.lit(1), F.lit(len(features))).alias("position"),
                names.alias("feature"),
                F.col("vals").alias("value"),
                F.col("phi").alias("phi"),
            )
        ),
    )


def expected_values(models: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Base value per stored model, from the node table alone.

    Per tree, the cover-weighted mean of leaf values over the root's cover;
    boosted: base margin plus the sum over trees; forest: the mean over trees.
    """
    leaves = tree_nodes.where(F.col("left").isNull()).groupBy("model_id", "tree").agg(
        F.sum(F.col("value") * F.col("cover")).alias("_wv")
    )
    roots = tree_nodes.where(F.col("node") == 0).select("model_id", "tree", F.col("cover").alias("_root"))
    per_tree = leaves.join(roots, ["model_id", "tree"]).select("model_id", (F.col("_wv") / F.col("_root")).alias("_t"))
    sums = per_tree.groupBy("model_id").agg(F.sum("_t").alias("_s"))
    return models.join(sums, "model_id").select(
        "model_name",
        "output",
        F.when(F.col("kind") == "forest", F.col("_s") / F.col("trees"))
        .otherwise(F.col("base_margin") + F.col("_s"))
        .alias("base"),
    )
