"""Partial dependence: a tree model's mean output when one feature is set to a value in every row.

The thresholds of a model cut each feature into intervals within which its output stays
the same. A leaf counts for a row and an interval if the row meets all its conditions on
the other features and the interval those on this one. So one walk over the leaves gives
the output at every interval of every feature; no row is scored once per value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.drift import value_counts
from riskframe.operators.sums import add_up, matrix
from riskframe.operators.trees import TreeEnsemble, leaf_paths

#: Numbers held at a time per task: rows by intervals.
HELD = 4_000_000


def feature_cuts(ens: TreeEnsemble) -> list[np.ndarray]:
    """Per feature the model's thresholds; interval k reaches up to the k-th one, the last lies above all."""
    return [np.unique(ens.thr[ens.feat == f]) for f in range(len(ens.features))]


def leaf_boxes(ens: TreeEnsemble, cuts: list[np.ndarray]) -> list[tuple[float, dict[int, tuple[int, int]]]]:
    """Each leaf's value, and the first and last interval that it admits of each feature on its path."""
    paths, boxes = leaf_paths(ens), []
    for leaf, value in enumerate(paths.value):
        box: dict[int, tuple[int, int]] = {}
        for f, threshold, left, slot in zip(paths.cond_feat[leaf], paths.cond_thr[leaf], paths.cond_left[leaf],
                                            paths.cond_slot[leaf]):
            if slot < paths.slot_feat.shape[1]:  # the others only fill the array
                low, high = box.get(int(f), (0, len(cuts[f])))
                at = int(np.searchsorted(cuts[f], threshold))
                box[int(f)] = (low, min(high, at)) if left else (max(low, at + 1), high)
        boxes.append((float(value), box))
    return boxes


def outputs_by_interval(boxes: list, starts: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Sum of leaf values by interval and row, the row's own value of that feature put aside.

    ``bins`` holds the rows' intervals by feature; feature f has the places from ``starts[f]`` on.
    """
    steps = np.zeros((starts[-1] + 1, bins.shape[1]))  # changes from one interval to the next
    for value, box in boxes:
        missed = {f: (bins[f] < low) | (bins[f] > high) for f, (low, high) in box.items()}
        misses = sum(missed.values(), np.zeros(bins.shape[1], np.int64))
        met = value * (misses == 0)
        for f in range(len(starts) - 1):
            if f not in box:
                steps[starts[f]] += met
            elif box[f][0] <= box[f][1]:
                others = value * (misses == missed[f])
                steps[starts[f] + box[f][0]] += others
                if starts[f] + box[f][1] + 1 < starts[f + 1]:
                    steps[starts[f] + box[f][1] + 1] -= others
    return np.concatenate([np.cumsum(steps[a:b], axis=0) for a, b in zip(starts, starts[1:])])


def partial_dependence(rows: DataFrame, models: dict[str, TreeEnsemble], features: Sequence[str]) -> DataFrame:
    """Per model, feature and value that occurs: ``rows`` that have it, and ``mean_risk`` if all rows had it.

    Risks are class-1 probabilities. Null values are no values to set, and count as above every
    threshold where a row has one. All models are worked out in one pass over the rows.
    """
    known = []
    for ens in models.values():
        cuts = feature_cuts(ens)
        known.append((cuts, np.cumsum([0, *(len(c) + 1 for c in cuts)]), leaf_boxes(ens, cuts), ens.kind, ens.offset))
    sizes = [int(starts[-1]) for _, starts, *_ in known]

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, found = matrix(batch), [[batch.num_rows]]
        for cuts, starts, boxes, kind, offset in known:
            outputs = outputs_by_interval(boxes, starts, np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)]))
            found.append((outputs if kind == "forest" else 1 / (1 + np.exp(-offset - outputs))).sum(axis=1))
        return np.concatenate(found)

    total = add_up(rows.select(*features), 1 + sum(sizes), sums, max(1, HELD // max(sizes, default=1)))
    means, table, place = total[1:] / max(total[0], 1), [], 0
    for name, (cuts, starts, *_) in zip(models, known):
        table += [(name, f, c.tolist(), means[place + a:place + b].tolist())
                  for f, c, a, b in zip(features, cuts, starts, starts[1:])]
        place += int(starts[-1])
    intervals = rows.sparkSession.createDataFrame(
        table, "model_name string, feature string, cuts array<double>, means array<double>")  # as large as the models
    at = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    return value_counts(rows, features).join(F.broadcast(intervals), "feature").select(
        "model_name", "feature", "value", F.col("n").alias("rows"), F.get("means", at).alias("mean_risk"))
