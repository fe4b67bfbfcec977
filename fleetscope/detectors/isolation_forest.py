"""Isolation forest (Liu, Ting and Zhou, 2008) grown and applied on Spark.

Fitting: a pool of at most ``n_trees * max_samples`` rows with the smallest
seeded key hashes is drawn with a distributed top-k; each tree draws
``max_samples`` ranks of the pool without replacement from its own seed, and the
trees are grown in parallel by ``applyInPandas``, one group per tree.
Scoring: the forest (at most n_trees * (2 * max_samples - 1) nodes) is
broadcast and every row is pushed through all trees with NumPy in Arrow
batches.  The score is ``2 ** (-mean path length / c(max_samples)) - 0.5``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.detectors.common import average_path_length, bounded_sample

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, leaf double"


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node arrays (feature, threshold, left, right, leaf)."""
    feature, threshold, left, right, leaf = [], [], [], [], []

    def new_node():
        for lst, v in ((feature, -1), (threshold, 0.0), (left, -1), (right, -1), (leaf, 0.0)):
            lst.append(v)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        rows = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            leaf[node] = depth + float(average_path_length(len(idx)))
            continue
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            leaf[node] = depth + float(average_path_length(len(idx)))
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = rows[:, f] <= t
        if go_left.all() or not go_left.any():
            go_left = rows[:, f] < hi[f]
        feature[node], threshold[node] = f, t
        l_node, r_node = new_node(), new_node()
        left[node], right[node] = l_node, r_node
        stack.append((l_node, idx[go_left], depth + 1))
        stack.append((r_node, idx[~go_left], depth + 1))
    return feature, threshold, left, right, leaf


def fit(df: DataFrame, keys: Sequence[str], n_trees: int = 200, max_samples: int = 256,
        seed: int = 42, features: str = "features") -> pd.DataFrame:
    """Grow the forest; returns its nodes (bounded by the tree count and sample size)."""
    spark = df.sparkSession
    pool_size = n_trees * max_samples
    pool = bounded_sample(df.select(*keys, features), keys, pool_size, seed)
    ranked = pool.withColumn("rank", (F.row_number().over(Window.orderBy("__h", *keys)) - 1))
    ranked = ranked.select("rank", features).persist()
    n_pool = ranked.count()
    psi = min(max_samples, n_pool)
    if psi == 0:
        ranked.unpersist()
        raise ValueError("cannot fit an isolation forest on no rows")
    slots = spark.createDataFrame(pd.DataFrame({
        "tree": np.repeat(np.arange(n_trees, dtype=np.int32), psi),
        "rank": np.concatenate([np.random.default_rng([seed, t, 1]).choice(n_pool, psi, replace=False) for t in range(n_trees)])}))
    samples = slots.join(ranked, "rank")
    max_depth = int(np.ceil(np.log2(max(psi, 2))))

    def grow(key, pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[0])
        pdf = pdf.sort_values("rank")
        x = np.array(pdf[features].tolist(), dtype=float)
        rng = np.random.default_rng([seed, tree])
        f, t, l, r, leaf = _grow(x, rng, max_depth)
        n = len(f)
        return pd.DataFrame({"tree": np.full(n, tree, dtype=np.int32), "node": np.arange(n, dtype=np.int32),
                             "feature": np.array(f, dtype=np.int32), "threshold": np.array(t, dtype=float),
                             "left": np.array(l, dtype=np.int32), "right": np.array(r, dtype=np.int32),
                             "leaf": np.array(leaf, dtype=float)})

    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    ranked.unpersist()
    nodes.attrs["psi"] = psi
    return nodes


def _ranges(x: np.ndarray, rows: np.ndarray, of: np.ndarray, starts: np.ndarray, feature: np.ndarray):
    """Every row's value of its node's feature, and the lowest and highest value in each node."""
    values = x[rows, feature[of]]
    return values, np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)


def _varying_feature(values: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each node, given the rows of all nodes in turn, one of the features that vary in it (the first if none does)."""
    starts = np.cumsum(sizes) - sizes
    varying = (np.minimum.reduceat(values, starts) < np.maximum.reduceat(values, starts)).cumsum(1)
    return (varying > (rng.random(len(sizes)) * varying[:, -1]).astype(int)[:, None]).argmax(1)


def grow_forest(x: np.ndarray, n_trees: int = 200, max_samples: int = 256, seed: int = 42) -> pd.DataFrame:
    """A forest for rows that are at hand in one task, such as those of one host.

    All trees grow together, one depth after the other, so that a few array operations split every
    node of a depth.  Node i has the children 2 i + 1 and 2 i + 2.
    """
    psi, rng = min(max_samples, len(x)), np.random.default_rng(seed)
    max_depth = int(np.ceil(np.log2(max(psi, 2))))
    width = 2 ** (max_depth + 1)
    rows = np.concatenate([np.random.default_rng([seed, tree]).choice(len(x), psi, replace=False) for tree in range(n_trees)])
    place = np.repeat(np.arange(n_trees) * width, psi)  # tree * width + node of every drawn row, in order
    grown = []
    for depth in range(max_depth + 1):
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sizes = np.diff(starts, append=len(place))
        of = np.repeat(np.arange(len(starts)), sizes)
        feature = rng.integers(x.shape[1], size=len(starts))
        values, low, high = _ranges(x, rows, of, starts, feature)
        constant = (low == high) & (sizes > 1)
        if depth < max_depth and constant.any():
            feature[constant] = _varying_feature(x[rows[constant[of]]], sizes[constant], rng)
            values, low, high = _ranges(x, rows, of, starts, feature)
        splits = (low < high) & (depth < max_depth)
        threshold = low + rng.random(len(starts)) * (high - low)
        # rounding must not send all rows to one side
        threshold = np.where(threshold < high, threshold, low)
        tree, node = np.divmod(place[starts], width)
        grown.append(pd.DataFrame({
            "tree": tree, "node": node, "feature": np.where(splits, feature, -1), "threshold": np.where(splits, threshold, 0.0),
            "left": np.where(splits, 2 * node + 1, -1), "right": np.where(splits, 2 * node + 2, -1),
            "leaf": np.where(splits, 0.0, depth + average_path_length(sizes))}))
        going = np.flatnonzero(splits[of])
        if not len(going):
            break
        place = (tree * width + 2 * node + 1)[of] + (values > threshold[of])
        going = going[np.argsort(place[going], kind="stable")]
        rows, place = rows[going], place[going]
    forest = pd.concat(grown, ignore_index=True)
    forest.attrs["psi"] = psi
    return forest


def _pack(nodes: pd.DataFrame):
    """Forest as dense (tree, node) arrays for vectorised traversal."""
    n_trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    arrays = {}
    for col, fill in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("leaf", 0.0)):
        a = np.full((n_trees, width), fill, dtype=float if col in ("threshold", "leaf") else np.int64)
        a[nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[col].to_numpy()
        arrays[col] = a
    return arrays


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean path length of each row of x over all trees."""
    feature, threshold, left, right, leaf = (forest[k] for k in ("feature", "threshold", "left", "right", "leaf"))
    n_trees = feature.shape[0]
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in range(n_trees):
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            f = feature[t, node]
            inner = f >= 0
            if not inner.any():
                break
            fi = np.where(inner, f, 0)
            go_left = x[rows, fi] <= threshold[t, node]
            nxt = np.where(go_left, left[t, node], right[t, node])
            node = np.where(inner, nxt, node)
        total += leaf[t, node]
    return total / n_trees


def kernel(nodes: pd.DataFrame):
    """NumPy scoring function of a fitted forest: rows -> scores."""
    forest = _pack(nodes)
    psi = nodes.attrs.get("psi", 256)
    norm = float(average_path_length(psi)) if psi > 1 else 1.0

    def apply(x: np.ndarray) -> np.ndarray:
        return np.power(2.0, -path_lengths(x, forest) / norm) - 0.5
    return apply
