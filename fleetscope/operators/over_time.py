"""Means over many series at any number of times.

Series come as pieces, straight lines over time (``promql.rate_pieces``).  All pieces are added up at all
wanted times together, so the work grows with the samples plus the times, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces are added up in blocks of this many microseconds, each in several parts of the series.
BLOCK_US, PARTS = 60_000_000, 4


def sums_at(times: np.ndarray, start: np.ndarray, stop: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights (one row for each kind) of all spans that hold each of the sorted times.

    Spans are added to nodes of a binary tree over the times, a few nodes each, and every time sums
    up the nodes above it.  Nothing is subtracted, so a large value leaves no rounding behind.
    """
    size = 1 << max(len(times) - 1, 0).bit_length()
    low, high = np.searchsorted(times, start) + size, np.searchsorted(times, stop) + size
    tree = np.zeros((len(weights), 2 * size))

    def add(nodes: np.ndarray, chosen: np.ndarray) -> None:
        for row, w in zip(tree, weights, strict=True):
            row += np.bincount(nodes[chosen], w[chosen], 2 * size)

    while (left := low < high).any():
        low, high, weights = low[left], high[left], weights[:, left]
        add(low, low % 2 == 1)
        add(high - 1, high % 2 == 1)
        low, high = (low + 1) // 2, high // 2
    level = tree[:, 1:2]
    while level.shape[1] < size:
        level = np.repeat(level, 2, axis=1) + tree[:, 2 * level.shape[1]:4 * level.shape[1]]
    return level[:, :len(times)]


def means_at(pieces: DataFrame, times: DataFrame, names: dict[str, str]) -> DataFrame:
    """Mean over all series of each metric at each time: (at_us, one column for each metric).

    ``times`` has ``at_us``, in microseconds.  ``names`` gives the column of each metric.  A metric
    without a series at some time is null there, and times without any value are left out.
    """
    metrics = list(names)
    sums = [f"{kind}_{i}" for i in range(len(metrics)) for kind in ("sum", "n")]
    part = F.pmod(F.hash("series"), F.lit(PARTS)).alias("part")
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_US), F.floor((F.col("stop") - 1) / BLOCK_US))
    dealt = pieces.select(F.array_position(F.lit(metrics), F.col("metric")).cast("int").alias("kind"), "start", "stop", "at_start", "at_end", part, F.explode(blocks).alias("block"))
    wanted = times.select("at_us").distinct().select("at_us", F.floor(F.col("at_us") / BLOCK_US).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))

    def add_up(lines: pa.Table, at: pa.Table) -> pa.Table:
        t = np.sort(at["at_us"].to_numpy())
        kind, start, stop, first, last = (lines[c].to_numpy() for c in ("kind", "start", "stop", "at_start", "at_end"))
        found = []
        for k in range(1, len(metrics) + 1):
            of = kind == k
            # each line as its value at the block's first time, and its slope
            slope = (last[of] - first[of]) / np.maximum(stop[of] - start[of] - 1, 1)
            base, slopes, n = sums_at(t, start[of], stop[of], np.stack([first[of] - slope * (start[of] - t[:1]), slope, np.ones(len(slope))])) if len(t) else np.empty((3, 0))
            found += [base + slopes * (t - t[:1]), n]
        return pa.table([t, *found], names=["at_us", *sums])

    keys = ("block", "part")
    added = dealt.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(add_up, ", ".join(["at_us long", *[f"{c} double" for c in sums]]))
    total = added.groupBy("at_us").agg(*[F.sum(c).alias(c) for c in sums])
    means = [F.when(F.col(f"n_{i}") > 0, F.col(f"sum_{i}") / F.col(f"n_{i}")).alias(names[m]) for i, m in enumerate(metrics)]
    return total.where(" or ".join(f"n_{i} > 0" for i in range(len(metrics)))).select("at_us", *means)
