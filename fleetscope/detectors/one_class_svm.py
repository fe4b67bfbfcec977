"""One-class SVM (Schölkopf et al., 2001) with an RBF kernel, fitted on all rows at once.

Random Fourier features turn the kernel into an inner product of vectors of fixed length.  The boundary
is then the smallest value of one convex function of ``size`` + 1 numbers:

    1/2 |w|^2 - rho + 1 / (nu * n) * sum over rows of max(0, rho - w . z)

Every pass over the rows is one Spark job that adds up this function and its gradient for several step
lengths; L-BFGS on the driver picks the next direction.  The hinge is rounded off near zero, so that it
has a gradient everywhere.  Neither the model nor what a task sends grows with the input.
``gamma="scale"`` is 1 / (d * variance of all cells), from one aggregation.

The score is rho - w . z: positive outside the boundary, higher is more anomalous.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the mean kernel value over which the hinge is rounded off.
ROUNDING = 0.05
#: Step lengths that each pass tries.
STEPS = np.array([0.05, 0.25, 0.6, 1.0, 2.0])
#: Earlier steps from which L-BFGS learns the curvature.
MEMORY = 10
#: Rows whose Fourier features a task holds.
ROWS_AT_ONCE = 1000


def scale_and_count(df: DataFrame, d: int, features: str = "features") -> tuple[float, int]:
    """1 / (d * variance over all cells), as scikit-learn's ``gamma="scale"``, and the number of rows."""
    x = F.col(features)
    s1 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v)
    s2 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    row = df.agg(F.sum(s1).alias("s1"), F.sum(s2).alias("s2"), F.sum(F.size(x)).alias("n"), F.count("*").alias("rows")).first()
    n = row["n"] or 0
    var = (row["s2"] / n - (row["s1"] / n) ** 2) if n else 0.0
    return (1.0 / (d * var) if var > 0 else 1.0), row["rows"]


def fourier(gamma: float, size: int, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    """Features whose inner products approximate the RBF kernel (Rahimi and Recht, 2007)."""
    def apply(x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng([seed, x.shape[1]])
        directions = random.normal(scale=np.sqrt(2 * gamma), size=(x.shape[1], size)).astype(np.float32)
        shifts = random.uniform(0, 2 * np.pi, size).astype(np.float32)
        for i in range(0, len(x), ROWS_AT_ONCE):
            yield np.float32(np.sqrt(2 / size)) * np.cos(x[i:i + ROWS_AT_ONCE].astype(np.float32) @ directions + shifts)
    return apply


def sum_over_rows(df: DataFrame, features: str, mapped: Callable, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over blocks of all rows' Fourier features; every task sends one vector."""
    def run(batches):
        total = None
        for batch in batches:
            for z in mapped(np.array(batch[features].tolist(), dtype=float)) if len(batch) else ():
                added = part(z).astype(float)
                total = added if total is None else total + added
        if total is not None:
            yield pd.DataFrame({"v": [total.tolist()]})

    sums = df.select(features).mapInPandas(run, "v array<double>").select(F.posexplode("v").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    return np.array([v for _, v in sorted(map(tuple, sums.collect()))])


def direction(gradient: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """L-BFGS: the gradient times an inverse curvature learned from (step, change of gradient) pairs, downhill."""
    q, weights = gradient.copy(), []
    for step, change in reversed(past):
        weights.append(step @ q / (step @ change))
        q -= weights[-1] * change
    if past:
        q *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
    for (step, change), weight in zip(past, reversed(weights)):
        q += step * (weight - change @ q / (step @ change))
    return -q


def fit(df: DataFrame, d: int, nu: float = 0.01, seed: int = 42, features: str = "features", size: int = 1024,
        max_passes: int = 40, tolerance: float = 1e-3) -> dict:
    """Find the boundary that leaves about a share ``nu`` of all rows outside.

    Ends when a pass lowers the function by less than ``tolerance`` of its value.  Without rows
    every score is 0.
    """
    gamma, n = scale_and_count(df, d, features)
    model = {"weights": np.zeros(size), "gamma": gamma, "seed": seed, "rho": 0.0}
    if not n:
        return model
    mapped = fourier(gamma, size, seed)
    mean = sum_over_rows(df, features, mapped, lambda z: z.sum(0)) / n
    width = ROUNDING * (mean @ mean)

    def values(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The function and its gradient at each column of ``points``, (weights, rho)."""
        w, rho = points[:-1].astype(np.float32), points[-1]

        def part(z: np.ndarray) -> np.ndarray:
            short = rho - z @ w
            slope = np.clip(short / width, 0, 1)
            hinge = slope * (short - slope * width / 2)
            return np.concatenate([hinge.sum(0)[None], z.T @ slope.astype(np.float32), slope.sum(0)[None]]).ravel()

        sums = sum_over_rows(df, features, mapped, part).reshape(size + 2, -1) / (nu * n)
        return (points[:-1] ** 2).sum(0) / 2 - rho + sums[0], np.vstack([points[:-1] - sums[1:-1], sums[-1] - 1])

    starts = np.vstack([np.repeat(mean[:, None], len(STEPS), 1), mean @ mean * STEPS])
    tried, gradients = values(starts)
    best = int(np.argmin(tried))
    point, value, gradient, past, reach = starts[:, best], tried[best], gradients[:, best], [], 1.0
    for _ in range(max_passes):
        down = direction(gradient, past) if past else -gradient * np.linalg.norm(mean) / np.linalg.norm(gradient)
        tried, gradients = values(point[:, None] + down[:, None] * STEPS * reach)
        best = int(np.argmin(tried))
        if tried[best] >= value:
            if reach < 1e-3:
                break
            # every step led too far: forget the curvature and try much shorter ones
            past, reach = [], reach * STEPS[0]
            continue
        step, change = down * STEPS[best] * reach, gradients[:, best] - gradient
        if step @ change > 0:
            past = [*past, (step, change)][-MEMORY:]
        gain, value = value - tried[best], tried[best]
        point, gradient, reach = point + step, gradients[:, best], 1.0
        if gain < tolerance * abs(value):
            break
    # the rounded hinge starts half its width early
    return {**model, "weights": point[:-1], "rho": float(point[-1] - width / 2)}


def kernel(model: dict):
    """NumPy scoring function of a fitted model: rows -> scores."""
    def apply(x: np.ndarray) -> np.ndarray:
        mapped = fourier(model["gamma"], len(model["weights"]), model["seed"])
        return model["rho"] - np.concatenate([np.zeros(0), *(z @ model["weights"] for z in mapped(x))])
    return apply
