"""Dense autoencoder trained data-parallel on Spark and scored by reconstruction error.

Architecture: d -> 2e -> e -> 2e -> d with e = max(2, floor(d / 2)), ReLU on
the three hidden layers and a linear output, Glorot-uniform weights and zero
biases, mean squared error minimised by Adam with mini-batches that are
reshuffled every epoch.

Training runs in rounds (federated averaging, McMahan et al. 2017): the
training rows are split into shards; each round broadcasts the current weights
and Adam state, every shard runs some epochs of mini-batch Adam on its own rows
in one task, and Spark averages the resulting parameters weighted by shard size.
With one shard this is plain sequential training.  Only the mean parameters (a
few thousand numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADAM_BETA1, ADAM_BETA2, ADAM_EPS = 0.9, 0.999, 1e-7


def layer_widths(d: int) -> list[int]:
    e = max(2, int(d * 0.5))
    return [d, 2 * e, e, 2 * e, d]


def n_params(widths: Sequence[int]) -> int:
    return sum(a * b + b for a, b in zip(widths[:-1], widths[1:]))


def init_params(widths: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(widths[:-1], widths[1:]):
        limit = np.sqrt(6.0 / (a + b))
        parts.append(rng.uniform(-limit, limit, size=a * b))
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def unpack(params: np.ndarray, widths: Sequence[int]):
    """Flat parameters (layer by layer: weights row-major (in, out), then biases) to matrices."""
    out, i = [], 0
    for a, b in zip(widths[:-1], widths[1:]):
        w = params[i:i + a * b].reshape(a, b)
        i += a * b
        bias = params[i:i + b]
        i += b
        out.append((w, bias))
    return out


def forward(params: np.ndarray, widths: Sequence[int], x: np.ndarray) -> np.ndarray:
    h = x
    layers = unpack(params, widths)
    for j, (w, b) in enumerate(layers):
        h = h @ w + b
        if j < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h


def loss_and_grad(params: np.ndarray, widths: Sequence[int], x: np.ndarray):
    """Mean squared reconstruction error over all cells and its gradient."""
    grad = np.empty_like(params)
    diff = _backpropagate(unpack(params, widths), unpack(grad, widths), x)
    return float(np.mean(diff * diff)), grad


def _backpropagate(layers, grads, x: np.ndarray) -> np.ndarray:
    """Write the gradient of the loss into ``grads``, laid out like ``layers``; returns the reconstruction less x."""
    acts, last = [x], len(layers) - 1
    for j, (w, b) in enumerate(layers):
        z = acts[-1] @ w
        z += b
        acts.append(np.maximum(z, 0.0, out=z) if j < last else z)
    diff = acts[-1] - x
    delta = 2.0 * diff
    delta /= diff.size
    for j in range(last, -1, -1):
        if j < last:
            delta *= acts[j + 1] > 0
        np.matmul(acts[j].T, delta, out=grads[j][0])
        np.add.reduce(delta, axis=0, out=grads[j][1])
        if j:
            delta = delta @ layers[j][0].T
    return diff


def adam_epochs(params, m, v, t, x, widths, epochs, batch_size, lr, rng):
    """Run ``epochs`` of mini-batch Adam over x; returns updated (params, m, v, t)."""
    n = len(x)
    params, m, v = params.copy(), m.copy(), v.copy()
    g = np.empty_like(params)
    # parts of params and g, so that both change in place
    layers, grads = unpack(params, widths), unpack(g, widths)
    for _ in range(epochs):
        shuffled = x[rng.permutation(n)]
        for s in range(0, n, batch_size):
            _backpropagate(layers, grads, shuffled[s:s + batch_size])
            t += 1
            m *= ADAM_BETA1
            m += (1 - ADAM_BETA1) * g
            v *= ADAM_BETA2
            g *= g
            g *= 1 - ADAM_BETA2
            v += g
            # lr * m_hat / (sqrt(v_hat) + eps)
            spread = np.sqrt(v / (1 - ADAM_BETA2 ** t))
            spread += ADAM_EPS
            step = m * (lr / (1 - ADAM_BETA1 ** t))
            step /= spread
            params -= step
    return params, m, v, t


def mean_losses(rows: DataFrame, weights: np.ndarray, widths: list[int], features: str = "features") -> dict[bool, float]:
    """Mean reconstruction error over all training rows (key False) and all rows held out (key True)."""
    def run(batches):
        for batch in batches:
            x = np.array(batch[features].tolist(), dtype=float)
            yield pd.DataFrame({"held_out": batch["__held_out"], "loss": np.mean((forward(weights, widths, x) - x) ** 2, axis=1)})

    means = rows.select("__held_out", features).mapInPandas(run, "held_out boolean, loss double").groupBy("held_out").agg(F.avg("loss"))
    return {r[0]: float(r[1]) for r in means.collect()}


def fit(train: DataFrame, d: int, epochs: int = 100, batch_size: int = 64, learning_rate: float = 0.001,
        seed: int = 42, shard_rows: int = 5000, rounds: int = 5, features: str = "features",
        held_out: DataFrame | None = None) -> dict:
    """Train on the rows of ``train``; returns the model as a dict of plain values.

    ``loss_history`` has the loss over all training rows after each round, and
    ``held_out_loss_history`` that over the rows of ``held_out``, which teach nothing.

    Rows are dealt by hash into shards of about ``shard_rows``, each trained in its own group, so a
    task's memory and the model depend on neither the table's size nor the cluster's.
    """
    spark = train.sparkSession
    widths = layer_widths(d)
    shards = -(-train.count() // shard_rows) or 1
    rounds = max(1, min(rounds, epochs))
    rows = train.select(features, F.lit(False).alias("__held_out"))
    if held_out is not None:
        rows = rows.unionByName(held_out.select(features, F.lit(True).alias("__held_out")))
    data = (rows.withColumn("__shard", F.pmod(F.xxhash64(F.lit(seed), features), F.lit(shards)))
            .repartitionByRange(shards, "__shard").persist())
    params = init_params(widths, seed)
    m = np.zeros_like(params)
    v = np.zeros_like(params)
    t = 0
    done = 0
    losses, held_out_losses = [], []
    for r in range(rounds):
        todo = (epochs - done) // (rounds - r)
        state = spark.sparkContext.broadcast((params, m, v, t))

        def run(rows: pd.DataFrame) -> pd.DataFrame:
            shard = int(rows["__shard"].iloc[0])
            x = np.array(rows[features].tolist(), dtype=float)
            x = x[np.lexsort(x.T[::-1])]
            p0, m0, v0, t0 = state.value
            rng = np.random.default_rng([seed, r, shard])
            p1, m1, v1, t1 = adam_epochs(p0.copy(), m0.copy(), v0.copy(), t0, x, widths, todo,
                                               batch_size, learning_rate, rng)
            return pd.DataFrame({"n": [len(x)], "t": [t1], "params": [p1.tolist()],
                                "m": [m1.tolist()], "v": [v1.tolist()]})

        trained = data.where(~F.col("__held_out")).groupBy("__shard").applyInPandas(
            run, "n long, t long, params array<double>, m array<double>, v array<double>")
        share = lambda c: F.sum(F.col("n") * F.col(c)) / F.sum("n")
        mean = (trained.select("n", "t", F.posexplode(F.arrays_zip("params", "m", "v")).alias("i", "p"))
                .groupBy("i").agg(share("p.params").alias("params"), share("p.m").alias("m"), share("p.v").alias("v"),
                                  F.max("t").alias("t")).orderBy("i").collect())
        state.unpersist()
        if not mean:
            break
        params, m, v = (np.array([row[c] for row in mean]) for c in ("params", "m", "v"))
        t = int(mean[0].t)
        loss = mean_losses(data, params, widths, features)
        losses.append(loss[False])
        if True in loss:
            held_out_losses.append(loss[True])
        done += todo
    data.unpersist()
    return {"layer_widths": widths, "weights": params.tolist(), "loss_history": losses, "held_out_loss_history": held_out_losses}


def kernel(model: dict):
    """NumPy scoring function of a trained model: rows -> reconstruction errors."""
    widths = list(model["layer_widths"])
    params = np.asarray(model["weights"], dtype=float)

    def apply(x: np.ndarray) -> np.ndarray:
        return np.mean((forward(params, widths, x) - x) ** 2, axis=1)
    return apply
