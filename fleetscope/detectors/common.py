"""Helpers shared by the detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def row_hash(keys: Sequence[str], seed: int, *salt) -> Column:
    """A seeded 64-bit hash of a row's keys: a reproducible random order for sampling."""
    parts = [F.lit(seed)] + [F.lit(s) if not isinstance(s, Column) else s for s in salt]
    return F.xxhash64(*parts, *[F.col(k) for k in keys])


def bounded_sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """The ``size`` rows with the smallest seeded key hash: a uniform sample without replacement.

    Rows whose hash lies above the share of the hash range that surely holds ``size`` rows go
    first, so that the tasks of a large table together send little more than ``size`` rows.
    """
    hashed = df.withColumn("__h", row_hash(keys, seed))
    share = (1.2 * size + 10 * size ** 0.5 + 10) / max(df.count(), 1)
    if share < 1:
        hashed = hashed.where(F.col("__h") < int(share * 2 ** 64) - 2 ** 63)
    return hashed.orderBy("__h", *keys).limit(size)


def average_path_length(n):
    """c(n): average path length of an unsuccessful search in a binary search tree of n items."""
    import numpy as np

    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def score_with(df: DataFrame, kernels: dict, features: str = "features") -> DataFrame:
    """Append one score column per kernel in a single Arrow pass over the rows.

    ``kernels`` maps output column names to NumPy functions of the feature
    matrix; they travel with the task closure (their models are bounded:
    trees of bounded size, a fixed network, a weight vector of fixed length)
    and are applied batch by batch on the executors.
    """
    import numpy as np
    import pandas as pd

    schema = StructType(list(df.schema.fields))
    for name in kernels:
        schema = schema.add(name, "double")

    def run(batches):
        ks = kernels
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{name: pd.Series(dtype=float) for name in ks})
                continue
            x = np.array(pdf[features].tolist(), dtype=float)
            yield pdf.assign(**{name: fn(x) for name, fn in ks.items()})

    return df.mapInPandas(run, schema)
