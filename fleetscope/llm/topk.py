"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are packed into blocks of bounded size.  Each block keeps, for every dimension, its rows
sorted by that component.  A query reads all lists from their best end, some depth at a time,
scores what it has not seen, and stops when the best score that an unseen row could have is below
its k-th result.  The results of the blocks are merged per query.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 8192, 256
#: Rows read from each list before the first look at the bound; the depth doubles from there.
FIRST_DEPTH = 32
#: Scores are 64-bit integers; one beyond their range counts as the nearest of these.
LEAST_SCORE, LARGEST_SCORE = -(1 << 63), (1 << 63) - 1


def packed(df: DataFrame, key: str, vector: str, block: Column) -> DataFrame:
    """Gather usable vectors by length and ``block``, as (width, block, keys, values)."""
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return (df.where(usable).select(F.size(vector).alias("width"), block.alias("block"),
                                    F.struct(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("value")).alias("row"))
            .groupBy("width", "block").agg(F.sort_array(F.collect_set("row")).alias("rows"))
            .select("width", "block", F.col("rows.key").alias("keys"), F.col("rows.value").alias("values")))


def whole(values: np.ndarray, scale: int, exact: bool) -> np.ndarray:
    """Components as floor(scale * x): doubles where they hold all sums exactly, else Python's integers."""
    if exact:
        return np.floor(values * scale)
    return np.array([[floor(Fraction(x) * scale) for x in row] for row in values.tolist()], dtype=object)


def matrix(column: pa.ListScalar) -> np.ndarray:
    rows = column.values
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def best_of_block(query: np.ndarray, own: int, keys: np.ndarray, values: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k rows with the highest inner product with ``query``, but for row ``own`` (-1: none).

    ``order[d]`` lists the rows by falling component d.  Equal scores go to the smaller key, so the
    search only stops once the bound is below the k-th score.
    """
    dims = np.flatnonzero(query)
    weight = query[dims]
    forward = weight > 0
    count = len(keys)
    seen = np.zeros(count, dtype=bool)
    if own >= 0:
        seen[own] = True
    rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    start, depth = 0, FIRST_DEPTH
    while not seen.all():
        stop = min(start + depth, count) if len(dims) else count
        fresh = np.zeros(count, dtype=bool)
        if len(dims) and stop < count:
            fresh[order[dims[forward], start:stop]] = True
            fresh[order[dims[~forward], count - stop:count - start]] = True
        else:
            fresh[:] = True
        new = np.flatnonzero(fresh & ~seen)
        seen |= fresh
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, values[new] @ query])
        if len(rows) > k:
            kth = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= kth], scores[scores >= kth]
            last = np.where(forward, order[dims, stop - 1], order[dims, count - stop])
            if len(rows) >= k and (values[last, dims] * weight).sum() < kth:
                break
        start, depth = stop, stop
    top = sorted(range(len(rows)), key=lambda i: (-scores[i], keys[rows[i]]))[:k]
    return keys[rows[top]], scores[top]


def search_blocks(batches, k: int, scale: int):
    """Search every (candidate block, query block) row of the batches; rows of one candidate block follow each other."""
    block, values, order = None, None, None
    for batch in batches:
        for i in range(batch.num_rows):
            keys, raw = batch["keys"][i].values.to_numpy(), matrix(batch["values"][i])
            query_keys, queries = batch["query_keys"][i].values.to_numpy(), matrix(batch["query_values"][i])
            # doubles hold these sums exactly while they are below 2 ** 53, and multiply faster
            exact = bool((np.abs(raw).max() * scale + 1) * (np.abs(queries).max() * scale + 1) * raw.shape[1] < 2 ** 53)
            same = (batch["width"][i].as_py(), batch["block"][i].as_py(), exact)
            if same != block:
                block, values = same, whole(raw, scale, exact)
                order = np.argsort(-values, axis=0, kind="stable").T.copy()
            at = np.searchsorted(keys, query_keys).clip(0, len(keys) - 1)
            own = np.where(keys[at] == query_keys, at, -1)
            found = [best_of_block(q, o, keys, values, order, k) for q, o in zip(whole(queries, scale, exact), own)]
            scores = [int(s) for f in found for s in f[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_keys, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                 pa.array([min(max(s, LEAST_SCORE), LARGEST_SCORE) for s in scores], pa.int64())], names=["query_id", "vec_id", "score"])


def top_k(df: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows most like each query row, as (query_id, rank, vec_id, score).

    Components count as floor(scale * x), so scores are whole numbers and exact.  Every other row is a
    candidate; equal scores are ranked by key.  Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do those without a key.  Repeated rows count once; different vectors must have different keys.  Vectors meet only
    those of their own length.
    Candidates are shuffled once, into blocks; only the queries, far fewer, go to every block.
    """
    rows = df.select(key, vector)
    counts = rows.agg(F.count("*"), F.sum(queries.cast("int"))).first()
    blocks, query_blocks = -(-counts[0] // CANDIDATES) or 1, -(-(counts[1] or 0) // QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")
    sides = packed(rows, key, vector, deal(blocks)), packed(rows.where(queries), key, vector, deal(query_blocks))
    asked = sides[1].select("width", F.col("keys").alias("query_keys"), F.col("values").alias("query_values"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = sides[0].join(asked.hint("shuffle_merge"), ["width", "block"]).mapInArrow(lambda b: search_blocks(b, k, scale), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
