"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, so that a cosine is a distance.  A table of hashes cuts several Gaussian
projections into steps; near vectors mostly share a bucket in one of many tables.  All pairs of a
bucket are checked in double precision, tile by tile, so that a task never holds a whole large
bucket.  A pair counts only in the first table that brings it together.
"""

from __future__ import annotations

from math import ceil, erf, exp, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components

#: Rows of a tile's side: what a task compares at once.
TILE = 1024


def collision_chance(distance: float, step: float) -> float:
    """Chance that one projection puts two vectors at ``distance`` into the same step."""
    if distance == 0:
        return 1.0
    r = step / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def tables_needed(cosine: float, step: float, hashes: int, missed: float) -> int:
    """Tables after which a pair exactly at ``cosine`` is missed with a chance of at most ``missed``."""
    together = collision_chance(sqrt(2 - 2 * cosine), step) ** hashes
    return ceil(log(missed) / log1p(-together))


def normalised(values: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that squares neither overflow nor vanish."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def linked_rows(rows: np.ndarray, others: np.ndarray, buckets: np.ndarray, other_buckets: np.ndarray, table: int, cosine: float) -> np.ndarray:
    """Pairs of rows at ``cosine`` or above that share no bucket in a table before ``table``."""
    a, b = np.nonzero(rows @ others.T >= cosine)
    new = ~(buckets[a, :table] == other_buckets[b, :table]).any(axis=1)
    return np.stack([a[new], b[new]])


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98,
                           step: float = 1.0, hashes: int | None = None, missed: float = 1e-4, seed: int = 5) -> DataFrame:
    """Per vector, (key, n_links, component_id, kept): how many vectors of its label have a cosine of at
    least ``cosine`` with it, the smallest key reachable over such links, and whether that is its own.

    Vectors that are null, empty, zero or hold a null or non-finite component, and those without a
    label, link with nothing.  Equal vectors of a label are gathered under their smallest key first.
    ``missed`` bounds the chance to miss a link right at the threshold; nearer pairs are safer.
    ``hashes`` is the number of projections in a table; by default it follows the size of the largest
    label, so that unrelated vectors rarely share a bucket, and the number of tables follows it.
    """
    source = df.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("value"))
    usable = (F.col("label").isNotNull() & (F.size("value") > 0) & F.forall("value", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
              & F.exists("value", lambda x: x != 0))
    classes = (source.where(F.coalesce(usable, F.lit(False))).groupBy("label", "value")
               .agg(F.min("id").alias("head"), F.count("*").alias("copies")).checkpoint())
    if hashes is None:
        largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        hashes = max(8, ceil(log(largest) / -log(collision_chance(sqrt(2), step))))
    tables = tables_needed(cosine, step, hashes, missed)

    def hash_rows(batches):
        for batch in batches:
            lists = batch["value"]
            widths = lists.value_lengths().to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                values = normalised(part["value"].flatten().to_numpy().reshape(-1, width))
                random = np.random.default_rng([seed, int(width)])
                steps = np.floor(values @ random.normal(size=(width, tables * hashes)) / step + random.random(tables * hashes)).astype(np.int64)
                mix = random.integers(1, 1 << 62, (tables, hashes)) * 2 + 1
                codes = (steps.reshape(-1, tables, hashes) * mix).sum(axis=2)
                flat = pa.array(codes.ravel())
                yield pa.RecordBatch.from_arrays([part["head"], part["label"], part["copies"],
                                                  pa.FixedSizeListArray.from_arrays(flat, tables).cast(pa.list_(pa.int64())), part["value"]],
                                                 names=["head", "label", "copies", "buckets", "value"])

    hashed = classes.mapInArrow(hash_rows, "head long, label string, copies long, buckets array<long>, value array<double>").checkpoint()
    entries = hashed.select("head", "label", F.posexplode("buckets").alias("table", "bucket"))
    shared = entries.groupBy("label", "table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    # Rows of a large bucket are dealt to parts; each pair of parts is one tile.
    parts = F.ceil(F.col("n") / TILE).cast("int")
    placed = (entries.join(shared, ["label", "table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("head"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("head", "table", "part", (F.col("part") == F.col("other")).alias("within"), F.xxhash64("label", "table", "bucket", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))
    tiles = (placed.join(hashed.select("head", "copies", "buckets", "value"), "head")
             .repartition("tile").sortWithinPartitions("tile", "table", "part", "head"))

    links = tiles.mapInArrow(lambda batches: compare_tiles(batches, cosine), "head long, other long, n long").checkpoint()
    counted = links.groupBy("head").agg(F.sum("n").alias("more"))
    groups = connected_components(links.where("other < head").select(F.col("head").alias("a"), F.col("other").alias("b")))
    known = (classes.join(counted, "head", "left").join(groups.withColumnRenamed("node", "head"), "head", "left")
             .select("label", "value", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("component", "head").alias("component_id")))
    out = source.join(known, ["label", "value"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def compare_tiles(batches, cosine: float):
    """Per tile and row: (head, smallest head reachable in the tile, number of linked vectors, copies counted)."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])]).combine_chunks()
        tile = table["tile"].to_numpy()
        last = int(np.append(-1, np.flatnonzero(tile != tile[-1]))[-1]) + 1
        waiting = table.slice(last)
        yield from _compare(table.slice(0, last), cosine)
    if waiting is not None:
        yield from _compare(waiting, cosine)


def _compare(table: pa.Table, cosine: float):
    if not table.num_rows:
        return
    table = table.combine_chunks()
    tile, part, number = (table[c].to_numpy() for c in ("tile", "part", "table"))
    head, copies, within = table["head"].to_numpy(), table["copies"].to_numpy(), table["within"].to_numpy()
    buckets = table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    offsets = np.concatenate([[0], np.cumsum(table["value"].combine_chunks().value_lengths().to_numpy())])
    flat = table["value"].combine_chunks().flatten().to_numpy()
    out = [np.zeros((0, 3), dtype=np.int64)]
    cuts = np.flatnonzero(np.diff(tile)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tile)]):
        if b - a < 2:
            continue
        split = b - a if within[a] else int(np.searchsorted(part[a:b], part[a], side="right"))
        if split == b - a and not within[a]:
            continue  # the other part is empty
        values = normalised(flat[offsets[a]:offsets[b]].reshape(b - a, -1))
        rows, others = slice(0, split), slice(0 if within[a] else split, b - a)
        left, right = linked_rows(values[rows], values[others], buckets[a:b][rows], buckets[a:b][others], int(number[a]), cosine)
        if not within[a]:
            right = right + split
            left, right = np.concatenate([left, right]), np.concatenate([right, left])
        left, right = left[left != right], right[left != right]
        if not len(left):
            continue
        linked = np.bincount(left, weights=copies[a:b][right], minlength=b - a).astype(np.int64)
        reached, before = head[a:b].copy(), None
        while before is None or (reached != before).any():
            before = reached.copy()
            np.minimum.at(reached, left, before[right])
        some = np.flatnonzero(linked)
        out.append(np.stack([head[a:b][some], reached[some], linked[some]], axis=1))
    made = np.concatenate(out)
    yield pa.RecordBatch.from_arrays([pa.array(made[:, i].copy()) for i in range(3)], names=["head", "other", "n"])
