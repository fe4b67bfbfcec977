"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree over their bits.

Fingerprints that differ in few bits are found exactly.  The top of a vantage-point tree, built from
a bounded sample, deals all fingerprints to shards by their Hamming distance to vantage points.  The
triangle inequality tells which other shards can hold a neighbour: a fingerprint is also sent as a
visitor to those whose boundary lies within the search radius.  Each shard goes on splitting the
same way, down to groups that are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.common import hashed_share, with_columns
from fleetscope.llm.components import connected_components

SEED = 42
#: Distinct fingerprints in a shard, about; and in a group that is compared in full, at most.
SHARD, GROUP = 4_000, 256


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits over the hashes of all word shingles; words are compared in lower-case ASCII."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, column: str = "fingerprint") -> DataFrame:
    """Append the 64-bit SimHash of ``text`` as a signed long; texts without words have 0."""
    def run(texts):
        made = np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64)
        return [made.view(np.int64)]

    return with_columns(df, text, run, [T.StructField(column, T.LongType())])


class Tree:
    """Inner nodes of a vantage-point tree: within ``radius`` of the point on the left, else right."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.points: list[int] = []
        self.radii: list[int] = []
        self.children: list[list[int]] = []  # node numbers; leaf i is ~i
        self.leaves = 0
        self.root = self._grow(sample, leaves)

    def _grow(self, sample: np.ndarray, leaves: int) -> int:
        split = best_split(sample) if leaves > 1 else None
        if split is None:
            self.leaves += 1
            return -self.leaves
        point, radius, near = split
        node = len(self.points)
        self.points.append(int(point))
        self.radii.append(radius)
        self.children.append([0, 0])
        self.children[node] = [self._grow(sample[near], leaves // 2), self._grow(sample[~near], leaves - leaves // 2)]
        return node

    def deal(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, resident) for every leaf that a row belongs to or has to visit.

        Of two residents that a boundary parts, only the farther one visits the nearer side.
        """
        out = []
        todo = [(self.root, np.arange(len(prints)), np.ones(len(prints), dtype=bool))]
        while todo:
            node, rows, resident = todo.pop()
            if node < 0:
                out.append((rows, np.full(len(rows), ~node), resident))
                continue
            distance = np.bitwise_count(prints[rows] ^ np.uint64(self.points[node])).astype(np.int64)
            for child, take, own in zip(self.children[node], *sides(distance, self.radii[node], reach, resident)):
                todo.append((child, rows[take], own[take]))
        return tuple(np.concatenate(x) for x in zip(*out))


def sides(distance: np.ndarray, radius: int, reach: int, resident: np.ndarray):
    """Who goes to the near and the far side, and who of them belongs there."""
    near = distance <= radius
    return (distance <= radius + reach, ~near | (~resident & (distance > radius - reach))), (resident & near, resident & ~near)


def best_split(prints: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point and the radius that halves ``prints`` best; None if none parts them."""
    best = None
    if len(prints) < 2:
        return None
    for point in prints[np.linspace(0, len(prints) - 1, min(len(prints), 12)).astype(int)]:
        distance = np.bitwise_count(prints ^ point)
        radius = int(np.median(distance))
        for r in (radius - 1, radius):
            # few rows near the boundary and like sizes on both sides
            near = distance <= r
            uneven = abs(2 * int(near.sum()) - len(prints)) + int((np.abs(distance.astype(int) - r) <= 2).sum())
            if 0 < near.sum() < len(prints) and (best is None or uneven < best[0]):
                best = (uneven, point, r, near)
    return best and best[1:]


def close_pairs(prints: np.ndarray, resident: np.ndarray, reach: int) -> np.ndarray:
    """All pairs of rows within ``reach`` bits of which one is resident or both are."""
    found = [np.zeros((0, 2), dtype=np.int64)]
    todo = [(np.flatnonzero(resident), np.flatnonzero(~resident))]
    while todo:
        own, visiting = todo.pop()
        split = best_split(prints[own]) if len(own) > GROUP else None
        if split is None:
            everyone = np.concatenate([own, visiting])
            for i in range(0, len(own), GROUP):
                near = np.bitwise_count(prints[own[i:i + GROUP], None] ^ prints[everyone[i:]][None, :]) <= reach
                left, right = np.nonzero(near)
                keep = right > left
                found.append(np.stack([own[i + left[keep]], everyone[i + right[keep]]], axis=1))
            continue
        point, radius, _ = split
        rows = np.concatenate([own, visiting])
        belongs = np.arange(len(rows)) < len(own)
        distance = np.bitwise_count(prints[rows] ^ point).astype(np.int64)
        for take, stays in zip(*sides(distance, radius, reach, belongs)):
            todo.append((rows[take & stays], rows[take & ~stays]))
    return np.concatenate(found)


def near_prints(prints: DataFrame, reach: int, column: str = "fingerprint") -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``reach`` bits, all of them."""
    prints = prints.select(column).distinct()
    total = prints.count()
    leaves = 1 << max(0, (total // SHARD)).bit_length() if total > SHARD else 1
    wanted = min(total, 64 * leaves, 200_000)
    sample = np.array(sorted(r[0] for r in prints.where(hashed_share(column, wanted, total)).collect()) if leaves > 1 else [], dtype=np.int64)
    tree = Tree(sample.view(np.uint64), leaves)

    def deal(batches):
        for batch in batches:
            values = batch[column].to_numpy()
            rows, leaf, resident = tree.deal(values.view(np.uint64), reach)
            yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int32)), pa.array(values[rows]), pa.array(resident)],
                                             names=["shard", "print", "resident"])

    def compare(table: pa.Table) -> pa.Table:
        values = table["print"].to_numpy()
        pairs = close_pairs(values.view(np.uint64), table["resident"].to_numpy(), reach)
        return pa.table({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    return (prints.mapInArrow(deal, "shard int, print long, resident boolean")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def fingerprint_groups(df: DataFrame, key: str, text: str, shingle: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """(key, fingerprint) of every document, and (fingerprint, component, component_id) of every
    fingerprint: the smallest fingerprint of its group and the smallest key, null if no document there has one."""
    made = fingerprints(df.select(key, text), text, shingle).select(key, "fingerprint").checkpoint()
    heads = made.groupBy("fingerprint").agg(F.min(key).alias("head")).checkpoint()
    groups = connected_components(near_prints(heads, reach))
    joined = heads.join(groups, heads["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "head", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("head").alias("component_id"))
    return made, joined.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, reach: int = 2) -> DataFrame:
    """Per document, its fingerprint and the smallest key reachable over links between fingerprints
    that differ in at most ``reach`` bits, as (key, fingerprint, component_id).

    Documents with equal fingerprints are linked, those without words among them; a null text
    counts as empty.  Documents are gathered under their fingerprint before any pair is formed.
    """
    made, roots = fingerprint_groups(df, key, text, shingle, reach)
    return made.join(roots, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, reach: int = 2) -> DataFrame:
    """Keep the row with the smallest key of every group of near-duplicates, with all its columns.

    Rows that repeat both key and text count once.  Of a group in which no row has a key, the row with
    the smallest fingerprint and then the smallest text stays.
    """
    made, roots = fingerprint_groups(df, key, text, shingle, reach)
    first = made.join(roots, "fingerprint").where(F.col(key) == F.col("component_id")).select(key).distinct()
    kept = df.join(first, key, "left_semi").dropDuplicates([key, text]).select(*df.columns)
    alone = roots.where(F.col("component_id").isNull() & (F.col("fingerprint") == F.col("component"))).select(F.col("fingerprint").alias("_print"))
    keyless = fingerprints(df.where(F.col(key).isNull()), text, shingle, "_print").join(alone, "_print", "left_semi")
    chosen = keyless.groupBy("_print").agg(F.min_by(F.struct(*df.columns), F.coalesce(text, F.lit(""))).alias("_row"))
    return kept.unionByName(chosen.select("_row.*"))
