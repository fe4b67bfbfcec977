"""Score texts by a stupid-backoff n-gram model of the whole corpus.

Texts are gathered in blocks.  A block's distinct n-grams are exploded to the hash range that each
falls in; there all blocks' counts are added up to the count table of that range and joined back to
the n-grams that asked.  Every block then sums its texts' scores.  N-grams travel as packed 64-bit
hashes, once for each block, so that a frequent one costs no more than a rare one.

Words and word pairs are counted first.  A longer n-gram is seen no more often than any word pair in
it, so only those whose pairs are all frequent enough are counted at all.
"""

from __future__ import annotations

from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import WORD, slices

#: Words in a block of texts, about.
BLOCK_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones, and so on, compressed.

    High bytes of counts and of the gaps between sorted hashes are much alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_texts(df: DataFrame) -> DataFrame:
    """``df`` with its column ``text`` compressed; null becomes empty."""
    place = df.columns.index("text")

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                packer = zstandard.ZstdCompressor(level=6)
                texts = pa.array([packer.compress((x or "").encode("utf-8", "replace")) for x in batch["text"].to_pylist()], pa.binary())
                yield batch.set_column(place, "text", texts)

    return df.mapInArrow(run, ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in df.schema))


def ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words of each UTF-8 text, and for n = 1 to ``order`` the hash of the n-gram that ends at
    each word of all texts in a row; 0 where a text has no n words yet."""
    words = [x.lower().split() for x in texts]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    hashes = {w: xxhash.xxh64_intdigest(w) | 1 for w in set().union(*words)}
    single = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), dtype=np.uint64, count=int(lengths.sum()))
    position = np.arange(len(single)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = [single]
    for n in range(2, order + 1):
        longer = np.zeros_like(single)
        mixed = (out[-1][:-1] ^ (out[-1][:-1] >> np.uint64(31))) * _MIX + single[1:]
        longer[1:] = (mixed ^ (mixed >> np.uint64(29))) * _MIX | np.uint64(1)
        longer[position < n - 1] = 0
        out.append(longer)
    return lengths, out


def score_texts(df: DataFrame, key: str = "doc_id", text: str = "text", order: int = 3, least: int = 2, backoff: float = 0.4) -> DataFrame:
    """Per text, (key, n_words, log_score, mean_log_score); natural logarithms.

    A word scores count(n-gram) / count(its first n - 1 words) for the longest n-gram seen at least
    ``least`` times (1 or more), times ``backoff`` for every length given up; single words score by
    frequency.  Counts cover the whole table, the scored text included.  Words are compared in
    lower-case ASCII.  Texts without words, or null, have 0 words, a sum of 0 and a null mean.
    """
    total = df.agg(F.sum(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    part_bits = max((blocks - 1).bit_length() - 2, 0)  # two to four blocks' worth of n-grams in a part of the hash range
    # rows without a key are dealt by their texts
    block = F.pmod(F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col(text))), F.lit(blocks)).cast("int")
    rows = packed_texts(df.select(F.col(key).alias("id"), F.col(text).alias("text"), block.alias("block")))

    def read(texts: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        return ngrams([zstandard.decompress(x) for x in texts["text"].to_pylist()], order)

    def ask(block: int, long: bool, grams: list[np.ndarray]) -> pa.Table:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)
        part = (found >> np.uint64(1) >> np.uint64(63 - part_bits)).astype(np.int32)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        runs = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(part)])]
        return pa.table({"part": part[starts], "block": pa.array([block] * len(runs), pa.int32()), "long": pa.array([long] * len(runs), pa.bool_()),
                         "grams": pa.array([pack(np.diff(found[run], prepend=np.uint64(0))) for run in runs], pa.binary()),
                         "counts": pa.array([pack(counts[run].astype(np.uint32)) for run in runs], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["grams"].to_pylist()]
        added = np.concatenate([unpack(x, np.uint32) for x in table["counts"].to_pylist()])
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.bincount(where, weights=added)[where].astype(np.uint64)
        ends = np.cumsum([len(x) for x in grams])
        return pa.table({"block": table["block"], "part": table["part"], "long": table["long"],
                         "counts": pa.array([pack(x) for x in np.split(sums, ends[:-1])], pa.binary())})

    def answers(counted: pa.Table, long: bool, grams: list[np.ndarray]) -> list[np.ndarray]:
        """Corpus count of every n-gram that the block asked for, in the order of ``grams``."""
        found, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_inverse=True)
        by_part = sorted((part, x) for part, kind, x in zip(*(counted[c].to_pylist() for c in ("part", "long", "counts"))) if kind == long)
        counts = np.concatenate([np.zeros(0, np.uint64), *(unpack(x, np.uint64) for _, x in by_part)])
        if len(counts) != len(found):
            raise ValueError("a block's n-grams changed between two readings of its texts")
        return np.split(counts[where].astype(np.float64), np.cumsum([len(g) for g in grams])[:-1]) if grams else []

    def short_counts(counted: pa.Table, grams: list[np.ndarray]) -> list[np.ndarray]:
        return [np.where(g > 0, n, 0) for g, n in zip(grams, answers(counted, False, grams[:2]))]

    def hopeful(pairs: np.ndarray, grams: list[np.ndarray]) -> list[np.ndarray]:
        """For each length above 2, whether all word pairs of the n-gram that ends at a word are frequent."""
        frequent, out = pairs >= least, []
        for longer in grams[2:]:
            frequent = frequent & np.concatenate([[False], frequent[:-1]])[:len(frequent)] & (longer > 0)
            out.append(frequent)
        return out

    def ask_short(texts: pa.Table) -> pa.Table:
        return ask(texts["block"][0].as_py(), False, read(texts)[1][:2])

    def ask_long(texts: pa.Table, counted: pa.Table) -> pa.Table:
        _, grams = read(texts)
        chosen = hopeful(short_counts(counted, grams)[1], grams)
        return ask(texts["block"][0].as_py(), True, [g[c] for g, c in zip(grams[2:], chosen)])

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        lengths, grams = read(texts)
        seen = short_counts(counted, grams)
        if order > 2:
            chosen = hopeful(seen[1], grams)
            for c, n in zip(chosen, answers(counted, True, [g[c] for g, c in zip(grams[2:], chosen)])):
                seen.append(np.zeros(len(c)))
                seen[-1][c] = n
        scores = np.log(np.maximum(seen[0], 1)) - log(max(total, 1))
        for n in range(1, order):
            before = np.concatenate([[1.0], seen[n - 1][:-1]])[:len(scores)]
            longer = np.log(np.maximum(seen[n], 1)) - np.log(np.maximum(before, 1))
            scores = np.where(seen[n] >= least, longer, np.where(grams[n] > 0, scores + log(backoff), scores))
        sums = np.diff(np.concatenate([[0.0], np.cumsum(scores)])[np.concatenate([[0], np.cumsum(lengths)])])
        return pa.table({"id": texts["id"], "n_words": lengths, "log_score": sums})

    asked, answer = "part int, block int, long boolean, grams binary, counts binary", "block int, part int, long boolean, counts binary"
    texts = rows.groupBy("block")
    counted = texts.applyInArrow(ask_short, asked).groupBy("part").applyInArrow(count, answer)
    if order > 2:
        longer = texts.cogroup(counted.groupBy("block")).applyInArrow(ask_long, asked)
        counted = counted.unionByName(longer.groupBy("part").applyInArrow(count, answer))
    scored = texts.cogroup(counted.groupBy("block")).applyInArrow(
        score, f"id {df.schema[key].dataType.simpleString()}, n_words long, log_score double")
    return scored.select(F.col("id").alias(key), "n_words", "log_score", (F.col("log_score") / F.expr("nullif(n_words, 0)")).alias("mean_log_score"))
