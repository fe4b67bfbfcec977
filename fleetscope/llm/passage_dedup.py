"""Remove passages that occur earlier in the corpus, by sorting suffixes.

Equal strings of ``LENGTH`` bytes share the same lowest-ranked short string, their anchor, so only
places with equal anchors can repeat each other.  Where also everything around the anchor is equal,
the later place is a repeat as a whole.  For the rest, all suffixes that start near the anchors are
sorted: a multikey quicksort orders them by their first bytes, and blind tries order the groups that
still agree.  Equal neighbours are repeats, and all but the earliest are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import slices

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 100, 32
#: Depth to which the quicksort orders suffixes before tries take over.
SHALLOW = 16
#: Places around one anchor string that a task compares at once.
TILE = 4096
_STEP, _STEP_BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


_BYTE_SIZES = np.array([1 << 8 * i for i in range(1, 8)], dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def running(x: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = choose(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie one after the other in ``data``: (text, place, left, right, anchor hash, surroundings hash).

    ``left`` and ``right`` bytes around the place belong to strings of ``LENGTH`` with this anchor.
    """
    n, reach = len(data), LENGTH - ANCHOR
    if n < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _STEP, dtype=np.uint64)]))
    letters = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters[data] * powers[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _STEP_BACK, dtype=np.uint64)]))
    short = scrambled((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:n - ANCHOR + 1])
    lowest = running(short, reach + 1, np.minimum)  # by start of each string
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    lowest[owner[:len(lowest)] != owner[LENGTH - 1:]] = 0
    around = np.concatenate([np.zeros(reach, np.uint64), lowest, np.zeros(reach, np.uint64)])
    place = np.flatnonzero((running(around, reach + 1, np.maximum) == short) & (short > 0))
    text = owner[place]
    left, right = np.minimum(place - starts[text], reach), np.minimum(ends[text] - place, LENGTH)
    whole = scrambled((sums[place + right] - sums[place - left]) * back[place - left]) + (left * 256 + right).astype(np.uint64)
    return text, place - starts[text], left, right, short[place].view(np.int64), whole.view(np.int64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order ``starts`` by the ``length`` bytes from there on; also a number for each distinct string."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word = lambda at: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[at]).view(">u8").ravel().astype(np.uint64)
    order = np.arange(len(starts))
    group = np.zeros(len(starts), dtype=np.int64)  # by place in the order; the place of the group's first suffix

    def split(todo: np.ndarray, keys: tuple[np.ndarray, ...]) -> np.ndarray:
        """Order the places ``todo`` by group and ``keys`` and part groups where a key changes; returns the new order."""
        by = np.lexsort((*reversed(keys), group[todo]))
        order[todo] = order[todo[by]]
        new = np.ones(len(todo), dtype=bool)
        new[1:] = group[todo[1:]] != group[todo[:-1]]
        for key in keys:
            new[1:] |= key[by[1:]] != key[by[:-1]]
        group[todo] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]
        return by

    def crowded(todo: np.ndarray) -> np.ndarray:
        return todo[np.bincount(group[todo], minlength=len(group))[group[todo]] > 1]

    todo = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        split(todo, (word(starts[order[todo]] + depth),))
        todo = crowded(todo)
    # A blind trie hangs every suffix on the path of its group's first one, at the depth and by the byte where they part.
    while len(todo):
        own, first = starts[order[todo]], starts[order[group[todo]]]
        common = np.full(len(todo), length)
        alike = np.arange(len(todo))
        for depth in range(SHALLOW, length, 8):
            differs = word(own[alike] + depth) ^ word(first[alike] + depth)
            parted = differs != 0
            same_bytes = 7 - np.searchsorted(_BYTE_SIZES, differs[parted], side="right")
            common[alike[parted]] = np.minimum(depth + same_bytes, length)
            alike = alike[~parted]
        inside = np.minimum(common, length - 1)
        byte = padded[own + inside].astype(np.int64)
        side = np.where(common == length, 0, np.sign(byte - padded[first + inside]))
        by = split(todo, (side, -side * common, np.where(side == 0, 0, byte)))
        todo = crowded(todo[side[by] != 0])
    return order, group


def repeats(table: pa.Table) -> np.ndarray:
    """Repeated spans (row, start, stop) among the surroundings of anchors in ``table``.

    A string counts as repeated if an equal one starts earlier, in a smaller id or before it in the same text."""
    around = table["around"].combine_chunks()
    sizes = pc.binary_length(around).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(around.to_pylist()), dtype=np.uint8)
    strings = np.maximum(sizes - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(sizes)), strings)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    order, group = sort_suffixes(data, (np.cumsum(sizes) - sizes)[row] + inner)
    row, inner = row[order], inner[order]
    text, place = table["id_rank"].to_numpy()[row], table["start"].to_numpy()[row] + inner
    by = np.lexsort((place, text, group))
    same = np.zeros(len(by), dtype=bool)
    same[1:] = group[by[1:]] == group[by[:-1]]
    earliest = by[np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))]
    late = by[same & ((text[by] != text[earliest]) | (place[by] != place[earliest]))]
    if not len(late):
        return np.zeros((0, 3), dtype=np.int64)
    late = late[np.argsort(row[late], kind="stable")]
    cuts = np.flatnonzero(np.diff(row[late], prepend=-1))
    return np.stack([row[late][cuts], np.minimum.reduceat(place[late], cuts), np.maximum.reduceat(place[late], cuts) + LENGTH], axis=1)


def whole_tiles(batches, most_bytes: int = 1 << 20):
    """Tables that end where a tile ends, of about ``most_bytes`` of surroundings."""
    waiting, size = [], 0
    for whole in batches:
        for batch in slices(whole, "around", most_bytes):
            waiting.append(batch)
            size += batch["around"].nbytes
            if size >= most_bytes:
                table = pa.Table.from_batches(waiting)
                tile = table["tile"].to_numpy()
                end = int(np.append(-1, np.flatnonzero(tile != tile[-1]))[-1]) + 1
                if end:
                    yield table.slice(0, end)
                waiting = table.slice(end).combine_chunks().to_batches()
                size = sum(b["around"].nbytes for b in waiting) if end else 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def shared_anchors(texts: DataFrame) -> DataFrame:
    """Places in ``texts`` (id, data) whose anchor also stands elsewhere, and if all around them stands earlier (``again``).

    ``n`` counts the anchor's other places, which are those to compare.
    """
    def find(batches):
        for whole in batches:
            for batch in slices(whole, "data"):
                rows = batch["data"].to_pylist()
                ends = np.cumsum([len(x) for x in rows])
                starts = ends - [len(x) for x in rows]
                which, place, left, right, anchor, around = anchors(np.frombuffer(b"".join(rows), dtype=np.uint8), starts, ends)
                yield pa.RecordBatch.from_arrays([pa.array(batch["id"].to_numpy()[which]), pa.array(place << 16 | left << 8 | right),
                                                  pa.array(anchor), pa.array(around)], names=["id", "at", "anchor", "whole"])

    same_anchor = Window.partitionBy("anchor")
    in_order = same_anchor.orderBy("whole", "id", "at")
    before = lambda column: F.lag(column).over(in_order) == F.col(column)
    return (texts.where("id is not null").mapInArrow(find, "id long, at long, anchor long, whole long")
            .withColumn("again", F.coalesce(before("whole") & ~(before("id") & before("at")), F.lit(False)))
            .withColumn("mixed", F.min("whole").over(same_anchor) != F.max("whole").over(same_anchor))
            .withColumn("n", F.count_if(~F.col("again")).over(same_anchor))
            .where("again or mixed")
            .select("id", "anchor", "again", "n", F.shiftright("at", 16).alias("place"), F.expr("at >> 8 & 255").alias("left"), F.expr("at & 255").alias("right"))
             .checkpoint())


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text, (key, n_bytes, removed, kept): removed byte spans as (start, stop) and the bytes that are left.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a text with a
    smaller key, or before it in the same one.  All strings are judged on the input, and none spans
    two texts.  Null texts count as empty.  Keys are whole numbers; rows with the same key must have
    the same text and count as one.  Texts without a key stay whole, and nothing is a repeat of them.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))
    judged = shared_anchors(texts)

    def surroundings(batches):
        for whole in batches:
            for batch in slices(whole, "data"):
                out = [(i, m["anchor"], m["n"], m["place"] - m["left"], data[m["place"] - m["left"]:m["place"] + m["right"]])
                       for i, data, found in zip(*(batch[c].to_pylist() for c in ("id", "data", "found"))) for m in found or ()]
                columns = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["id_rank", "anchor", "n", "start", "around"])

    unsure = judged.where("not again").groupBy("id").agg(F.collect_list(F.struct("anchor", "n", "place", "left", "right")).alias("found"))
    # Both joins deal out all texts by id, so that Spark shuffles them once and uses that exchange twice.
    parts = F.ceil(F.col("n") / TILE).cast("int")
    tiles = (texts.join(unsure, "id", "left").mapInArrow(surroundings, "id_rank long, anchor long, n long, start long, around binary")
             .withColumn("part", F.pmod(F.xxhash64("id_rank", "start"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("id_rank", "start", "around", F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
             .repartition("tile").sortWithinPartitions("tile"))

    def compare(batches):
        for table in whole_tiles(batches):
            found = repeats(table)
            yield pa.RecordBatch.from_arrays([pa.array(table["id_rank"].to_numpy()[found[:, 0]]), pa.array(found[:, 1].copy()), pa.array(found[:, 2].copy())],
                                             names=["id", "start", "stop"])

    spans = (judged.where("again").select("id", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("stop"))
             .unionByName(tiles.mapInArrow(compare, "id long, start long, stop long"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "data"):
                removed, kept = [], []
                for data, found in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
                    merged, rest, at = [], [], 0
                    for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                        if merged and start <= merged[-1]["stop"]:
                            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                        else:
                            merged.append({"start": start, "stop": stop})
                    for span in merged:
                        rest.append(data[at:span["start"]])
                        at = span["stop"]
                    removed.append(merged)
                    kept.append(b"".join([*rest, data[at:]]))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(x) for x in batch["data"].to_pylist()], pa.int64()),
                                                  pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                                                 names=[key, "n_bytes", "removed", "kept"])

    return texts.join(spans, "id", "left").mapInArrow(cut, f"{key} long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
