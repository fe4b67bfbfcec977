"""Trie of the turns that conversations share, with what training on each shared part once would save.

Conversations are sorted by their turns, so that those with a common beginning lie side by side.  The
lengths of the beginnings that neighbours share go into a sparse table of range minima; from every such
beginning, binary searches to the left and to the right find how far it reaches, which gives the members
of its node.  Only hashes of turns travel, never texts.

Sorted runs are handled an Arrow batch at a time.  A node whose members lie in several runs gets its
parts from each and is put together by its id, a hash of all turns from the root.  Conversations are cut
into pieces of ``PIECE`` turns, so that neither a very long nor a very frequent one weighs on a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a piece of a conversation.
PIECE = 64
#: Turn numbers that one task puts in order together.
TURNS_AT_ONCE = 1024
#: Conversation ids whose text is joined before they are sent on to be hashed.
IDS_AT_ONCE = 4096

ID = ["id_a", "id_b"]
ORDER = ["piece", "start_a", "start_b", "path", "conv_id"]


def with_places(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", ties: tuple[str, ...] = (), name: str = "place") -> DataFrame:
    """Number the rows of each conversation from 1 by turn, null first; equal turns go by the ``ties`` columns.

    A long conversation is numbered by many tasks: in blocks of turn numbers, each from where the one before ends.
    """
    blocked = turns.withColumn("_block", F.coalesce(F.floor(F.col(turn) / TURNS_AT_ONCE), F.lit(-(1 << 60))))
    earlier = Window.partitionBy(conv_id).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy(conv_id, "_block").agg(F.count("*").alias("_rows"))
              .select(conv_id, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(conv_id, "_block").orderBy(F.col(turn).asc_nulls_first(), *ties)
    return (blocked.withColumn("_row", F.row_number().over(within)).join(starts, [conv_id, "_block"])
            .withColumn(name, F.col("_before") + F.col("_row")).drop("_block", "_before", "_row"))


def conversation_pieces(turns: DataFrame, conversations: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, piece, path, start_a, start_b, sum_a, sum_b): the turns of each piece, hashed with their depth.

    ``start`` is the id of the node that the piece hangs on, all hashes before it combined.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    hashed = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", F.xxhash64(*said).alias("_a"), F.xxhash64(F.lit("second"), *said).alias("_b"),
                                                              F.char_length(said[1]).cast("long").alias("chars"))
    placed = with_places(hashed, ties=("_a", "_b")).select(
        "conv_id", F.floor((F.col("place") - 1) / PIECE).alias("piece"),
        F.struct("place", F.xxhash64("place", "_a").alias("a"), F.xxhash64("place", "_b").alias("b"), "chars").alias("step"))
    # a conversation without turns has one piece without steps
    everyone = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("piece"), F.lit(None).cast(placed.schema["step"].dataType).alias("step"))
    pieces = placed.unionByName(everyone).groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list("step")).alias("path"),
        *[F.coalesce(F.bit_xor(f"step.{c}"), F.lit(0)).alias(f"sum_{c}") for c in "ab"])
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select("*", *[F.coalesce(F.bit_xor(f"sum_{c}").over(earlier), F.lit(0)).alias(f"start_{c}") for c in "ab"])


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry k holds the minimum of every run of 2**k values."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        half = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, last row and length of every beginning that sorted neighbours share.

    ``shared[i]`` is the length that rows i and i + 1 have in common.
    """
    table = range_minima(shared)
    at = np.flatnonzero(shared > 0)
    want = shared[at]
    first, last = at.copy(), at.copy()
    for k in range(len(table) - 1, -1, -1):
        width, minima = 1 << k, table[k]
        start = first - width
        first = np.where((start >= 0) & (minima[np.maximum(start, 0)] >= want), start, first)
        fits = last + width <= len(shared)
        last = np.where(fits & (minima[np.where(fits, last, 0)] >= want), last + width, last)
    _, once = np.unique(first * (len(shared) + 1) + last, return_index=True)
    return first[once], last[once], want[once]


def nodes_of(shared: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, last row and level of every distinct beginning of sorted rows with these lengths."""
    first, last, length = extents(shared) if len(shared) else (np.zeros(0, int),) * 3
    rows = np.arange(len(lengths))
    first, last, length = np.concatenate([first, rows]), np.concatenate([last, rows]), np.concatenate([length, lengths])
    # levels that the row before or after has too belong to a wider node
    edges = np.concatenate([[0], shared, [0]])
    outside = np.maximum(edges[first], edges[last + 1])
    many = np.maximum(length - outside, 0)
    node = np.repeat(np.arange(len(first)), many)
    level = np.arange(len(node)) - np.repeat(np.cumsum(many) - many, many) + outside[node]
    return first[node], last[node], level


class SortedRun:
    """A batch of sorted pieces as matrices of a row for each piece and a column for each level, the node it hangs on first."""

    def __init__(self, batch: pa.RecordBatch):
        column = lambda name: batch[name].to_numpy(zero_copy_only=False)
        steps = batch["path"].flatten()
        self.count = pc.list_value_length(batch["path"]).to_numpy(zero_copy_only=False).astype(np.int64)
        self.row = np.repeat(np.arange(batch.num_rows), self.count)
        self.column = np.arange(len(self.row)) - np.repeat(np.cumsum(self.count) - self.count, self.count) + 1
        self.shape = (batch.num_rows, int(self.count.max(initial=0)) + 1)
        self.piece, self.conv_id = column("piece"), column("conv_id")
        self.chars = self.matrix(steps.field("chars").to_numpy())
        self.ids = []
        for c in "ab":
            ids = self.matrix(steps.field(c).to_numpy())
            ids[:, 0] = column(f"start_{c}")
            self.ids.append(np.bitwise_xor.accumulate(ids, axis=1))
        inside = np.arange(self.shape[1]) <= self.count[:, None]
        same = inside[1:] & inside[:-1] & (self.piece[1:] == self.piece[:-1])[:, None]
        for ids in self.ids:
            same &= ids[1:] == ids[:-1]
        self.first, self.last, self.level = nodes_of(same.sum(axis=1), self.count + 1)
        # the node that a later piece hangs on belongs to the piece before
        own = (self.level > 0) | (self.piece[self.first] == 0)
        self.first, self.last, self.level = self.first[own], self.last[own], self.level[own]

    def matrix(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(self.shape, np.int64)
        out[self.row, self.column] = values
        return out

    def node_ids(self, level: np.ndarray) -> list[np.ndarray]:
        return [ids[self.first, level] for ids in self.ids]

    def smallest_member(self) -> np.ndarray:
        table = range_minima(self.conv_id)
        size = self.last - self.first + 1
        k = np.frexp(size)[1] - 1
        out = np.empty(len(size), np.int64)
        for power in np.unique(k):
            at = k == power
            out[at] = np.minimum(table[power][self.first[at]], table[power][self.last[at] + 1 - (1 << power)])
        return out


NODE_SCHEMA = "id_a long, id_b long, depth long, parent_a long, parent_b long, conv_id long, n_convs long, chars long"
SUM_SCHEMA = "id_a long, id_b long, n_leaves long, saved_tokens long"


def _run_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        run = SortedRun(batch)
        above = np.maximum(run.level - 1, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*run.node_ids(run.level), run.piece[run.first] * PIECE + run.level, *run.node_ids(above), run.smallest_member(),
                                   run.last - run.first + 1, run.chars[run.first, run.level])],
            names=["id_a", "id_b", "depth", "parent_a", "parent_b", "conv_id", "n_convs", "chars"])


def _run_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        run = SortedRun(batch)
        sums = []
        listed = batch["own"]
        row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False))
        entries = listed.flatten()
        level = entries.field("depth").to_numpy() - run.piece[row] * PIECE
        for c in ("leaf", "saved"):
            own = np.zeros(run.shape, np.int64)
            own[row, level] = entries.field(c).to_numpy()
            # from each level down, later pieces included, then over all rows up to each
            down = own[:, ::-1].cumsum(axis=1)[:, ::-1] + batch[f"later_{c}"].to_numpy(zero_copy_only=False)[:, None]
            upto = np.concatenate([np.zeros((1, run.shape[1]), np.int64), down.cumsum(axis=0)])
            sums.append(upto[run.last + 1, run.level] - upto[run.first, run.level])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*run.node_ids(run.level), *sums)], names=["id_a", "id_b", "n_leaves", "saved_tokens"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined id texts, which come in order; only the state of one hash is held."""
    node, state = None, None
    out = lambda: pa.RecordBatch.from_pydict({"id_a": [node[0]], "id_b": [node[1]], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for a, b, ids in zip(*[batch[c].to_pylist() for c in ("id_a", "id_b", "ids")], strict=True):
            if (a, b) != node:
                if node is not None:
                    yield out()
                node, state = (a, b), hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
    if node is not None:
        yield out()


def _end_hashes(pieces: DataFrame) -> DataFrame:
    ends = pieces.groupBy("conv_id").agg(*[F.bit_xor(f"sum_{c}").alias(f"id_{c}") for c in "ab"])
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = ends.groupBy(*ID, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(joined.alias("ids"))
    return texts.repartition(*ID).sortWithinPartitions(*ID, "range").drop("range").mapInArrow(_hash_ids, "id_a long, id_b long, ends_sha256 string")


def _subtree_sums(pieces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved code points below every node, itself included.

    A node's own amounts are noted in the conversation that names it, and members' notes are added up.
    """
    piece = F.greatest(F.floor((F.col("depth") - 1) / PIECE), F.lit(0))
    own = (nodes.groupBy("conv_id", piece.alias("piece"))
           .agg(F.collect_list(F.struct("depth", "leaf", "saved")).alias("own"), F.sum("leaf").alias("_leaf"), F.sum("saved").alias("_saved")))
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    noted = pieces.join(own, ["conv_id", "piece"], "left").select(
        *ORDER, "own", *[F.coalesce(F.sum(f"_{c}").over(later), F.lit(0)).alias(f"later_{c}") for c in ("leaf", "saved")])
    return noted.sort(*ORDER).mapInArrow(_run_sums, SUM_SCHEMA).groupBy(*ID).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has (conv_id, turn, role, text), ``conversations`` the conv_id of every conversation, for
    those without turns.  Turns are ordered by number, null first, and equal numbers by a hash of role
    and text; a null role or text counts as empty, repeated rows are turns of their own, and rows
    without conv_id are left out.  Columns: conv_id (the smallest member names a node), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves and saved_tokens of the subtree
    (code points of last turns, for each member but one), and ends_sha256 of the conversations that
    end at the node.
    """
    conversations = turns if conversations is None else conversations
    pieces = conversation_pieces(turns, conversations.select("conv_id").distinct()).checkpoint()
    parts = pieces.select(*ORDER).sort(*ORDER).mapInArrow(_run_nodes, NODE_SCHEMA)
    nodes = parts.groupBy(*ID, "depth").agg(F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"),
                                            F.sum("n_convs").alias("n_convs"), F.min("chars").alias("chars")).checkpoint()
    below = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("id_a"), F.col("parent_b").alias("id_b")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(below, ID, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    sums = _subtree_sums(pieces, counted.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    parents = nodes.select(F.col("id_a").alias("parent_a"), F.col("id_b").alias("parent_b"), F.col("conv_id").alias("_parent"))
    found = counted.join(sums, ID).join(_end_hashes(pieces), ID, "left").join(parents, ["parent_a", "parent_b"], "left")
    return found.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("_parent")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
