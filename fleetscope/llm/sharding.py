"""Deal a corpus to shards of nearly equal size that keep equal texts together, with DataFrame operations only.

Texts lie in the order of their hash, which shuffles them the same way in every run.  The hash range
is cut into ``GROUPS`` equal pieces; a piece is an atomic group, so that equal texts never part, and
the list of group sizes has the same bounded length whatever the corpus holds.  A minimax contiguous
partition of that list gives the shards: binary search finds the smallest capacity with which a greedy
pass fills no more than the wanted number of shards, and the list is cut where that pass opens one.

A text repeated so often that its group exceeds an even share would set the capacity for all.  Such
groups come first in the order, each in a shard of its own, and the others share the remaining shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_BITS = 15
GROUPS = 1 << GROUP_BITS
#: Rows of a group that one task numbers; larger groups are numbered in parts.
PART_ROWS = 4096
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8

# Whether a greedy pass over the groups fills at most ``wanted`` shards of the capacity in the middle of a range.
ENOUGH = """aggregate(groups, named_struct('shards', 1, 'filled', 0L),
    (a, g) -> if(a.filled + g.bytes > (r.low + r.high) div 2, named_struct('shards', a.shards + 1, 'filled', g.bytes),
                 named_struct('shards', a.shards, 'filled', a.filled + g.bytes)), a -> a.shards <= wanted)"""
# The smallest capacity that is enough lies between an even share and an even share plus the largest group.
CAPACITY = f"""aggregate(sequence(1, 63), named_struct('low', greatest(total div wanted, largest), 'high', total div wanted + largest + 1),
    (r, i) -> if(r.low >= r.high, r, if({ENOUGH}, named_struct('low', r.low, 'high', (r.low + r.high) div 2),
                                                   named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high))), r -> r.low)"""
# First group of every shard but the first.  The capacity travels in the running state, so that it is worked out once.
CUTS = f"""aggregate(groups, named_struct('capacity', {CAPACITY}, 'filled', 0L, 'cuts', cast(array() as array<int>)),
    (a, g) -> if(a.filled + g.bytes > a.capacity, named_struct('capacity', a.capacity, 'filled', g.bytes, 'cuts', concat(a.cuts, array(g.text_group))),
                 named_struct('capacity', a.capacity, 'filled', a.filled + g.bytes, 'cuts', a.cuts)), a -> a.cuts)"""


def text_group(text: str = "text") -> Column:
    """The atomic group of a text; a null text goes with the empty one."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - GROUP_BITS).cast("int")


def text_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def partition_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of every group of (text_group, bytes, ...), a table of at most ``GROUPS`` rows."""
    largest_first = Window.orderBy(F.desc("bytes"), "text_group")
    before = F.coalesce(F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("bytes").over(Window.partitionBy()) - before
    ranked = groups.withColumn("_place", F.row_number().over(largest_first) - 1).withColumn("_left", left)
    alone = (F.col("_place") < shards - 1) & (F.col("bytes") * (shards - F.col("_place")) > F.col("_left"))
    marked = ranked.withColumn("_alone", alone).withColumn("wanted", shards - F.count_if("_alone").over(Window.partitionBy()))
    members = F.struct("text_group", "bytes", *[c for c in groups.columns if c not in ("text_group", "bytes")])
    shared = (marked.where(~F.col("_alone")).groupBy("wanted")
              .agg(F.array_sort(F.collect_list(members)).alias("groups"), F.sum("bytes").alias("total"), F.max("bytes").alias("largest"))
              .withColumn("cuts", F.expr(CUTS))
              .select("wanted", "cuts", F.inline("groups")))
    number = shards - F.col("wanted") + F.size(F.filter("cuts", lambda first: first <= F.col("text_group")))
    return (shared.select(*groups.columns, number.cast("int").alias("shard"))
            .unionByName(marked.where("_alone").select(*groups.columns, F.col("_place").cast("int").alias("shard"))))


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 24) -> DataFrame:
    """Shard and place of every row: (key, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 length plus ``ROW_BYTES``; a null text counts as empty.  ``slot``
    numbers a shard's rows from 0 without gaps, in an order that follows from keys and texts alone.
    Repeated rows keep a slot each, and rows without a key are treated like any others.  With fewer
    groups than shards, the last shards stay empty.  The law is always ``bytes``: sizes are balanced,
    so there is no ``grown_shard``, which only laws on keys have.
    """
    rows = (df.select(F.col(key).alias("_key"), text_bytes(text).alias("size"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                      text_group(text).alias("text_group"))
            .groupBy("_key", "size", "text_crc32", "text_group").agg(F.count("*").alias("copies")).checkpoint())
    groups = rows.groupBy("text_group").agg(F.sum(F.col("size") * F.col("copies")).alias("bytes"), F.sum("copies").alias("rows"))
    placed = (rows.join(F.broadcast(partition_groups(groups, shards)), "text_group")
              .withColumn("part", F.pmod(F.xxhash64("_key"), F.ceil(F.col("rows") / PART_ROWS))))
    earlier_parts = Window.partitionBy("shard").orderBy("text_group", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("shard", "text_group", "part").agg(F.sum("copies").alias("_rows"))
             .select("text_group", "part", F.coalesce(F.sum("_rows").over(earlier_parts), F.lit(0)).alias("_first")))
    earlier_rows = Window.partitionBy("text_group", "part").orderBy("text_crc32", "size", "_key").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_before", F.coalesce(F.sum("copies").over(earlier_rows), F.lit(0))).join(parts, ["text_group", "part"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .select(F.col("_key").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_first") + F.col("_before") + F.col("_copy")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def write_shards(df: DataFrame, path: str, text: str = "text", shards: int = 24) -> None:
    """Write the rows of ``df`` with all their columns to a folder for each shard (``shard=0`` and so on)."""
    groups = df.select(text_group(text).alias("text_group"), text_bytes(text).alias("_size")).groupBy("text_group").agg(F.sum("_size").alias("bytes"))
    numbered = partition_groups(groups, shards).select(F.col("text_group").alias("_group"), "shard")
    (df.drop("shard").withColumn("_group", text_group(text)).join(F.broadcast(numbered), "_group").drop("_group")
     .repartitionByRange("shard", F.xxhash64(text)).write.partitionBy("shard").parquet(path))
