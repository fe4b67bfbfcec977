"""Mix the sources of a corpus to target weights, with DataFrame operations only.

Texts of a source are dealt to shards and laid out there in a seeded order, as one line of words cut
into blocks of equal length.  Sainte-Lague apportionment gives each source, and then each of its
shards, a whole number of blocks; a shard's quota is taken from the start of its line, which may be
passed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import WORD

#: Weights that sources get in turn, by name in code point order; documents without a source come last.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``share`` times all words are split by weight.  A source gives at most ``most`` times its own
    words; what is above that is split again among the others.  Both steps have one solution: with
    ``level`` words a unit of weight, a source gives min(level * weight, most * size).  Sources are
    ranked by the level at which they are full, and running sums over them give the level.  The
    windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight)
              .withColumn("full_at", most * F.col("source_size") / F.col("weight")))
    filled = (ranked.withColumn("given", F.coalesce(F.sum(most * F.col("source_size")).over(full_before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0)))
              .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("given")) / F.col("open")))
    # The first source that is not full at its own level sets the level for all from there on.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return filled.withColumn("level", level).select(
        "source", "source_size", F.least(F.coalesce("level", "full_at") * F.col("weight"), most * F.col("source_size")).alias("target"))


def apportion(parties: DataFrame, group: list[str], key: list[str], votes: str, seats: Column, quota: str = "quota") -> DataFrame:
    """Sainte-Lague: give ``seats`` of each group to its rows by the highest quotients votes / (2 s + 1).

    Seats that a row gets for certain are counted by division; only the last few of each, where
    quotients decide, are listed and ranked: about three rows for each party.  Equal quotients go to the smaller key.
    Rows without votes get no seat.
    """
    mine = Window.partitionBy(*group)
    counted = (parties.withColumn("_all", F.sum(votes).over(mine).cast("double")).withColumn("_n", F.count("*").over(mine))
               .withColumn("_seats", seats.cast("double")))
    sure = F.when(F.col("_all") > 0, F.floor(F.col(votes) / F.col("_all") * F.greatest(F.col("_seats") - F.col("_n"), F.lit(0.0)) + 0.499)).otherwise(0)
    sure = F.when(F.col("_seats") > F.col("_n"), sure).otherwise(0).cast("long")
    rest = counted.withColumn("_sure", sure).withColumn("_rest", F.col("_seats") - F.sum("_sure").over(mine))
    more = F.ceil(F.col(votes) / F.col("_all") * (F.col("_rest") + F.col("_n"))).cast("long") + 1
    listed = (rest.where((F.col(votes) > 0) & (F.col("_rest") > 0))
              .select(*group, *key, "_rest", votes, F.explode(F.sequence(F.col("_sure"), F.col("_sure") + more)).alias("_seat"))
              .withColumn("_rank", F.row_number().over(mine.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), *key)))
              .where("_rank <= _rest").groupBy(*group, *key).agg(F.count("*").alias("_won")))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group + key]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return (rest.alias("a").join(listed.alias("b"), condition, "left")
            .select(*[f"a.{c}" for c in parties.columns], (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias(quota)))


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", share: float = 1.5,
        most: int = 2, block: int = 16, shard_words: int = 1 << 20, most_shards: int = 1024, seed: int = 11) -> DataFrame:
    """Words that the mix takes of every document: (key, size, source_size, target, taken).

    A document's ``size`` is its number of words, 0 for a null text.  ``taken`` counts repeats and is
    at most ``most`` times ``size``.  A source is spread over a shard for each ``shard_words`` words,
    up to ``most_shards``, so that a large one is handled by many tasks; a shard's words differ from
    its quota by less than a ``block``.  The same ``seed`` gives the same mix.
    """
    sizes = df.select(F.col(key), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                      F.xxhash64(F.col(text)).alias("text_hash")).checkpoint()
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    targets = apportion(source_targets(sizes, share, most), [], ["source"], "target", blocks, "source_quota")
    shards = F.least(F.lit(most_shards), F.ceil(F.col("source_size") / shard_words) + 1)
    known = sizes.alias("d").join(F.broadcast(targets.alias("t")) if _few(sizes) else targets.alias("t"),
                                  F.col("d.source").eqNullSafe(F.col("t.source"))).select("d.*", "source_size", "target", "source_quota")
    dealt = known.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), shards))
    lines = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"))
    quotas = apportion(lines, ["source"], ["shard"], "words", F.col("source_quota"))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col(key)), key, "size", "text_hash")
    placed = dealt.withColumn("stop", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("stop") - F.col("size")
    take = F.lit(0).cast("long")
    for lap in range(most):
        left = F.col("quota") * block - lap * F.col("words")
        take = take + F.greatest(F.lit(0), F.least("size", left - start))
    return (placed.alias("p").join(quotas.select("source", "shard", "words", "quota").alias("q"),
                                   F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard")))
            .select(key, "size", "source_size", "target", take.cast("long").alias("taken")))


def _few(sizes: DataFrame, most: int = 100_000) -> bool:
    """Whether there are so few sources that a row for each can be sent to every task."""
    return sizes.agg(F.approx_count_distinct("source")).first()[0] < most


def mixed_documents(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, whole, with all their columns.

    A document appears once for each time that most of its words are taken; ``options`` as in ``mix``.
    Documents without words are left out, and rows that share a key appear equally often.
    """
    taken = (mix(df, key, text, source, **options).groupBy(F.col(key).alias("_key"))
             .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_times")))
    names = df.columns
    return (df.join(taken.where("_times > 0"), F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*names))
