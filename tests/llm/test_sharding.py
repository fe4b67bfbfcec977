from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import sharding

TEXT = "doc_id long, text string, shard string"


def smallest_capacity(sizes, shards):
    """Try every capacity from the largest size on."""
    capacity = max(sizes)
    while True:
        used, filled = 1, 0
        for s in sizes:
            used, filled = (used + 1, s) if filled + s > capacity else (used, filled + s)
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("sizes, shards", [([5, 9, 2, 7, 7, 1, 3, 8, 4, 4], 3), ([3] * 40, 7), ([1, 2], 4), ([6], 1)])
def test_largest_shard_is_as_small_as_order_allows(spark, sizes, shards):
    groups = spark.createDataFrame(list(enumerate(sizes)), "text_group int, bytes long")
    got = defaultdict(list)
    for r in sharding.partition_groups(groups, shards).orderBy("text_group").collect():
        got[r.shard].append(r.bytes)
    assert max(got) < shards and sum(map(sum, got.values())) == sum(sizes)
    if max(sizes) * shards <= sum(sizes):
        assert max(map(sum, got.values())) == smallest_capacity(sizes, shards)
        assert [s for shard in sorted(got) for s in got[shard]] == sizes


def test_hot_group_leaves_the_others_balanced(spark):
    groups = spark.createDataFrame([(i, 5000 if i == 40 else 10) for i in range(90)], "text_group int, bytes long")
    got = {r.shard: r.bytes for r in sharding.partition_groups(groups, 6).groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    assert got == {0: 5000, 1: 180, 2: 180, 3: 180, 4: 180, 5: 170}


def test_shards_keep_equal_texts_and_number_their_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    rows = ([(i, f"text {i} " + "é" * (i % 50), "x") for i in range(3000)] + [(5000 + i, "the same words", None) for i in range(400)]
            + [(1, "text 1 é", "x"), (None, None, None), (None, "", None), (None, None, None)])
    df = spark.createDataFrame(rows, TEXT)
    out = sharding.assign_shards(df, shards=8).collect()
    assert len(out) == len(rows)
    by_text, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    texts = {i: t for i, t, _ in rows}
    for r in out:
        text = texts[r.doc_id] or ""
        assert r["size"] == len(text.encode()) + 8 and r.text_crc32 == crc32(text.encode())
        by_text[text].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(sizes.values()) < 1.15 * sum(sizes.values()) / 8
    assert sorted(out, key=str) == sorted(sharding.assign_shards(df.repartition(5), shards=8).collect(), key=str)


def test_empty_table_and_files(spark, scratch):
    df = spark.createDataFrame([(i, f"t{i % 7}", "old") for i in range(40)], TEXT)
    assert sharding.assign_shards(df.limit(0)).count() == 0
    sharding.write_shards(df, f"{scratch}/shards", shards=3)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.doc_id for r in back.collect()) == list(range(40))
    assert back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
