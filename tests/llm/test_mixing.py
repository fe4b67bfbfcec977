from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import mixing


def target_by_rounds(sizes, share=Fraction(3, 2)):
    """Split by weight again and again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        unit = left / max(1, sum(w for s, w in weight.items() if s not in full))
        over = [s for s in order if s not in full and unit * weight[s] > 2 * sizes[s]]
        if not over:
            return {s: float(full.get(s, unit * weight[s])) for s in order}
        for s in over:
            full[s] = Fraction(2 * sizes[s])
            left -= full[s]


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 50, "c": 60, None: 400}, {"é": 10, "z": 500, "Z": 0, "b": 3000, "c": 1}, {"a": 7}])
def test_targets_match_repeated_sharing(spark, sizes):
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(target_by_rounds(sizes))


def highest_quotients(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = min((p for p in votes if votes[p]), key=lambda p: (-Fraction(votes[p], 2 * won[p] + 1), p))
        won[best] += 1
    return won


@pytest.mark.parametrize("seats", [0, 1, 5, 40, 333])
def test_apportionment_matches_seat_by_seat_allocation(spark, seats):
    votes = {i: v for i, v in enumerate([1000, 37, 37, 0, 5, 612, 1, 1, 250, 250])}
    df = spark.createDataFrame([("g", i, v) for i, v in votes.items()], "g string, i long, v long")
    got = {r.i: r.quota for r in mixing.apportion(df, ["g"], ["i"], "v", F.lit(seats)).collect()}
    assert got == highest_quotients(votes, seats)


def test_mix_comes_near_targets_and_repeats(spark):
    rows = [(i, "word " * (i * 37 % 90), ["hot", "hot", "b", "c", None][i % 5], 1) for i in range(400)] + [(900, None, "b", 1), (901, "", "empty", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix(df, shard_words=2000).collect()
    assert len(out) == len(rows) and out and sorted(out) == sorted(mixing.mix(df.repartition(7), shard_words=2000).collect())
    taken, target = {}, {}
    for r in out:
        source = next(s for i, _, s, _ in rows if i == r.doc_id)
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source], target[source] = taken.get(source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 16 * 10 for s in taken)
    assert mixing.mix(df.limit(0)).count() == 0


def test_sources_share_all_blocks_by_highest_quotients(spark):
    words = {"a": 500, "b": 200, "c": 356}
    rows = [(f"{s}{i}", "one two three four", s) for s, n in words.items() for i in range(n // 4)]
    taken = dict.fromkeys(words, 0)
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect():
        taken[r.doc_id[0]] += r.taken
    assert taken == {s: 16 * n for s, n in highest_quotients({"a": 792, "b": 264, "c": 528}, 99).items()}


def test_mixed_documents_keep_columns(spark):
    df = spark.createDataFrame([(i, "a b c d " * 20, "x" if i < 9 else "y", i) for i in range(30)], "doc_id long, text string, source string, extra int")
    out = mixing.mixed_documents(df)
    assert out.columns == df.columns and 38 <= out.count() <= 52


def test_mixed_documents_with_repeated_rows_null_keys_and_no_words(spark):
    rows = [(i, "a b c d " * 20, "x") for i in range(10)] * 2 + [(None, "e f " * 40, "x"), (20, "", "x"), (21, None, "x")]
    out = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    times = {i: sum(r.doc_id == i for r in out) for i in range(22)}
    assert all(2 <= times[i] <= 4 and times[i] % 2 == 0 for i in range(10)) and times[20] == times[21] == 0
    assert 1 <= sum(r.doc_id is None for r in out) <= 2


def test_reruns_agree_on_rows_without_key(spark):
    df = spark.createDataFrame([(None, f"word{i} " * (i % 23 + 1), "s") for i in range(300)], "doc_id long, text string, source string")
    first, *others = [sorted(map(str, mixing.mix(df.repartition(n), share=0.7).collect())) for n in (1, 3, 8)]
    assert all(first == other for other in others)
