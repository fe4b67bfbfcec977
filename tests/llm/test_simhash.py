import numpy as np

from fleetscope.llm import simhash
from fleetscope.llm.components import connected_components


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def clustered_prints(count, seed=5):
    random = np.random.default_rng(seed)
    prints = random.integers(0, 1 << 63, count // 3, dtype=np.uint64) * np.uint64(2)
    near = [prints, prints ^ (np.uint64(1) << random.integers(0, 64, len(prints)).astype(np.uint64))]
    near.append(near[1] ^ (np.uint64(1) << random.integers(0, 64, len(prints)).astype(np.uint64)))
    return np.unique(np.concatenate([*near, np.arange(40, dtype=np.uint64)]))


def brute_pairs(prints, reach):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= reach
    return {tuple(sorted((int(prints[i]), int(prints[j])))) for i, j in zip(*np.nonzero(near)) if i < j}


def test_every_close_pair_is_found_once(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    monkeypatch.setattr(simhash, "GROUP", 16)
    prints = clustered_prints(1500)
    df = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    got = [tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in simhash.near_prints(df, 2).collect()]
    assert set(got) == brute_pairs(prints, 2) and len(got) == len(set(got))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (202, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups_of(real, {x for link in real for x in link})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long.upper()), (9, long + " more"), (1, None), (2, ""), (4, " \t\n"), (7, "one two"), (8, "ONE\ttwo"), (6, "other words here")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, fingerprint int, head string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert {k: r.component_id for k, r in got.items()} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 4: 1, 7: 7, 8: 7, 6: 6}
    assert got[1].fingerprint == 0
    assert {r.doc_id for r in simhash.one_of_each(df).collect()} == {1, 3, 6, 7}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_hashed_shingles():
    import xxhash
    words = "a b c d e f".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint("A b\vC d\x0ce F", 3) == expected


def test_repeated_rows_leave_one(spark):
    rows = [(3, "one two three four"), (3, "one two three four"), (4, "one two three four"), (5, "something else is here"), (None, "no key at all here")]
    df = spark.createDataFrame([("x", t, i) for i, t in rows], "extra string, text string, doc_id long")
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns and sorted(r.text for r in kept.collect()) == ["no key at all here", "one two three four", "something else is here"]


def test_one_row_stays_of_each_group_without_keys(spark):
    rows = [(None, "alone and without a key"), (None, "Alone and without a key"), (None, "another text that has none"), (None, "this one has a twin"), (7, "this one has a twin"), (None, None), (None, " ")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "Alone and without a key"), (0, "another text that has none"), (7, "this one has a twin")]
