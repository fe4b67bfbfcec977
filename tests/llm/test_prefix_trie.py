import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from fleetscope.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie_by_loops(paths):
    """Every beginning of every conversation in a dictionary."""
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        ends = ",".join(str(c) for c in sorted(ids) if len(paths[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return out


def made_up_chats(n, rnd, turns):
    """Chat turns made up for the test: few different ones, so that many conversations begin alike."""
    words = ["hi", "hello", "", "é日本", "why?"]
    return {c: [(("user", "bot")[d % 2], rnd.choice(words[:2 + d % 4])) for d in range(rnd.randint(0, turns))] for c in rnd.sample(range(-50, 10 * n), n)}


def test_extents_match_a_scan():
    rnd = np.random.default_rng(3)
    for size in (1, 2, 7, 64, 200):
        shared = rnd.integers(0, 5, size)
        expected = set()
        for i in np.flatnonzero(shared):
            a, b = i, i
            while a and shared[a - 1] >= shared[i]:
                a -= 1
            while b < size and shared[b] >= shared[i]:
                b += 1
            expected.add((a, b, shared[i]))
        assert set(zip(*prefix_trie.extents(shared))) == expected


@pytest.mark.parametrize("batch, piece", [(10_000, 64), (7, 3)])
def test_trie_matches_dictionary(spark, monkeypatch, batch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    chats = made_up_chats(120, random.Random(8), 12)
    chats |= {2000 + i: chats[max(chats, key=lambda c: len(chats[c]))] for i in range(40)}
    rows = [(c, 3 * d if d else None, role, text or None, "x") for c, path in chats.items() for d, (role, text) in enumerate(path)]
    rows.append((None, 1, "user", "hi", None))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    try:
        got = [tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = trie_by_loops(chats)
    assert len(got) == len(set(got)) and set(got) == expected


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, None, None, None), (1, 0, None, None, None), (2, 0, "", "", None)]
    df = spark.createDataFrame(rows, TURNS)
    assert {tuple(r) for r in prefix_trie.prefix_trie(df).collect()} == trie_by_loops({1: [("", ""), ("", "")], 2: [("", "")]})
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
