import numpy as np
import pytest

from fleetscope.llm import passage_dedup


def brute(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = True
            seen.add(data[a:a + 100])
        out[i] = (len(data), bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(np.append(0, gone)) == 1).sum()))
    return out


@pytest.mark.parametrize("tile", [4096, 3])
def test_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(passage_dedup, "TILE", tile)
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("abcdeé"), 4)) for _ in range(300)]
    prose = lambda n: " ".join(random.choice(words, n))
    line, long = prose(22), prose(200)
    rows = [(i, f"{prose(12)} {line} {prose(i % 9)}") for i in range(40)]
    rows += [(50, long), (49, long), (51, long[:400] + "X" + long[400:]), (52, long[77:190]), (53, long[77:176]), (54, "a" * 700), (55, "ab" * 90), (56, "a" * 99),
             (57, None), (58, ""), (59, line + line), (60, long[300:] + long[:350]), (61, "é" * 120)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(5)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in passage_dedup.remove_repeats(df).collect()}
    assert got == brute(rows)
    assert passage_dedup.remove_repeats(df.limit(0)).count() == 0


def test_suffixes_are_sorted():
    random = np.random.default_rng(8)
    block = random.integers(0, 3, 150, dtype=np.uint8)
    data = np.concatenate([block, random.integers(0, 3, 300, dtype=np.uint8), block, np.full(200, 255, np.uint8), block])
    starts = random.permutation(len(data) - 100)
    order, group = passage_dedup.sort_suffixes(data, starts)
    strings = [data[s:s + 100].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()


def test_repeated_rows_count_as_one_text(spark):
    text = "".join(f"{i:03d} " for i in range(90))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, text[:200] + "?" + text[200:]), (3, text[:200] + "?" + text[200:]), (None, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), bytes(r.kept)) for r in passage_dedup.remove_repeats(df).collect())
    whole = brute({(i, t) for i, t in rows if i})
    assert got == sorted((i or 0, whole[i][1] if i else t.encode()) for i, t in rows)


def test_copies_do_not_multiply_comparisons(spark):
    line = "".join(f"{i:03d} " for i in range(60))
    rows = [(i, line.encode()) for i in range(60)] + [(60, (line[:120] + "?" + line[120:]).encode())]
    places = passage_dedup.shared_anchors(spark.createDataFrame(rows, "id long, data binary")).where("not again").collect()
    assert places and {r.n for r in places} == {2}
