from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import topk


def brute(rows, k=5):
    usable = {i: [floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 300)
    monkeypatch.setattr(topk, "QUERIES", 7)
    random = np.random.default_rng(1)
    common = random.normal(size=12).tolist()
    rows = [(i, common if i % 3 == 0 else random.normal(size=12).tolist()) for i in range(900)]
    rows += [(1000, None), (1050, [None] * 12), (1100, [float("nan")] * 12), (1150, [float("inf")] * 12), (1200, [0.0] * 12), (1250, [1.0, -2.0]), (1251, [1.0, 1.0]), (1300, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, F.col("vec_id") % 50 == 0).collect())
    assert got == brute(rows)
    assert topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_stops_before_it_has_seen_every_row():
    random = np.random.default_rng(2)
    values = random.exponential(size=(5000, 3)).round(3) * 100
    order = np.argsort(-values, axis=0, kind="stable").T.copy()

    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, at):
            got = super().__getitem__(at)
            if isinstance(at, np.ndarray):
                Counted.rows += len(at)
            return got
    keys, scores = topk.best_of_block(np.array([1.0, 2.0, 0.5]), -1, np.arange(5000), values.view(Counted), order, 5)
    direct = values @ [1.0, 2.0, 0.5]
    assert np.allclose(np.sort(direct)[::-1][:5], scores) and Counted.rows < 2500


def test_repeated_rows_and_rows_without_key(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    schema = "vec_id long, embedding array<double>"
    want = sorted(topk.top_k(spark.createDataFrame(rows, schema), F.col("vec_id") % 4 == 0).collect())
    assert sorted(topk.top_k(spark.createDataFrame(rows * 2 + [(None, [9.0, 9.0])], schema), F.col("vec_id") % 4 == 0).collect()) == want
    assert len(want) == 10


def test_large_components_take_part(spark):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=3).tolist()) for i in range(100)] + [(200, [2.0 ** 20, 0.0, 1.5]), (201, [-(2.0 ** 21), 3.25, 0.0]), (250, [2.0 ** 22, -1.0, 0.001])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, F.col("vec_id") % 50 == 0).collect())
    assert got == brute(rows) and max(s for *_, s in got) > 2 ** 53
    far = topk.top_k(spark.createDataFrame([(0, [1e200]), (1, [1e200]), (2, [-1e200])], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.vec_id, r.score) for r in far.orderBy("rank").collect()] == [(1, 2 ** 63 - 1), (2, -(2 ** 63))]
