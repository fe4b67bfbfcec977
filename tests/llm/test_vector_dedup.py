import numpy as np

from fleetscope.llm import vector_dedup
from test_simhash import groups_of


def brute(rows, cosine=0.98):
    usable = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = (np.array(v) / np.linalg.norm(v), label)
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= cosine]
    root = groups_of(links, [r[0] for r in rows])
    return {i: (sum(i in link for link in links), root[i], root[i] == i) for i, _, _ in rows}


def test_matches_brute_force_with_large_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 20)
    random = np.random.default_rng(4)
    centre, chain = random.normal(size=16), random.normal(size=16)
    rows = [(i, (centre + random.normal(size=16) * 0.05 * (i % 4)).tolist(), 1) for i in range(160)]
    rows += [(200 + i, (chain + i * 0.12 * centre).tolist(), i % 10 // 9) for i in range(60)]
    rows += [(300 + i, random.normal(size=16).tolist(), i % 3) for i in range(150)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] + [1.0] * 15, 1), (504, centre.tolist(), None), (505, (centre * 1e100).tolist(), 1), (506, [], 1)]
    df = spark.createDataFrame([(i, v, x, 0) for i, v, x in rows], "vec_id long, embedding array<double>, label int, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == brute(rows)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
