import random

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.labels import series_key
from fleetscope.operators import promql

MICROS = 1_000_000


def samples(spark, rows):
    df = spark.createDataFrame(rows, "metric string, node string, s double, value double")
    return (df.withColumn("ts", F.timestamp_micros((F.col("s") * MICROS).cast("long")))
            .withColumn("series", series_key(F.create_map(F.lit("node"), F.col("node")))))


def test_counter_rate_vector(spark):
    vals = [100, 160, 220, 10, 70, 130]
    df = samples(spark, [("c", "a", 60.0 * i, float(v)) for i, v in enumerate(vals)])
    out = promql.counter_rate(df, 310 * MICROS, 15 * MICROS, 1, 300).collect()
    assert len(out) == 1
    assert out[0].increase == pytest.approx(190.0)
    assert out[0].rate == pytest.approx(0.791667, rel=1e-5)


def test_gauge_at_step_vector(spark):
    df = samples(spark, [("g", "a", 10.0, 7.0)])
    out = promql.gauge_at_step(df, 0, 150 * MICROS, 4, 300).orderBy("k").collect()
    assert [(r.k, r.value) for r in out] == [(1, 7.0), (2, 7.0)]


def brute_rate(points, t, rng):
    inside = [(s, v) for s, v in points if t - rng < s <= t]
    if len(inside) < 2:
        return None
    first_s, first_v = inside[0]
    last_s, last_v = inside[-1]
    inc = last_v - first_v + sum(a[1] for a, b in zip(inside, inside[1:]) if b[1] < a[1])
    span = last_s - first_s
    gap = span / (len(inside) - 1)
    d0, d1 = first_s - (t - rng), t - last_s
    d0 = gap / 2 if d0 >= 1.1 * gap else d0
    if inc > 0 and first_v >= 0:
        d0 = min(d0, span * first_v / inc)
    d1 = gap / 2 if d1 >= 1.1 * gap else d1
    return inc, inc * (span + d0 + d1) / span / rng


def test_counter_rate_matches_brute_force(spark):
    rnd = random.Random(7)
    rows, series = [], {}
    for node in ("a", "b"):
        s, v, pts = rnd.uniform(0, 14), 0.0, []
        while s < 900:
            v = v + rnd.uniform(0, 50) if rnd.random() > 0.08 else rnd.uniform(0, 5)
            pts.append((round(s, 3), v))
            s += 15 + rnd.choice([0, 0, 0, 15, 30]) + rnd.uniform(-0.01, 0.01)
        series[node] = pts
        rows += [("c", node, p, x) for p, x in pts]
    df = samples(spark, rows)
    got = {(r.series[0]["value"], r.k): (r.increase, r.rate)
           for r in promql.counter_rate(df, 0, 15 * MICROS, 61, 300).collect()}
    expected = {}
    for node, pts in series.items():
        for k in range(61):
            b = brute_rate(pts, 15.0 * k, 300.0)
            if b:
                expected[(node, k)] = b
    assert set(got) == set(expected)
    for key, (inc, rate) in expected.items():
        assert got[key][0] == pytest.approx(inc, rel=1e-9)
        assert got[key][1] == pytest.approx(rate, rel=1e-6)


def test_gauge_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = sorted({round(rnd.uniform(0, 600), 3) for _ in range(25)})
    df = samples(spark, [("g", "a", s, float(i)) for i, s in enumerate(pts)])
    got = {r.k: r.value for r in promql.gauge_at_step(df, 0, 15 * MICROS, 45, 60).collect()}
    expected = {}
    for k in range(45):
        t = 15.0 * k
        inside = [i for i, s in enumerate(pts) if t - 60 < s <= t]
        if inside:
            expected[k] = float(inside[-1])
    assert got == expected


def test_select_series_matchers(spark):
    rows = [("m", {"cpu": "total", "pod": "p"}, 1), ("m", {"cpu": "total", "pod": ""}, 2),
            ("m", {"cpu": "Total", "pod": "p"}, 3), ("x", {"cpu": "total", "pod": "p"}, 4)]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, seq long")
    out = promql.select_series(df, "m", {"cpu": "total"}, {"pod": ""}).collect()
    assert [r.seq for r in out] == [1]
