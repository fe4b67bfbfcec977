import pytest
from pyspark.sql import functions as F

from fleetscope.operators import fill, grid, scaling, series

NULL = None


def frame(spark, values, times=None, key="a"):
    times = times or list(range(len(values)))
    rows = [(key, t, None if v is None else float(v)) for t, v in zip(times, values)]
    return spark.createDataFrame(rows, "k string, t long, v double")


def col(df, name="v", order="t"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(xs):
    return [None if x is None else pytest.approx(x, rel=1e-6) for x in xs]


def test_fills(spark):
    df = frame(spark, [NULL, 2, NULL, NULL, 8, NULL])
    assert col(fill.interpolate_linear(df, ["v"], ["k"], "t")) == approx([None, 2, 4, 6, 8, 8])
    assert col(fill.fill_gaps(df, ["v"], ["k"], "t")) == approx([2, 2, 4, 6, 8, 8])
    assert col(fill.forward_fill(df, ["v"], ["k"], "t")) == [None, 2, 2, 2, 8, 8]
    assert col(fill.backward_fill(df, ["v"], ["k"], "t")) == [2, 2, 8, 8, 8, None]


def test_fill_by_position_and_empty_column(spark):
    df = frame(spark, [0, NULL, 10], times=[0, 1, 100])
    assert col(fill.fill_gaps(df, ["v"], ["k"], "t")) == approx([0, 5, 10])
    empty = frame(spark, [NULL, NULL, NULL])
    assert col(fill.fill_gaps(empty, ["v"], ["k"], "t")) == [0.0, 0.0, 0.0]


def test_fill_keeps_series_apart(spark):
    df = frame(spark, [1, NULL, 3]).unionByName(frame(spark, [NULL, 10, NULL], key="b"))
    out = fill.fill_gaps(df, ["v"], ["k"], "t").orderBy("k", "t").collect()
    assert [r.v for r in out] == approx([1, 2, 3, 10, 10, 10])


def test_row_features(spark):
    df = frame(spark, [1, 2, 4, 8])
    assert col(series.rolling_mean(df, ["v"], ["k"], "t", rows=3), "v_rolling_mean") == approx(
        [1, 1.5, 2.333333, 4.666667])
    assert col(series.rolling_std(df, ["v"], ["k"], "t", rows=3), "v_rolling_std") == approx(
        [None, 0.707107, 1.527525, 3.055050])
    diff = series.first_difference(df, ["v"], ["k"], "t")
    assert col(fill.fill_gaps(diff, ["v_diff"], ["k"], "t"), "v_diff") == approx([1, 1, 2, 4])
    lag = series.lag_features(df, ["v"], ["k"], "t")
    assert col(fill.fill_gaps(lag, ["v_lag1"], ["k"], "t"), "v_lag1") == approx([1, 1, 2, 4])


def test_head_tail(spark):
    df = frame(spark, [float(i) for i in range(12)])
    out = series.head_tail(df, ["k"], "t", n=5).orderBy("t").collect()
    assert [r.t for r in out] == [0, 1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert {r.part for r in out if r.t < 5} == {"head"}
    small = series.head_tail(frame(spark, [1.0, 2.0, 3.0]), ["k"], "t", n=5).collect()
    assert len(small) == 3 and {r.part for r in small} == {"head"}


def ts_frame(spark, name, secs, values):
    rows = [("n", s, v) for s, v in zip(secs, values)]
    return (spark.createDataFrame(rows, "node string, s long, " + name + " double")
            .withColumn("timestamp", F.timestamp_seconds("s")).drop("s"))


def test_reindex_drops_off_grid_and_adds_gaps(spark):
    a = ts_frame(spark, "a", [0, 15, 30, 60], [1.0, 2.0, 3.0, 5.0])
    b = ts_frame(spark, "b", [1, 16, 31], [7.0, 8.0, 9.0])
    joined = a.join(b, ["node", "timestamp"], "full_outer")
    out = grid.reindex_to_grid(joined, ["a", "b"], ["node"], "timestamp", 15).orderBy("timestamp").collect()
    assert [r.timestamp.timestamp() for r in out] == [0, 15, 30, 45, 60]
    assert [r.a for r in out] == [1.0, 2.0, 3.0, None, 5.0]
    assert all(r.b is None for r in out)


def test_infer_step(spark):
    df = ts_frame(spark, "a", [0, 15, 30], [1.0, 1.0, 1.0]).unionByName(
        ts_frame(spark, "a", [0, 15, 45, 60], [1.0] * 4).withColumn("node", F.lit("m")))
    df = df.unionByName(ts_frame(spark, "a", [0, 15], [1.0, 1.0]).withColumn("node", F.lit("o")))
    got = {r.node: (r.rows, r.step_seconds) for r in grid.infer_step(df, ["node"]).collect()}
    assert got == {"n": (3, 15.0), "m": (4, None), "o": (2, None)}


def test_standardize_minmax_percentile(spark):
    df = spark.createDataFrame([("a", 1, 1.0, 5.0, 2.0), ("a", 2, 2.0, 5.0, 4.0), ("a", 3, 3.0, 5.0, 10.0)],
                               "k string, t long, x double, c double, s double")
    z = scaling.standardize(df, ["x", "c"], ["k"], keep=["t"]).orderBy("t").collect()
    assert [r.x_z for r in z] == approx([-1.224745, 0, 1.224745])
    assert [r.c_z for r in z] == [0.0, 0.0, 0.0]
    m = scaling.minmax_scale(df, ["s", "c"], ["k"], keep=["t"]).orderBy("t").collect()
    assert [r.s for r in m] == approx([0, 0.25, 1]) and [r.c for r in m] == [0.0, 0.0, 0.0]

    scores = spark.createDataFrame([("a", i, v) for i, v in enumerate([0.0, 1.0, 2.0, 3.0, 10.0])] +
                                   [("b", i, 5.0) for i in range(3)], "k string, i long, score double")
    th = {r.k: (r.n, r.threshold) for r in scaling.exact_percentile(scores, "score", ["k"], 0.95).collect()}
    assert th["a"][0] == 5 and th["a"][1] == pytest.approx(8.6) and th["b"] == (3, 5.0)
    flagged = scaling.with_percentile(scores, "score", ["k"], 0.95).where("score > threshold").collect()
    assert [(r.k, r.i) for r in flagged] == [("a", 4)]
