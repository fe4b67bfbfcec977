import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.functions.timegrid import TimeGrid
from fleetscope.operators import fill, grid, samples, scaling, series


def test_fills_in_blocks_match_one_block(spark):
    rnd = random.Random(4)
    rows = [(k, t, *[None if rnd.random() < gap else rnd.uniform(-5, 5) for gap in (0.4, 0.97, 1.0)])
            for k in ("a", None) for t in sorted(rnd.sample(range(1000), 300))]
    df = spark.createDataFrame(rows, "k string, t long, v double, rare double, never double")
    cols = ["v", "rare", "never"]
    for f in (fill.fill_gaps, fill.interpolate_linear, fill.forward_fill, fill.backward_fill):
        whole = f(df, cols, ["k"], "t", block_seconds=10_000)
        blocks = f(df, cols, ["k"], "t", block_seconds=7)
        assert whole.columns == blocks.columns == df.columns
        assert whole.count() == len(rows) and whole.exceptAll(blocks).count() == 0


def test_one_timeline_is_filled_by_many_tasks(spark):
    df = spark.range(5000).select(F.col("id").alias("t"), F.when(F.col("id") % 9 == 0, F.col("id").cast("double")).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = fill.fill_gaps(df, ["v"], (), "t", block_seconds=50)
        assert out.select(F.spark_partition_id()).distinct().count() > 4
        assert out.where(F.abs(F.col("v") - F.least("t", F.lit(4995))) > 1e-6).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("p", [0.0, 0.5, 0.95, 1.0])
def test_percentile_matches_numpy(spark, p):
    rnd = np.random.default_rng(2)
    groups = {"many": rnd.lognormal(0, 4, 6000), "ties": rnd.integers(0, 3, 5000).astype(float), "one": np.array([4.5]), None: np.array([2.0, 1.0, 9.0]),
              "equal": np.full(900, 7.0)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    got = {r.k: (r.n, r.threshold) for r in scaling.exact_percentile(spark.createDataFrame(rows, "k string, v double"), "v", ["k"], p, accuracy=100).collect()}
    assert got == {k: (len(v), pytest.approx(np.percentile(v, 100 * p), rel=1e-12)) for k, v in groups.items()}
    everything = scaling.exact_percentile(spark.createDataFrame(rows, "k string, v double"), "v", [], p, accuracy=100).first()
    assert everything.threshold == pytest.approx(np.percentile(np.concatenate(list(groups.values())), 100 * p), rel=1e-12)


def test_preview_cuts_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", t) for t in range(12)] + [("b", t) for t in range(3)] + [(None, t) for t in range(7)], "k string, t long")
    out = series.head_tail(df.repartition(3), ["k"], "t", n=5)
    assert sorted((str(r.k), r.t, r.part) for r in out.collect()) == sorted(
        [("a", t, "head") for t in range(5)] + [("a", t, "tail") for t in range(7, 12)] + [("b", t, "head") for t in range(3)]
        + [("None", t, "head") for t in range(5)] + [("None", t, "tail") for t in (5, 6)])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 4


def test_late_rows_go_back_to_their_step(spark):
    rows = [("a", 0, 1.0, None), ("a", 1, 5.0, 8.0), ("a", 1, 5.0, 9.0), ("a", 31, None, 3.0), ("a", -14, 2.0, None)]
    df = spark.createDataFrame(rows, "k string, s long, x double, y double").withColumn("timestamp", F.timestamp_seconds(F.col("s") + 1_800_000_000))
    steps = TimeGrid("2027-01-15 08:00:00", "2027-01-15 09:00:00", 15)
    out = grid.snap_to_grid(df, ["x", "y"], steps, ["k"]).orderBy("timestamp").collect()
    assert [(int(r.timestamp.timestamp()) - 1_800_000_000, r.x, r.y, r.moved) for r in out] == [(-15, 2.0, None, 1), (0, 1.0, 9.0, 1), (30, None, 3.0, 1)]


def test_labels_are_found_and_counted(spark):
    rows = [(1, "m", {"a": "1", "b": "x"}), (1, "m", {"b": "x", "a": "1"}), (2, "m", {"a": "1", "b": "x"}), (3, "m", {"a": "2", "b": ""}), (4, "m", {"a": "1"}),
            (5, "n", {"metric": "z"}), (6, "o", {})]
    df = spark.createDataFrame(rows, "seq long, metric string, labels map<string,string>")
    assert samples.label_names(df) == ["a", "b", "metric"]
    with pytest.raises(ValueError):
        samples.label_names(df, most=2)
    wide = samples.widen_labels(df).orderBy("metric", "a", F.col("b").asc_nulls_last()).collect()
    assert [(r.metric, r.a, r.b, r.label_metric, r.samples) for r in wide] == [
        ("m", "1", "x", None, 2), ("m", "1", None, None, 1), ("m", "2", None, None, 1), ("n", None, None, "z", 1), ("o", None, None, None, 1)]
    assert {tuple(r) for r in samples.label_cardinality(df).collect()} == {
        ("m", "a", 3, 0, 2, 4, "1", 2), ("m", "b", 1, 2, 1, 2, "x", 1), ("n", "metric", 1, 0, 1, 1, "z", 1)}
