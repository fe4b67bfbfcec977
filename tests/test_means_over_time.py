"""Means over many series at the steps of many collection runs."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import over_time, promql
from fleetscope.plans import run_jobs, sample_jobs

ORIGIN = 1_772_438_400_000_000
SAMPLES = "metric string, series long, us long, value double"


def test_sums_match_a_loop():
    rnd = np.random.default_rng(3)
    for n in (1, 2, 5, 8, 33):
        times, start = np.sort(rnd.integers(0, 50, n)), rnd.integers(-5, 55, 200)
        stop, weights = start + rnd.integers(0, 30, 200), rnd.random((2, 200))
        want = [[w[(start <= t) & (t < stop)].sum() for t in times] for w in weights]
        np.testing.assert_allclose(over_time.sums_at(times, start, stop, weights), want, rtol=1e-12)


@pytest.mark.parametrize("step", [7_000_000, 5_000_000, 60_000_000])
def test_pieces_give_the_rates_and_differences_of_single_steps(spark, step):
    rnd = random.Random(4)
    rows = []
    # counters with resets, wide gaps, samples on and off the steps, and values near zero
    for series in range(12):
        us, value = ORIGIN + rnd.choice([0, 3_217_001]), 0.0
        for _ in range(80):
            us += rnd.choice([10_000_000, 10_000_000, 15_000_000, 15_000_007, 90_000_000, 400_000_000 if series % 4 == 0 else 5_000_000])
            value = rnd.choice([0.0, 1.0]) if rnd.random() < 0.1 else value + rnd.choice([0, 0.5, 30])
            rows.append(("c", series, us, value))
            rows += [(m, series, us + d, value * d) for m, d in (("total", 0), ("free", rnd.choice([0, 1, 2_000_000]))) if rnd.random() < 0.7]
    samples = spark.createDataFrame(rows, SAMPLES).withColumn("ts", F.timestamp_micros("us")).cache()
    grid = ORIGIN - 20_000_000, step, 900
    counters, gauges = samples.where("metric = 'c'"), samples.where("metric != 'c'")
    rates = promql.counter_rate(counters, *grid).select("step_us", F.lit("c").alias("m"), F.col("rate").alias("v"))
    at = promql.gauge_at_step(gauges, *grid).groupBy("series", "step_us").pivot("metric", ["total", "free"]).agg(F.first("value"))
    both = rates.unionByName(at.where("total is not null and free is not null").select("step_us", F.lit("total").alias("m"), (F.col("total") - F.col("free")).alias("v")))
    want = {r.step_us: (r.c, r.total) for r in both.groupBy("step_us").pivot("m", ["c", "total"]).agg(F.avg("v")).collect()}

    pieces = promql.rate_pieces(counters).unionByName(promql.difference_pieces(gauges, "total", "free"))
    times = spark.range(grid[2]).select((F.col("id") * step + grid[0]).alias("at_us"))
    got = {r.at_us: (r.c, r.total) for r in over_time.means_at(pieces, times, {"c": "c", "total": "total"}).collect()}
    assert len(want) > 40 and got.keys() == want.keys()
    for t, values in want.items():
        assert got[t] == tuple(None if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for v in values)


@pytest.fixture()
def tables(spark, scratch):
    # made-up readings, and a number of runs that differ by a second each
    def write(runs):
        path = os.path.join(scratch, str(runs))
        at = F.timestamp_micros(F.lit(ORIGIN) + F.col("id") * 15_000_000)
        samples = spark.range(60).select(F.col("id").alias("seq"), F.lit(sample_jobs.NET_RX).alias("metric"), F.create_map(F.lit("node"), F.lit("a")).alias("labels"),
                                         at.alias("ts"), (F.col("id") * 30).cast("string").alias("value_text"), at.alias("ingest_ts"))
        samples.write.parquet(os.path.join(path, "metric_samples.parquet"))
        end = F.timestamp_micros(F.lit(ORIGIN + 800_000_000) + F.col("id") * 1_000_000)
        (spark.range(runs).select(F.col("id").alias("run_id"), end.alias("window_end"), F.lit(300).alias("window_seconds"), F.lit(60).alias("step_seconds"),
                                  F.lit("completed").alias("status"), F.lit(1).alias("attempt")).write.parquet(os.path.join(path, "collection_runs.parquet")))
        return path

    return write


def test_samples_are_not_repeated_for_each_run(spark, tables, monkeypatch):
    seen, means_at = [], over_time.means_at
    monkeypatch.setattr(over_time, "means_at", lambda pieces, *a: seen.append(pieces.count()) or means_at(pieces, *a))
    for runs in (1, 8):
        features = run_jobs.collection_run_features(spark, tables(runs))
        assert features.count() == 6 * runs and features.where("abs(network_receive_bytes - 2) > 1e-9").count() == 0
    assert seen[1] <= seen[0] + 4


def test_jobs_do_not_grow_with_runs(spark, tables):
    jobs = []
    for runs in (2, 9):
        spark.sparkContext.setJobGroup(f"tables of {runs}", "run tables")
        path = tables(runs)
        assert run_jobs.build_run_tables(spark, path, os.path.join(path, "out")) == list(range(runs))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"tables of {runs}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2


def test_runs_without_samples_get_empty_tables(spark, tables, scratch):
    path, out = tables(2), os.path.join(scratch, "out")
    spark.read.parquet(os.path.join(path, "metric_samples.parquet")).where("false").write.parquet(os.path.join(scratch, "none", "metric_samples.parquet"))
    spark.read.parquet(os.path.join(path, "collection_runs.parquet")).write.parquet(os.path.join(scratch, "none", "collection_runs.parquet"))
    assert run_jobs.build_run_tables(spark, path, out) == [0, 1]
    assert run_jobs.build_run_tables(spark, os.path.join(scratch, "none"), out, replace=True) == [0, 1]
    assert run_jobs.collection_run_tables(spark, os.path.join(scratch, "none"), out).count() == 0
