"""Hosts against fleet, past and future, on small tables made up for the test."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.plans import detection_jobs, host_jobs, outlook_jobs, sample_jobs
from fleetscope.sources import range_responses as R

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
HOSTS = "node string, timestamp timestamp, cpu_usage double, memory_usage double, network_receive_bytes double, network_transmit_bytes double"
SAMPLES = "seq long, metric string, labels map<string,string>, ts timestamp, value_text string, ingest_ts timestamp"


def at(second):
    return START + dt.timedelta(seconds=second)


def write_hosts(spark, folder, rows):
    spark.createDataFrame(rows, HOSTS).write.parquet(os.path.join(folder, "node_metrics_wide.parquet"))


def test_peers_share_load_changes(spark, scratch):
    rnd = np.random.default_rng(5)
    size, load = {"a": 1.0, "b": 10.0, "c": 3.0, "d": 7.0, "e": 2.0}, rnd.uniform(1, 5, 21)
    cpu = {(n, i): s * load[i] * rnd.uniform(0.99, 1.01) for n, s in size.items() for i in range(21)}
    cpu["c", 13] *= 3
    write_hosts(spark, scratch, [(n, at(15 * i), float(v), None, 0.0, 8.0) for (n, i), v in cpu.items()])
    out = {(r.node, r.timestamp): r for r in outlook_jobs.host_peer_outliers(spark, scratch).collect()}
    usual = {n: np.median([v for (m, _), v in cpu.items() if m == n]) for n in size}
    expected = {}
    for i in range(21):
        relative = {n: cpu[n, i] / usual[n] for n in size}
        centre = np.median(list(relative.values()))
        spread = np.median([abs(v - centre) for v in relative.values()])
        expected |= {(n, at(15 * i).replace(tzinfo=None)): abs(v - centre) / (spread + 1e-9) for n, v in relative.items()}
    assert {k: r.deviation for k, r in out.items()} == pytest.approx(expected)
    limit = np.percentile(list(expected.values()), 95)
    assert all(r.threshold == pytest.approx(limit) and r.is_outlier == (r.deviation > r.threshold) for r in out.values())
    worst = max(out.values(), key=lambda r: r.deviation)
    assert (worst.node, worst.metric, worst.timestamp) == ("c", "cpu_usage", at(15 * 13).replace(tzinfo=None))


def test_memory_forecast_follows_the_last_hour(spark, scratch):
    points = [({"node": "a"}, s, 9e9 if s < 3600 else 8e9 - 1e6 * s) for s in range(0, 7201, 60)] + [({"node": "b"}, s, 5e9) for s in range(0, 901, 15)] + [({"node": "c"}, 3, 1.0)]
    rows = [(i, sample_jobs.MEM_FREE, labels, at(s), repr(v), at(s)) for i, (labels, s, v) in enumerate(points)]
    spark.createDataFrame(rows, SAMPLES).write.parquet(os.path.join(scratch, "metric_samples.parquet"))
    out = {r.labels["node"]: r for r in outlook_jobs.memory_exhaustion_forecast(spark, scratch).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"].samples, out["a"].free_bytes, out["a"].runs_out) == (60, 8e9 - 7.2e9, True)
    assert out["a"].slope == pytest.approx(-1e6) and out["a"].forecast == pytest.approx(8e9 - 1e6 * 21600)
    assert (out["b"].slope, out["b"].forecast, out["b"].runs_out) == (0.0, 5e9, False)


def test_drift_between_early_and_late_values(spark, scratch):
    write_hosts(spark, scratch, [("a", at(15 * i), float(v), 7.0, None, None if i < 4 else 1.0) for i, v in enumerate([1, 2, 3, 4, 4])])
    out = {r.metric: (r.training_values, r.later_values, r.drift) for r in outlook_jobs.metric_drift_report(spark, scratch).collect()}
    assert out == {"cpu_usage": (4, 1, 0.75), "memory_usage": (4, 1, 0.0), "network_receive_bytes": (0, 0, None), "network_transmit_bytes": (0, 1, None)}


def test_late_host_metric_lands_on_its_step(spark, scratch):
    on_time = [(i, 10.0 * i, 100.0 * i) for i in range(6) if i != 3]
    late = [("a", at(15 * i), cpu, None, None, None) for i, cpu, _ in on_time] + [("a", at(15 * i + 1), None, memory, None, None) for i, _, memory in on_time]
    write_hosts(spark, scratch, late + late[:2])
    out = host_jobs.node_table_repair(spark, scratch).orderBy("timestamp").collect()
    assert [(r.cpu_usage, r.memory_usage, r.network_receive_bytes, r.moved, r.filled) for r in out] == [
        (10.0 * i, 100.0 * i, 0.0, int(i != 3), 4 if i == 3 else 2) for i in range(6)]


def test_latest_fetch_owns_its_range(spark):
    body = lambda *points: json.dumps({"status": "success", "data": {"result": [{"metric": {"a": "1"}, "values": [[int(at(s).timestamp()), v] for s, v in points]}]}})
    rows = [(1, "q", at(0.5), at(60), at(100), 200, body((0, "1"), (15, "1"), (30, "1"), (60, "1"))),
            (2, "q", at(15), at(45), at(200), 200, body((15, "2"), (45, "NaN"), (60, "2"))),
            (3, "q", at(0), at(90), at(300), None, None),
            (4, "other", at(0), at(90), at(300), 200, body((30, "4")))]
    df = spark.createDataFrame(rows + rows[:1], "response_id long, query string, window_start timestamp, window_end timestamp, fetched_at timestamp, http_status int, body string")
    got = {(r.query, int(r.s), r.value, r.response_id) for r in R.merge_fetches(df).withColumn("s", F.unix_timestamp("ts") - int(START.timestamp())).collect()}
    assert got == {("q", 0, 1.0, 1), ("q", 15, 2.0, 2), ("q", 60, 1.0, 1), ("other", 30, 4.0, 4)}


def test_alerts_are_explained_and_learned_from_the_past(spark, scratch):
    rnd = np.random.default_rng(3)
    calm = [("a", at(15 * i), *[float(x) for x in rnd.normal(50, 1, 4)]) for i in range(200)]
    calm[190] = (*calm[190][:3], 900.0, *calm[190][4:])
    write_hosts(spark, scratch, calm)
    pods = [("s", "p", "c", "a", "total", at(15 * i), 1.0, 1.0, None, None) for i in range(200)]
    spark.createDataFrame(pods, "namespace string, pod string, container string, node string, cpu string, timestamp timestamp, pod_cpu_usage double, "
                                "pod_memory_usage double, pod_network_receive_bytes double, pod_network_transmit_bytes double").write.parquet(f"{scratch}/pod_metrics_wide.parquet")
    spike = at(15 * 190).replace(tzinfo=None)
    why = detection_jobs.anomaly_explanation(spark, scratch, epochs=5).collect()
    assert len(why) == 30 and {r["rank"] for r in why} == {1, 2, 3}
    told = sorted((r["rank"], r.feature) for r in why if r.timestamp == spike)
    assert told and any("memory" in feature for _, feature in told)
    judged = detection_jobs.past_trained_anomaly_detection(spark, scratch, epochs=5).collect()
    past = [r for r in judged if r.is_training]
    assert len(judged) == 200 and len(past) == 160 and max(r.score for r in judged) == next(r.score for r in judged if r.timestamp == spike)
    assert [min(r.iforest_score for r in past), max(r.svm_score for r in past)] == [0.0, 1.0]
    assert past[0].threshold == pytest.approx(np.percentile([r.score for r in past], 95)) and next(r.is_anomaly for r in judged if r.timestamp == spike)
