"""Jobs on small tables that the tests build; all values are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fleetscope.plans import alert_jobs, detection_jobs, pod_jobs, response_jobs, run_jobs, sample_jobs
from fleetscope.sources import range_fetch

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
SAMPLES = "seq long, metric string, labels map<string,string>, ts timestamp, value_text string, ingest_ts timestamp"
HOSTS = "node string, timestamp timestamp, cpu_usage double, memory_usage double, network_receive_bytes double, network_transmit_bytes double"
PODS = ("namespace string, pod string, container string, node string, cpu string, timestamp timestamp, pod_cpu_usage double, "
        "pod_memory_usage double, pod_network_receive_bytes double, pod_network_transmit_bytes double")


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_history_keeps_counter_growth(spark, scratch):
    values = [(10, "5"), (290, "8"), (310, "20"), (590, "4"), (600, "6"), (601, "bad")]
    write(spark, scratch, "metric_samples", [(i, "c_total", {"node": "a", "x": ""}, at(s), v, at(s)) for i, (s, v) in enumerate(values)]
          + [(9, "gauge", {}, at(1), "3", at(1))], SAMPLES)
    got = sample_jobs.sample_history_rollup(spark, scratch).orderBy("metric", "bucket").collect()
    assert [(r.samples, r.last_value, r.increase) for r in got] == [(2, 8, 3), (2, 4, 16), (1, 6, 2), (1, 3, None)]
    assert got[0].labels == {"node": "a"}


def test_left_edge_counts_in_the_older_rule(spark, scratch):
    rows = [(i, "c_total", {"node": "a"}, at(s), str(10 * i), at(s)) for i, s in enumerate(range(0, 301, 60))]
    for table in ("metric_samples", "legacy_samples"):
        write(spark, scratch, table, rows, SAMPLES)
    last = lambda df: df.where(F.col("ts") == F.lit(at(300))).first()
    assert last(sample_jobs.counter_rate_with_left_edge(spark, scratch)).increase == 50
    assert last(sample_jobs.counter_rate(spark, scratch, "c_total")).increase == 40


def test_saturated_pod(spark, scratch):
    cores = [(i, "node_cpu_seconds_total", {"node": "a", "cpu": str(i)}, at(0), "1", at(0)) for i in range(2)]
    pod = lambda name, rate: [(1000 + i, "container_cpu_usage_seconds_total", {"namespace": "n", "pod": name, "node": "a", "cpu": "total"},
                               at(15 * i), str(100000 + rate * 15 * i), at(15 * i)) for i in range(21)]
    write(spark, scratch, "metric_samples", cores + pod("busy", 1.0) + pod("calm", 0.4), SAMPLES)
    got = alert_jobs.pod_cpu_saturation(spark, scratch).collect()
    assert [r.pod for r in got] == ["busy"]
    assert got[0].peak_share == pytest.approx(0.5) and got[0].end_ts - got[0].start_ts == dt.timedelta(seconds=15 * (got[0].steps - 1))


def test_incident_names_the_pod_that_rose(spark, scratch):
    high = {50: 9.0, 51: 10.0, 80: 8.0}
    write(spark, scratch, "node_metrics_wide", [("a", at(15 * i), high.get(i, 1.0), 0.0, 0.0, 0.0) for i in range(100)], HOSTS)
    pod = lambda name, burst: [("n", name, "c", "a", "total", at(15 * i), burst if i in (50, 51) else 1.0, None, None, None) for i in range(79)]
    write(spark, scratch, "pod_metrics_wide", (pod("quiet", 1.0) + pod("loud", 5.0)) * 2, PODS)
    got = alert_jobs.anomaly_incident_report(spark, scratch).orderBy("start_ts").collect()
    assert [(r.flagged_rows, r.peak_score, r.pod) for r in got] == [(2, 10.0, "loud"), (1, 8.0, None)]
    assert got[0].rise == pytest.approx(5 - (77 + 10) / 79)


def test_fleet_timeline_averages_hosts_and_flags_its_peak(spark, scratch):
    value = lambda i: 50.0 if i == 30 else 1.0 + i % 3
    write(spark, scratch, "node_metrics_wide", [(n, at(15 * i), value(i) + d, 1.0, 2.0, 4.0) for i in range(60) for n, d in (("a", 0), ("b", 2))], HOSTS)
    write(spark, scratch, "pod_metrics_wide", [("n", p, "c", "a", "total", at(15 * i), 1.0, 2.0, None, None) for i in range(60) for p in "xy"], PODS)
    got = pod_jobs.fleet_timeline_features(spark, scratch).orderBy("timestamp").collect()
    assert [r.cpu_usage for r in got] == [value(i) + 1 for i in range(60)]
    assert {r.aggregated_pod_cpu_usage for r in got} == {2.0} and got[0].cpu_usage_diff == got[1].cpu_usage_diff
    flags = detection_jobs.fleet_timeline_anomalies(spark, scratch, os.path.join(scratch, "flags"), epochs=5).where("is_anomaly")
    found = [r.row_index for r in flags.collect()]
    assert 30 in found and len(found) == 3
    assert sorted(int(r.value) for r in spark.read.text(os.path.join(scratch, "flags")).collect()) == sorted(found)
    own = detection_jobs.fleet_anomaly_scores_per_host_model(spark, scratch, epochs=5)
    assert own.count() == 120 and own.where("is_anomaly").select("node").distinct().count() == 2


def test_trained_model_is_found_again(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("node_metrics_wide", "pod_metrics_wide"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{source}/saved_models.parquet").limit(0).write.parquet(f"{scratch}/saved_models.parquet")
    runs = [detection_jobs.model_reuse(spark, scratch, f"{scratch}/models", epochs=2) for _ in range(2)]
    first, second = (sorted(r.collect()) for r in runs)
    assert not first[0].reused and second[0].reused and first[0].model_id == second[0].model_id
    assert [r.ae_score for r in first] == pytest.approx([r.ae_score for r in second])


def test_run_features_roll_over_five_minutes(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    steps = {r.run_id: r.step_seconds for r in run_jobs.load_runs(spark, source).collect()}
    rows = run_jobs.collection_run_features(spark, source).toPandas().sort_values(["run_id", "ts"])
    for run_id, run in rows.groupby("run_id"):
        want = run["cpu_usage"].rolling(max(1, 300 // steps[run_id]), min_periods=1).mean()
        assert run["cpu_usage_rolling_mean"].tolist() == pytest.approx(want.tolist())


def test_fetch_runs_in_parallel_and_reports_errors(spark):
    requests = spark.createDataFrame([(1, "up", at(0), at(36000), 15), (2, "down", at(0), at(60), 15)],
                                     "request_id long, query string, window_start timestamp, window_end timestamp, step_seconds int")

    def answer(request):
        if request["query"] == "down":
            raise TimeoutError
        return 200, json.dumps({"status": "success", "data": {"result": [{"metric": {}, "values": [[request["slice_start"].timestamp(), str(TaskContext.get().partitionId())]]}]}})

    points = response_jobs.fetch_range_points(requests, answer, on_error="skip")
    assert points.count() == 41
    assert points.select("value_text").distinct().count() > 1
    with pytest.raises(Exception):
        response_jobs.fetch_range_points(requests, answer).count()


def test_fetch_tasks_grow_with_slices(spark, monkeypatch):
    monkeypatch.setattr(range_fetch, "SLICES_PER_TASK", 1)
    requests = spark.createDataFrame([(1, "up", at(0), at(90_000), 15)], "request_id long, query string, window_start timestamp, window_end timestamp, step_seconds int")
    fetch = lambda **given: range_fetch.fetch_range_queries(requests, lambda request: (200, "{}"), **given)
    assert fetch().rdd.getNumPartitions() > 100 and fetch(parallel=3).rdd.getNumPartitions() == 3
    assert fetch().count() == 101
