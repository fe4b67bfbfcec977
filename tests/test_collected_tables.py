"""Host and pod tables from raw samples; all samples are made up, with steady rates that give known values."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import sample_jobs

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, metric string, labels map<string,string>, ts timestamp, value_text string, ingest_ts timestamp"


def write_samples(spark, folder, series):
    """Ten minutes of samples every 15 seconds for each (metric, labels, start value, growth per second)."""
    rows = []
    for metric, labels, first, growth in series:
        for second in range(0, 601, 15):
            ts = START + dt.timedelta(seconds=second)
            rows.append((len(rows), metric, labels, ts, str(first + growth * second), ts))
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "metric_samples.parquet"))


def settled(table):
    """Rows whose five minutes of history are complete."""
    seconds = F.unix_timestamp("ts") - int(START.timestamp())
    return table.where(seconds.between(300, 600)).collect()


def test_host_table_averages_cores_and_leaves_out_idle_time(spark, scratch):
    write_samples(spark, scratch, [
        ("node_cpu_seconds_total", {"node": "a", "cpu": "0", "mode": "user"}, 1000, 0.5),
        ("node_cpu_seconds_total", {"node": "a", "cpu": "1", "mode": "user"}, 1000, 0.1),
        ("node_cpu_seconds_total", {"node": "a", "cpu": "1", "mode": "idle"}, 1000, 0.9),
        ("node_memory_MemTotal_bytes", {"node": "a"}, 100, 0),
        ("node_memory_MemFree_bytes", {"node": "a"}, 40, 0),
        ("node_network_receive_bytes_total", {"node": "a", "device": "eth0"}, 9000, 10),
        ("node_network_transmit_bytes_total", {"node": "a", "device": "eth0"}, 9000, 20),
        ("node_cpu_seconds_total", {"node": "b", "cpu": "0", "mode": "system"}, 1000, 0.2),
    ])
    rows = settled(sample_jobs.node_metrics_table(spark, scratch))
    assert len(rows) == 2 * 21
    expected = {"a": (0.3, 60, 10, 20), "b": (0.2, 0, 0, 0)}
    for row in rows:
        assert tuple(row[m] for m in sample_jobs.HOST_TABLE_METRICS) == pytest.approx(expected[row.node])


def test_pod_table_sums_containers_and_leaves_out_series_without_pod(spark, scratch):
    pod = {"namespace": "shop", "pod": "p1", "node": "a"}
    write_samples(spark, scratch, [
        ("container_cpu_usage_seconds_total", {**pod, "container": "x", "cpu": "total"}, 1000, 0.2),
        ("container_cpu_usage_seconds_total", {**pod, "container": "y", "cpu": "total"}, 1000, 0.3),
        ("container_cpu_usage_seconds_total", {**pod, "container": "y", "cpu": "0"}, 1000, 0.3),
        ("container_cpu_usage_seconds_total", {**pod, "pod": "", "cpu": "total"}, 1000, 0.7),
        ("container_memory_working_set_bytes", {**pod, "container": "x"}, 5, 0),
        ("container_memory_working_set_bytes", {**pod, "container": "y"}, 7, 0),
        ("container_network_receive_bytes_total", {**pod, "interface": "eth0"}, 9000, 4),
    ])
    rows = settled(sample_jobs.pod_metrics_table(spark, scratch))
    assert len(rows) == 21
    for row in rows:
        assert (row.namespace, row.pod) == ("shop", "p1")
        assert tuple(row[m] for m in sample_jobs.POD_TABLE_METRICS) == pytest.approx((0.5, 12, 4, 0))
