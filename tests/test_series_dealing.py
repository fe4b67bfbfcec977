"""Work along series goes to more tasks as samples grow, in rows without their label sets."""

import os
import re

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import samples as S
from fleetscope.plans import alert_jobs, sample_jobs

HOST, POD = {"node": "a", "cpu": "0", "mode": "user"}, {"node": "a", "namespace": "n", "pod": "p", "cpu": "total"}
METRICS = [("node_cpu_seconds_total", HOST), ("node_memory_MemTotal_bytes", HOST), ("node_memory_MemFree_bytes", HOST),
           ("container_cpu_usage_seconds_total", POD), ("container_memory_working_set_bytes", POD)]


@pytest.fixture()
def tables(spark, scratch):
    # made-up readings
    rows = [(40 * m + i, metric, labels, i, str(10 * i)) for m, (metric, labels) in enumerate(METRICS) for i in range(40)]
    at = F.timestamp_seconds(F.unix_timestamp(F.lit("2026-03-02 08:00:00")) + F.col("i") * 15)
    samples = spark.createDataFrame(rows, "seq long, metric string, labels map<string,string>, i long, value_text string").withColumn("ts", at)
    for name in ("metric_samples", "legacy_samples"):
        samples.withColumn("ingest_ts", at).drop("i").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.mark.parametrize("job", [sample_jobs.pod_metrics_table, alert_jobs.pod_cpu_saturation, sample_jobs.fleet_node_metrics, sample_jobs.node_metrics_table, sample_jobs.counter_rate_with_left_edge], ids=lambda j: j.__name__)
def test_tasks_grow_with_samples(spark, tables, monkeypatch, job):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(sample_jobs, "stored", lambda df, *_: df)
    df = job(spark, tables)
    dealt = re.findall(r"RepartitionByExpression \[series#\d+\], (\d+)", df._jdf.queryExecution().optimizedPlan().toString())
    assert dealt and min(map(int, dealt)) > 40 and df.count() > 0


def test_labels_come_back(spark, tables):
    raw = spark.read.parquet(os.path.join(tables, "metric_samples.parquet"))
    clean = S.clean_series(raw, ("node",))
    assert clean.columns == ["metric", "series", "node", "ts", "seq", "value"]
    assert {(r.metric, tuple(sorted(r.labels.items()))) for r in S.with_label_sets(clean, raw).collect()} == {(m, tuple(sorted(x.items()))) for m, x in METRICS}
