"""Jobs compared with DuckDB statements of their results."""

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetscope.plans import host_jobs, pod_jobs, run_jobs, sample_jobs

TABLES = ("metric_samples", "node_metrics_wide", "pod_metrics_wide", "collection_runs")
CASES = [
    (host_jobs.infinity_to_null, host_jobs.INFINITY_TO_NULL_SQL),
    (host_jobs.hour_of_day, host_jobs.HOUR_OF_DAY_SQL),
    (pod_jobs.sum_across_pods, pod_jobs.SUM_ACROSS_PODS_SQL),
    (pod_jobs.namespace_resource_rollup, pod_jobs.NAMESPACE_RESOURCE_ROLLUP_SQL),
    (run_jobs.collection_run_status, run_jobs.COLLECTION_RUN_STATUS_SQL),
    (sample_jobs.late_arrival_report, sample_jobs.LATE_ARRIVAL_REPORT_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1e6)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    expected = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
