"""Jobs over the sample tables, including the odd copy with nulls and repeats."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetscope.plans import host_jobs, pod_jobs, response_jobs, run_jobs, sample_jobs
from fleetscope.sources import csv_io


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


JOBS = [host_jobs.node_table_load, host_jobs.infinity_to_null, host_jobs.fill_gaps, host_jobs.head_tail,
        host_jobs.run_summary, host_jobs.reconstruction_error, host_jobs.reindex_to_grid,
        pod_jobs.feature_table, pod_jobs.namespace_resource_rollup, pod_jobs.reindex_per_series,
        sample_jobs.sample_quality_report, sample_jobs.counter_reset_events, sample_jobs.merge_labelled_metrics,
        sample_jobs.node_metrics_table, sample_jobs.pod_metrics_table, response_jobs.range_response_ingest,
        run_jobs.collection_run_tables, run_jobs.collection_run_status]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs(spark, tables, job):
    df = job(spark, tables)
    assert df.count() >= 0


def test_feature_table_shape(spark, data_dir):
    ft = pod_jobs.feature_table(spark, os.path.join(data_dir, "sf0.001"))
    assert len(ft.columns) == 2 + 34
    nulls = ft.select([F.count_if(F.col(c).isNull()).alias(c) for c in ft.columns[2:]]).first()
    assert sum(nulls) == 0


def test_duplicate_count_matches_sql(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = sample_jobs.duplicate_count(spark, tables).first()
    con = duckdb.connect()
    rows, distinct = con.execute(
        f"select count(*), count(distinct seq) from '{tables}/metric_samples.parquet'").fetchone()
    assert got.rows == rows and got.redeliveries == rows - distinct


def test_exports_round_trip(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "nodes")
    rows = host_jobs.node_table_export(spark, tables, out)
    back = csv_io.read_csv_table(spark, out, rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    pods = pod_jobs.pod_table_export(spark, tables, os.path.join(scratch, "pods"))
    back = csv_io.read_csv_table(spark, os.path.join(scratch, "pods"), pods.schema)
    assert back.exceptAll(pods).count() == 0
    empty = rows.limit(0)
    assert csv_io.write_csv_table(empty, os.path.join(scratch, "empty")) is False
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_anomaly_index_files(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "indices")
    flagged = host_jobs.anomaly_index_export(spark, tables, out).collect()
    nodes = {r.node for r in flagged}
    assert {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("node=")} == nodes
    for node in nodes:
        folder = os.path.join(out, f"node={node}")
        lines = [int(x) for f in sorted(os.listdir(folder)) if f.endswith(".txt")
                 for x in open(os.path.join(folder, f)).read().split()]
        assert lines == sorted(r.row_index for r in flagged if r.node == node)
