"""Jobs over the collected pod table (``pod_metrics_wide``) and its join with hosts.

Pod rows are keyed by their declared labels (namespace, pod, container, node,
cpu), which stay text and are never mistaken for metrics.  Roll-ups aggregate
with map-side partial aggregation, so a namespace holding a large share of the
rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators import fill, grid
from fleetscope.operators.features import build_features
from fleetscope.operators.tables import (HOST_METRICS, POD_LABELS, POD_METRICS,
                                         normalize_labels as normalize_label_columns, pod_rows)
from fleetscope.plans.host_jobs import validated_hosts
from fleetscope.plans.settings import ROLLING_ROWS
from fleetscope.session import scratch_path
from fleetscope.sources import csv_io
from fleetscope.sources.tables import read_table, stored

TS = "timestamp"
POD_SUMS = ("aggregated_pod_cpu_usage", "aggregated_pod_memory_usage")
FEATURE_BASE = (*HOST_METRICS, *POD_SUMS)


def load_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pod_metrics_wide", [*POD_LABELS, TS, *POD_METRICS])


def validated_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pod_rows(load_pods(spark, tables_dir))


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pod row with missing labels written as N/A and NaN cells nulled."""
    return normalize_label_columns(load_pods(spark, tables_dir))


def pod_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated row per pod label set and timestamp."""
    return validated_pods(spark, tables_dir)


def pod_table_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Validated pod rows, labels then timestamp then metrics; also written as headed CSV."""
    rows = validated_pods(spark, tables_dir).select(*POD_LABELS, TS, *POD_METRICS)
    csv_io.write_csv_table(rows.orderBy(*POD_LABELS, TS), output_path or scratch_path(spark, "pod_table"))
    return rows


def pod_sums(pods: DataFrame, by=("node",)) -> DataFrame:
    """Per key and timestamp: summed pod CPU and memory, 0 when every value is missing."""
    return pods.groupBy(*by, TS).agg(
        F.coalesce(F.sum("pod_cpu_usage"), F.lit(0.0)).alias("aggregated_pod_cpu_usage"),
        F.coalesce(F.sum("pod_memory_usage"), F.lit(0.0)).alias("aggregated_pod_memory_usage"))


def sum_across_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pod_sums(validated_pods(spark, tables_dir))


def namespace_resource_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per namespace and timestamp: pods reporting, total CPU and total memory."""
    return validated_pods(spark, tables_dir).groupBy("namespace", TS).agg(
        F.count(F.lit(1)).alias("pods"),
        F.coalesce(F.sum("pod_cpu_usage"), F.lit(0.0)).alias("cpu"),
        F.coalesce(F.sum("pod_memory_usage"), F.lit(0.0)).alias("memory"))


def approx_percentile_threshold(spark: SparkSession, tables_dir: str, p: float = 0.95,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate percentile of pod memory per namespace, with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a very large namespace never needs all of its values in one
    buffer.  ``n`` is exact.
    """
    return validated_pods(spark, tables_dir).groupBy("namespace").agg(
        F.count("pod_memory_usage").alias("n"),
        F.percentile_approx("pod_memory_usage", p, accuracy).alias("p95"))


def reindex_per_series(spark: SparkSession, tables_dir: str, step_seconds: int = 15) -> DataFrame:
    """Each pod series on its own grid between its first and last timestamp."""
    return grid.reindex_to_grid(validated_pods(spark, tables_dir), POD_METRICS, by=POD_LABELS, ts=TS,
                                step_seconds=step_seconds)


def hosts_with_pod_sums(spark: SparkSession, tables_dir: str, how: str = "full_outer") -> DataFrame:
    """Host rows joined with pod sums on (node, timestamp).

    Both sides are aggregated by (node, timestamp), so the join reuses their
    hash partitioning without another shuffle.
    """
    hosts = validated_hosts(spark, tables_dir)
    sums = pod_sums(validated_pods(spark, tables_dir))
    return hosts.join(sums, ["node", TS], how)


def join_node_and_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts_with_pod_sums(spark, tables_dir).select("node", TS, *HOST_METRICS, *POD_SUMS)


def pod_cpu_share_of_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of host CPU used by its pods where both sides have a row."""
    j = hosts_with_pod_sums(spark, tables_dir, "inner")
    return j.select("node", TS, F.col("aggregated_pod_cpu_usage").alias("pod_cpu"), "cpu_usage",
                    F.try_divide(F.col("aggregated_pod_cpu_usage"), F.col("cpu_usage") + F.lit(1e-9))
                    .alias("share"))


def require_inputs(spark: SparkSession, tables_dir: str) -> None:
    """Raise ``ValueError`` when the host table or the pod table is empty."""
    for name in ("node_metrics_wide", "pod_metrics_wide"):
        if read_table(spark, tables_dir, name, ["node"]).isEmpty():
            raise ValueError(f"input table {name} is empty")


def timeline_features(joined: DataFrame, by=("node",), step_seconds: int = 15, rows: int = ROLLING_ROWS) -> DataFrame:
    """Features of each timeline: put on its own grid, filled, expanded into differences, rolling
    statistics, lags, ratios and hour of day, and filled again."""
    gridded = grid.reindex_to_grid(joined, FEATURE_BASE, by=by, ts=TS, step_seconds=step_seconds)
    filled = fill.fill_gaps(gridded, FEATURE_BASE, by=by, order=TS)
    return build_features(filled, FEATURE_BASE, by=by, ts=TS, rows=rows)


def host_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    require_inputs(spark, tables_dir)
    return timeline_features(hosts_with_pod_sums(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Each host's complete feature table from host metrics and pod sums, written and read back."""
    return stored(host_features(spark, tables_dir), output_path, "features")


def fleet_timeline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the whole fleet as one timeline: host metrics averaged, pod metrics summed.

    Both tables are reduced to one row per timestamp before they meet, so the windows over the
    timeline see as many rows as there are timestamps, however large the fleet.
    """
    require_inputs(spark, tables_dir)
    hosts = validated_hosts(spark, tables_dir).groupBy(TS).agg(*[F.avg(m).alias(m) for m in HOST_METRICS])
    pods = pod_sums(normalize_label_columns(load_pods(spark, tables_dir).distinct()), by=())
    return timeline_features(hosts.join(pods, TS, "full_outer"), by=())


def combine_collector_files(spark: SparkSession, host_file: str, pod_file: str) -> DataFrame:
    """Host metrics and pod sums per timestamp, from the two CSV files that a collection run leaves.

    The host file starts with an unnamed time column, the pod file with the declared labels.  A
    missing file is an error."""
    column = lambda kind: lambda name: T.StructField(name, kind())
    time, text, number = T.StructField(TS, T.TimestampType()), column(T.StringType), column(T.DoubleType)
    hosts = csv_io.read_csv_table(spark, host_file, T.StructType([time, *map(number, HOST_METRICS)]))
    pods = csv_io.read_csv_table(spark, pod_file, T.StructType([*map(text, POD_LABELS), time, *map(number, POD_METRICS)]))
    sums = pods.groupBy(TS).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"aggregated_{m}") for m in POD_METRICS])
    return hosts.join(sums, TS, "full_outer")


# Validated pod rows in DuckDB: labels N/A when null, NaN cells null, largest value per label set and time.
_POD_ROWS_SQL = """
WITH pods AS (
  SELECT coalesce(namespace, 'N/A') AS namespace, coalesce(pod, 'N/A') AS pod,
         coalesce(container, 'N/A') AS container, coalesce(node, 'N/A') AS node, coalesce(cpu, 'N/A') AS cpu,
         "timestamp",
         max(CASE WHEN NOT isnan(pod_cpu_usage) THEN pod_cpu_usage END) AS pod_cpu_usage,
         max(CASE WHEN NOT isnan(pod_memory_usage) THEN pod_memory_usage END) AS pod_memory_usage
  FROM pod_metrics_wide GROUP BY ALL)
"""

# DuckDB statement of what ``sum_across_pods`` returns.
SUM_ACROSS_PODS_SQL = _POD_ROWS_SQL + """
SELECT node, "timestamp", coalesce(sum(pod_cpu_usage), 0) AS aggregated_pod_cpu_usage,
       coalesce(sum(pod_memory_usage), 0) AS aggregated_pod_memory_usage
FROM pods GROUP BY node, "timestamp"
"""

# DuckDB statement of what ``namespace_resource_rollup`` returns.
NAMESPACE_RESOURCE_ROLLUP_SQL = _POD_ROWS_SQL + """
SELECT namespace, "timestamp", count(*) AS pods, coalesce(sum(pod_cpu_usage), 0) AS cpu,
       coalesce(sum(pod_memory_usage), 0) AS memory
FROM pods GROUP BY namespace, "timestamp"
"""
