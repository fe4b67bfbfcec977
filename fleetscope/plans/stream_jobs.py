"""Streaming jobs run to the end of the available input.

Each job streams the sample table's files through its Structured Streaming
query (``availableNow``), with its checkpoint and sink under the session's
checkpoint folder, and returns the sink's final contents.  Rerunning with the
same folders resumes from the checkpoint: with a ``work_dir``, only final rows come out
until the caller says with ``input_ended`` that nothing more will arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope.plans.settings import DEFAULT_GRID, LOOKBACK_SECONDS
from fleetscope.session import scratch_path
from fleetscope.sources.tables import stored, table_path
from fleetscope.streaming import samples as ST

LATENESS_SECONDS = 600


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a glob, so that the file source watches the table's files
    path = table_path(tables_dir, "metric_samples")
    return ST.sample_stream(spark, path[:-1] + "*")


def _folders(spark: SparkSession, name: str, work_dir: str | None):
    root = work_dir or scratch_path(spark, name)
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def streaming_clean_samples(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned accepted samples, maintained by a streaming job with ten minutes of allowed lateness.

    Rows dropped as too late are counted per metric in the table ``late_counts`` beside the samples.
    """
    sink, cp = _folders(spark, "streaming_clean_samples", work_dir)
    q = ST.start_clean_samples(_source(spark, tables_dir), sink, cp, LATENESS_SECONDS, available_now=True)
    q.awaitTermination()
    stored(ST.read_late_counts(spark, sink), os.path.join(sink, "late_counts"), "late_counts")
    return ST.read_clean_samples(spark, sink)


def streaming_sample_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            input_ended: bool = False) -> DataFrame:
    """Accepted and too-late samples per metric and minute, from a streaming job."""
    sink, cp = _folders(spark, "streaming_sample_counts", work_dir)
    q = ST.start_sample_counts(_source(spark, tables_dir), sink, cp, LATENESS_SECONDS, available_now=True)
    q.awaitTermination()
    if input_ended or work_dir is None:
        ST.finish_sample_counts(spark, sink)
    return ST.read_sample_counts(spark, sink)


def streaming_node_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           grid_=DEFAULT_GRID, input_ended: bool = False) -> DataFrame:
    """The per-host step table maintained from the stream; each step emitted once final."""
    sink, cp = _folders(spark, "streaming_node_metrics", work_dir)
    q = ST.start_node_metrics(_source(spark, tables_dir), sink, cp, grid_, LOOKBACK_SECONDS,
                              LATENESS_SECONDS, available_now=True)
    q.awaitTermination()
    if input_ended or work_dir is None:
        ST.finish_node_metrics(spark, sink, grid_, LOOKBACK_SECONDS)
    return ST.read_node_metrics(spark, sink)
