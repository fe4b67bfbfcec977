"""Validation of collected wide tables: host metrics and pod metrics.

Collected tables arrive with repeated rows, NaN or infinite cells and, for some
hosts, metrics read a second late that sit on their own off-grid rows.  These
operators give one clean row per key and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.values import finite_or_null, nan_to_null
from fleetscope.operators.fill import fill_gaps

HOST_METRICS = ("cpu_usage", "memory_usage", "network_receive_bytes", "network_transmit_bytes")
POD_LABELS = ("namespace", "pod", "container", "node", "cpu")
POD_METRICS = ("pod_cpu_usage", "pod_memory_usage", "pod_network_receive_bytes",
               "pod_network_transmit_bytes")
MISSING_LABEL = "N/A"


def host_rows(raw: DataFrame, metrics: Sequence[str] = HOST_METRICS,
              keys: Sequence[str] = ("node",), ts: str = "timestamp",
              row_filter=None) -> DataFrame:
    """One row per host and timestamp; each metric the largest finite value there.

    NaN and infinite cells become null first, so a repeated or split row never
    hides a good value behind a bad one.  ``row_filter`` (a Column on the raw
    table) is applied before the aggregation, where Catalyst can push it down.
    """
    src = raw if row_filter is None else raw.where(row_filter)
    return src.groupBy(*keys, ts).agg(*[F.max(finite_or_null(m)).alias(m) for m in metrics])


def normalize_labels(raw: DataFrame, labels: Sequence[str] = POD_LABELS,
                     metrics: Sequence[str] = POD_METRICS, ts: str = "timestamp") -> DataFrame:
    """Label columns as text, ``N/A`` where missing; NaN metric cells as null.

    Declared labels are never treated as metrics, even when they look numeric.
    """
    return raw.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL)).alias(c) for c in labels],
        F.col(ts),
        *[nan_to_null(F.col(m)).alias(m) for m in metrics],
    )


def pod_rows(raw: DataFrame, labels: Sequence[str] = POD_LABELS,
             metrics: Sequence[str] = POD_METRICS, ts: str = "timestamp") -> DataFrame:
    """One row per pod label set and timestamp; each metric the largest non-null value."""
    norm = normalize_labels(raw, labels, metrics, ts)
    return norm.groupBy(*labels, ts).agg(*[F.max(m).alias(m) for m in metrics])


def filled_rows(rows: DataFrame, metrics: Sequence[str], by: Sequence[str] = ("node",),
                ts: str = "timestamp") -> DataFrame:
    """Rows of each key made complete by ``fill_gaps`` (no rows are added)."""
    return fill_gaps(rows, metrics, by=by, order=ts)
