"""The detector feature table: base metrics plus differences, rolling statistics, lags,
ratios and hour of day, computed per series in one pass of window steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.values import hour_of_day, safe_ratio
from fleetscope.operators import fill, series

# (name, numerator, denominator) of the interaction ratios, each added only when
# both of its columns are present.
RATIO_FEATURES = (
    ("agg_pod_cpu_to_node_cpu_ratio", "aggregated_pod_cpu_usage", "cpu_usage"),
    ("agg_pod_mem_to_node_mem_ratio", "aggregated_pod_memory_usage", "memory_usage"),
    ("node_net_rx_tx_ratio", "network_receive_bytes", "network_transmit_bytes"),
)


def feature_names(base: Sequence[str]) -> list[str]:
    """Feature columns in their fixed order for the given base columns."""
    names = list(base)
    names += [f"{b}_diff" for b in base]
    for b in base:
        names += [f"{b}_rolling_mean", f"{b}_rolling_std"]
    names += [f"{b}_lag1" for b in base]
    names += [r for r, a, b in RATIO_FEATURES if a in base and b in base]
    names.append("hour_of_day")
    return names


def build_features(filled: DataFrame, base: Sequence[str], by: Sequence[str],
                   ts: str = "timestamp", rows: int = series.DEFAULT_ROLLING_ROWS,
                   refill: bool = True) -> DataFrame:
    """Derive every feature from complete base columns, then repair the nulls it creates.

    All derived columns come from the base columns only (no features of
    features).  The window steps share one partitioning and sort.  The final
    fill makes the first row's difference, deviation and lag copies of the
    second row's values.
    """
    rolling = []
    for b in base:
        rolling += series.rolling_mean_columns([b], by, ts, rows)
        rolling += series.rolling_std_columns([b], by, ts, rows)
    ratios = [safe_ratio(a, d).alias(r) for r, a, d in RATIO_FEATURES if a in base and d in base]
    out = filled.select(
        *by, ts, *[F.col(b) for b in base],
        *series.first_difference_columns(base, by, ts),
        *rolling,
        *series.lag_columns(base, by, ts, 1),
        *ratios,
        hour_of_day(ts).alias("hour_of_day"),
    )
    if refill:
        derived = [c for c in feature_names(base) if c not in base and c != "hour_of_day"]
        out = fill.fill_gaps(out, derived, by=by, order=ts)
    return out.select(*by, ts, *feature_names(base))
