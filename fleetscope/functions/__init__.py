"""Column-level functions: value parsing, label handling, time and ratio helpers."""

from fleetscope.functions.values import (
    epoch_to_timestamp,
    finite_or_null,
    hour_of_day,
    is_finite,
    nan_to_null,
    parse_value_text,
    safe_ratio,
)
from fleetscope.functions.labels import (
    canonical_labels,
    label_value,
    series_key,
)
from fleetscope.functions.timegrid import (
    TimeGrid,
    on_grid,
    step_index,
    step_time,
)

__all__ = [
    "TimeGrid",
    "canonical_labels",
    "epoch_to_timestamp",
    "finite_or_null",
    "hour_of_day",
    "is_finite",
    "label_value",
    "nan_to_null",
    "on_grid",
    "parse_value_text",
    "safe_ratio",
    "series_key",
    "step_index",
    "step_time",
]
