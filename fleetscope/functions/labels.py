"""Label-set handling.

A series is a metric name plus its labels, where a label with an empty value is
the same as an absent label and the order of entries never matters.  Maps cannot
be grouped or joined on in Spark, so the canonical form used as a key is the
sorted array of (key, value) entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty_labels(labels) -> Column:
    """The label map without entries whose value is empty or null."""
    return F.map_filter(_col(labels), lambda k, v: v.isNotNull() & (v != F.lit("")))


def series_key(labels) -> Column:
    """Groupable canonical form of a label set: sorted non-empty entries."""
    return F.array_sort(F.map_entries(non_empty_labels(labels)))


def canonical_labels(labels) -> Column:
    """Label map with empty entries removed and keys in sorted order."""
    return F.map_from_entries(series_key(labels))


def labels_from_key(key) -> Column:
    """Back from the canonical entry array to a map."""
    return F.map_from_entries(_col(key))


def label_value(labels, name: str, absent=None) -> Column:
    """Value of one label; ``absent`` (default null) when missing or empty."""
    v = _col(labels).getItem(name)
    v = F.when(v != F.lit(""), v)
    if absent is not None:
        v = F.coalesce(v, F.lit(absent))
    return v
