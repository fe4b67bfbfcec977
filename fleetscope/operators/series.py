"""Row-ordered features along each series: differences, rolling statistics, lags, positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROLLING_ROWS = 20


def _w(by: Sequence[str], order: str):
    return Window.partitionBy(*by).orderBy(F.col(order).asc())


def first_difference_columns(cols: Sequence[str], by: Sequence[str], order: str = "timestamp"):
    w = _w(by, order)
    return [(F.col(c) - F.lag(c, 1).over(w)).alias(f"{c}_diff") for c in cols]


def rolling_mean_columns(cols: Sequence[str], by: Sequence[str], order: str = "timestamp",
                         rows: int = DEFAULT_ROLLING_ROWS):
    w = _w(by, order).rowsBetween(-(rows - 1), Window.currentRow)
    return [F.avg(c).over(w).alias(f"{c}_rolling_mean") for c in cols]


def rolling_std_columns(cols: Sequence[str], by: Sequence[str], order: str = "timestamp",
                        rows: int = DEFAULT_ROLLING_ROWS):
    w = _w(by, order).rowsBetween(-(rows - 1), Window.currentRow)
    return [F.stddev_samp(c).over(w).alias(f"{c}_rolling_std") for c in cols]


def lag_columns(cols: Sequence[str], by: Sequence[str], order: str = "timestamp", k: int = 1):
    w = _w(by, order)
    return [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for c in cols]


def first_difference(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                     order: str = "timestamp") -> DataFrame:
    """``<c>_diff`` = value minus the previous row's value (null on the first row)."""
    return df.select(*by, order, *first_difference_columns(cols, by, order))


def rolling_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 order: str = "timestamp", rows: int = DEFAULT_ROLLING_ROWS) -> DataFrame:
    """``<c>_rolling_mean`` over this row and the ``rows - 1`` before it; nulls skipped."""
    return df.select(*by, order, *rolling_mean_columns(cols, by, order, rows))


def rolling_std(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                order: str = "timestamp", rows: int = DEFAULT_ROLLING_ROWS) -> DataFrame:
    """``<c>_rolling_std``: sample deviation on the same frame; null with fewer than 2 values."""
    return df.select(*by, order, *rolling_std_columns(cols, by, order, rows))


def lag_features(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 order: str = "timestamp", k: int = 1) -> DataFrame:
    """``<c>_lag<k>``: the value k rows earlier."""
    return df.select(*by, order, *lag_columns(cols, by, order, k))


def row_positions(df: DataFrame, by: Sequence[str] = (), order: str = "timestamp",
                  step_seconds: float | None = None) -> DataFrame:
    """0-based ``row_index`` in time order; with a step, also ``grid_index`` from the first row."""
    w = _w(by, order)
    out = df.withColumn("row_index", (F.row_number().over(w) - 1).cast("long"))
    if step_seconds:
        first = F.min(order).over(Window.partitionBy(*by))
        out = out.withColumn(
            "grid_index",
            F.floor((F.unix_micros(F.col(order)) - F.unix_micros(first))
                    / F.lit(int(step_seconds * 1_000_000))).cast("long"))
    return out


def head_tail(df: DataFrame, by: Sequence[str] = (), order: str = "timestamp",
              n: int = 5) -> DataFrame:
    """The first and last ``n`` rows of each series, marked ``part`` = head or tail.

    Rows are unique in ``by`` and ``order``; one that is in both parts counts as head.  Ranks are cut
    off at ``n`` before rows are shuffled, so each task sends at most 2 n rows for a series.
    """
    ends = []
    for part, direction in (("head", F.col(order).asc()), ("tail", F.col(order).desc())):
        ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*by).orderBy(direction)))
        ends.append(ranked.where(F.col("__rank") <= n).drop("__rank").withColumn("part", F.lit(part)))
    first = F.row_number().over(Window.partitionBy(*by, order).orderBy("part"))
    return ends[0].unionByName(ends[1]).withColumn("__copy", first).where("__copy = 1").drop("__copy")
