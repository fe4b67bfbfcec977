"""Regular grids per series: reindexing, grid checks and step inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.timegrid import TimeGrid

MICROS = 1_000_000


def reindex_to_grid(df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = (),
                    ts: str = "timestamp", step_seconds: float = 15,
                    step_col: str | None = None) -> DataFrame:
    """Put each series on its own grid ``min(ts) + k * step`` up to ``max(ts)``.

    Rows exactly on a grid point keep their values, missing grid points become
    rows of nulls and rows between grid points are dropped (not moved), but the
    last of them still tells how far the grid goes.  Input must be unique per
    (by, ts).  ``step_col`` names a column with each series' own step in seconds;
    without it all series use ``step_seconds``.

    One hash partitioning by ``by`` and one sort by time serve the whole step:
    each on-grid row is exploded into itself plus the empty steps up to the next
    on-grid row, so no grid table is built and no join is needed.
    """
    step_us = F.col(step_col).cast("long") * MICROS if step_col else F.lit(int(step_seconds * MICROS))
    w_all = Window.partitionBy(*by)
    w_ord = Window.partitionBy(*by).orderBy(F.col(ts).asc())
    us = F.unix_micros(F.col(ts))
    anchored = df.withColumn("__lo", F.min(us).over(w_all)).withColumn("__hi", F.max(us).over(w_all))
    on = anchored.where(F.pmod(us - F.col("__lo"), step_us) == 0)
    on = on.withColumn("__next", F.lead(us).over(w_ord))
    missing = F.coalesce((F.col("__next") - us) / step_us - 1, F.floor((F.col("__hi") - us) / step_us)).cast("long")
    exploded = on.select("*", F.explode(F.sequence(F.lit(0).cast("long"), missing)).alias("__j"))
    first = F.col("__j") == 0
    return exploded.select(
        *by, *([step_col] if step_col and step_col not in by else []),
        F.timestamp_micros(us + F.col("__j") * step_us).alias(ts),
        *[F.when(first, F.col(c)).alias(c) for c in value_cols],
    )


def snap_to_grid(df: DataFrame, value_cols: Sequence[str], grid: TimeGrid, by: Sequence[str] = (),
                 ts: str = "timestamp") -> DataFrame:
    """Move rows that were read late back to their step and join those that share one.

    A row belongs to the last step at or before it, also outside the grid's own range.  Each column
    takes its earliest known value in the step, at equal times the largest.  ``moved`` counts the
    row's values that were read after the step itself.
    """
    step = grid.time(grid.index(ts))
    read = {c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(ts).alias("t"), (-F.col(c)).alias("v")))).alias(f"__{c}") for c in value_cols}
    joined = df.groupBy(*by, step.alias("__step")).agg(*read.values())
    moved = sum((F.coalesce((F.col(f"__{c}.t") > F.col("__step")).cast("int"), F.lit(0)) for c in value_cols), F.lit(0))
    return joined.select(*by, F.col("__step").alias(ts), *[(-F.col(f"__{c}.v")).alias(c) for c in value_cols], moved.alias("moved"))


def infer_step(df: DataFrame, by: Sequence[str] = (), ts: str = "timestamp") -> DataFrame:
    """Per series: number of distinct timestamps and the common step in seconds.

    The step is null unless there are at least three timestamps and every
    consecutive difference is the same; any gap or off-grid row makes it null.
    """
    distinct = df.select(*by, ts).distinct()
    w = Window.partitionBy(*by).orderBy(F.col(ts).asc())
    diffs = distinct.withColumn(
        "__d", (F.unix_micros(F.col(ts)) - F.unix_micros(F.lag(ts).over(w))) / F.lit(float(MICROS)))
    agg = diffs.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.min("__d").alias("__lo"), F.max("__d").alias("__hi"))
    step = F.when((F.col("rows") >= 3) & (F.col("__lo") == F.col("__hi")), F.col("__lo"))
    return agg.select(*by, F.col("rows").cast("long").alias("rows"),
                      step.cast("double").alias("step_seconds"))
