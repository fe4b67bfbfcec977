"""Gap filling along each series in time order.

All fills work by row position, not elapsed time, so a row two places away counts
twice as far whatever the timestamps say.

A series is cut into blocks of time, so that a very long one is filled by many
tasks.  Within a block, running frames find each row's known neighbours (a forward
pass and a backward pass over descending time; a frame ending at UNBOUNDED
FOLLOWING would be recomputed for every row).  Where a block has none, they come
from the nearest block that has one, by a second pass over one row for each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "__pos"
_KEY = "__key"
# Time that one block spans: 5,760 rows at a step of 15 seconds.
BLOCK_SECONDS = 86_400


def _shifted(known: Column, by: Column) -> Column:
    # a (position, value) pair moved from its block to the whole series; null stays null
    return F.when(known.isNotNull(), F.struct((known["p"] + by).alias("p"), known["v"].alias("v")))


def _neighbour_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str,
                       previous: bool, following: bool, block_seconds: int) -> DataFrame:
    """Add each row's position in its series and, per column, the nearest known (position, value) pairs."""
    # one struct as key: rows whose series columns are null meet their block's edges too
    block = F.floor(F.col(order).cast("double") / block_seconds).alias("__block")
    keyed = df.withColumn(_KEY, F.struct(*by, block))
    in_block = Window.partitionBy(_KEY).orderBy(F.col(order).asc())
    running = (Window.unboundedPreceding, Window.currentRow)
    rows = keyed.withColumn(_POS, F.row_number().over(in_block).cast("long"))
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(_POS).alias("p"), F.col(c).alias("v"))) for c in cols}

    series = [F.col(f"{_KEY}.{c}") for c in by]
    earlier = Window.partitionBy(*series).orderBy(F.col(f"{_KEY}.__block").asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*series).orderBy(F.col(f"{_KEY}.__block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(_KEY).agg(F.count("*").alias("__rows"), *[F.min(known[c]).alias(f"__first_{c}") for c in cols],
                                    *[F.max(known[c]).alias(f"__last_{c}") for c in cols])
    blocks = blocks.withColumn("__start", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    edges = [F.last(_shifted(F.col(f"__last_{c}"), F.col("__start")), ignorenulls=True).over(earlier).alias(f"__before_{c}") for c in cols if previous]
    edges += [F.last(_shifted(F.col(f"__first_{c}"), F.col("__start")), ignorenulls=True).over(later).alias(f"__after_{c}") for c in cols if following]

    if previous:
        rows = rows.select("*", *[F.last(known[c], ignorenulls=True).over(in_block.rowsBetween(*running)).alias(f"__prev_{c}") for c in cols])
    if following:
        backward = Window.partitionBy(_KEY).orderBy(F.col(order).desc()).rowsBetween(*running)
        rows = rows.select("*", *[F.last(known[c], ignorenulls=True).over(backward).alias(f"__next_{c}") for c in cols])
    found = rows.join(blocks.select(_KEY, "__start", *edges), _KEY)
    near = {_POS: F.col(_POS) + F.col("__start")}
    for side, edge, wanted in (("prev", "before", previous), ("next", "after", following)):
        if wanted:
            near |= {f"__{side}_{c}": F.coalesce(_shifted(F.col(f"__{side}_{c}"), F.col("__start")), F.col(f"__{edge}_{c}")) for c in cols}
    return found.select(*df.columns, *[c.alias(name) for name, c in near.items()])


def _interpolated(c: str) -> Column:
    prev, nxt = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
    return prev["v"] + (nxt["v"] - prev["v"]) * (F.col(_POS) - prev["p"]) / (nxt["p"] - prev["p"])


def _finish(df: DataFrame, cols: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
    out = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns
           if not c.startswith("__")]
    return df.select(*out)


def forward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 order: str = "timestamp", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """A null takes the nearest earlier known value of its series, without limit."""
    df = _neighbour_columns(df, cols, by, order, previous=True, following=False, block_seconds=block_seconds)
    return _finish(df, cols, {c: F.coalesce(F.col(c), F.col(f"__prev_{c}")["v"]) for c in cols})


def backward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  order: str = "timestamp", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """A null takes the nearest later known value of its series, without limit."""
    df = _neighbour_columns(df, cols, by, order, previous=False, following=True, block_seconds=block_seconds)
    return _finish(df, cols, {c: F.coalesce(F.col(c), F.col(f"__next_{c}")["v"]) for c in cols})


def interpolate_linear(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                       order: str = "timestamp", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Interior nulls on the straight line between known neighbours, by position.

    Trailing nulls take the last known value; leading nulls stay null.
    """
    df = _neighbour_columns(df, cols, by, order, previous=True, following=True, block_seconds=block_seconds)
    return _finish(df, cols, {
        c: F.coalesce(F.col(c), _interpolated(c), F.col(f"__prev_{c}")["v"]) for c in cols
    })


def fill_gaps(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
              order: str = "timestamp", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Complete every column: interpolate interior gaps, extend both edges, zero empty columns.

    Equivalent to a linear interpolation followed by forward fill, backward fill
    and a final fill with 0 for columns that are null on every row of a series.
    """
    df = _neighbour_columns(df, cols, by, order, previous=True, following=True, block_seconds=block_seconds)
    return _finish(df, cols, {
        c: F.coalesce(F.col(c), _interpolated(c), F.col(f"__prev_{c}")["v"],
                      F.col(f"__next_{c}")["v"], F.lit(0.0)).cast("double")
        for c in cols
    })
