"""Per-key scaling, ensembles and exact percentile thresholds.

Statistics are computed as window aggregates over the key partition, so a chain
of scaling steps reuses the one hash partitioning of the input and no statistic
ever goes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _whole(by: Sequence[str]):
    return Window.partitionBy(*by)


def standardize_columns(cols: Sequence[str], by: Sequence[str], suffix: str = "_z",
                        absolute: bool = False) -> list[Column]:
    """(x - mean) / population deviation per key; 0 for a constant column (min = max)."""
    w = _whole(by)
    out = []
    for c in cols:
        x = F.col(c)
        z = (x - F.avg(x).over(w)) / F.stddev_pop(x).over(w)
        z = F.when(F.max(x).over(w) == F.min(x).over(w), F.lit(0.0)).otherwise(z)
        if absolute:
            z = F.abs(z)
        out.append(z.alias(f"{c}{suffix}"))
    return out


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                suffix: str = "_z", keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with the population deviation, per key."""
    return df.select(*by, *keep, *standardize_columns(cols, by, suffix))


def minmax_columns(cols: Sequence[str], by: Sequence[str], names: Sequence[str] | None = None
                   ) -> list[Column]:
    """(x - min) / (max - min) per key; 0 for every row when max = min."""
    w = _whole(by)
    names = list(names) if names else list(cols)
    out = []
    for c, name in zip(cols, names):
        x = F.col(c)
        lo, hi = F.min(x).over(w), F.max(x).over(w)
        out.append(F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)).alias(name))
    return out


def minmax_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 names: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*by, *keep, *minmax_columns(cols, by, names))


def ensemble_score(cols: Sequence[str]) -> Column:
    """Unweighted mean of already rescaled scores."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total / F.lit(float(len(cols)))


def exact_percentile(df: DataFrame, col: str, by: Sequence[str] = (), p: float = 0.95,
                     name: str = "threshold", accuracy: int = 1000) -> DataFrame:
    """Exact percentile per key, linear between the ranks around (n - 1) * p.

    A sketch of each key's values gives two bounds that surely enclose both ranks, with about
    ``6 / accuracy`` of the rows between them.  Rows below are only counted, and of those between
    the bounds, each distinct value is counted and ranked.  So no task sorts all rows of a key.
    Returns one row per key with ``n`` and the percentile; keys without a value have none.
    """
    key, value = F.struct(*by, F.lit(0).alias("__all")), F.col(col).cast("double")
    known = df.where(F.col(col).isNotNull()).select(key.alias("__key"), value.alias("__v"))
    margin = 3 / accuracy
    ends = [max(p - margin, 0.0), min(p + margin, 1.0)]
    bounds = known.groupBy("__key").agg(F.count("*").alias("n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
                                        F.percentile_approx("__v", ends, accuracy).alias("__q"))
    # few rows have no room between the bounds for the sketch's error
    few = F.col("n") < 4 * accuracy
    bounds = bounds.select("__key", "n", F.when(few, F.col("__min")).otherwise(F.col("__q")[0]).alias("__low"),
                           F.when(few, F.col("__max")).otherwise(F.col("__q")[1]).alias("__high"))
    counted = (known.join(bounds, "__key").where(F.col("__v") <= F.col("__high"))
               .groupBy("__key", "n", F.when(F.col("__v") >= F.col("__low"), F.col("__v")).alias("__v")).agg(F.count("*").alias("__rows")))
    upto = F.sum("__rows").over(Window.partitionBy("__key").orderBy(F.col("__v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("__upto", upto)
    pos = (F.col("n") - 1) * F.lit(p)
    at = lambda rank: F.min(F.when(F.col("__upto") > rank, F.col("__v")))
    picked = ranked.groupBy("__key", "n").agg(at(F.floor(pos)).alias("__lo"), at(F.ceil(pos)).alias("__hi"))
    return picked.select(*[F.col(f"__key.{c}").alias(c) for c in by], "n", (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * (pos - F.floor(pos))).alias(name))


def with_percentile(df: DataFrame, col: str, by: Sequence[str] = (), p: float = 0.95,
                    name: str = "threshold") -> DataFrame:
    """Attach each key's exact percentile of ``col`` to all of its rows.

    One window sort by (key, value) ranks the rows; the values at the two ranks
    around (n - 1) * p are then picked with whole-partition aggregates of the
    same window partition, so no join back is needed.
    """
    w_rank = Window.partitionBy(*by).orderBy(F.col(col).asc_nulls_last())
    w_all = Window.partitionBy(*by)
    ranked = df.select("*", (F.row_number().over(w_rank) - 1).alias("__r"),
                       F.count(F.col(col)).over(w_all).alias("__n"))
    pos = (F.col("__n") - 1) * F.lit(p)
    lo = F.max(F.when(F.col("__r") == F.floor(pos), F.col(col))).over(w_all)
    hi = F.max(F.when(F.col("__r") == F.ceil(pos), F.col(col))).over(w_all)
    frac = pos - F.floor(pos)
    return ranked.select("*", (lo + (hi - lo) * frac).alias(name)).drop("__r", "__n")
