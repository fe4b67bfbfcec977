"""Range-query semantics over a sample table: series selection, counter rates and
gauge values at regular evaluation steps.

Evaluation steps are ``origin + k * step`` for k in [0, n_steps).  A sample is
routed to the steps that need it, with an ``explode`` of a short integer range:
a gauge's to those at which it is the latest one, a counter's to those at which
it is the first or the last one of the range.  With samples as frequent as
steps that is one or two rows for each sample, however long the range is.  There
is no range join and no cross product.

Grid parameters may be literals or per-row columns, so many collection windows
(each with its own origin and step) can be evaluated in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import label_value

MICROS = 1_000_000


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def utc(wall_time: str) -> Column:
    """A literal timestamp from UTC wall time, such as ``2026-03-02 08:30:00``."""
    moment = datetime.fromisoformat(wall_time).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))


def select_series(samples: DataFrame, metric: str | None = None, eq: dict | None = None,
                  ne: dict | None = None, start=None, end=None) -> DataFrame:
    """Filter by metric name, ``=``/``!=`` label matchers and an inclusive time range.

    An absent label equals the empty string; matching is exact.  ``start`` and
    ``end`` are UTC wall times without a zone, whatever the session's time zone.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == F.lit(metric))
    for k, v in (eq or {}).items():
        cond = cond & (label_value("labels", k, absent="") == F.lit(v))
    for k, v in (ne or {}).items():
        cond = cond & (label_value("labels", k, absent="") != F.lit(v))
    if start is not None:
        cond = cond & (F.col("ts") >= utc(start))
    if end is not None:
        cond = cond & (F.col("ts") <= utc(end))
    return samples.where(cond)


#: What a rate needs to know of the first and of the last sample in its range.
SAMPLE_PARTS = ("value", "__us", "__row", "__resets")


def _numbered(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each sample's time, its neighbours' times, its number in the series and the sum of all resets so far."""
    w = Window.partitionBy(*by).orderBy(F.col("ts").asc())
    before = F.lag("value").over(w)
    return (samples.withColumn("__us", F.unix_micros("ts"))
            .select("*", F.row_number().over(w).alias("__row"), F.lag("__us").over(w).alias("__prev_us"), F.lead("__us").over(w).alias("__next_us"),
                    F.when(F.col("value") < before, before).otherwise(F.lit(0.0)).alias("__reset"))
            .withColumn("__resets", F.sum("__reset").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def _change(part: str) -> Column:
    return F.col(f"last_{part}") - F.col(f"first_{part}")


def _seconds(us: Column) -> Column:
    return us / F.lit(float(MICROS))


def _widest_gap() -> Column:
    """Seconds from which a range edge is too far from the nearest sample to extrapolate to it."""
    return _seconds(_change("__us")) / _change("__row") * F.lit(1.1)


def _rate_at(t_us: Column, range_seconds: int) -> Column:
    """Extrapolated rate at a time, from the ``first_`` and ``last_`` sample of its range and the ``increase`` between them."""
    span = _seconds(_change("__us"))
    edge = lambda distance: F.when(distance >= _widest_gap(), span / _change("__row") / 2).otherwise(distance)
    to_start = edge(_seconds(F.col("first___us") - (t_us - F.lit(int(range_seconds * MICROS)))))
    to_end = edge(_seconds(t_us - F.col("last___us")))
    to_zero = F.try_divide(span * F.col("first_value"), F.col("increase"))
    to_start = F.when((F.col("increase") > 0) & (F.col("first_value") >= 0) & (to_zero < to_start), to_zero).otherwise(to_start)
    return F.col("increase") * (span + to_start + to_end) / span / F.lit(float(range_seconds))


def counter_rate(samples: DataFrame, origin_us, step_us, n_steps, range_seconds: int = 300,
                 by: Sequence[str] = ("metric", "series"), carry: Sequence[str] = (), left_edge: bool = False) -> DataFrame:
    """Per-second rate of each counter series at each step, extrapolated to the range edges.

    At step t the samples in (t - range, t] count, with ``left_edge`` also one at
    t - range, as servers before Prometheus 3 do; fewer than two give no row.
    ``increase`` is last minus first plus every value followed by a lower one
    (a reset).  The rate extrapolates towards each range edge when the nearest
    sample is within 1.1 average gaps of it (else by half a gap), never below
    the counter's zero point, and divides by the range.

    Each sample carries its number in the series and the sum of all resets so far,
    so that a step needs only the first and the last sample of its range, whatever
    lies between them.  A sample is the last one from its own time to the next
    sample's, and the first one during the same time a range later.

    Input: one row per series and ts (clean samples) with ``value``; ``carry`` names
    columns that follow from ``by``.  Output:
    ``by`` + ``carry`` columns, ``k``, ``step_us`` (the step's time in
    microseconds), ``increase`` and ``rate``.
    """
    origin, step, range_us = _lit(origin_us), _lit(step_us), F.lit(int(range_seconds * MICROS))
    at_or_after = lambda t: F.ceil((t - origin) / step).cast("long")
    after = lambda t: F.floor((t - origin) / step).cast("long") + 1
    # a range loses a sample at the step that lies a whole range later, or just after it if ranges hold their left edge
    gone = after if left_edge else at_or_after
    us = F.col("__us")
    # the grid may differ from row to row, so it travels along as columns
    numbered = _numbered(samples.withColumn("__origin", origin).withColumn("__step", step).withColumn("__steps", _lit(n_steps).cast("long")), by)
    end = gone(us + range_us)
    spans = F.array(
        F.struct(F.lit(False).alias("__is_last"), F.greatest(at_or_after(us), F.coalesce(gone(F.col("__prev_us") + range_us), at_or_after(us))).alias("__from"), end.alias("__to")),
        F.struct(F.lit(True).alias("__is_last"), at_or_after(us).alias("__from"), F.least(end, F.coalesce(at_or_after(F.col("__next_us")), end)).alias("__to")))
    first_k, last_k = F.greatest(F.col("__from"), F.lit(0).cast("long")), F.least("__to", "__steps") - 1
    routed = (numbered.select(*by, *carry, "value", "__us", "__row", "__resets", "__origin", "__step", "__steps", F.inline(spans)).where(first_k <= last_k)
              .select("*", F.explode(F.sequence(first_k, last_k)).alias("k"))
              .withColumn("__at", F.col("__origin") + F.col("k") * F.col("__step")))
    end_of = lambda last, c: F.max(F.when(F.col("__is_last") == last, F.col(c)))
    g = routed.groupBy(*by, *carry, "k").agg(
        *[end_of(False, c).alias(f"first_{c}") for c in SAMPLE_PARTS], *[end_of(True, c).alias(f"last_{c}") for c in SAMPLE_PARTS], F.min("__at").alias("step_us"))
    g = g.where(F.col("last___row") > F.col("first___row")).withColumn("increase", _change("value") + _change("__resets"))
    return g.select(*by, *carry, "k", "step_us", "increase", _rate_at(F.col("step_us"), range_seconds).alias("rate"))


def rate_pieces(samples: DataFrame, range_seconds: int = 300) -> DataFrame:
    """The rate of each counter series, as in ``counter_rate``, as straight lines over time.

    The first and the last sample of the range change only when a sample enters or leaves it.  In
    between the rate is a line, except where extrapolation stops at a wide gap or at the counter's zero
    point: (metric, series, start, stop, at_start, at_end).  A piece holds from ``start`` to just before
    ``stop``, in microseconds; its values are those of its first and its last microsecond.
    """
    by, range_us = ("metric", "series"), F.lit(int(range_seconds * MICROS))
    sample = F.struct(*SAMPLE_PARTS)
    numbered = _numbered(samples, by).withColumn("__following", F.lead(sample).over(Window.partitionBy(*by).orderBy("ts")))
    # a sample that leaves makes the following one the first; the last sample leaves an empty range, marked by row 0 as last
    nothing = F.struct(*[F.lit(0).cast(t).alias(c) for c, t in zip(SAMPLE_PARTS, ("double", "long", "int", "double"), strict=True)])
    events = numbered.select(*by, F.inline(F.array(
        F.struct(F.col("__us").alias("start"), F.when(F.col("__row") == 1, sample).alias("first"), sample.alias("last")),
        F.struct((F.col("__us") + range_us).alias("start"), F.col("__following").alias("first"), F.when(F.col("__following").isNull(), nothing).alias("last")))))
    in_time = Window.partitionBy(*by).orderBy("start")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (events.select(*by, "start", F.lead("start").over(in_time).alias("stop"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("first", "last")])
             .where((F.col("start") < F.col("stop")) & (F.col("first.__row") < F.col("last.__row")))
             .select(*by, "start", "stop", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in SAMPLE_PARTS])
             .withColumn("increase", _change("value") + _change("__resets")))

    # the shortest whole distance that counts as a wide gap, by the comparison that the rate makes
    gap, near = F.col("__gap"), F.ceil(F.col("__gap") * MICROS)
    wide = F.when(_seconds(near - 1) >= gap, near - 1).when(_seconds(near) >= gap, near).otherwise(near + 1)
    to_zero = F.least(F.try_divide(_change("__us") * F.col("first_value"), F.col("increase")), range_us.cast("double"))
    leaves = F.col("first___us") + range_us
    cuts = [leaves - F.col("__wide") + 1, F.col("last___us") + F.col("__wide"), F.coalesce(leaves - F.floor(F.greatest(to_zero, F.lit(0.0))), F.col("start"))]
    ends = F.array_sort(F.array("start", *[F.greatest("start", F.least("stop", c)) for c in cuts], "stop"))
    lines = F.array(*[F.struct(F.col("__ends")[i].alias("start"), F.col("__ends")[i + 1].alias("stop")) for i in range(len(cuts) + 1)])
    cut = state.withColumn("__gap", _widest_gap()).withColumn("__wide", wide).withColumn("__ends", ends)
    pieces = cut.select(*by, "increase", *[f"{end}_{c}" for end in ("first", "last") for c in SAMPLE_PARTS], F.inline(lines)).where(F.col("start") < F.col("stop"))
    return pieces.select(*by, "start", "stop", _rate_at(F.col("start"), range_seconds).alias("at_start"), _rate_at(F.col("stop") - 1, range_seconds).alias("at_end"))


def difference_pieces(gauges: DataFrame, minuend: str, subtrahend: str, lookback_seconds: int = 300) -> DataFrame:
    """One gauge less another of identical labels, each its latest sample within the lookback, as constant pieces over time.

    The columns are those of ``rate_pieces``, with the minuend as ``metric``.
    """
    in_time = Window.partitionBy("series").orderBy("ts")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    us = F.unix_micros("ts")
    latest = [F.last(F.when(F.col("metric") == m, F.struct((us + F.lit(int(lookback_seconds * MICROS))).alias("until"), "value")), ignorenulls=True).over(so_far).alias(side)
              for m, side in ((minuend, "a"), (subtrahend, "b"))]
    both = gauges.select("series", us.alias("start"), F.lead(us).over(in_time).alias("next"), *latest).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    value = F.col("a.value") - F.col("b.value")
    return (both.select(F.lit(minuend).alias("metric"), "series", "start", F.least("next", "a.until", "b.until").alias("stop"), value.alias("at_start"), value.alias("at_end"))
            .where(F.col("start") < F.col("stop")))


def gauge_at_step(samples: DataFrame, origin_us, step_us, n_steps, lookback_seconds: int = 300,
                  by: Sequence[str] = ("metric", "series"), carry: Sequence[str] = ()) -> DataFrame:
    """Value of each gauge series at each step: its latest sample in (t - lookback, t].

    Each sample is valid from its own time until the next sample of the series
    or the end of the lookback, whichever comes first, and is exploded to the
    steps in that interval, so every (series, step) gets at most one row and no
    aggregation is needed.  Output: ``by`` + ``carry``, ``k``, ``step_us``,
    ``value`` and ``sample_ts``.
    """
    origin, step = _lit(origin_us), _lit(step_us)
    us = F.unix_micros("ts")
    end = us + F.lit(int(lookback_seconds * MICROS))
    until = F.least(F.coalesce(F.lead(us).over(Window.partitionBy(*by).orderBy(F.col("ts").asc())), end), end)
    first_k = F.greatest(F.ceil((us - origin) / step).cast("long"), F.lit(0).cast("long"))
    last_k = F.least(F.ceil((F.col("__until") - origin) / step).cast("long"), _lit(n_steps).cast("long")) - 1
    routed = samples.withColumn("__until", until).where(first_k <= last_k).withColumn("k", F.explode(F.sequence(first_k, last_k)))
    t_us = origin + F.col("k") * step
    return routed.select(*by, *carry, "k", t_us.alias("step_us"), "value", F.col("ts").alias("sample_ts"))
