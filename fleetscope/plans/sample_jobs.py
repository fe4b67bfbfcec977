"""Jobs over raw scraped samples (``metric_samples``).

Each job reads only the columns it needs and, where it concerns a few metrics,
filters on ``metric`` before anything else so the predicate reaches the Parquet
scan.  Filtering on series attributes (metric, labels) or time before the
keep-first deduplication gives the same result as filtering after it, because
deduplication is per series and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import label_value, labels_from_key, series_key
from fleetscope.functions.timegrid import TimeGrid
from fleetscope.functions.values import is_finite, parse_value_text
from fleetscope.operators import fill, grid, promql
from fleetscope.operators import samples as S
from fleetscope.plans.settings import DEFAULT_GRID, LOOKBACK_SECONDS
from fleetscope.sources.tables import read_table, stored

MICROS = 1_000_000
# Label keys spread into their own columns by ``widen_labels``.
DECLARED_LABELS = ("node", "namespace", "pod", "container", "cpu")

CPU_COUNTER = "node_cpu_seconds_total"
MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_FREE = "node_memory_MemFree_bytes"
NET_RX = "node_network_receive_bytes_total"
NET_TX = "node_network_transmit_bytes_total"
POD_CPU = "container_cpu_usage_seconds_total"
POD_MEM = "container_memory_working_set_bytes"
POD_RX = "container_network_receive_bytes_total"
POD_TX = "container_network_transmit_bytes_total"
LOAD1 = "node_load1"

HOST_TABLE_METRICS = ("cpu_usage", "memory_usage", "network_receive_bytes", "network_transmit_bytes")
POD_TABLE_METRICS = ("pod_cpu_usage", "pod_memory_usage", "pod_network_receive_bytes",
                     "pod_network_transmit_bytes")


def load_samples(spark: SparkSession, tables_dir: str, columns=("seq", "metric", "labels", "ts", "value_text"),
                 metrics=None, grid_: TimeGrid | None = None, lookback_seconds: int = 0,
                 table: str = "metric_samples") -> DataFrame:
    """Raw samples; with a grid, only those that its steps can see, filtered in the scan."""
    df = read_table(spark, tables_dir, table, list(columns))
    if grid_ is not None:
        first = grid_.origin_us - lookback_seconds * MICROS
        last = grid_.origin_us + (grid_.n_steps - 1) * grid_.step_us
        df = df.where(F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    if metrics is not None:
        df = df.where(F.col("metric").isin(list(metrics)))
    return df


def _step_ts(col="step_us"):
    return F.timestamp_micros(F.col(col))


# ---------------------------------------------------------------- cleaning

def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sample's value text beside its parsed double (infinities kept)."""
    raw = load_samples(spark, tables_dir, ("seq", "value_text")).dropDuplicates(["seq"])
    return raw.select("seq", "value_text", parse_value_text("value_text").alias("value"))


def drop_invalid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a timestamp and a finite value, repeats kept, labels unchanged."""
    v = S.valid_samples(load_samples(spark, tables_dir))
    return v.select("seq", "metric", "labels", "ts", "value")


def clean_samples(spark: SparkSession, tables_dir: str, output_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Typed, validated samples: one per series and timestamp, the first delivery winning.

    The table is written as Parquet, replacing earlier output, and read back.  A report of one row at
    ``report_path`` says how many rows came in, how many had no valid value, and how many were copies.
    """
    raw = load_samples(spark, tables_dir)
    clean = stored(S.clean_samples(raw), output_path, "clean_samples")
    valid = F.coalesce(F.col("ts").isNotNull() & is_finite(parse_value_text("value_text")), F.lit(False))
    none = F.lit(0).cast("long")
    counts = raw.agg(F.count("*").alias("rows"), F.count_if(valid).alias("valid"), none.alias("kept")).unionByName(
        clean.agg(none.alias("rows"), none.alias("valid"), F.count("*").alias("kept")))
    total = counts.agg(*[F.sum(c).alias(c) for c in counts.columns])
    report = total.select("rows", (F.col("rows") - F.col("valid")).alias("dropped"), (F.col("valid") - F.col("kept")).alias("duplicates"), "kept")
    stored(report, report_path, "clean_samples_report")
    return clean


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedup_keep_first(load_samples(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_count(load_samples(spark, tables_dir))


def sample_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sample_quality_report(load_samples(spark, tables_dir))


def widen_labels(spark: SparkSession, tables_dir: str, keys=DECLARED_LABELS) -> DataFrame:
    """Every distinct series with its labels as columns (all labels found, if ``keys`` is None) and its sample count."""
    return S.widen_labels(load_samples(spark, tables_dir, ("seq", "metric", "labels")), keys)


def label_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and values that every label of every metric creates."""
    return S.label_cardinality(load_samples(spark, tables_dir, ("seq", "metric", "labels")))


def late_arrival_report(spark: SparkSession, tables_dir: str, late_seconds: int = 600) -> DataFrame:
    """Per metric: distinct samples, those later than ``late_seconds``, the largest delay and negatives."""
    raw = load_samples(spark, tables_dir, ("seq", "metric", "ts", "ingest_ts")).dropDuplicates(["seq"])
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) / F.lit(float(MICROS))
    return raw.withColumn("d", delay).groupBy("metric").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > late_seconds).alias("late_10m"),
        F.max("d").alias("max_delay_s"), F.count_if(F.col("d") < 0).alias("negative"))


def approx_series_count(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per metric: approximate distinct series and pods (HyperLogLog++, relative SD ``rsd``)."""
    raw = load_samples(spark, tables_dir, ("metric", "labels"))
    return raw.groupBy("metric").agg(
        F.approx_count_distinct(F.xxhash64(series_key("labels")), rsd).alias("series"),
        F.approx_count_distinct(label_value("labels", "pod"), rsd).alias("pods"))


# ---------------------------------------------------------------- selection and per-series events

def select_series(spark: SparkSession, tables_dir: str, metric: str = POD_CPU,
                  eq: dict | None = None, ne: dict | None = None,
                  start: str = "2026-03-02 08:30:00", end: str = "2026-03-02 09:30:00") -> DataFrame:
    """Clean samples of one metric matching label matchers in an inclusive time range."""
    eq = {"cpu": "total"} if eq is None else eq
    ne = {"pod": "", "namespace": ""} if ne is None else ne
    raw = load_samples(spark, tables_dir, metrics=[metric])
    picked = promql.select_series(raw, None, eq, ne, start, end)
    return S.clean_samples(picked).select("seq", "labels", "ts", "value")


def counter_reset_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter series (name ending ``_total``) whose value drops, with count, first time and size."""
    raw = load_samples(spark, tables_dir).where(F.col("metric").endswith("_total"))
    clean = S.clean_samples(raw, keep_series=True)
    w = Window.partitionBy("metric", "series").orderBy("ts")
    prev = F.lag("value").over(w)
    marked = clean.select("metric", "series", "ts", "value", prev.alias("prev"))
    reset = F.col("value") < F.col("prev")
    agg = marked.groupBy("metric", "series").agg(
        F.count_if(reset).alias("resets"),
        F.min(F.when(reset, F.struct("ts", (F.col("prev") - F.col("value")).alias("drop")))).alias("__first"))
    return agg.where(F.col("resets") > 0).select(
        "metric", labels_from_key("series").alias("labels"), F.col("resets").cast("long").alias("resets"),
        F.col("__first.ts").alias("first_reset_ts"), F.col("__first.drop").alias("drop"))


def sample_history_rollup(spark: SparkSession, tables_dir: str, bucket_seconds: int = 300,
                          output_path: str | None = None) -> DataFrame:
    """Summaries per series and time bucket for long retention, written as Parquet and read back.

    ``increase`` is a counter's growth since the sample before each of the bucket's own, so that
    increases add up over buckets; a lower value is a reset and counts in full.
    """
    raw = load_samples(spark, tables_dir)
    clean = S.clean_series(raw)
    before = F.lag("value").over(Window.partitionBy("metric", "series").orderBy("ts"))
    growth = F.when(before.isNull(), 0.0).when(F.col("value") < before, F.col("value")).otherwise(F.col("value") - before)
    us = F.unix_micros("ts")
    buckets = (clean.withColumn("growth", growth)
               .groupBy("metric", "series", (us - F.pmod(us, F.lit(bucket_seconds * MICROS))).alias("start")).agg(
                   F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                   F.avg("value").alias("mean_value"), F.max_by("value", "ts").alias("last_value"), F.sum("growth").alias("growth")))
    rollup = S.with_label_sets(buckets, raw).select(
        "metric", "labels", F.timestamp_micros("start").alias("bucket"), "samples", "min_value",
        "max_value", "mean_value", "last_value", F.when(F.col("metric").endswith("_total"), F.col("growth")).alias("increase"))
    return stored(rollup, output_path, "sample_history")


# ---------------------------------------------------------------- step placement (floor to the grid)

def mean_across_series(spark: SparkSession, tables_dir: str, metric: str = POD_MEM,
                       grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Mean working-set memory per namespace and step, each series weighing the same."""
    clean = S.clean_samples(load_samples(spark, tables_dir, metrics=[metric]), keep_series=True)
    stepped = clean.withColumn("k", grid_.index("ts"))
    per_series = stepped.groupBy("series", "k").agg(F.max_by("value", "ts").alias("value"))
    ns = F.coalesce(label_value(labels_from_key("series"), "namespace"), F.lit(""))
    out = per_series.groupBy(ns.alias("namespace"), "k").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("series"))
    return out.select("namespace", grid_.time(F.col("k")).alias("ts"), "mean_value",
                      F.col("series").cast("long").alias("series"))


def align_metrics(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                  metrics: dict | None = None) -> DataFrame:
    """Several single-metric series on common steps: one column per metric, mean of its samples.

    A pivot by conditional aggregation replaces N - 1 outer joins with one
    grouping; steps with no value for any metric do not appear.
    """
    metrics = metrics or {"mem_total": MEM_TOTAL, "mem_free": MEM_FREE, "load1": LOAD1}
    clean = S.clean_samples(load_samples(spark, tables_dir, metrics=list(metrics.values())))
    stepped = clean.withColumn("k", grid_.index("ts"))
    out = stepped.groupBy("k").agg(*[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(name)
                                     for name, m in metrics.items()])
    return out.select(grid_.time(F.col("k")).alias("ts"), *metrics.keys())


def merge_labelled_metrics(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                           left: str = POD_CPU, right: str = POD_MEM,
                           keys=("namespace", "pod", "container", "node")) -> DataFrame:
    """Outer merge of a CPU counter and a memory gauge on step plus shared labels.

    Both sides are unioned and grouped once by the keys and step; grouping
    treats null keys as equal, which is the null-matching outer join, with no
    join and no second shuffle.  Each side's value is its latest sample in the step.
    """
    clean = S.clean_samples(load_samples(spark, tables_dir, metrics=[left, right]))
    keyed = clean.select(*[label_value("labels", k).alias(k) for k in keys],
                         grid_.index("ts").alias("k"), "metric", "ts", "value")
    side = lambda m: F.when(F.col("metric") == m, F.struct("ts", "value"))
    out = keyed.groupBy(*keys, "k").agg(F.max(side(left)).alias("__l"), F.max(side(right)).alias("__r"))
    return out.select(*keys, grid_.time(F.col("k")).alias("ts"),
                      F.col("__l.value").alias("cpu_seconds"), F.col("__r.value").alias("memory_bytes"))


# ---------------------------------------------------------------- range-query equivalents

def counter_rate(spark: SparkSession, tables_dir: str, metric: str = NET_RX,
                 grid_: TimeGrid = DEFAULT_GRID, range_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Extrapolated per-second rate of every series of a counter at every step."""
    raw = load_samples(spark, tables_dir, metrics=[metric], grid_=grid_, lookback_seconds=range_seconds)
    r = promql.counter_rate(S.clean_series(raw), grid_.origin_us, grid_.step_us, grid_.n_steps, range_seconds)
    return S.with_label_sets(r, raw).select("labels", _step_ts().alias("ts"), "increase", "rate")


def counter_rate_with_left_edge(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                                range_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Rates of all counters in ``legacy_samples`` by the rule of the servers that scraped them."""
    raw = load_samples(spark, tables_dir, grid_=grid_, lookback_seconds=range_seconds, table="legacy_samples")
    r = promql.counter_rate(S.clean_series(raw), grid_.origin_us, grid_.step_us, grid_.n_steps, range_seconds, left_edge=True)
    return S.with_label_sets(r, raw).select("metric", "labels", _step_ts().alias("ts"), "increase", "rate")


def sample_at_step(spark: SparkSession, tables_dir: str, metric: str = POD_MEM,
                   grid_: TimeGrid = DEFAULT_GRID, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Each gauge series' value at every step from its latest sample within the lookback."""
    raw = load_samples(spark, tables_dir, metrics=[metric], grid_=grid_, lookback_seconds=lookback_seconds)
    g = promql.gauge_at_step(S.clean_series(raw), grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds)
    return S.with_label_sets(g, raw).select("labels", _step_ts().alias("ts"), "value", "sample_ts")


def _paired_difference(gauges: DataFrame, minuend: str, subtrahend: str, carry=(), keys=()) -> DataFrame:
    """a - b per identical label set and step, from gauge values of two metrics.

    A grouping by (labels, step) with conditional aggregates pairs the series:
    no join, and unmatched series drop out.
    """
    out = gauges.groupBy(*keys, *carry, "series", "k").agg(
        F.max(F.when(F.col("metric") == minuend, F.col("value"))).alias("__a"),
        F.max(F.when(F.col("metric") == subtrahend, F.col("value"))).alias("__b"),
        F.first("step_us").alias("step_us"))
    return out.where(F.col("__a").isNotNull() & F.col("__b").isNotNull()).withColumn(
        "value", F.col("__a") - F.col("__b"))


def series_difference(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                      lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Used memory (total minus free) per label set and step."""
    raw = load_samples(spark, tables_dir, metrics=[MEM_TOTAL, MEM_FREE], grid_=grid_, lookback_seconds=lookback_seconds)
    g = promql.gauge_at_step(S.clean_series(raw), grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds)
    return S.with_label_sets(_paired_difference(g, MEM_TOTAL, MEM_FREE), raw).select("labels", _step_ts().alias("ts"), "value")


HOST_SOURCE_METRICS = (CPU_COUNTER, NET_RX, NET_TX, MEM_TOTAL, MEM_FREE)


def host_sample_filter():
    """Samples feeding the host table: CPU time outside idle, network counters, memory gauges."""
    return (F.col("metric").isin(list(HOST_SOURCE_METRICS))
            & ((F.col("metric") != CPU_COUNTER) | (label_value("labels", "mode", absent="") != "idle")))


def host_source_samples(spark, tables_dir, grid_: TimeGrid | None = None, lookback_seconds: int = 0) -> DataFrame:
    """Raw samples feeding the host table."""
    raw = load_samples(spark, tables_dir, metrics=list(HOST_SOURCE_METRICS), grid_=grid_, lookback_seconds=lookback_seconds)
    return raw.where(host_sample_filter())


def host_step_values(clean: DataFrame, origin_us, step_us, n_steps, lookback_seconds: int,
                     by=("node",), keys=()) -> DataFrame:
    """Per key and step: mean CPU rate, memory in use and network rates over the key's series.

    ``clean`` holds clean host samples with ``series`` and the labels in ``by`` as columns; ``keys``
    are extra grouping columns (such as a run id) that the grid columns may depend on.
    """
    counters = clean.where(F.col("metric").isin(CPU_COUNTER, NET_RX, NET_TX))
    gauges = clean.where(F.col("metric").isin(MEM_TOTAL, MEM_FREE))
    rates = promql.counter_rate(counters, origin_us, step_us, n_steps, lookback_seconds,
                                by=(*keys, "metric", "series"), carry=by)
    family = (F.when(F.col("metric") == CPU_COUNTER, F.lit("cpu_usage"))
              .when(F.col("metric") == NET_RX, F.lit("network_receive_bytes"))
              .otherwise(F.lit("network_transmit_bytes")))
    rate_values = rates.select(*keys, *by, "k", "step_us", family.alias("family"), F.col("rate").alias("v"))
    g = promql.gauge_at_step(gauges, origin_us, step_us, n_steps, lookback_seconds,
                             by=(*keys, "metric", "series"), carry=by)
    mem = _paired_difference(g, MEM_TOTAL, MEM_FREE, carry=by, keys=keys)
    mem_values = mem.select(*keys, *by, "k", "step_us", F.lit("memory_usage").alias("family"),
                            F.col("value").alias("v"))
    values = rate_values.unionByName(mem_values)
    if by:
        values = values.where(F.col(by[0]).isNotNull())
    out = values.groupBy(*keys, *by, "k").agg(
        F.first("step_us").alias("step_us"),
        *[F.avg(F.when(F.col("family") == m, F.col("v"))).alias(m) for m in HOST_TABLE_METRICS])
    return out.select(*keys, *by, _step_ts().alias("ts"), *HOST_TABLE_METRICS)


def _host_step_values(spark, tables_dir, grid_: TimeGrid, lookback_seconds: int, by=("node",)) -> DataFrame:
    clean = S.clean_series(host_source_samples(spark, tables_dir, grid_, lookback_seconds), by)
    return host_step_values(clean, grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds, by)


def _densify_and_fill(values: DataFrame, by, metrics, step_seconds: int) -> DataFrame:
    dense = grid.reindex_to_grid(values, metrics, by=by, ts="ts", step_seconds=step_seconds)
    return fill.fill_gaps(dense, metrics, by=by, order="ts")


def node_metrics_table(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                       lookback_seconds: int = LOOKBACK_SECONDS, output_path: str | None = None) -> DataFrame:
    """Dense per-host table of CPU, memory and network rates at every step, gaps filled."""
    values = _host_step_values(spark, tables_dir, grid_, lookback_seconds, by=("node",))
    return stored(_densify_and_fill(values, ("node",), HOST_TABLE_METRICS, grid_.step_seconds), output_path, "node_metrics")


def fleet_node_metrics(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                       lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """One fleet-wide timeline: every host series averaged together at each step.

    The per-step table has one row per step, however many hosts there are, so
    its final fill runs over that small table.
    """
    values = _host_step_values(spark, tables_dir, grid_, lookback_seconds, by=())
    return _densify_and_fill(values, (), HOST_TABLE_METRICS, grid_.step_seconds)


def pod_metrics_table(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID,
                      lookback_seconds: int = LOOKBACK_SECONDS, output_path: str | None = None) -> DataFrame:
    """Dense per-pod table of CPU, memory and network usage within each pod's lifetime."""
    by = ("namespace", "pod")
    raw = load_samples(spark, tables_dir, metrics=[POD_CPU, POD_MEM, POD_RX, POD_TX], grid_=grid_, lookback_seconds=lookback_seconds)
    raw = raw.where((label_value("labels", "pod", absent="") != "")
                    & (label_value("labels", "namespace", absent="") != "")
                    & ((F.col("metric") != POD_CPU) | (label_value("labels", "cpu", absent="") == "total")))
    clean = S.clean_series(raw, by)
    counters = clean.where(F.col("metric") != POD_MEM)
    gauges = clean.where(F.col("metric") == POD_MEM)
    rates = promql.counter_rate(counters, grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds,
                                carry=by)
    family = (F.when(F.col("metric") == POD_CPU, F.lit("pod_cpu_usage"))
              .when(F.col("metric") == POD_RX, F.lit("pod_network_receive_bytes"))
              .otherwise(F.lit("pod_network_transmit_bytes")))
    rv = rates.select(*by, "k", "step_us", family.alias("family"), F.col("rate").alias("v"))
    g = promql.gauge_at_step(gauges, grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds, carry=by)
    gv = g.select(*by, "k", "step_us", F.lit("pod_memory_usage").alias("family"), F.col("value").alias("v"))
    sums = rv.unionByName(gv).groupBy(*by, "k").agg(
        F.first("step_us").alias("step_us"),
        *[F.sum(F.when(F.col("family") == m, F.col("v"))).alias(m) for m in POD_TABLE_METRICS])
    values = sums.select(*by, _step_ts().alias("ts"), *POD_TABLE_METRICS)
    return stored(_densify_and_fill(values, by, POD_TABLE_METRICS, grid_.step_seconds), output_path, "pod_metrics")


# DuckDB statement of what ``late_arrival_report`` returns.
LATE_ARRIVAL_REPORT_SQL = """
SELECT metric, count(*) AS rows, count(*) FILTER (WHERE delay > 600) AS late_10m, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay < 0) AS negative
FROM (SELECT DISTINCT ON (seq) seq, metric, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS delay
      FROM metric_samples)
GROUP BY metric
"""
