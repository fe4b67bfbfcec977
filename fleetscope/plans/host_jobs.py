"""Jobs over the collected host table (``node_metrics_wide``).

Every job starts from the validated host rows: one row per host and timestamp
with NaN and infinite cells nulled.  Jobs that work along time also drop rows
off the scrape grid.  All per-host work is partitioned by ``node``; successive
window steps share that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timegrid import TimeGrid
from fleetscope.functions.values import hour_of_day as hour_col
from fleetscope.functions.values import finite_or_null, safe_ratio
from fleetscope.operators import fill, grid, scaling, series
from fleetscope.operators.tables import HOST_METRICS, host_rows
from fleetscope.plans.settings import DEFAULT_GRID, ROLLING_ROWS, THRESHOLD_PERCENTILE
from fleetscope.sources.tables import read_table, stored
from fleetscope.session import scratch_path
from fleetscope.sources import csv_io

BY = ("node",)
TS = "timestamp"
# Metrics behind the stand-in detector score: CPU, memory and received bytes.
SCORED_METRICS = ("cpu_usage", "memory_usage", "network_receive_bytes")
SCORE_NAMES = ("s_cpu", "s_memory", "s_receive")


def load_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_metrics_wide", ["node", TS, *HOST_METRICS])


def validated_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host rows: one per (node, timestamp), each metric the largest finite value."""
    return host_rows(load_hosts(spark, tables_dir))


def on_grid_hosts(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Validated host rows that sit exactly on the scrape grid."""
    raw = load_hosts(spark, tables_dir)
    return host_rows(raw, row_filter=grid_.contains(F.col(TS)))


def filled_hosts(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """On-grid host rows with every gap filled (interior linear, edges nearest, empty 0)."""
    return fill.fill_gaps(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


# ---------------------------------------------------------------- loading

def node_table_load(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID, counts_path: str | None = None) -> DataFrame:
    """Validated host rows, all kept, with ``on_grid`` marking scrape-grid timestamps.

    Rows off the grid are counted per host in a table of their own at ``counts_path``.
    """
    loaded = validated_hosts(spark, tables_dir).withColumn("on_grid", grid_.contains(F.col(TS)))
    stored(off_grid_counts(loaded), counts_path, "off_grid_counts")
    return loaded


def off_grid_counts(loaded: DataFrame) -> DataFrame:
    """Per host: rows and rows off the scrape grid, from ``node_table_load`` output."""
    return loaded.groupBy("node").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(~F.col("on_grid")).alias("off_grid"))


def infinity_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: distinct rows and how many of them hold NaN or an infinity in each metric."""
    distinct = load_hosts(spark, tables_dir).dropDuplicates()
    bad = {m: F.isnan(F.col(m)) | (F.abs(F.col(m)) == F.lit(float("inf"))) for m in HOST_METRICS}
    return distinct.groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(bad[m]).alias(f"{m}_bad") for m in HOST_METRICS])


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour of every validated host row, as a plain number feature."""
    return validated_hosts(spark, tables_dir).select("node", TS, hour_col(TS).alias("hour_of_day"))


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received over transmitted bytes per host row, guarded against zero denominators."""
    return validated_hosts(spark, tables_dir).select(
        "node", TS, safe_ratio("network_receive_bytes", "network_transmit_bytes")
        .alias("node_net_rx_tx_ratio"))


# ---------------------------------------------------------------- grids

def reindex_to_grid(spark: SparkSession, tables_dir: str, step_seconds: int = 15) -> DataFrame:
    """Each host on its own grid from its first to its last timestamp; gaps become null rows."""
    return grid.reindex_to_grid(validated_hosts(spark, tables_dir), HOST_METRICS, by=BY, ts=TS,
                                step_seconds=step_seconds)


def infer_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: distinct timestamps and the sampling step when they are evenly spaced."""
    return grid.infer_step(load_hosts(spark, tables_dir).select("node", TS), by=BY, ts=TS)


def row_positions(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """0-based row positions per host in time order, beside grid positions from the first row."""
    return series.row_positions(on_grid_hosts(spark, tables_dir, grid_).select("node", TS),
                                by=BY, order=TS, step_seconds=grid_.step_seconds)


def head_tail(spark: SparkSession, tables_dir: str, n: int = 5, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """The first and last ``n`` on-grid rows of each host."""
    return series.head_tail(on_grid_hosts(spark, tables_dir, grid_), by=BY, order=TS, n=n)


def node_table_repair(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID, output_path: str | None = None) -> DataFrame:
    """The host table with late readings on their steps, split rows joined and every gap filled, written and read back.

    ``moved`` counts a row's metrics that were read late, ``filled`` those without any reading.
    """
    read = load_hosts(spark, tables_dir).select("node", TS, *[finite_or_null(m).alias(m) for m in HOST_METRICS])
    steps = grid.reindex_to_grid(grid.snap_to_grid(read, HOST_METRICS, grid_, BY, TS), [*HOST_METRICS, "moved"], by=BY, ts=TS,
                                 step_seconds=grid_.step_seconds)
    missing = sum((F.col(m).isNull().cast("int") for m in HOST_METRICS), F.lit(0))
    counted = steps.withColumn("moved", F.coalesce("moved", F.lit(0))).withColumn("filled", missing)
    repaired = fill.fill_gaps(counted, HOST_METRICS, by=BY, order=TS)
    return stored(repaired.select("node", TS, *HOST_METRICS, "moved", "filled"), output_path, "repaired_hosts")


# ---------------------------------------------------------------- fills

def forward_fill(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return fill.forward_fill(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


def backward_fill(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return fill.backward_fill(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


def interpolate_linear(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return fill.interpolate_linear(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


def fill_gaps(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return filled_hosts(spark, tables_dir, grid_)


# ---------------------------------------------------------------- row features

def first_difference(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return series.first_difference(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


def lag_features(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return series.lag_features(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, order=TS)


def rolling_mean(spark: SparkSession, tables_dir: str, rows: int = ROLLING_ROWS,
                 grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return series.rolling_mean(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY,
                               order=TS, rows=rows)


def rolling_std(spark: SparkSession, tables_dir: str, rows: int = ROLLING_ROWS,
                grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return series.rolling_std(on_grid_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY,
                              order=TS, rows=rows)


def assemble_features(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Each filled host row's four metrics packed, in order, into one vector."""
    return filled_hosts(spark, tables_dir, grid_).select(
        "node", TS, F.array(*[F.col(m) for m in HOST_METRICS]).alias("features"))


# ---------------------------------------------------------------- scoring frame

def standardize(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Z-scores of each filled metric within its host (population deviation, 0 if constant)."""
    return scaling.standardize(filled_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, keep=(TS,))


def stand_in_scores(filled: DataFrame) -> DataFrame:
    """Three per-host detector stand-ins: |z| of CPU, memory and receive, each rescaled to [0, 1]."""
    z = filled.select("node", TS, *scaling.standardize_columns(SCORED_METRICS, BY, "_absz", absolute=True))
    return z.select("node", TS, *scaling.minmax_columns([f"{m}_absz" for m in SCORED_METRICS], BY,
                                                        SCORE_NAMES))


def minmax_scale(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    return stand_in_scores(filled_hosts(spark, tables_dir, grid_))


def scored_hosts(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                 grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Filled host rows with ensemble score, host threshold, flag and row position."""
    s = stand_in_scores(filled_hosts(spark, tables_dir, grid_))
    s = s.select("node", TS, scaling.ensemble_score(SCORE_NAMES).alias("score"))
    s = series.row_positions(s, by=BY, order=TS)
    s = scaling.with_percentile(s, "score", by=BY, p=p)
    return s.withColumn("is_anomaly", F.col("score") > F.col("threshold"))


def ensemble_score(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    s = stand_in_scores(filled_hosts(spark, tables_dir, grid_))
    return s.select("node", TS, scaling.ensemble_score(SCORE_NAMES).alias("score"))


def percentile_threshold(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                         grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Per host: number of scored rows and the exact percentile of their ensemble score."""
    return scaling.exact_percentile(ensemble_score(spark, tables_dir, grid_), "score", by=BY, p=p)


def flag_anomalies(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                   grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Host rows whose ensemble score is strictly above their host's threshold."""
    s = scored_hosts(spark, tables_dir, p, grid_)
    return s.where("is_anomaly").select("node", "row_index", TS, "score")


def score_timeline(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                   grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Every filled host row with score, threshold and flag: the data behind a timeline chart."""
    return scored_hosts(spark, tables_dir, p, grid_).select("node", TS, "score", "threshold", "is_anomaly")


def run_summary(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Per host: rows scored, time bounds, threshold and number of flagged rows."""
    s = scored_hosts(spark, tables_dir, p, grid_)
    return s.groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"),
        F.first("threshold").alias("threshold"), F.count_if("is_anomaly").alias("anomalies"))


def anomaly_index_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         p: float = THRESHOLD_PERCENTILE, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Flagged row positions per host; also written as one text file per host."""
    flagged = flag_anomalies(spark, tables_dir, p, grid_).select("node", "row_index")
    csv_io.write_indices(flagged, output_dir or scratch_path(spark, "anomaly_indices"), by=BY)
    return flagged


def reconstruction_error(spark: SparkSession, tables_dir: str, grid_: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Stand-in reconstruction error: mean squared change of the standardised vector from the previous row."""
    from pyspark.sql import Window

    z = scaling.standardize(filled_hosts(spark, tables_dir, grid_), HOST_METRICS, by=BY, keep=(TS,))
    zc = [f"{m}_z" for m in HOST_METRICS]
    w = Window.partitionBy(*BY).orderBy(TS)
    x = F.array(*[F.col(c) for c in zc])
    x_hat = F.array(*[F.lag(c).over(w) for c in zc])
    withprev = z.select("node", TS, x.alias("x"), x_hat.alias("x_hat"))
    from fleetscope.functions.vectors import mean_squared_error

    return (withprev.where(F.col("x_hat")[0].isNotNull())
            .select("node", TS, mean_squared_error("x", "x_hat").alias("error")))


def node_table_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Validated host rows in time order, timestamp first; also written as headed CSV."""
    rows = validated_hosts(spark, tables_dir).select(TS, "node", *HOST_METRICS).orderBy(TS, "node")
    csv_io.write_csv_table(rows, output_path or scratch_path(spark, "node_table"))
    return rows


# DuckDB statement of what ``infinity_to_null`` returns, over a view named node_metrics_wide.
INFINITY_TO_NULL_SQL = """
SELECT node, count(*) AS rows,
       count(*) FILTER (WHERE isnan(cpu_usage) OR isinf(cpu_usage)) AS cpu_usage_bad,
       count(*) FILTER (WHERE isnan(memory_usage) OR isinf(memory_usage)) AS memory_usage_bad,
       count(*) FILTER (WHERE isnan(network_receive_bytes) OR isinf(network_receive_bytes)) AS network_receive_bytes_bad,
       count(*) FILTER (WHERE isnan(network_transmit_bytes) OR isinf(network_transmit_bytes)) AS network_transmit_bytes_bad
FROM (SELECT DISTINCT * FROM node_metrics_wide)
GROUP BY node
"""

# DuckDB statement of what ``hour_of_day`` returns.
HOUR_OF_DAY_SQL = """
SELECT DISTINCT node, "timestamp", CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day
FROM node_metrics_wide
"""
