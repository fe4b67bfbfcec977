"""Collection runs: which requested windows still need building, and building them.

A collection run asks for the fleet host timeline over a trailing window
(``window_end - window_seconds`` to ``window_end``, every ``step_seconds``).
All metrics of a run share that one clock reading.  Runs are evaluated in one
plan: each series is turned into pieces over time once, whatever the number of
runs, and these are added up at the steps of all runs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators import fill, grid, over_time, promql, series
from fleetscope.operators import samples as S
from fleetscope.plans.sample_jobs import CPU_COUNTER, HOST_TABLE_METRICS, MEM_FREE, MEM_TOTAL, NET_RX, NET_TX, host_source_samples
from fleetscope.plans.settings import LOOKBACK_SECONDS
from fleetscope.session import scratch_path
from fleetscope.sources.tables import read_table, stored

MICROS = 1_000_000
# Tables that one job writes.
RUNS_AT_ONCE = 200
RUN_KEYS = ("window_end", "window_seconds", "step_seconds")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collection_runs",
                      ["run_id", "window_end", "window_seconds", "step_seconds", "status", "attempt"])


def collection_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested window: its latest attempt's run and status, attempts made, and whether to run it."""
    runs = load_runs(spark, tables_dir)
    latest = runs.groupBy(*RUN_KEYS).agg(
        F.max(F.struct("attempt", "run_id", "status")).alias("__l"), F.count(F.lit(1)).alias("attempts"))
    status = F.col("__l.status")
    return latest.select(*RUN_KEYS, F.col("__l.run_id").alias("run_id"), status.alias("status"),
                         F.col("attempts").cast("long").alias("attempts"),
                         (~F.coalesce(status == "completed", F.lit(False))).alias("needs_run"))


def completed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = load_runs(spark, tables_dir).where(F.col("status") == "completed")
    end_us = F.unix_micros("window_end")
    return runs.select(
        "run_id",
        (end_us - F.col("window_seconds").cast("long") * F.lit(MICROS)).alias("origin_us"),
        (F.col("step_seconds").cast("long") * F.lit(MICROS)).alias("step_us"),
        "step_seconds", end_us.alias("end_us"))


def clean_run_samples(spark: SparkSession, tables_dir: str, runs: DataFrame, lookback_seconds: int) -> DataFrame:
    """Clean host samples from the earliest window of these runs to the latest."""
    start, end = runs.agg(F.min("origin_us"), F.max("end_us")).first()
    raw = host_source_samples(spark, tables_dir)
    if start is not None:
        raw = raw.where(F.col("ts").between(F.timestamp_micros(F.lit(start - lookback_seconds * MICROS)), F.timestamp_micros(F.lit(end))))
    return S.clean_series(raw)


def run_timelines(clean: DataFrame, runs: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Fleet host timeline of every run over its own window and step, gaps filled."""
    rates = promql.rate_pieces(clean.where(F.col("metric").isin(CPU_COUNTER, NET_RX, NET_TX)), lookback_seconds)
    memory = promql.difference_pieces(clean.where(F.col("metric").isin(MEM_TOTAL, MEM_FREE)), MEM_TOTAL, MEM_FREE, lookback_seconds)
    steps = runs.select("run_id", "step_seconds", F.explode(F.sequence("origin_us", "end_us", "step_us")).alias("at_us"))
    means = over_time.means_at(rates.unionByName(memory), steps, dict(zip((CPU_COUNTER, MEM_TOTAL, NET_RX, NET_TX), HOST_TABLE_METRICS, strict=True)))
    # the fills below read these few rows several times
    values = steps.join(stored(means, None, "run_means"), "at_us").select("run_id", "step_seconds", F.timestamp_micros("at_us").alias("ts"), *HOST_TABLE_METRICS)
    dense = grid.reindex_to_grid(values, HOST_TABLE_METRICS, by=("run_id",), ts="ts", step_col="step_seconds")
    out = fill.fill_gaps(dense, HOST_TABLE_METRICS, by=("run_id",), order="ts")
    return out.select("run_id", "ts", *HOST_TABLE_METRICS)


def run_folder(output_dir: str, run_id: int) -> str:
    return f"{output_dir.rstrip('/')}/run_id={run_id}"


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a table was written to its end: Spark leaves a marker then."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def mark_written(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def build_run_tables(spark: SparkSession, tables_dir: str, output_dir: str, lookback_seconds: int = LOOKBACK_SECONDS,
                     replace: bool = False) -> list[int]:
    """Write each completed run's table to a folder of its own, resuming after a stop; returns the runs built.

    Runs whose table is complete are skipped unless ``replace`` is set.  The others are computed
    together, in one pass over the samples, and written ``RUNS_AT_ONCE`` at a time, replacing partial
    output.  A run's folder is marked when its table is complete.
    """
    ids = sorted(r.run_id for r in completed_runs(spark, tables_dir).select("run_id").distinct().collect())
    missing = [i for i in ids if replace or not is_written(spark, run_folder(output_dir, i))]
    if missing:
        runs = completed_runs(spark, tables_dir).where(F.col("run_id").isin(missing))
        tables = stored(run_timelines(clean_run_samples(spark, tables_dir, runs, lookback_seconds), runs, lookback_seconds), None, "run_timelines")
        seen = {r.run_id for r in tables.select("run_id").distinct().collect()}
        for run_id in set(missing) - seen:
            tables.where("false").drop("run_id").write.mode("overwrite").parquet(run_folder(output_dir, run_id))
        filled = [i for i in missing if i in seen]
        for first in range(0, len(filled), RUNS_AT_ONCE):
            some = filled[first:first + RUNS_AT_ONCE]
            (tables.where(F.col("run_id").isin(some)).repartition("run_id").sortWithinPartitions("run_id", "ts")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(output_dir))
            for run_id in some:
                mark_written(spark, run_folder(output_dir, run_id))
    return missing


def collection_run_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Tables of all completed runs, built where they are missing from ``output_dir``, and read back."""
    output_dir = output_dir or scratch_path(spark, "run_tables")
    build_run_tables(spark, tables_dir, output_dir, lookback_seconds)
    columns = [T.StructField("ts", T.TimestampType()), *[T.StructField(m, T.DoubleType()) for m in HOST_TABLE_METRICS], T.StructField("run_id", T.LongType())]
    folders = [run_folder(output_dir, r.run_id) for r in completed_runs(spark, tables_dir).select("run_id").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], T.StructType(columns)).select("run_id", "ts", *HOST_TABLE_METRICS)
    tables = spark.read.schema(T.StructType(columns)).option("basePath", output_dir).parquet(*folders)
    return tables.select("run_id", "ts", *HOST_TABLE_METRICS)


def collection_run_features(spark: SparkSession, tables_dir: str, rolling_seconds: int = 300) -> DataFrame:
    """Differences, lags and rolling statistics of every run's timeline.

    The rolling window spans ``rolling_seconds`` at the run's own step, at least one row.  Positions
    are scaled by the window's rows, so that one range frame serves runs of all steps.
    """
    steps = load_runs(spark, tables_dir).select("run_id", F.greatest(F.floor(rolling_seconds / F.col("step_seconds")), F.lit(1)).alias("n"))
    in_time = Window.partitionBy("run_id").orderBy("ts")
    frame = 1_000_000_000
    runs = completed_runs(spark, tables_dir)
    rows = (run_timelines(clean_run_samples(spark, tables_dir, runs, LOOKBACK_SECONDS), runs).join(steps, "run_id")
            .withColumn("at", F.floor(F.row_number().over(in_time).cast("long") * frame / F.col("n"))))
    window = Window.partitionBy("run_id").orderBy("at").rangeBetween(-(frame - 1), 0)
    rolling = [f(m).over(window).alias(f"{m}_rolling_{name}") for m in HOST_TABLE_METRICS for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    out = rows.select("run_id", "ts", *HOST_TABLE_METRICS, *series.first_difference_columns(HOST_TABLE_METRICS, ("run_id",), "ts"),
                      *rolling, *series.lag_columns(HOST_TABLE_METRICS, ("run_id",), "ts"))
    derived = [c for c in out.columns[2:] if c not in HOST_TABLE_METRICS]
    return fill.fill_gaps(out, derived, by=("run_id",), order="ts").select(*out.columns)


# DuckDB statement of what ``collection_run_status`` returns.
COLLECTION_RUN_STATUS_SQL = """
SELECT window_end, window_seconds, step_seconds,
       arg_max(run_id, attempt * 1000000000000 + run_id) AS run_id,
       arg_max(status, attempt * 1000000000000 + run_id) AS status,
       count(*) AS attempts,
       coalesce(arg_max(status, attempt * 1000000000000 + run_id) <> 'completed', true) AS needs_run
FROM collection_runs GROUP BY window_end, window_seconds, step_seconds
"""
