"""Streaming cleaning, counting and host-table maintenance.

Each micro-batch is written by ``foreachBatch`` into its own folder
``batch=<id>``, replaced when Spark replays the batch after a failure, so the
sinks are exactly-once.  Accepted samples lie under the hour of their time, so a
batch that finishes some minutes or steps reads those hours alone, however long
the stream has run.  Cross-batch work (keep-first deduplication, distinct
counting) is a cheap consolidation of the per-batch candidates when the table
is read, so no accepted row waits in streaming state for a watermark to pass
and the result is final whenever the stream stops.

A batch is not cached: rows with their label sets take many times the room of
their compressed files, so every pass reads the files again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.labels import labels_from_key, series_key
from fleetscope.functions.timegrid import TimeGrid
from fleetscope.operators import samples as S

SAMPLE_SCHEMA = ("seq bigint, metric string, labels map<string,string>, ts timestamp, "
                 "value_text string, ingest_ts timestamp")
MICROS = 1_000_000


def sample_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int = 32 << 30) -> DataFrame:
    """Raw samples arriving as Parquet files under ``path`` (a folder or glob)."""
    return spark.readStream.schema(SAMPLE_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def is_accepted(lateness_seconds: int = 600):
    """True for a sample that arrived at most ``lateness_seconds`` after its own time."""
    delay = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    return delay <= F.lit(lateness_seconds * MICROS)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def land_batch(df: DataFrame, path: str, batch_id: int, time: str) -> None:
    """Write a batch's rows under the hour of their column ``time``; a replayed batch replaces its own rows.

    Rows are dealt out by ``seq``, so that a batch from a single hour is written by many tasks."""
    placed = df.select("*", F.expr(f"unix_seconds({time}) div 3600").alias("hour"), F.lit(batch_id).alias("batch"))
    (placed.repartition("seq").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch").parquet(path))


def read_landed(spark: SparkSession, path: str, schema: str, first_us: int | None = None, last_us: int | None = None) -> DataFrame:
    """Rows that ``land_batch`` wrote, of the hours from ``first_us`` to ``last_us`` alone if both are given."""
    if first_us is None or last_us is None:
        return _read_batches(spark, path, schema)
    hours = range(first_us // (3600 * MICROS), last_us // (3600 * MICROS) + 1)
    return _read_batches(spark, path, schema, f"hour={{{','.join(map(str, hours))}}}")


def _read_batches(spark: SparkSession, path: str, schema: str, folders: str = "") -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, folders)).drop("batch", "hour")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batch_winners(batch: DataFrame, lateness_seconds: int) -> DataFrame:
    """Within one micro-batch: accepted valid rows, first delivery per series and ts."""
    return S.clean_samples(batch.where(is_accepted(lateness_seconds)))


CLEAN_SCHEMA = "seq bigint, metric string, labels map<string,string>, ts timestamp, value double"
LATE_SCHEMA = "seq bigint, metric string, minute timestamp"


def late_rows(batch: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Rows rejected as too late: seq, metric and the minute of their sample time."""
    return (batch.where(~is_accepted(lateness_seconds))
            .select("seq", "metric", F.date_trunc("minute", "ts").alias("minute")).dropDuplicates(["seq"]))


def start_clean_samples(stream: DataFrame, sink_path: str, checkpoint_path: str,
                        lateness_seconds: int = 600, available_now: bool = False) -> StreamingQuery:
    """Append each batch's cleaned samples (and its late rows) under ``sink_path``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch_winners(batch, lateness_seconds), os.path.join(sink_path, "samples"), batch_id, "ts")
        _write_batch(late_rows(batch, lateness_seconds), os.path.join(sink_path, "late"), batch_id)

    return _start(stream, process, checkpoint_path, available_now)


def read_clean_samples(spark: SparkSession, sink_path: str, first_us: int | None = None, last_us: int | None = None) -> DataFrame:
    """The cleaned sample table: per series and ts the smallest seq over all batches.

    With both ends given, only the hours between them are read.
    """
    c = read_landed(spark, os.path.join(sink_path, "samples"), CLEAN_SCHEMA, first_us, last_us)
    agg = c.groupBy("metric", series_key("labels").alias("series"), "ts").agg(
        F.min(F.struct("seq", "value")).alias("w"))
    return agg.select(F.col("w.seq").alias("seq"), "metric", labels_from_key("series").alias("labels"), "ts",
                      F.col("w.value").alias("value"))


def read_late_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Rows dropped as too late, per metric."""
    late = _read_batches(spark, os.path.join(sink_path, "late"), LATE_SCHEMA).dropDuplicates(["seq"])
    return late.groupBy("metric").agg(F.count(F.lit(1)).alias("late_rows"))


PROGRESS_SCHEMA = "max_ingest_us bigint, emitted_upto bigint"


def _progress(spark: SparkSession, sink_path: str, batch: str = "") -> tuple[int | None, int | None]:
    """The latest arrival time seen and the last step or minute that is out, by one batch's note or by all."""
    rows = _read_batches(spark, os.path.join(sink_path, "progress"), PROGRESS_SCHEMA, batch)
    return tuple(rows.agg(F.max("max_ingest_us"), F.max("emitted_upto")).first())


def _emit_final(batch: DataFrame, batch_id: int, sink_path: str, last_final: Callable[[int], int],
                emit: Callable[[int | None, int], None]) -> None:
    """Call ``emit(first, last)`` with the numbers that no accepted sample can change any more, then note them.

    ``last_final`` gives the last such number for the latest arrival time seen.  Each batch goes on from
    the note of the one before, so one that Spark replays writes the same output again.
    """
    newest, emitted = _progress(batch.sparkSession, sink_path, f"batch={batch_id - 1}")
    seen = batch.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    newest = max((t for t in (seen, newest) if t is not None), default=None)
    if newest is not None and (emitted is None or last_final(newest) > emitted):
        emit(None if emitted is None else emitted + 1, last_final(newest))
        emitted = last_final(newest)
    note = batch.sparkSession.createDataFrame([(newest, emitted)], PROGRESS_SCHEMA)
    _write_batch(note, os.path.join(sink_path, "progress"), batch_id)


def _start(stream: DataFrame, process, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return (w.trigger(availableNow=True) if available_now else w).start()


ACCEPTED_SCHEMA = "seq bigint, metric string, minute timestamp"
COUNT_SCHEMA = "metric string, minute timestamp, samples bigint"
MINUTE = 60 * MICROS


def emit_minutes(spark: SparkSession, sink_path: str, batch_id, first: int | None, last: int | None) -> None:
    """Append the counts of the minutes from ``first`` to ``last``, numbered from the epoch."""
    ends = [None if n is None else n * MINUTE for n in (first, last)]
    acc = read_landed(spark, os.path.join(sink_path, "accepted"), ACCEPTED_SCHEMA, *ends)
    if first is not None:
        acc = acc.where(F.col("minute") >= F.timestamp_micros(F.lit(first * MINUTE)))
    if last is not None:
        acc = acc.where(F.col("minute") <= F.timestamp_micros(F.lit(last * MINUTE)))
    counts = acc.dropDuplicates(["seq"]).groupBy("metric", "minute").agg(F.count("*").alias("samples"))
    _write_batch(counts, os.path.join(sink_path, "minutes"), batch_id)


def start_sample_counts(stream: DataFrame, sink_path: str, checkpoint_path: str,
                        lateness_seconds: int = 600, available_now: bool = False) -> StreamingQuery:
    """Count accepted samples per metric and minute; each minute is appended once it is final."""

    def process(batch: DataFrame, batch_id: int) -> None:
        acc = (batch.where(is_accepted(lateness_seconds))
               .select("seq", "metric", F.date_trunc("minute", "ts").alias("minute")).dropDuplicates(["seq"]))
        land_batch(acc, os.path.join(sink_path, "accepted"), batch_id, "minute")
        _write_batch(late_rows(batch, lateness_seconds), os.path.join(sink_path, "late"), batch_id)
        _emit_final(batch, batch_id, sink_path, lambda newest: (newest - lateness_seconds * MICROS) // MINUTE - 1,
                    lambda first, last: emit_minutes(batch.sparkSession, sink_path, batch_id, first, last))

    return _start(stream, process, checkpoint_path, available_now)


def finish_sample_counts(spark: SparkSession, sink_path: str) -> None:
    """After the last input: append the minutes that are not out yet."""
    emitted = _progress(spark, sink_path)[1]
    emit_minutes(spark, sink_path, "final", None if emitted is None else emitted + 1, None)


def read_sample_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Finished minutes per metric, with the distinct samples accepted and those rejected as too late."""
    late = _read_batches(spark, os.path.join(sink_path, "late"), LATE_SCHEMA).dropDuplicates(["seq"])
    late = late.groupBy("metric", "minute").agg(F.count("*").alias("late_dropped"))
    return (_read_batches(spark, os.path.join(sink_path, "minutes"), COUNT_SCHEMA).join(late, ["metric", "minute"], "left")
            .select("metric", "minute", "samples", F.coalesce("late_dropped", F.lit(0)).cast("long").alias("late_dropped")))


def start_node_metrics(stream: DataFrame, sink_path: str, checkpoint_path: str, grid_: TimeGrid,
                       lookback_seconds: int = 300, lateness_seconds: int = 600,
                       available_now: bool = False) -> StreamingQuery:
    """Keep the per-host step table up to date, appending each step once its inputs are final.

    A step t is final once every accepted sample with ts <= t has arrived, which is when a
    sample arrives more than ``lateness_seconds`` after t.
    """

    def last_final(newest: int) -> int:
        return min((newest - lateness_seconds * MICROS - 1 - grid_.origin_us) // grid_.step_us, grid_.n_steps - 1)

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch_winners(batch, lateness_seconds), os.path.join(sink_path, "samples"), batch_id, "ts")
        _emit_final(batch, batch_id, sink_path, last_final,
                    lambda first, last: emit_steps(batch.sparkSession, sink_path, batch_id, grid_, lookback_seconds, first or 0, last))

    return _start(stream, process, checkpoint_path, available_now)


def emit_steps(spark: SparkSession, sink_path: str, batch_id, grid_: TimeGrid, lookback_seconds: int, first: int, last: int) -> None:
    """Compute steps ``first`` to ``last`` from the landed samples that they can see, and append them."""
    from fleetscope.plans.sample_jobs import host_sample_filter, host_step_values

    at = lambda us: F.timestamp_micros(F.lit(us))
    start, end = grid_.origin_us + first * grid_.step_us, grid_.origin_us + last * grid_.step_us
    seen = read_clean_samples(spark, sink_path, start - lookback_seconds * MICROS, end).where((F.col("ts") > at(start - lookback_seconds * MICROS)) & (F.col("ts") <= at(end)))
    seen = S.short_samples(seen.where(host_sample_filter()), ("node",))
    values = host_step_values(seen, grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds)
    _write_batch(values.where(F.col("ts").between(at(start), at(end))), os.path.join(sink_path, "steps"), batch_id)


def finish_node_metrics(spark: SparkSession, sink_path: str, grid_: TimeGrid, lookback_seconds: int = 300) -> None:
    """After the last input: append the steps that are not out yet."""
    emitted = _progress(spark, sink_path)[1]
    first = 0 if emitted is None else max(emitted + 1, 0)
    if first < grid_.n_steps:
        emit_steps(spark, sink_path, "final", grid_, lookback_seconds, first, grid_.n_steps - 1)


STEP_SCHEMA = ("node string, ts timestamp, cpu_usage double, memory_usage double, "
               "network_receive_bytes double, network_transmit_bytes double")


def read_node_metrics(spark: SparkSession, sink_path: str) -> DataFrame:
    return _read_batches(spark, os.path.join(sink_path, "steps"), STEP_SCHEMA)
