"""Jobs that point an operator to pods: saturated pods, and suspects of host anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import label_value
from fleetscope.functions.timegrid import TimeGrid
from fleetscope.functions.values import finite_or_null
from fleetscope.operators import promql, scaling
from fleetscope.operators import samples as S
from fleetscope.operators.tables import normalize_labels
from fleetscope.plans.host_jobs import load_hosts
from fleetscope.plans.pod_jobs import load_pods
from fleetscope.plans.sample_jobs import CPU_COUNTER, POD_CPU, load_samples
from fleetscope.plans.settings import DEFAULT_GRID, LOOKBACK_SECONDS, THRESHOLD_PERCENTILE

POD = ("namespace", "pod", "node")
#: Incidents meet pod rows in buckets of this many seconds.
BUCKET_SECONDS = 900


def pod_cpu_saturation(spark: SparkSession, tables_dir: str, share: float = 0.25, least_steps: int = 4,
                       grid_: TimeGrid = DEFAULT_GRID, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Episodes of at least ``least_steps`` steps in which a pod uses more than ``share`` of its host's cores."""
    raw = load_samples(spark, tables_dir, metrics=[POD_CPU], grid_=grid_, lookback_seconds=lookback_seconds)
    raw = raw.where(label_value("labels", "cpu") == "total")
    for name in POD:
        raw = raw.where(label_value("labels", name).isNotNull())
    rates = promql.counter_rate(S.clean_series(raw, POD), grid_.origin_us, grid_.step_us, grid_.n_steps, lookback_seconds, carry=POD)
    cores = (S.valid_samples(load_samples(spark, tables_dir, metrics=[CPU_COUNTER]))
             .select(label_value("labels", "node").alias("node"), label_value("labels", "cpu").alias("cpu"))
             .dropna().distinct().groupBy("node").agg(F.count("*").alias("cores")))
    busy = (rates.groupBy(*POD, "k").agg(F.sum("rate").alias("cpu")).join(cores, "node")
            .withColumn("share", F.col("cpu") / F.col("cores")).where(F.col("share") > share))
    # Consecutive steps keep the same distance to their row number.
    episode = F.col("k") - F.row_number().over(Window.partitionBy(*POD).orderBy("k"))
    return (busy.withColumn("episode", episode).groupBy(*POD, "episode")
            .agg(grid_.time(F.min("k")).alias("start_ts"), grid_.time(F.max("k")).alias("end_ts"),
                 F.count("*").alias("steps"), F.max("share").alias("peak_share"))
            .where(F.col("steps") >= least_steps).drop("episode"))


def host_incidents(scores: DataFrame, gap_seconds: int = 60, p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """Runs of rows (node, timestamp, score) above their host's percentile, at most ``gap_seconds`` apart."""
    flagged = scaling.with_percentile(scores, "score", by=("node",), p=p).where("score > threshold")
    in_time = Window.partitionBy("node").orderBy("timestamp")
    us = F.unix_micros("timestamp")
    starts = F.coalesce(us - F.lag(us).over(in_time) > gap_seconds * 1_000_000, F.lit(True))
    return (flagged.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(in_time))
            .groupBy("node", "incident")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count("*").alias("flagged_rows"),
                 F.max("score").alias("peak_score"), F.max(F.struct("score", (-us).alias("at"))).alias("peak"))
            .select("node", "start_ts", "end_ts", "flagged_rows", "peak_score", F.timestamp_micros(-F.col("peak.at")).alias("peak_ts")))


def anomaly_incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of high CPU use per host, each with the pod whose own use rose most above its mean.

    Incidents of a host never overlap, so a pod row meets at most one of them after the time check.
    """
    scores = (load_hosts(spark, tables_dir).groupBy("node", "timestamp").agg(F.max(finite_or_null("cpu_usage")).alias("score"))
              .where("score is not null"))
    incidents = host_incidents(scores)
    pods = (normalize_labels(load_pods(spark, tables_dir).where("node is not null").distinct())
            .where("pod_cpu_usage is not null").select(*POD, "timestamp", "pod_cpu_usage"))
    usual = pods.groupBy(*POD).agg(F.avg("pod_cpu_usage").alias("usual"))
    bucket = lambda c: F.floor(F.unix_micros(c) / F.lit(BUCKET_SECONDS * 1_000_000))
    spans = incidents.select("node", "start_ts", "end_ts", F.explode(F.sequence(bucket("start_ts"), bucket("end_ts"))).alias("bucket"))
    during = (pods.withColumn("bucket", bucket("timestamp")).join(spans, ["node", "bucket"])
              .where("timestamp between start_ts and end_ts")
              .groupBy(*POD, "start_ts").agg(F.avg("pod_cpu_usage").alias("during")))
    suspects = (during.join(usual, list(POD)).withColumn("fall", F.col("usual") - F.col("during"))
                .groupBy("node", "start_ts").agg(F.min(F.struct("fall", "namespace", "pod")).alias("s")))
    return incidents.join(suspects, ["node", "start_ts"], "left").select(
        *incidents.columns, "s.namespace", "s.pod", (-F.col("s.fall")).alias("rise"))
