"""Jobs that compare hosts with each other, with their own past and with what lies ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators import samples as S
from fleetscope.operators import scaling
from fleetscope.operators.tables import HOST_METRICS
from fleetscope.plans.host_jobs import validated_hosts
from fleetscope.plans.sample_jobs import MEM_FREE, load_samples
from fleetscope.plans.settings import THRESHOLD_PERCENTILE
from fleetscope.sources.tables import stored


def metric_values(hosts: DataFrame, *keep: str) -> DataFrame:
    """One row for each host row and metric: (node, timestamp, keep..., metric, value)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in sorted(HOST_METRICS)])
    return hosts.select("node", "timestamp", *keep, F.inline(pairs))


def _with_median(df: DataFrame, value: str, by: list[str], name: str) -> DataFrame:
    """The exact median of ``value`` among the rows with the same keys, and how many values there are."""
    return df.join(scaling.exact_percentile(df, value, by, 0.5, name).withColumnRenamed("n", f"{name}_values"), by)


def host_peer_outliers(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """How far each host stands from the fleet at each moment, in its most unusual metric.

    Metrics are taken relative to the host's own median, so that large hosts are no outliers and a
    load change that all hosts share cancels out.  With fewer than three hosts there is no fleet to
    stand apart from, and distances are 0.
    """
    moment = ["timestamp", "metric"]
    values = stored(metric_values(validated_hosts(spark, tables_dir)).where("value is not null"), None, "metric_values")
    relative = _with_median(values, "value", ["node", "metric"], "usual").where("usual <> 0").withColumn("relative", F.col("value") / F.col("usual"))
    centred = _with_median(stored(relative, None, "relative_values"), "relative", moment, "centre").withColumn("off", F.abs(F.col("relative") - F.col("centre")))
    spread = _with_median(stored(centred, None, "centred_values"), "off", moment, "spread")
    distance = F.when(F.col("centre_values") >= 3, F.col("off") / (F.col("spread") + 1e-9)).otherwise(0.0)
    furthest = spread.groupBy("node", "timestamp").agg(F.min(F.struct((-distance).alias("less"), "metric")).alias("w"))
    rows = stored(furthest.select("node", "timestamp", "w.metric", F.abs("w.less").alias("deviation")), None, "peer_deviations")
    limit = scaling.exact_percentile(rows, "deviation", (), p).first()
    threshold = F.lit(limit.threshold if limit else None).cast("double")
    return rows.withColumn("threshold", threshold).withColumn("is_outlier", F.col("deviation") > F.col("threshold"))


def memory_exhaustion_forecast(spark: SparkSession, tables_dir: str, trend_seconds: int = 3600, ahead_seconds: int = 14_400) -> DataFrame:
    """Free memory of every host ``ahead_seconds`` after its last sample, on the straight line through its latest ones."""
    raw = load_samples(spark, tables_dir, metrics=[MEM_FREE])
    latest = F.max("ts").over(Window.partitionBy("metric", "series"))
    seconds = (F.unix_micros("ts") - F.unix_micros("last_ts")) / 1e6
    recent = S.clean_series(raw).withColumn("last_ts", latest).withColumn("x", seconds).where(F.col("x") > -trend_seconds)
    lines = recent.groupBy("series", "last_ts").agg(
        F.count("*").alias("samples"), F.max_by("value", "ts").alias("free_bytes"), F.regr_slope("value", "x").alias("slope"),
        F.regr_intercept("value", "x").alias("now")).where("samples >= 2")
    return (S.with_label_sets(lines, raw).withColumn("forecast", F.col("now") + F.col("slope") * ahead_seconds)
            .select("labels", "last_ts", "samples", "free_bytes", "slope", "forecast", (F.col("forecast") < 0).alias("runs_out")))


def largest_gap(values: DataFrame, by: list[str], is_late: Column) -> DataFrame:
    """Greatest difference between the distributions of early and late values (Kolmogorov-Smirnov), with their numbers.

    Equal values are counted before they are ordered; keys without early or without late values have no gap.
    """
    known = F.col("value").isNotNull()
    counts = values.groupBy(*by, "value").agg(F.count_if(known & ~is_late).alias("early"), F.count_if(known & is_late).alias("late"))
    everything = Window.partitionBy(*by)
    upto = everything.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.try_divide(F.sum(c).over(upto), F.sum(c).over(everything))
    return counts.withColumn("gap", F.abs(share("early") - share("late"))).groupBy(*by).agg(
        F.sum("early").alias("early"), F.sum("late").alias("late"), F.max("gap").alias("gap"))


def metric_drift_report(spark: SparkSession, tables_dir: str, training_share: float = 0.8) -> DataFrame:
    """How far the later values of every host metric have moved from the earlier ones that models learn from."""
    by_host = Window.partitionBy("node")
    position = F.row_number().over(by_host.orderBy("timestamp"))
    hosts = validated_hosts(spark, tables_dir).withColumn("is_late", position > F.floor(F.count("*").over(by_host) * F.lit(training_share)))
    gaps = largest_gap(metric_values(hosts, "is_late"), ["node", "metric"], F.col("is_late"))
    return gaps.select("node", "metric", F.col("early").alias("training_values"), F.col("late").alias("later_values"), F.col("gap").alias("drift"))
