"""Anomaly detection over the per-host feature table.

The feature table is standardised per host, packed into one vector per row and
kept (checkpointed when the session names a checkpoint folder, else
persisted) while three detectors are fitted on it: an isolation forest, an
autoencoder trained on each host's earliest 80% of rows, and a one-class SVM.
All three scores are added in one Arrow pass, rescaled to [0, 1] per host,
averaged, and rows above their host's 95th-percentile ensemble score are
flagged.  Models are shared by the fleet; thresholds and scalers are per host.
The same steps score the fleet as one timeline, or each host by models of its own.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.detectors import autoencoder as AE
from fleetscope.detectors import isolation_forest as IF
from fleetscope.detectors import one_class_svm as SVM
from fleetscope.detectors.common import score_with
from fleetscope.operators import scaling
from fleetscope.operators.features import feature_names
from fleetscope.plans.pod_jobs import FEATURE_BASE, fleet_timeline_features, host_features
from fleetscope.plans.settings import THRESHOLD_PERCENTILE
from fleetscope.session import scratch_path
from fleetscope.sources import csv_io
from fleetscope.sources.tables import read_table

KEYS = ("node", "timestamp")
FEATURES = tuple(feature_names(FEATURE_BASE))
SCORES = ("if_score", "ae_score", "svm_score")
TRAIN_FRACTION = 0.8


def keep(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reused by several jobs, cutting its lineage when possible."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def feature_vectors(table: DataFrame, columns, by=("node",)) -> DataFrame:
    """One vector of ``columns`` per row, with its position in its timeline and whether it is for training."""
    pos = (F.row_number().over(Window.partitionBy(*by).orderBy("timestamp")) - 1).cast("long")
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return table.select(*by, "timestamp", pos.alias("row_index"), (pos < F.floor(n * F.lit(TRAIN_FRACTION))).alias("is_train"),
                        F.array(*columns).alias("features"))


def standardized(table: DataFrame, by=("node",)) -> DataFrame:
    """Feature vectors z-scored within their timeline."""
    z = table.select(*by, "timestamp", *scaling.standardize_columns(FEATURES, by, suffix=""))
    return feature_vectors(z, FEATURES, by)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(host_features(spark, tables_dir))


def isolation_forest(spark: SparkSession, tables_dir: str, n_trees: int = 200, max_samples: int = 256,
                     seed: int = 42) -> DataFrame:
    """Isolation score of every feature row (higher is more anomalous)."""
    x = keep(standardized_features(spark, tables_dir))
    nodes = IF.fit(x, KEYS, n_trees, max_samples, seed)
    return score_with(x, {"if_score": IF.kernel(nodes)}).select(*KEYS, "if_score")


def autoencoder(spark: SparkSession, tables_dir: str, epochs: int = 100, batch_size: int = 64,
                learning_rate: float = 0.001, seed: int = 42) -> DataFrame:
    """Reconstruction error of every row, from an autoencoder trained on each host's earliest 80%."""
    x = keep(standardized_features(spark, tables_dir))
    model = AE.fit(x.where("is_train"), len(FEATURES), epochs, batch_size, learning_rate, seed)
    return score_with(x, {"ae_score": AE.kernel(model)}).select(*KEYS, "is_train", "ae_score")


def one_class_svm(spark: SparkSession, tables_dir: str, nu: float = 0.01, seed: int = 42) -> DataFrame:
    """Distance outside a one-class RBF boundary for every row (positive outside)."""
    x = keep(standardized_features(spark, tables_dir))
    model = SVM.fit(x, len(FEATURES), nu, seed)
    return score_with(x, {"svm_score": SVM.kernel(model)}).select(*KEYS, "svm_score")


def ensemble(scored: DataFrame, p: float = THRESHOLD_PERCENTILE, by=("node",)) -> DataFrame:
    """Rescale each detector's score per host, average them, and flag rows above the host threshold."""
    scaled = scored.select("*", *scaling.minmax_columns(SCORES, by, [f"{s}_scaled" for s in SCORES]))
    scaled = scaled.withColumn("score", scaling.ensemble_score([f"{s}_scaled" for s in SCORES]))
    flagged = scaling.with_percentile(scaled, "score", by=by, p=p)
    return flagged.withColumn("is_anomaly", F.col("score") > F.col("threshold"))


def fit_and_score(x: DataFrame, seed: int = 42, epochs: int = 100, keys=KEYS) -> DataFrame:
    nodes = IF.fit(x, keys, 200, 256, seed)
    model = AE.fit(x.where("is_train"), len(FEATURES), epochs, 64, 0.001, seed)
    svm = SVM.fit(x, len(FEATURES), 0.01, seed)
    return score_with(x, {"if_score": IF.kernel(nodes), "ae_score": AE.kernel(model),
                          "svm_score": SVM.kernel(svm)})


def detect_anomalies(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                     seed: int = 42, epochs: int = 100) -> DataFrame:
    """Three-detector ensemble over every host row, with per-host thresholds and flags."""
    x = keep(standardized_features(spark, tables_dir))
    out = ensemble(fit_and_score(x, seed, epochs=epochs), p)
    return out.select(*KEYS, "row_index", *SCORES, "score", "threshold", "is_anomaly")


def rescaled_scores() -> list[Column]:
    """The detectors' scores from 0 to 1, under the detectors' names."""
    names = ("iforest_score", "autoencoder_score", "svm_score")
    return [F.col(f"{score}_scaled").alias(name) for score, name in zip(SCORES, names)]


def anomaly_explanation(spark: SparkSession, tables_dir: str, most: int = 3, seed: int = 42, epochs: int = 100) -> DataFrame:
    """The features of every flagged row that stand furthest from the host's mean, in population deviations."""
    table = keep(host_features(spark, tables_dir))
    scored = ensemble(fit_and_score(keep(standardized(table)), seed, epochs))
    flagged = table.join(scored.where("is_anomaly").select(*KEYS), list(KEYS))
    usual = table.groupBy("node").agg(*[f(c).alias(f"{c}_{name}") for c in FEATURES for name, f in (("usual", F.avg), ("spread", F.stddev_pop))])
    # a constant column may deviate by rounding alone
    def deviation(c):
        mean, spread = F.col(f"{c}_usual"), F.col(f"{c}_spread")
        return F.when(spread > 1e-12 * F.abs(mean), (F.col(c) - mean) / spread).otherwise(0.0)

    ranked = F.array_sort(F.array(*[F.struct((-F.abs(deviation(c))).alias("less"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                                             F.col(f"{c}_usual").alias("usual"), deviation(c).alias("deviation")) for c in FEATURES]))
    return (flagged.join(usual, "node").select(*KEYS, F.posexplode(F.slice(ranked, 1, most)).alias("place", "f"))
            .select(*KEYS, (F.col("place") + 1).alias("rank"), "f.feature", "f.value", "f.usual", "f.deviation"))


def past_trained_anomaly_detection(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE, seed: int = 42, epochs: int = 100) -> DataFrame:
    """Detectors, scaling and threshold learned from the first part of the whole period, and applied to all rows."""
    table = keep(host_features(spark, tables_dir))
    first, last = table.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    split = table.withColumn("is_training", F.unix_micros("timestamp") <= first + TRAIN_FRACTION * (last - first))
    moments = split.where("is_training").agg(*[f(c).alias(f"{c}_{name}") for c in FEATURES for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    z = lambda c: (F.col(c) - moments[f"{c}_mean"]) / (moments[f"{c}_spread"] or 1.0)
    x = keep(split.select(*KEYS, "is_training", F.array(*map(z, FEATURES)).alias("features")))
    past = x.where("is_training")
    forest, svm = IF.fit(past, KEYS, 200, 256, seed), SVM.fit(past, len(FEATURES), 0.01, seed)
    model = AE.fit(past, len(FEATURES), epochs, 64, 0.001, seed, held_out=x.where("not is_training"))
    scored = keep(score_with(x, {"if_score": IF.kernel(forest), "ae_score": AE.kernel(model), "svm_score": SVM.kernel(svm)}))
    ends = scored.where("is_training").agg(*[f(s).alias(f"{s}_{name}") for s in SCORES for name, f in (("low", F.min), ("high", F.max))]).first()
    scaled = [((F.col(s) - ends[f"{s}_low"]) / (ends[f"{s}_high"] - ends[f"{s}_low"]) if ends[f"{s}_high"] > ends[f"{s}_low"] else F.lit(0.0)).alias(f"{s}_scaled")
              for s in SCORES]
    judged = scored.select(*KEYS, "is_training", *scaled).withColumn("score", scaling.ensemble_score([f"{s}_scaled" for s in SCORES]))
    threshold = scaling.exact_percentile(judged.where("is_training"), "score", (), p).first().threshold
    return judged.select(*KEYS, "is_training", *rescaled_scores(), "score", F.lit(threshold).alias("threshold"), (F.col("score") > threshold).alias("is_anomaly"))


def fleet_timeline_anomalies(spark: SparkSession, tables_dir: str, output_path: str | None = None, seed: int = 42,
                             epochs: int = 100) -> DataFrame:
    """The ensemble over the whole fleet as one timeline; flagged positions are also written as text."""
    x = keep(standardized(fleet_timeline_features(spark, tables_dir), by=()))
    out = keep(ensemble(fit_and_score(x, seed, epochs, keys=("timestamp",)), by=()))
    csv_io.write_indices(out.where("is_anomaly"), output_path or scratch_path(spark, "fleet_anomalies"), by=())
    return out.select("timestamp", "row_index", *rescaled_scores(), "score", "threshold", "is_anomaly")


def score_by_own_models(x: DataFrame, seed: int = 42, epochs: int = 100) -> DataFrame:
    """Add each host's scores by an isolation forest and an autoencoder that saw this host alone.

    A task holds one host's vectors: a year of 15-second rows takes about 600 MB.
    """
    width = len(FEATURES)

    def score(host: pd.DataFrame) -> pd.DataFrame:
        host = host.sort_values("timestamp")
        rows = np.array(host["features"].tolist(), dtype=float)
        train = rows[host["is_train"].to_numpy()] if host["is_train"].any() else rows
        widths = AE.layer_widths(width)
        start = AE.init_params(widths, seed)
        weights = AE.adam_epochs(start, np.zeros_like(start), np.zeros_like(start), 0, train, widths, epochs, 64, 0.001,
                                 np.random.default_rng(seed))[0]
        return host.assign(if_score=IF.kernel(IF.grow_forest(rows, seed=seed))(rows),
                           ae_score=AE.kernel({"layer_widths": widths, "weights": weights})(rows))

    schema = T.StructType([*x.schema.fields, T.StructField("if_score", T.DoubleType()), T.StructField("ae_score", T.DoubleType())])
    return x.groupBy("node").applyInPandas(score, schema)


def fleet_anomaly_scores_per_host_model(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 100) -> DataFrame:
    """The ensemble with a forest and an autoencoder per host; the one-class SVM is shared."""
    x = keep(standardized_features(spark, tables_dir))
    svm = SVM.fit(x, len(FEATURES), 0.01, seed)
    scored = keep(score_with(score_by_own_models(x, seed, epochs), {"svm_score": SVM.kernel(svm)}))
    return ensemble(scored).select(*KEYS, *rescaled_scores(), "score", "threshold", "is_anomaly")


# ---------------------------------------------------------------- saved models

EXPECTED_WIDTH = len(FEATURES)


def saved_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each saved autoencoder fits the current feature table, and the first reason if not."""
    return check_models(read_table(spark, tables_dir, "saved_models")).select("model_id", "reason", "usable")


def check_models(models: DataFrame, expected=FEATURES) -> DataFrame:
    lw = F.col("layer_widths")
    pairs = F.when(F.size(lw) >= 2, F.aggregate(
        F.sequence(F.lit(2), F.greatest(F.size(lw), F.lit(2))), F.lit(0).cast("long"),
        lambda acc, i: acc + F.element_at(lw, i - 1).cast("long") * F.element_at(lw, i)
        + F.element_at(lw, i)))
    width_ok = ((F.size(lw) >= 2) & (F.element_at(lw, 1) == F.col("input_width"))
                & (F.element_at(lw, -1) == F.col("input_width")) & (F.size("weights") == pairs))
    scaler_ok = (F.col("scaler_mean").isNotNull() & F.col("scaler_scale").isNotNull()
                 & (F.size("scaler_mean") == F.col("input_width"))
                 & (F.size("scaler_scale") == F.col("input_width")))
    reason = (F.when(~F.coalesce(F.col("feature_names") == F.array(*[F.lit(c) for c in expected]),
                                 F.lit(False)), F.lit("features"))
              .when(F.col("weights").isNull(), F.lit("no_weights"))
              .when(~F.coalesce(width_ok, F.lit(False)), F.lit("weight_count"))
              .when(~F.coalesce(scaler_ok, F.lit(False)), F.lit("no_scaler"))
              .otherwise(F.lit("ok")))
    return models.select("*", reason.alias("reason"), (reason == "ok").alias("usable"))


def _global_scaled(spark: SparkSession, tables_dir: str, mean=None, scale=None):
    """Feature vectors scaled with one scaler for the whole fleet (computed when not given)."""
    ft = host_features(spark, tables_dir)
    if mean is None:
        stats = ft.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(FEATURES)]).first()
        mean = [float(stats[f"m{i}"] or 0.0) for i in range(len(FEATURES))]
        scale = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(FEATURES))]
    cols = [((F.col(c) - F.lit(mu)) / F.lit(sd if sd else 1.0)) for c, mu, sd in zip(FEATURES, mean, scale)]
    return feature_vectors(ft, cols), mean, scale


def saved_models(spark: SparkSession, tables_dir: str, models_path: str) -> DataFrame:
    """The models of the tables and those that earlier runs saved at ``models_path``."""
    models = read_table(spark, tables_dir, "saved_models")
    try:
        return models.unionByName(spark.read.parquet(models_path))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return models


def load_or_fit_autoencoder(spark: SparkSession, tables_dir: str, models_path: str | None = None,
                            seed: int = 42, epochs: int = 100):
    """(vectors, model, model id, reused): the newest usable saved model with its scaler, else one that
    is trained now and saved with its scaler at ``models_path``, where the next run finds it."""
    models_path = models_path or scratch_path(spark, "saved_models")
    best = (check_models(saved_models(spark, tables_dir, models_path)).where("usable")
            .orderBy(F.col("saved_at").desc(), F.col("model_id").desc()).limit(1).collect())
    if best:
        row = best[0]
        x, _, _ = _global_scaled(spark, tables_dir, row["scaler_mean"], row["scaler_scale"])
        return x, {"layer_widths": list(row["layer_widths"]), "weights": list(row["weights"])}, row["model_id"], True
    x, mean, scale = _global_scaled(spark, tables_dir)
    x = keep(x)
    model = AE.fit(x.where("is_train"), len(FEATURES), epochs, 64, 0.001, seed)
    model_id = uuid.uuid4().int >> 65
    saved = spark.createDataFrame(
        [(model_id, "autoencoder", list(FEATURES), len(FEATURES), model["layer_widths"], model["weights"],
          mean, scale, x.where("is_train").count())],
        "model_id long, kind string, feature_names array<string>, input_width int, "
        "layer_widths array<int>, weights array<double>, scaler_mean array<double>, "
        "scaler_scale array<double>, train_rows long")
    saved.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(models_path)
    return x, model, model_id, False


def model_reuse(spark: SparkSession, tables_dir: str, models_path: str | None = None,
                seed: int = 42, epochs: int = 100) -> DataFrame:
    """Autoencoder scores from a reusable saved model, or from a retrained one when none fits."""
    x, model, model_id, reused = load_or_fit_autoencoder(spark, tables_dir, models_path, seed, epochs)
    scored = score_with(x, {"ae_score": AE.kernel(model)})
    return scored.select(*KEYS, "ae_score", F.lit(model_id).cast("long").alias("model_id"),
                         F.lit(reused).alias("reused"))


def fleet_anomaly_detection(spark: SparkSession, tables_dir: str, p: float = THRESHOLD_PERCENTILE,
                            seed: int = 42, epochs: int = 100) -> DataFrame:
    """The ensemble for every host, reusing a saved autoencoder when one fits the features."""
    x_std = keep(standardized_features(spark, tables_dir))
    x_ae, model, model_id, _ = load_or_fit_autoencoder(spark, tables_dir, None, seed, epochs)
    ae = score_with(x_ae, {"ae_score": AE.kernel(model)}).select(*KEYS, "ae_score")
    nodes = IF.fit(x_std, KEYS, 200, 256, seed)
    svm = SVM.fit(x_std, len(FEATURES), 0.01, seed)
    scored = score_with(x_std, {"if_score": IF.kernel(nodes), "svm_score": SVM.kernel(svm)}).join(ae, list(KEYS))
    out = ensemble(scored, p)
    return out.select(*KEYS, "row_index", *SCORES, "score", "threshold", "is_anomaly",
                      F.lit(model_id).cast("long").alias("model_id"))
