"""Raw scraped samples: parsing, validation, keep-first deduplication and counts.

A series is a metric name plus its non-empty labels (entry order ignored); its
groupable form is the ``series`` column, the sorted array of label entries.
Deduplication keeps, per series and timestamp, the valid row with the smallest
delivery sequence number: a declarative aggregate with map-side partial
aggregation, independent of input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.labels import label_value, labels_from_key, non_empty_labels, series_key
from fleetscope.functions.values import is_finite, parse_value_text

SAMPLE_COLUMNS = ("seq", "metric", "labels", "ts", "value_text", "ingest_ts")


def parse_samples(raw: DataFrame) -> DataFrame:
    """Add ``value`` (parsed) and ``series`` (canonical label entries) to raw samples."""
    return raw.withColumn("value", parse_value_text("value_text")).withColumn("series", series_key("labels"))


def is_valid(df: DataFrame):
    return F.col("ts").isNotNull() & F.col("value").isNotNull() & is_finite("value")


def valid_samples(raw: DataFrame) -> DataFrame:
    """Rows with a timestamp and a finite value; repeats are kept."""
    parsed = parse_samples(raw)
    return parsed.where(is_valid(parsed))


SERIES_ID = ("__id_a", "__id_b")


def with_series_id(df: DataFrame) -> DataFrame:
    """Add a 128-bit id of each row's metric and label set, in two columns."""
    return df.select("*", F.xxhash64("metric", "series").alias(SERIES_ID[0]), F.xxhash64(F.lit("second"), "series", "metric").alias(SERIES_ID[1]))


def series_dictionary(raw: DataFrame) -> DataFrame:
    """Metric and label set of every series id, one row for each series.

    Two series with one id are an error: they would be merged otherwise.
    """
    named = with_series_id(raw.select("metric", series_key("labels").alias("series")).distinct())
    name = F.struct("metric", "series")
    ids = named.groupBy(*SERIES_ID).agg(F.min(name).alias("__name"), F.max(name).alias("__other"))
    same = F.when(F.col("__name") == F.col("__other"), F.col("__name")).otherwise(F.raise_error(F.lit("two series share an id")))
    return ids.select(*SERIES_ID, same.alias("__name")).select(*SERIES_ID, "__name.metric", "__name.series")


#: Samples that one task takes when whole series are dealt out.
ROWS_PER_TASK = 250_000


def label_set_id(key):
    """A 128-bit id of a label set, given by its canonical entries."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b"))


def short_samples(samples: DataFrame, labels=()) -> DataFrame:
    """Samples with the id of their label set as ``series``, and of their labels only those named in ``labels``, as columns."""
    return samples.select("metric", label_set_id(series_key("labels")).alias("series"), *[label_value("labels", c).alias(c) for c in labels],
                          "ts", "seq", "value")


def clean_series(raw: DataFrame, labels=()) -> DataFrame:
    """Clean samples, one per series and timestamp, as ``short_samples`` for work along each series.

    They are dealt out by label set, which following windows per series and groupings by label set
    reuse, over as many tasks as their number needs.  ``with_label_sets`` gives the labels back.
    """
    valid = raw.withColumn("value", parse_value_text("value_text"))
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // ROWS_PER_TASK + 1)
    return (short_samples(valid.where(is_valid(valid)), labels).repartition(tasks, "series")
            .groupBy("metric", "series", *labels, "ts").agg(F.min("seq").alias("seq"), F.min_by("value", "seq").alias("value")))


def with_label_sets(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Put the label sets of ``raw`` as a map ``labels`` in place of their ids in ``series``."""
    sets = raw.select(series_key("labels").alias("key")).distinct()
    ids = sets.groupBy(label_set_id("key").alias("series")).agg(F.min("key").alias("key"), F.count("*").alias("n"))
    only = F.when(F.col("n") == 1, F.col("key")).otherwise(F.raise_error(F.lit("two label sets share an id")))
    return df.join(ids.select("series", labels_from_key(only).alias("labels")), "series").drop("series")


def clean_samples(raw: DataFrame, keep_series: bool = False, extra=()) -> DataFrame:
    """One row per series and timestamp: the valid row delivered first.

    Output: seq, metric, labels (non-empty entries, sorted), ts, value, and
    ``series`` when ``keep_series``.  ``extra`` names columns that depend only
    on the series (carried through with ``first``).

    Samples are shuffled with a short series id in place of their labels, which
    a dictionary of all series gives back afterwards.
    """
    v = valid_samples(raw)
    first = [F.min("seq").alias("__seq"), F.min_by("value", "seq").alias("__value"), *[F.first(c).alias(c) for c in extra]]
    agg = with_series_id(v).groupBy(*SERIES_ID, "ts").agg(*first).join(series_dictionary(raw), list(SERIES_ID))
    cols = [F.col("__seq").alias("seq"), "metric", labels_from_key("series").alias("labels"),
            "ts", F.col("__value").alias("value"), *extra]
    if keep_series:
        cols.append("series")
    return agg.select(*cols)


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Keep-first deduplication that also reports how many distinct deliveries each key had."""
    agg = with_series_id(valid_samples(raw)).groupBy(*SERIES_ID, "ts").agg(
        F.min(F.struct("seq", "value")).alias("__w"), F.count_distinct("seq").alias("copies"))
    return agg.join(series_dictionary(raw), list(SERIES_ID)).select(
        "metric", labels_from_key("series").alias("labels"), "ts", F.col("__w.seq").alias("seq"), F.col("__w.value").alias("value"),
        F.col("copies").cast("long").alias("copies"))


def _per_key_counts(raw: DataFrame) -> DataFrame:
    """Counts per (metric, series, ts) with one shuffle.

    Raw rows are hash-partitioned by (metric, series, ts); the per-seq and the
    per-key aggregations both run on that partitioning.
    """
    parsed = parse_samples(raw)
    cls = (F.when(F.col("value").isNull() | F.col("ts").isNull(), F.lit("null"))
           .when(~is_finite("value"), F.lit("non_finite"))
           .otherwise(F.lit("valid")))
    per_seq = (parsed.select("seq", "metric", "series", "ts", cls.alias("cls"))
               .repartition("metric", "series", "ts")
               .groupBy("metric", "series", "ts", "seq", "cls").agg(F.count(F.lit(1)).alias("n")))
    return per_seq.groupBy("metric", "series", "ts").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("cls") == "null").alias("null_values"),
        F.count_if(F.col("cls") == "non_finite").alias("non_finite"),
        F.count_if(F.col("cls") == "valid").alias("valid_rows"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """One row: input rows, redeliveries, valid distinct rows, distinct keys and surplus copies."""
    k = _per_key_counts(raw)
    agg = k.agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("__distinct"),
                F.sum("valid_rows").alias("valid_rows"),
                F.count_if(F.col("valid_rows") > 0).alias("distinct_keys"))
    return agg.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("__distinct"), F.lit(0)).cast("long").alias("redeliveries"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long").alias("valid_rows"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.coalesce(F.col("valid_rows") - F.col("distinct_keys"), F.lit(0)).cast("long").alias("surplus"))


def sample_quality_report(raw: DataFrame) -> DataFrame:
    """Per metric: rows, distinct rows, null and non-finite values, valid rows, surplus copies, series."""
    k = _per_key_counts(raw)
    per_series = k.groupBy("metric", "series").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_values").alias("null_values"), F.sum("non_finite").alias("non_finite"),
        F.sum("valid_rows").alias("valid_rows"),
        F.count_if(F.col("valid_rows") > 0).alias("valid_keys"))
    agg = per_series.groupBy("metric").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_values").alias("null_values"), F.sum("non_finite").alias("non_finite"),
        F.sum("valid_rows").alias("valid_rows"), F.sum("valid_keys").alias("__keys"),
        F.count_if(F.col("valid_rows") > 0).alias("series"))
    return agg.select("metric", *[F.col(c).cast("long").alias(c) for c in
                                  ("rows", "distinct_rows", "null_values", "non_finite", "valid_rows")],
                      (F.col("valid_rows") - F.col("__keys")).cast("long").alias("surplus_copies"),
                      F.col("series").cast("long").alias("series"))


def label_names(samples: DataFrame, most: int = 1000) -> list[str]:
    """Every label name that a sample carries with a value, in order; more than ``most`` names are an error."""
    found = samples.select(F.explode(F.map_keys(non_empty_labels("labels"))).alias("name")).distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"over {most} label names; name the ones to widen")
    return sorted(r.name for r in found)


def series_samples(raw: DataFrame) -> DataFrame:
    """Distinct deliveries of every series, whatever their values: (metric, series, samples)."""
    return raw.groupBy("metric", series_key("labels").alias("series")).agg(F.count_distinct("seq").cast("long").alias("samples"))


def widen_labels(raw: DataFrame, keys=None) -> DataFrame:
    """Every series with a column for each label in ``keys``, null where it has none; by default for all labels found.

    A label whose name is already taken, such as ``metric``, gets the prefix ``label_``.
    """
    keys = label_names(raw) if keys is None else keys
    labels = labels_from_key("series")
    taken = {"metric", "labels", "samples"}
    return series_samples(raw).select("metric", labels.alias("labels"), *[label_value(labels, k).alias(f"label_{k}" if k in taken else k) for k in keys], "samples")


def label_cardinality(raw: DataFrame) -> DataFrame:
    """How many series, samples and values every label of a metric has, and its most frequent value."""
    series = series_samples(raw)
    values = (series.select("metric", "samples", F.inline("series")).groupBy("metric", F.col("key").alias("label"), "value")
              .agg(F.count("*").alias("n"), F.sum("samples").alias("samples")))
    labels = values.groupBy("metric", "label").agg(
        F.sum("n").alias("series"), F.count("*").alias("distinct_values"), F.sum("samples").alias("samples"),
        F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("top"))
    total = series.groupBy("metric").agg(F.count("*").alias("all_series"))
    return labels.join(total, "metric").select(
        "metric", "label", "series", (F.col("all_series") - F.col("series")).alias("series_without"), "distinct_values", "samples",
        F.col("top.value").alias("top_value"), (-F.col("top.less")).alias("top_value_series"))
