"""A stream that stops halfway and resumes gives what one uninterrupted run gives."""

import os

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import sample_jobs, stream_jobs
from fleetscope.streaming import samples as streams


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "metric_samples.parquet"))


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.fillna(-1.0).collect())


@pytest.mark.parametrize("job", [stream_jobs.streaming_sample_counts, stream_jobs.streaming_node_metrics], ids=lambda j: j.__name__)
def test_resumed_stream_equals_one_run(spark, data_dir, table, scratch, job):
    whole = rows(job(spark, os.path.join(data_dir, "sf0.01")))
    middle = F.col("ingest_ts") < F.timestamp_micros(F.lit(table.agg(F.percentile_approx(F.unix_micros("ingest_ts"), 0.5)).first()[0]))
    path, work = os.path.join(scratch, "metric_samples.parquet"), os.path.join(scratch, "work")
    table.where(middle).coalesce(1).write.parquet(path)
    first = rows(job(spark, scratch, work))
    assert 0 < len(first) < len(whole)
    table.where(~middle).coalesce(1).write.mode("append").parquet(path)
    assert rows(job(spark, scratch, work, input_ended=True)) == whole


def test_counts_match_the_table(spark, data_dir, table):
    got = stream_jobs.streaming_sample_counts(spark, os.path.join(data_dir, "sf0.01"))
    accepted = table.dropDuplicates(["seq"]).where("unix_micros(ingest_ts) - unix_micros(ts) <= 600000000")
    assert got.agg(F.sum("samples")).first()[0] == accepted.count()


def test_clean_stream_matches_the_batch_job(spark, data_dir, table, scratch):
    table.where("unix_micros(ingest_ts) - unix_micros(ts) <= 600000000").write.parquet(os.path.join(scratch, "metric_samples.parquet"))
    streamed = stream_jobs.streaming_clean_samples(spark, os.path.join(data_dir, "sf0.01")).select("seq", "value")
    batch = sample_jobs.clean_samples(spark, scratch).select("seq", "value")
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_late_rows_are_counted(spark, data_dir, table, scratch):
    stream_jobs.streaming_clean_samples(spark, os.path.join(data_dir, "sf0.01"), scratch)
    late = table.dropDuplicates(["seq"]).where("unix_micros(ingest_ts) - unix_micros(ts) > 600000000").groupBy("metric").count()
    counts = spark.read.parquet(os.path.join(scratch, "sink", "late_counts"))
    assert late.count() > 0 and sorted(map(tuple, counts.collect())) == sorted(map(tuple, late.collect()))


def test_a_batch_reads_only_the_hours_it_needs(spark, scratch):
    path, hour = os.path.join(scratch, "landed"), 3600 * 10**6
    minutes = spark.range(6).select(F.col("id").alias("seq"), F.lit("m").alias("metric"), F.timestamp_seconds(F.col("id") * 3600 + 60).alias("minute"))
    for batch in (0, 1, 1):  # the second batch is replayed
        streams.land_batch(minutes.where(F.col("seq") % 2 == batch), path, batch, "minute")
    read = lambda *ends: streams.read_landed(spark, path, streams.ACCEPTED_SCHEMA, *ends)
    assert sorted(r.seq for r in read().collect()) == [0, 1, 2, 3, 4, 5]
    assert sorted(r.seq for r in read(2 * hour, 4 * hour - 1).collect()) == [2, 3] and len(read(2 * hour, 4 * hour - 1).inputFiles()) == 2
    assert read(7 * hour, 9 * hour).isEmpty()


def test_rows_of_one_hour_are_written_by_many_tasks(spark, scratch):
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.lit("m").alias("metric"), F.timestamp_seconds(F.lit(60)).alias("minute"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        streams.land_batch(rows, scratch, 0, "minute")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(streams.read_landed(spark, scratch, streams.ACCEPTED_SCHEMA).inputFiles()) > 1


@pytest.mark.parametrize("job", [stream_jobs.streaming_node_metrics, stream_jobs.streaming_clean_samples, stream_jobs.streaming_sample_counts], ids=lambda j: j.__name__)
def test_no_batch_is_cached(spark, data_dir, monkeypatch, job):
    plans, land = [], streams.land_batch

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        land(df, *args)

    monkeypatch.setattr(streams, "land_batch", noted)
    assert job(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    assert plans and not any("InMemory" in p for p in plans)
