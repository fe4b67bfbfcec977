import datetime as dt

from pyspark.sql import functions as F

from fleetscope.functions.values import hour_of_day
from fleetscope.operators import grid, promql
from fleetscope.sources import csv_io


def at(seconds):
    return dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def seconds(rows):
    return sorted(int((r.ts.astimezone(dt.timezone.utc) - at(0)).total_seconds()) for r in rows)


def test_grid_ends_with_the_last_row_even_off_the_grid(spark):
    df = spark.createDataFrame([("a", at(s), 1.0) for s in (0, 15, 46)], "node string, ts timestamp, v double")
    assert seconds(grid.reindex_to_grid(df, ["v"], by=["node"], ts="ts").collect()) == [0, 15, 30, 45]


def test_each_series_has_its_own_step(spark):
    df = spark.createDataFrame([(step, at(s), 1.0) for step in (15, 30, 60) for s in (0, 120)], "step int, ts timestamp, v double")
    out = grid.reindex_to_grid(df, ["v"], by=["step"], ts="ts", step_col="step")
    assert {r.step: r.n for r in out.groupBy("step").agg(F.count("*").alias("n")).collect()} == {15: 9, 30: 5, 60: 3}


def test_hours_and_time_ranges_are_utc_in_any_session(spark):
    df = spark.createDataFrame([("m", {"pod": "a"}, at(0)), ("m", {"pod": "a"}, at(3600))], "metric string, labels map<string,string>, ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r[0] for r in df.select(hour_of_day("ts")).collect()) == [8, 9]
        assert promql.select_series(df, start="2026-03-02 08:30:00", end="2026-03-02 09:00:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_keep_spaces_and_collector_files_load(spark, scratch):
    df = spark.createDataFrame([(" a ", at(1), 1.5)], "pod string, timestamp timestamp, v double")
    assert csv_io.write_csv_table(df, f"{scratch}/out")
    assert csv_io.read_csv_table(spark, f"{scratch}/out", df.schema).collect() == df.collect()
    spark.createDataFrame([(",cpu_usage",), ("2026-03-02 08:00:00,0.5",)], "value string").coalesce(1).write.text(f"{scratch}/collector")
    row = csv_io.read_csv_table(spark, f"{scratch}/collector", "timestamp timestamp, cpu_usage double").first()
    assert (row.timestamp, row.cpu_usage) == (at(0).replace(tzinfo=None), 0.5)
