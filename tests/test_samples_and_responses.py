import json

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import samples as S
from fleetscope.sources import range_responses as R

RAW = "seq long, metric string, labels map<string,string>, ts timestamp, value_text string, ingest_ts timestamp"


def raw(spark, rows):
    base = "2026-03-02 08:00:00"
    data = [(seq, m, labels, f"2026-03-02 08:00:{s:02d}", v, base) for seq, m, labels, s, v in rows]
    df = spark.createDataFrame(data, "seq long, metric string, labels map<string,string>, ts string, "
                                     "value_text string, ingest_ts string")
    return df.select("seq", "metric", "labels", F.col("ts").cast("timestamp").alias("ts"), "value_text",
                     F.col("ingest_ts").cast("timestamp").alias("ingest_ts"))


def test_clean_keeps_first_valid_delivery(spark):
    # made-up samples for the test
    rows = [
        (5, "m", {"a": "1", "b": "2"}, 0, "NaN"),      # invalid first delivery loses
        (6, "m", {"b": "2", "a": "1", "c": ""}, 0, "3.5"),  # same series: order and empty label ignored
        (9, "m", {"a": "1", "b": "2"}, 0, "4"),
        (9, "m", {"a": "1", "b": "2"}, 0, "4"),        # a redelivered copy
        (2, "m", {"a": "1"}, 15, " 1e2 "),
        (3, "m", {"a": "1"}, 15, "+Inf"),
        (4, "n", {}, 30, "bad"),
    ]
    out = S.clean_samples(raw(spark, rows)).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in out] == [(2, 100.0), (6, 3.5)]
    assert out[1].labels == {"a": "1", "b": "2"}
    d = S.dedup_keep_first(raw(spark, rows)).orderBy("seq").collect()
    assert [(r.seq, r.copies) for r in d] == [(2, 1), (6, 2)]
    dc = S.duplicate_count(raw(spark, rows)).first()
    assert (dc.rows, dc.redeliveries, dc.valid_rows, dc.distinct_keys, dc.surplus) == (7, 1, 3, 2, 1)
    q = {r.metric: r for r in S.sample_quality_report(raw(spark, rows)).collect()}
    assert (q["m"].rows, q["m"].distinct_rows, q["m"].null_values, q["m"].non_finite, q["m"].valid_rows,
            q["m"].surplus_copies, q["m"].series) == (6, 5, 1, 1, 3, 1, 2)
    assert (q["n"].null_values, q["n"].valid_rows, q["n"].series) == (1, 0, 0)


# a made-up response body for the test: a duplicate epoch, a NaN and a series without labels
BODY = {"data": {"result": [
    {"metric": {"namespace": "shop", "pod": "cart-0"},
     "values": [[1704067200, "0.25"], [1704067200, "9"], [1704067215, "NaN"], [1704067230, "0.5"]]},
    {"values": [[1704067200, "7"]]}]}}


def responses(spark):
    ok = dict(BODY, status="success")
    rows = [
        (1, "q", 200, json.dumps(ok)),
        (1, "q", 200, json.dumps(ok)),                      # a retried fetch, repeated whole
        (2, "q", None, None),                               # timed out
        (3, "q", 400, '{"status": "error", "error": "x"}'),
        (4, "q", 200, json.dumps(ok)[:70]),                 # cut off mid-text
        (5, "q", 200, '{"status":"success","data":{"resultType":"matrix"}}'),
        (6, "q", 500, '{"status":"error","error":"x'),      # an error answer, cut off too
        (7, "q", 200, json.dumps(ok) + " <html>"),          # text after the JSON
        (8, "q", 200, json.dumps(ok) + "," + json.dumps(ok)),
        (9, "q", 200, "[]"),
        (10, "q", 200, '{"data":{"result":[]}}'),
    ]
    return spark.createDataFrame(rows, "response_id long, query string, http_status int, body string")


def test_flatten_and_ingest(spark):
    flat = R.flatten_range_response(responses(spark)).orderBy("series_index", "point_index").collect()
    assert [(r.response_id, r.series_index, r.point_index, r.value_text) for r in flat] == [
        (1, 0, 0, "0.25"), (1, 0, 1, "9"), (1, 0, 2, "NaN"), (1, 0, 3, "0.5"), (1, 1, 0, "7")]
    assert flat[4].labels == {}
    ing = R.range_response_ingest(responses(spark)).orderBy("value").collect()
    assert [r.value for r in ing] == [0.25, 0.5, 7.0]
    reasons = {r.response_id: r.reason for r in R.quarantine_reason(responses(spark)).collect()}
    assert reasons == {1: None, 2: "timeout", 3: "error", 4: "malformed", 5: "no_result", 6: "malformed", 7: "malformed",
                       8: "malformed", 9: "malformed", 10: "error"}


def test_two_series_with_one_id_are_never_merged(spark, monkeypatch):
    rows = [(1, "m", {"a": "1"}, 0, "1"), (2, "m", {"a": "2"}, 0, "2")]
    assert S.series_dictionary(raw(spark, rows)).count() == 2
    everyone_alike = lambda df: df.select("*", *[F.lit(7).alias(c) for c in S.SERIES_ID])
    monkeypatch.setattr(S, "with_series_id", everyone_alike)
    with pytest.raises(Exception, match="two series share an id"):
        S.clean_samples(raw(spark, rows)).collect()
