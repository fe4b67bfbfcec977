"""Stored range-query responses: flattening, validation and quarantine.

Bodies are parsed once with ``from_json`` against the response shape and
flattened with two ``posexplode`` steps, so the series and point positions come
out as columns and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.values import epoch_to_timestamp, is_finite, parse_value_text

# Shape of a range-query response body.
RESPONSE_SCHEMA = ("struct<status:string,data:struct<resultType:string,"
                   "result:array<struct<metric:map<string,string>,values:array<array<string>>>>>>")


def _parsed(responses: DataFrame) -> DataFrame:
    # JSON readers stop after the first value; inside brackets, whatever follows it makes the text invalid or a longer array
    complete = F.col("body").rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1)
    return responses.withColumn("__json", F.from_json("body", RESPONSE_SCHEMA)).withColumn("__is_json", F.coalesce(complete, F.lit(False)))


def flatten_range_response(responses: DataFrame, keep=("response_id",), key=("response_id",)) -> DataFrame:
    """One row per point of every valid body: positions, labels, time and value text.

    Rows that agree in ``key`` count once.  Null, cut-off, error and result-less bodies
    give no rows; a series without labels gets an empty map; values are not
    cleaned.
    """
    r = _parsed(responses.dropDuplicates(list(key)))
    r = r.where(F.col("__is_json"))
    series = r.select(*keep, F.posexplode(F.col("__json.data.result")).alias("series_index", "s"))
    empty = F.create_map().cast("map<string,string>")
    points = series.select(*keep, "series_index", F.coalesce(F.col("s.metric"), empty).alias("labels"),
                           F.posexplode(F.col("s.values")).alias("point_index", "v"))
    return points.select(*keep, F.col("series_index").cast("int"), F.col("point_index").cast("int"),
                         "labels", epoch_to_timestamp(F.try_element_at("v", F.lit(1))).alias("ts"),
                         F.try_element_at("v", F.lit(2)).alias("value_text"))


def quarantine_reason(responses: DataFrame) -> DataFrame:
    """Each distinct response with ``reason``: timeout, malformed, error, no_result or null (usable).

    Checked in that order: no HTTP status (timed out), a body that is not one complete JSON object,
    a status field other than ``success``, and a body without a ``data.result`` array.
    """
    r = _parsed(responses.dropDuplicates(["response_id"]))
    reason = (F.when(F.col("http_status").isNull(), F.lit("timeout"))
              .when(~F.col("__is_json"), F.lit("malformed"))
              .when(~F.col("__json.status").eqNullSafe(F.lit("success")), F.lit("error"))
              .when(F.col("__json.data.result").isNull(), F.lit("no_result")))
    return r.select("response_id", "query", reason.alias("reason"))


def range_response_ingest(responses: DataFrame) -> DataFrame:
    """Clean samples per fetch from usable responses.

    Points with a null or infinite value are dropped; per response, label set and
    time the point with the smallest (series, point) position wins.
    """
    reasons = quarantine_reason(responses).where(F.col("reason").isNull()).select("response_id", "query")
    pts = flatten_range_response(responses)
    pts = pts.withColumn("value", parse_value_text("value_text"))
    pts = pts.where(F.col("ts").isNotNull() & F.col("value").isNotNull() & is_finite("value"))
    key = F.array_sort(F.map_entries("labels"))
    best = pts.groupBy("response_id", key.alias("__k"), "ts").agg(
        F.min(F.struct("series_index", "point_index", "value")).alias("__w"))
    out = best.select("response_id", F.map_from_entries("__k").alias("labels"), "ts",
                      F.col("__w.value").alias("value"))
    return out.join(reasons, "response_id").select("response_id", "query", "labels", "ts", "value")


HOUR = 3600


def merge_fetches(responses: DataFrame) -> DataFrame:
    """Samples of all usable fetches, each moment from the latest fetch of its query that covers it.

    A fetch covers its requested range, from the full second at or before its start.  Where the latest one
    has no point, older ones don't fill in.  Moments meet the fetches of their query by the hour.
    """
    usable = quarantine_reason(responses).where(F.col("reason").isNull()).select("response_id")
    seconds = lambda c: F.unix_micros(c) / 1_000_000
    fetches = (responses.dropDuplicates(["response_id"]).join(usable, "response_id")
               .select("query", F.struct("fetched_at", "response_id").alias("fetch"), F.floor(seconds("window_start")).alias("first"), seconds("window_end").alias("last")))
    by_hour = fetches.select("*", F.explode(F.sequence(F.floor(F.col("first") / HOUR), F.floor(F.col("last") / HOUR))).alias("hour"))
    points = range_response_ingest(responses)
    moments = points.select("query", "ts").distinct().withColumn("hour", F.floor(seconds("ts") / HOUR))
    owners = (moments.join(by_hour, ["query", "hour"]).where(seconds("ts").between(F.col("first"), F.col("last")))
              .groupBy("query", "ts").agg(F.max("fetch").alias("owner")).select("query", "ts", F.col("owner.response_id").alias("response_id")))
    return points.join(owners, ["query", "ts", "response_id"]).select("query", "labels", "ts", "value", "response_id")
