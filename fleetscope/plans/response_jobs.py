"""Jobs over stored range-query responses (``range_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources import range_fetch
from fleetscope.sources import range_responses as R
from fleetscope.sources.tables import read_table, stored

RESPONSE_COLUMNS = ("response_id", "query", "window_start", "window_end", "step_seconds",
                    "http_status", "body")


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_responses", list(RESPONSE_COLUMNS))


def flatten_range_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flatten_range_response(load_responses(spark, tables_dir))


def range_response_ingest(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Clean samples per usable fetch; failed or malformed fetches go to quarantine with a reason."""
    responses = load_responses(spark, tables_dir)
    stored(R.quarantine_reason(responses).where("reason is not null"), quarantine_path, "quarantined_responses")
    return stored(R.range_response_ingest(responses), output_path, "response_samples")


def fetched_history_merge(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One lasting history per query from repeated, overlapping fetches, written and read back."""
    responses = read_table(spark, tables_dir, "range_responses", [*RESPONSE_COLUMNS, "fetched_at"])
    return stored(R.merge_fetches(responses), output_path, "fetched_history")


def fetch_range_points(requests: DataFrame, transport: range_fetch.Transport, slice_seconds: int = 900,
                       on_error: str = "raise") -> DataFrame:
    """Fetch range queries in parallel time slices and flatten the answers to one row per point."""
    fetched = range_fetch.fetch_range_queries(requests, transport, slice_seconds, on_error)
    return R.flatten_range_response(fetched, keep=("request_id", "slice_index", "query"), key=("request_id", "slice_index"))
