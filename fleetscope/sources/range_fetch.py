"""Fetching range queries from a metrics server in parallel time slices.

Each request (query, start, end, step) is split into slices no longer than
``slice_seconds``; slices become rows of a DataFrame and are fetched inside
tasks by ``mapInPandas``, so many fetches run on the executors at once and a
failed slice is retried by Spark like any task.  The transport is a plain
callable, so a recorded or test transport can stand in for the server.

``on_error="raise"`` fails the job on the first failed fetch; ``"skip"``
records the failure (status null, body null) and goes on.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("request_id long, slice_index int, query string, slice_start timestamp, "
                "slice_end timestamp, step_seconds int, http_status int, body string")

Transport = Callable[[dict], tuple]

#: Slices that one task fetches, about, unless the number of tasks is given.
SLICES_PER_TASK = 200


def http_transport(base_url: str, timeout: float = 60.0) -> Transport:
    """GET ``/api/v1/query_range`` on ``base_url``; returns (status, body)."""

    def fetch(req: dict) -> tuple:
        params = urllib.parse.urlencode({
            "query": req["query"], "start": req["slice_start"].timestamp(),
            "end": req["slice_end"].timestamp(), "step": f"{int(req['step_seconds'])}s"})
        url = f"{base_url.rstrip('/')}/api/v1/query_range?{params}"
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")

    return fetch


def plan_slices(requests: DataFrame, slice_seconds: int = 900) -> DataFrame:
    """Split each request's [start, end] into consecutive slices on its step grid."""
    start_us, end_us = F.unix_micros("window_start"), F.unix_micros("window_end")
    step_us = F.col("step_seconds").cast("long") * F.lit(1_000_000)
    per = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(slice_seconds * 1_000_000) / step_us))
    n_steps = F.floor((end_us - start_us) / step_us)
    n_slices = F.floor(n_steps / per)
    sl = requests.withColumn("slice_index", F.explode(F.sequence(F.lit(0).cast("long"), n_slices)))
    s0 = start_us + F.col("slice_index") * per * step_us
    s1 = F.least(s0 + (per - 1) * step_us, start_us + n_steps * step_us)
    return sl.withColumn("slice_start", F.timestamp_micros(s0)).withColumn(
        "slice_end", F.timestamp_micros(s1)).withColumn("slice_index", F.col("slice_index").cast("int"))


def fetch_range_queries(requests: DataFrame, transport: Transport, slice_seconds: int = 900, on_error: str = "raise",
                        parallel: int | None = None) -> DataFrame:
    """Fetch every slice of every request on the executors, in ``parallel`` tasks.

    By default there are as many tasks as cores, and more where each would get over
    ``SLICES_PER_TASK`` slices, so that a task's input does not grow with the requests.

    ``requests`` needs request_id, query, window_start, window_end and
    step_seconds; other columns are handed to the transport with each slice.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    slices = plan_slices(requests, slice_seconds)
    if parallel is None:
        parallel = max(requests.sparkSession.sparkContext.defaultParallelism, slices.count() // SLICES_PER_TASK + 1)
    slices = slices.repartition(parallel, "request_id", "slice_index")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in FETCH_SCHEMA.split(", ")]
        for pdf in batches:
            for req in pdf.to_dict("records"):
                try:
                    status, body = transport(req)
                except Exception:
                    if on_error == "raise":
                        raise
                    status, body = None, None
                yield pd.DataFrame([{**req, "http_status": status, "body": body}], columns=columns)

    return slices.mapInPandas(run, FETCH_SCHEMA)
