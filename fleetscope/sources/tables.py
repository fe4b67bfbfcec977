"""Reading the input tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Callers pass
the columns they need so the scan reads only those (the plan's ReadSchema), and
filters written on the result are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import scratch_path


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def stored(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was at ``path``, and read it back.

    Without a path it goes to a new folder in the shared checkpoint folder."""
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
