"""Headed CSV exports of the host and pod tables, and plain-text index lists.

Exports are written by Spark as a folder of part files, each with a header, in
the table's order across parts.  An empty table writes nothing, so a previous
export is never replaced by an empty one.  Timestamps keep microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv_table(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with ``df`` as headed CSV; return False (and write nothing) when empty."""
    if df.isEmpty():
        return False
    (df.write.mode("overwrite")
     .option("header", True)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timeZone", "UTC")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return True


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export or a collector's file with a declared schema, so labels stay text.

    Columns are taken by position: a first column without a name is fine.  Times are UTC, with or
    without a fraction, whatever the session's time zone."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    is_time = lambda f: isinstance(f.dataType, T.TimestampType)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if is_time(f) else f for f in schema])
    rows = spark.read.option("header", True).schema(as_text).csv(path)
    return rows.select(*[F.concat(f.name, F.lit("Z")).cast("timestamp").alias(f.name) if is_time(f) else f.name for f in schema])


def write_indices(df: DataFrame, path: str, by: Sequence[str] = ("node",),
                  index: str = "row_index") -> None:
    """One text file per key under ``path/<key>=<value>/``: ascending indices, one per line.

    Without keys, the lines ascend over the part files of ``path``."""
    if not by:
        df.orderBy(index).select(F.col(index).cast("string").alias("value")).write.mode("overwrite").text(path)
        return
    (df.repartition(*by)
     .sortWithinPartitions(*by, index)
     .select(*by, F.col(index).cast("string").alias("value"))
     .write.mode("overwrite").partitionBy(*by).text(path))
