"""Helpers that the text and vector operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``max_bytes`` of one column, so that the
    working memory of a task follows the text it has in hand and not the number of rows."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(df: DataFrame, column: str, function: Callable[[list], list[list]],
                 fields: list[T.StructField]) -> DataFrame:
    """Append ``fields`` to ``df``, computed in Arrow batches from one column.

    ``function`` gets the column's values as a list and returns one list for each new field.
    Every other column passes through untouched; a column whose name a new field takes is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    added = to_arrow_schema(T.StructType(fields))

    def run(batches):
        for whole in batches:
            for batch in slices(whole, column):
                made = function(batch[column].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch[f.name] for f in kept] + [pa.array(v, type=t.type) for v, t in zip(made, added, strict=True)],
                    names=[f.name for f in kept] + [f.name for f in fields])

    return df.mapInArrow(run, T.StructType(kept + fields))


def in_training(doc_id: str = "doc_id") -> F.Column:
    """The fixed three quarters of the documents that models may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def hashed_share(key: str, wanted: int, total: int, seed: int = 17) -> F.Column:
    """Keep about ``wanted`` of ``total`` rows, the same ones in every run."""
    share = min(1.0, wanted / max(total, 1))
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30))
