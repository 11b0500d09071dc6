"""Helpers shared by the operators: written intermediate tables and streamed text columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetspark.session import new_work_dir

TEXTS_AT_ONCE = 256


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` beneath the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs a read and not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few Python strings are alive at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
