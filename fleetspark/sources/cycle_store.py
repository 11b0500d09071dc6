"""A current-state telemetry table keyed by (unit_id, cycle), merged on read.

Each merged batch is written once under its batch id (rewriting the same id replaces it, so a
retried batch is idempotent). The current table is the latest version of every key across all
batches: latest received_at, then greatest source_file, then greatest line_no. Because that rule
is a total order on versions, merging batches in any order or more than once gives the same table.
Writes touch only the new batch; the one shuffle happens when the current table is read. Batches are
partitioned by a hash of the unit, so reading a few units skips most of the history.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schema as S
from fleetspark.storage import names_in
from fleetspark.operators.cleaning import current_cycles
from fleetspark.sources.telemetry import normalise_cycles

_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")
BUCKETS = 16
STORED = T.StructType([*S.ENGINE_CYCLES_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def unit_bucket() -> Column:
    return F.pmod(F.xxhash64(S.UNIT), F.lit(BUCKETS)).cast("int")


class CycleStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.batches = os.path.join(root, "batches")

    def merge(self, batch: DataFrame, batch_id: str | int) -> None:
        """Merge one batch of landed rows; rerunning the same batch id changes nothing."""
        bid = str(batch_id)
        if not _BATCH_ID.match(bid):
            raise ValueError(f"batch id {bid!r} must be letters, digits, '_', '.' or '-'")
        rows = current_cycles(normalise_cycles(batch))  # one version per key within the batch
        rows.withColumn("bucket", unit_bucket()).write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(
            os.path.join(self.batches, f"batch={bid}"))

    def exists(self) -> bool:
        return any(name.startswith("batch=") for name in names_in(self.spark, self.batches))

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(path)

    def current(self, units: DataFrame | None = None, keep_block: bool = False) -> DataFrame:
        """The current table, one row per (unit_id, cycle); on request only that of ``units(unit_id)``."""
        if not self.exists():
            raise FileNotFoundError(f"no merged batches under {self.root}")
        merged = self._read(self.batches)
        if units is not None:
            # At most BUCKETS numbers reach the driver.
            touched = [row[0] for row in units.select(unit_bucket()).distinct().collect()]
            merged = merged.where(F.col("bucket").isin(touched)).join(units, S.UNIT, "left_semi")
        return current_cycles(normalise_cycles(merged), keep_block=keep_block)

    def touched_units(self, batch_id: str | int) -> DataFrame:
        path = os.path.join(self.batches, f"batch={batch_id}")
        return self._read(path).select(S.UNIT).distinct()

