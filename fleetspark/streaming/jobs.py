"""Structured Streaming jobs over landed telemetry.

Each job reads the landed table as a file stream, keeps its progress in a checkpoint under the
shared checkpoint folder, and writes through ``foreachBatch`` keyed by the micro-batch id, so a
restarted query that replays a batch rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.storage import is_file, names_in
from fleetspark import schema as S
from fleetspark.models.trees import TreeModel
from fleetspark.operators.features import add_rolling, label_blocks
from fleetspark.sources.cycle_store import CycleStore


def landed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The landed telemetry table read as a stream with its declared schema."""
    reader = spark.readStream.schema(S.ENGINE_CYCLES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders; a single landed file is watched through a one-file glob."""
    if is_file(spark, path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def _run(query_builder, checkpoint: str, once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    return handle


def ingest_cycles(spark: SparkSession, source: str, work_dir: str, once: bool = True) -> CycleStore:
    """Stream landed rows into the current-state table; restartable from ``work_dir``."""
    store = CycleStore(spark, os.path.join(work_dir, "current"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    _run(landed_stream(spark, source).writeStream.foreachBatch(merge), os.path.join(work_dir, "_checkpoint"), once)
    return store


def late_arrivals(spark: SparkSession, source: str, work_dir: str, once: bool = True) -> str:
    """Per UTC landing date: records, records over a day late, and the worst delay in hours.

    A running aggregate with no watermark (a day's counts may grow until the end); the state is
    one row per day. Each micro-batch rewrites the full result table.
    """
    out = os.path.join(work_dir, "late_arrivals")
    s = landed_stream(spark, source)
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(3_600_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    agg = s.groupBy(day.alias("received_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("recorded_at").isNotNull() & (delay > 24)).alias("late_records"),
        F.max(F.when(F.col("recorded_at").isNotNull(), delay)).alias("max_delay_hours"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"v={batch_id}"))

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), os.path.join(work_dir, "_checkpoint"), once)
    return out


def latest_version(spark: SparkSession, out: str) -> DataFrame:
    versions = sorted(int(n.split("=", 1)[1]) for n in names_in(spark, out) if n.startswith("v="))
    return spark.read.parquet(os.path.join(out, f"v={versions[-1]}"))


def kept_by_unit(spark: SparkSession, source: str, work_dir: str, derive: Callable[[DataFrame], DataFrame],
                 once: bool = True) -> DataFrame:
    """Keep a table derived from each unit's current cycles up to date while rows arrive.

    Each micro-batch merges its rows into the current-state table, then derives the rows of just the
    units it touched (late or corrected rows change the rolling features of their neighbours).
    The latest batch that touched a unit replaces all rows of that unit, so outdated rows
    disappear and replays rewrite the same files. ``derive`` gets the current cycles in blocks.
    """
    store = CycleStore(spark, os.path.join(work_dir, "current"))
    derived_root, touched_root = os.path.join(work_dir, "derived"), os.path.join(work_dir, "touched")

    def step(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)
        touched_path = os.path.join(touched_root, f"b={batch_id}")
        store.touched_units(batch_id).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(touched_path)
        units = spark.read.parquet(touched_path).select(S.UNIT)
        derive(store.current(units, keep_block=True)).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").option("compression", "zstd").parquet(os.path.join(derived_root, f"b={batch_id}"))

    _run(landed_stream(spark, source).writeStream.foreachBatch(step), os.path.join(work_dir, "_checkpoint"), once)
    latest = spark.read.parquet(touched_root).groupBy(S.UNIT).agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(derived_root).join(latest, [S.UNIT, "batch_id"]).drop("b", "batch_id")


def rolling_features(spark: SparkSession, source: str, work_dir: str, once: bool = True, window: int = S.WINDOW) -> DataFrame:
    """Settings and rolling features of every sensor for each current cycle."""

    def derive(current: DataFrame) -> DataFrame:
        return add_rolling(label_blocks(current), S.SENSORS, window=window).select(S.UNIT, *S.feature_names(S.SENSORS))

    return kept_by_unit(spark, source, work_dir, derive, once)


def risk_alerts(spark: SparkSession, source: str, model: TreeModel, work_dir: str, once: bool = True,
                window: int = S.WINDOW) -> DataFrame:
    """The current cycles that a stored tree model scores in the critical band."""

    def derive(current: DataFrame) -> DataFrame:
        feats = add_rolling(label_blocks(current), model.rolled_sensors, window=window)
        return feats.select(S.UNIT, S.CYCLE, model.probability().alias("probability")).filter(F.col("probability") >= S.BAND_HIGH)

    return kept_by_unit(spark, source, work_dir, derive, once)
