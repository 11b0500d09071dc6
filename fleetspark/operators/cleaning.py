"""Merging landed telemetry into clean cycles, and deciding which sensors survive cleaning.

Layout: every per-unit job works on *cycle blocks* ``(unit_id, cycle // block_size)`` instead
of whole units. A long-lived unit (an endurance rig can hold a large share of all rows) is then
spread over many bounded groups instead of landing in one task, and the blocks still keep each
unit's rows together in cycle order, so later windows can reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import schema as S

BLOCK = "_block"
DEFAULT_BLOCK_SIZE = 8192

# Order that picks the current version of a (unit_id, cycle) key: the latest received_at wins,
# then the greater source_file, then the greater line_no.
VERSION_COLUMNS = ["received_at", "source_file", "line_no"]
# Records equal in those three are copies; should they still differ, the remaining columns decide,
# so the merge result never depends on arrival order or partitioning.
TIE_BREAK_COLUMNS = ["recorded_at", *S.MEASUREMENTS]


def version_order():
    return [F.desc(c) for c in VERSION_COLUMNS + TIE_BREAK_COLUMNS]


def with_block(df: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    block = F.coalesce(F.floor(F.col(S.CYCLE) / F.lit(block_size)).cast("long"), F.lit(0).cast("long"))
    return df.withColumn(BLOCK, block)


def current_cycles(raw: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, keep_block: bool = False,
                   newest_by: list[str] | None = None) -> DataFrame:
    """One current row per (unit_id, cycle): repeats collapse, corrections replace, late rows merge.

    The row with the greatest ``newest_by`` columns wins; by default the latest landed version does.

    One shuffle, hash-partitioned by cycle block, then a window keeps the latest version. The
    result also carries ``_pos``, the row's 1-based position by cycle inside its block, computed in
    the same sorted pass.
    """
    blocked = with_block(raw, block_size).repartition(S.UNIT, BLOCK)
    w_version = Window.partitionBy(S.UNIT, BLOCK, S.CYCLE).orderBy(*([F.desc(c) for c in newest_by] if newest_by else version_order()))
    w_pos = Window.partitionBy(S.UNIT, BLOCK).orderBy(S.CYCLE)
    out = (
        blocked.withColumn("_version", F.row_number().over(w_version))
        .filter(F.col("_version") == 1)
        .drop("_version")
        .withColumn("_pos", F.row_number().over(w_pos))
    )
    if not keep_block:
        out = out.drop(BLOCK, "_pos")
    return out


def pruning_report(clean: DataFrame, sensors: list[str] = S.SENSORS,
                   threshold: float = S.VARIANCE_THRESHOLD) -> DataFrame:
    """Per sensor: null rows, sample variance and why cleaning drops it.

    A sensor with any missing reading is 'incomplete'; a complete sensor whose variance is
    strictly below the threshold is 'low_variance'. One aggregate pass computes every sensor.
    """
    aggs = []
    for s in sensors:
        aggs.append(F.count_if(F.col(s).isNull()).alias(f"n_{s}"))
        aggs.append(F.var_samp(s).alias(f"v_{s}"))
    wide = clean.agg(*aggs)
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(s).alias("sensor"), F.col(f"n_{s}").cast("bigint").alias("null_rows"),
                         F.col(f"v_{s}").alias("variance"))
                for s in sensors
            ]
        )
    )
    long = wide.select(stack)
    reason = (
        F.when(F.col("null_rows") > 0, F.lit("incomplete"))
        .when(F.col("variance") < F.lit(threshold), F.lit("low_variance"))
    )
    return long.select("sensor", "null_rows", "variance", reason.alias("reason")).withColumn(
        "kept", F.col("reason").isNull()
    )


def kept_sensors(clean: DataFrame, sensors: list[str] = S.SENSORS,
                 threshold: float = S.VARIANCE_THRESHOLD) -> list[str]:
    """Sensors that survive cleaning; the one action that fixes the feature schema.

    Only one small row (two numbers per sensor) reaches the driver.
    """
    rows = pruning_report(clean, sensors, threshold).collect()
    kept = [r["sensor"] for r in rows if r["kept"]]
    return sorted(kept, key=S.sensor_number)
