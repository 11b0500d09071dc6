"""Remaining-life labels and trailing rolling features, without a per-unit bottleneck.

Per-unit facts (last cycle, running row count) come from a small table of cycle-block
statistics, joined back on the block key that the rows are already partitioned by. Rolling
windows run over blocks of consecutive *row positions*; each block also receives the last
``window - 1`` rows of the block before it (a halo), so every frame is complete and exact while
no task ever holds a whole unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import status_text
from fleetspark.operators.cleaning import BLOCK, DEFAULT_BLOCK_SIZE, current_cycles, kept_sensors, with_block

IDX = "_idx"
UNIT_ROWS = "_unit_rows"


def label_blocks(blocked_clean: DataFrame, landed_keys: DataFrame | None = None,
                 block_size: int = DEFAULT_BLOCK_SIZE, count_rows: bool = False) -> DataFrame:
    """Adds max_cycle and the 0-based row index within the unit to blocked clean cycles.

    With ``count_rows``, the number of the unit's rows is added too.

    Expects the output of ``current_cycles(..., keep_block=True)``. Block statistics come from
    ``landed_keys`` (the landed (unit_id, cycle) pairs; each distinct pair is one clean row) when
    given: a two-column scan with map-side de-duplication instead of a second pass over the
    merged rows.
    """
    if landed_keys is not None:
        distinct_keys = with_block(landed_keys.select(S.UNIT, S.CYCLE), block_size).select(
            S.UNIT, BLOCK, S.CYCLE).distinct()
        stats = distinct_keys.groupBy(S.UNIT, BLOCK).agg(
            F.count(F.lit(1)).alias("_rows"), F.max(S.CYCLE).alias("_blk_max"))
    else:
        stats = blocked_clean.groupBy(S.UNIT, BLOCK).agg(
            F.count(F.lit(1)).alias("_rows"), F.max(S.CYCLE).alias("_blk_max")
        )
    w_unit = Window.partitionBy(S.UNIT)
    w_before = Window.partitionBy(S.UNIT).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        S.UNIT,
        BLOCK,
        F.max("_blk_max").over(w_unit).alias("max_cycle"),
        F.coalesce(F.sum("_rows").over(w_before), F.lit(0)).cast("long").alias("_offset"),
        *([F.sum("_rows").over(w_unit).alias(UNIT_ROWS)] if count_rows else []),
    )
    return (
        blocked_clean.join(offsets, [S.UNIT, BLOCK])
        .withColumn(IDX, F.col("_offset") + F.col("_pos") - 1)
        .drop("_offset", "_pos")
    )


def add_labels(df: DataFrame, horizon: int = S.HORIZON) -> DataFrame:
    """rul = unit's last cycle - cycle (uncapped); failure = rul <= horizon; status; life fraction."""
    rul = (F.col("max_cycle") - F.col(S.CYCLE)).cast("int")
    return (
        df.withColumn("rul", rul)
        .withColumn("failure", (F.col("rul") <= F.lit(horizon)).cast("int"))
        .withColumn("status", status_text("failure"))
        .withColumn("life_fraction", F.try_divide(F.col(S.CYCLE).cast("double"), F.col("max_cycle")))
    )


def labelled_cycles(raw: DataFrame, horizon: int = S.HORIZON,
                    block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Clean cycles with max_cycle, rul, failure, status and life_fraction (internal columns kept)."""
    clean = current_cycles(raw, block_size=block_size, keep_block=True)
    return add_labels(label_blocks(clean), horizon)


def labelled_keys(raw: DataFrame, horizon: int = S.HORIZON, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """unit_id and cycle of every clean cycle with its labels, from a scan of those two columns."""
    keys = with_block(raw.select(S.UNIT, S.CYCLE), block_size).repartition(S.UNIT, BLOCK).distinct()
    placed = keys.withColumn("_pos", F.row_number().over(Window.partitionBy(S.UNIT, BLOCK).orderBy(S.CYCLE)))
    return add_labels(label_blocks(placed), horizon).drop(BLOCK, IDX)


def add_rolling(df: DataFrame, sensors: list[str], window: int = S.WINDOW,
                min_periods: int = S.MIN_PERIODS, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """roll_mean_<s> and roll_std_<s> over the row and the window-1 rows before it, by cycle.

    Frames count rows, not cycle distance, and are shorter at the start of a unit. The mean needs
    ``min_periods`` readings; the sample std of fewer than two readings is 0.
    """
    if not sensors:
        return df
    halo = window - 1
    rb = F.floor(F.col(IDX) / F.lit(block_size)).cast("long")
    # A row also serves the frames of the next rows up to ``halo`` positions later, which may lie
    # in following blocks; it is copied to each of them (once when blocks are larger than the halo).
    last = F.floor((F.col(IDX) + F.lit(halo)) / F.lit(block_size)).cast("long")
    shifted = (
        df.withColumn("_shift", F.explode(F.sequence(F.lit(0).cast("long"), last - rb)))
        .withColumn("_rblock", rb + F.col("_shift"))
        .repartition(S.UNIT, "_rblock")
        .sortWithinPartitions(S.UNIT, "_rblock", IDX)
    )
    rolled = _rolling(len(sensors), window, min_periods)(S.UNIT, "_rblock", *[F.col(s).cast("double") for s in sensors])
    cols = [F.col("_rolled")[f"{kind}{i}"].alias(name(s)) for kind, name in (("mean", S.roll_mean), ("std", S.roll_std)) for i, s in enumerate(sensors)]
    return (
        shifted.withColumn("_rolled", rolled)
        .filter(F.col("_shift") == 0)
        .select(*df.columns, *cols)
    )


def frame_stats(values: np.ndarray, known: np.ndarray, place: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample std over the last ``window`` rows of each row's group; one line per column.

    ``values`` and ``known`` start with ``window - 1`` rows that came before, and ``place`` is each row's position
    in its group. Readings are added from the oldest to the newest, as Spark's own aggregates do.
    """
    shape = len(values), len(place)
    n, total, mean, squares = (np.zeros(shape) for _ in range(4))
    for back in range(window - 1, -1, -1):
        part = slice(window - 1 - back, window - 1 - back + len(place))
        use = known[:, part] & (place >= back)
        x = values[:, part]
        n += use
        total += np.where(use, x, 0.0)
        off = np.where(use, x - mean, 0.0)
        step = off / np.maximum(n, 1.0)
        mean += step
        squares += off * (off - step)
    return n, total / np.maximum(n, 1.0), np.where(n > 1, np.sqrt(squares / np.maximum(n - 1, 1.0)), 0.0)


def _rolling(columns: int, window: int, min_periods: int):
    """A function of unit, block and readings that gives each row's rolling statistics.

    It reads the rows of a partition in their order, so they must be sorted. Being declared as not deterministic
    keeps Spark from dropping that order or moving filters ahead of it.
    """
    names = [f"{kind}{i}" for kind in ("mean", "std") for i in range(columns)]

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        before, known_before = np.zeros((columns, window - 1)), np.zeros((columns, window - 1), dtype=bool)
        group, rows = None, 0
        for unit, block, *readings in batches:
            if not len(unit):
                yield pa.StructArray.from_arrays([pa.array([], pa.float64())] * len(names), names)
                continue
            keys = np.stack([unit.to_numpy(zero_copy_only=False), block.to_numpy(zero_copy_only=False)])
            values = np.hstack([before, np.stack([x.to_numpy(zero_copy_only=False) for x in readings])])
            known = np.hstack([known_before, np.stack([x.is_valid().to_numpy(zero_copy_only=False) for x in readings])])
            first = np.ones(keys.shape[1], dtype=bool)
            first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            first[0] = group is None or (keys[:, 0] != group).any()
            at = np.arange(len(first))
            start = np.maximum.accumulate(np.where(first, at, -rows))
            n, mean, std = frame_stats(values, known, at - start, window)
            yield pa.StructArray.from_arrays([*[pa.array(m, mask=c < min_periods) for m, c in zip(mean, n)], *map(pa.array, std)], names)
            group, rows = keys[:, -1], len(first) - start[-1]
            before, known_before = values[:, values.shape[1] - window + 1:], known[:, known.shape[1] - window + 1:]

    return F.arrow_udf(run, ", ".join(f"{name} double" for name in names)).asNondeterministic()


def latest_features(blocked_clean: DataFrame, sensors: list[str], window: int = S.WINDOW) -> DataFrame:
    """Each unit's last clean cycle with its rolling features and the number of the unit's cycles.

    Only the rows that reach into the last frame go through the rolling windows, not the whole history.
    """
    placed = label_blocks(blocked_clean, count_rows=True)
    recent = placed.where(F.col(IDX) >= F.col(UNIT_ROWS) - F.lit(window))
    last = add_rolling(recent, sensors, window=window).where(F.col(IDX) == F.col(UNIT_ROWS) - 1)
    return last.withColumnRenamed(UNIT_ROWS, "cycles").drop(BLOCK, IDX)


def build_feature_table(raw: DataFrame, kept: list[str] | None = None, horizon: int = S.HORIZON,
                        window: int = S.WINDOW, block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, list[str]]:
    """Feature rows: one per clean cycle with labels and rolling features of the kept sensors.

    Returns the DataFrame and the kept sensor list. When ``kept`` is not given one aggregate pass
    decides it (the output schema depends on the data).
    """
    if kept is None:
        kept = kept_sensors(current_cycles(raw, block_size=block_size))
    labelled = labelled_cycles(raw, horizon=horizon, block_size=block_size)
    feats = add_rolling(labelled, kept, window=window, block_size=block_size)
    return feats.drop(BLOCK, IDX), kept

