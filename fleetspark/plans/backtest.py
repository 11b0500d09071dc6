"""Replays of stored models over recorded history, to judge how they would have warned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.models.trees import TreeModel, load_model
from fleetspark.operators.features import add_rolling, labelled_cycles
from fleetspark.sources.telemetry import read_engine_cycles, read_table


def warnings_by_unit(raw: DataFrame, model: TreeModel, horizon: int = S.HORIZON, threshold: float = 0.5) -> DataFrame:
    """One row per unit of ``raw``, telemetry as ``read_engine_cycles`` gives it, with its true and false warnings.

    A cycle warns when its probability exceeds ``threshold``; the warning is true within ``horizon``
    cycles of the unit's last one. A cycle that lacks a feature of the model has no probability.
    """
    rows = add_rolling(labelled_cycles(raw, horizon=horizon), model.rolled_sensors, min_periods=1)
    model.check_features(rows.columns)
    scored = rows.select(S.UNIT, S.CYCLE, "max_cycle", "rul", model.known_probability().alias("probability"))
    warns = F.col("probability") > threshold
    true = warns & (F.col("rul") <= horizon)
    return scored.groupBy(S.UNIT).agg(
        F.max("max_cycle").alias("last_cycle"),
        F.count("probability").alias("scored_cycles"),
        F.count_if(true).alias("true_warnings"),
        F.count_if(warns & (F.col("rul") > horizon)).alias("false_warnings"),
        F.max(F.when(true, F.col("rul"))).cast("int").alias("lead_cycles"),
    )


def backtest_warnings(spark: SparkSession, root: str, model_id: int = 13) -> DataFrame:
    """Whether a stored model warned before each unit's failure, how early, and how often falsely."""
    return warnings_by_unit(read_engine_cycles(spark, root), load_model(spark, read_table(spark, root, "tree_nodes"), model_id))
