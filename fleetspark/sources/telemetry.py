"""Readers for landed telemetry tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import nan_to_null


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def normalise_cycles(df: DataFrame) -> DataFrame:
    """Project the telemetry columns in their fixed order with NaN readings turned into null."""
    return df.select(
        F.col(S.UNIT).cast("bigint").alias(S.UNIT),
        F.col(S.CYCLE).cast("int").alias(S.CYCLE),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in S.MEASUREMENTS],
        F.col("recorded_at"),
        F.col("received_at"),
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def read_engine_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Landed engine telemetry, one record per delivery, NaN readings as null."""
    return normalise_cycles(read_table(spark, root, "engine_cycles"))
