"""The hyper-parameter tuning log: typed reading, canonical layer text, and per-search CSV files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions import nan_to_null
from fleetspark.sources.telemetry import read_table

CSV_SCHEMA = T.StructType([
    T.StructField("hidden_layers", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("dropout_rate", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def parse_layers(text: str | Column) -> Column:
    """Layer sizes as integers, in order, whatever the spacing or bracket style."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(r"(\d+)"), 1), lambda x: x.cast("int"))


def canonical_layers(layers: str | Column) -> Column:
    """'(128, 64)' style text; a single layer is written '(64,)'."""
    c = F.col(layers) if isinstance(layers, str) else layers
    body = F.array_join(F.transform(c, lambda x: x.cast("string")), ", ")
    return F.concat(F.lit("("), body, F.when(F.size(c) == 1, F.lit(",")).otherwise(F.lit("")), F.lit(")"))


def trials_table(raw: DataFrame) -> DataFrame:
    """One row per trial_id (logged repeats are copies) with parsed and canonical layers."""
    t = raw.dropDuplicates(["trial_id"])
    layers = parse_layers("hidden_layers")
    return t.select(
        F.col("trial_id").cast("bigint"), F.col("search_id").cast("bigint"), F.col("trial_index").cast("int"),
        layers.alias("layers"), canonical_layers(layers).alias("hidden_layers"),
        F.col("learning_rate").cast("double"), F.col("dropout_rate").cast("double"), "metric",
        nan_to_null(F.col("score").cast("double")).alias("score"),
    )


def read_trials(spark: SparkSession, root: str) -> DataFrame:
    """Typed trials table from the tuning log under a data folder."""
    return trials_table(read_table(spark, root, "tuning_trials"))


def write_trials_csv(trials: DataFrame, out_dir: str) -> list[str]:
    """One CSV per search with header ``hidden_layers,learning_rate,dropout_rate,<metric>``.

    Rows follow trial_index; there is no index column and a null score is an empty field. Each
    search's rows are routed to one task, so each search directory holds exactly one file. Returns
    the metric names written (one write per metric, since the header names it).
    """
    search_metric = trials.groupBy("search_id").agg(F.min("metric").alias("_metric"))
    rows = trials.join(search_metric, "search_id")
    metrics = [r[0] for r in search_metric.select("_metric").distinct().collect()]
    for m in metrics:
        part = (
            rows.filter(F.col("_metric") == F.lit(m))
            # A given number of tasks: left to Spark, one task would write the many small files.
            .repartition(4 * trials.sparkSession.sparkContext.defaultParallelism, "search_id")
            .sortWithinPartitions("search_id", "trial_index")
            .select("search_id", "hidden_layers", "learning_rate", "dropout_rate", F.col("score").alias(m))
        )
        part.write.mode("append").partitionBy("search_id").option("header", True).csv(out_dir)
    return metrics


def read_trials_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reads per-search CSV files back; trial_index is the line order within each file."""
    df = (
        spark.read.option("header", True).schema(CSV_SCHEMA).csv(out_dir)
        .withColumn("_file", F.input_file_name())
        .withColumn("_order", F.monotonically_increasing_id())
    )
    w = Window.partitionBy("_file").orderBy("_order")
    return df.select(
        F.col("search_id").cast("bigint"), (F.row_number().over(w) - 1).cast("int").alias("trial_index"),
        "hidden_layers", "learning_rate", "dropout_rate", "score",
    )


def default_out_dir(spark: SparkSession, name: str) -> str:
    from fleetspark.session import new_work_dir

    return os.path.join(new_work_dir(spark, name), "trials")
