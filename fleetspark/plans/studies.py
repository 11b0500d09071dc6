"""Studies of what the failure model rests on: which features carry it, how it ages, and what level alarms miss."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.models import logistic as L
from fleetspark.models.scaler import FeatureScaler
from fleetspark.operators import evaluation as E
from fleetspark.operators import profile as P
from fleetspark.operators import sampling as SM
from fleetspark.operators.features import BLOCK, IDX, add_rolling, labelled_cycles
from fleetspark.plans.fleet import fleet
from fleetspark.plans.fleet_sql import with_fleet
from fleetspark.session import new_work_dir


# ---------------------------------------------------------------- failures that level alarms miss

def outside_fences(features: DataFrame, sensors: list[str], slack: float = 1e-6) -> DataFrame:
    """Per unit: failing rows, and the sensors whose recent level or variability leaves the healthy range before failure.

    The healthy range of a rolling feature lies between the box-plot fences of its values in all healthy rows.
    Without healthy rows every value is normal.
    """
    rolled = [name for sensor in sensors for name in (S.roll_mean(sensor), S.roll_std(sensor))]
    quartiles = P.column_quantiles(features.where("failure = 0"), rolled, [0.25, 0.75])
    fences = {name: (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) for name, (q1, q3) in quartiles.items()}

    def leaves(name: str) -> Column:
        if name not in fences:
            return F.lit(0)
        low, high = fences[name]
        out = (F.col(name) < low - slack * abs(low)) | (F.col(name) > high + slack * abs(high))
        return F.coalesce(F.max(out.cast("int")), F.lit(0))

    def count(names: list[str]) -> Column:
        return sum((leaves(name) for name in names), F.lit(0)).cast("int")

    return features.where("failure = 1").groupBy(S.UNIT).agg(
        F.count("*").alias("failing_rows"),
        count([S.roll_mean(sensor) for sensor in sensors]).alias("level_sensors"),
        count([S.roll_std(sensor) for sensor in sensors]).alias("variability_sensors"),
    )


def find_stealth_failures(spark: SparkSession, root: str) -> DataFrame:
    """Units that failed while recent sensor levels looked normal and only their variability did not."""
    f = fleet(spark, root)
    path = os.path.join(new_work_dir(spark, "stealth-failures"), "features")
    f.features.select(S.UNIT, "failure", *[name for name in f.feature_names if name.startswith("roll_")]).write.parquet(path)
    found = outside_fences(spark.read.parquet(path), f.kept)
    return found.withColumn("stealth", (F.col("level_sensors") == 0) & (F.col("variability_sensors") > 0))


FIND_STEALTH_FAILURES_SQL = with_fleet("""
, v AS (SELECT unit_id, failure, feature, value FROM feature_values JOIN labelled USING (unit_id, cycle) WHERE feature LIKE 'roll_%'),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v WHERE failure = 0 GROUP BY feature),
fence AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q),
o AS (SELECT unit_id, feature, max(CAST(value < low - 1e-6 * abs(low) OR value > high + 1e-6 * abs(high) AS INTEGER)) AS out
      FROM v JOIN fence USING (feature) WHERE failure = 1 GROUP BY unit_id, feature),
c AS (SELECT unit_id, sum(out) FILTER (WHERE feature LIKE 'roll_mean%') AS level, sum(out) FILTER (WHERE feature LIKE 'roll_std%') AS variability
      FROM o GROUP BY unit_id),
n AS (SELECT unit_id, count(*) AS failing_rows FROM labelled WHERE failure = 1 GROUP BY unit_id)
SELECT unit_id, failing_rows, CAST(coalesce(level, 0) AS INTEGER) AS level_sensors, CAST(coalesce(variability, 0) AS INTEGER) AS variability_sensors,
       coalesce(level, 0) = 0 AND coalesce(variability, 0) > 0 AS stealth
FROM n LEFT JOIN c USING (unit_id)""")


# ---------------------------------------------------------------- the same classifier on other rows or features

def balanced(counts: dict[int, int]) -> Column:
    """Weight of a row's class among training rows with these class counts."""
    total = sum(counts.values())
    return F.when(F.col("failure") == 1, total / 2 / counts[1]).otherwise(total / 2 / counts[0])


def readings(rows: DataFrame, names: list[str], *others: str) -> DataFrame:
    """The rows' features as one array, with their label; a null value becomes not-a-number."""
    values = [F.coalesce(F.col(name).cast("double"), F.lit(float("nan"))) for name in names]
    return rows.select(*others, "failure", F.col("failure").cast("double").alias("label"), F.array(*values).alias(L.READINGS))


def scored_rows(rows: DataFrame, fits: dict[str, L.Fit]) -> DataFrame:
    """(model_name, failure, probability) of each row under every fit that its ``models`` name."""
    shared = rows.sparkSession.sparkContext.broadcast(fits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, fit in shared.value.items():
                mine = pdf[[name in models for models in pdf["models"]]]
                if len(mine):
                    yield pd.DataFrame({"model_name": name, "failure": mine["failure"], "probability": fit.probability(L.readings_of(mine))})

    return rows.select("models", "failure", L.READINGS).mapInPandas(run, "model_name string, failure int, probability double")


def tested(scored: DataFrame, path: str) -> dict[str, tuple[float, float]]:
    """Macro-F1 and AUC of each model over its scored rows, which are written to ``path``."""
    scored.write.parquet(path)
    scored = scored.sparkSession.read.parquet(path)
    aucs = {row.model_name: row.auc for row in E.exact_auc(scored).collect()}
    return {row.model_name: (row.macro_f1, aucs[row.model_name]) for row in E.f1_scores(E.confusion(scored)).collect()}


def scores_of_sets(rows: DataFrame, sets: dict[str, list[str]], path: str) -> dict[str, tuple[float | None, float | None]]:
    """Macro-F1 and AUC on the test rows of a logistic regression on each set of features, fitted on the training rows.

    ``rows`` has split, failure and all features. Both scores are null for a set without features, or
    when the training or the test rows lack a class. Only the scores are written, beneath ``path``.
    """
    counts = {(row.split, row.failure): row.n for row in rows.groupBy("split", "failure").agg(F.count("*").alias("n")).collect()}
    used = {name: features for name, features in sets.items() if features}
    if not used or not all(counts.get((side, label)) for side in ("train", "test") for label in (0, 1)):
        return dict.fromkeys(sets, (None, None))
    names = sorted({feature for features in used.values() for feature in features})
    scaler = {row["feature"]: row for row in FeatureScaler.fit(rows.where("split = 'train'"), names).stats.collect()}
    fits = [L.Fit(np.array([names.index(f) for f in features]), np.array([scaler[f]["mean"] or 0.0 for f in features]),
                  np.array([scaler[f]["scale"] or 1.0 for f in features])) for features in used.values()]
    weight = balanced({label: counts["train", label] for label in (0, 1)})
    L.minimise(readings(rows.where("split = 'train'"), names), [weight] * len(fits), fits)
    test = readings(rows.where("split = 'test'"), names).withColumn("models", F.array(*map(F.lit, used)))
    return dict.fromkeys(sets, (None, None)) | tested(scored_rows(test, dict(zip(used, fits, strict=True))), os.path.join(path, "scores"))


def scores_of_logistic(rows: DataFrame, names: list[str], path: str) -> tuple[float | None, float | None]:
    """Macro-F1 and AUC for one set of features; see ``scores_of_sets``."""
    return scores_of_sets(rows, {"logistic": names}, path)["logistic"]


def regime_adjusted(cycles: DataFrame, sensors: list[str]) -> DataFrame:
    """``cycles`` with each sensor standardised among the cycles flown under the same operating conditions.

    A regime is the first operating setting, rounded to a whole number; cycles without it are one regime.
    """
    if not sensors:
        return cycles
    placed = cycles.withColumn("_regime", F.coalesce(F.round("op_setting_1").cast("string"), F.lit("")))
    stats = placed.groupBy("_regime").agg(*[f(s).alias(f"_{n}_{s}") for s in sensors for n, f in (("mean", F.avg), ("std", F.stddev_pop))])
    joined = placed.join(stats, "_regime")
    adjusted = {s: (F.col(s) - F.col(f"_mean_{s}")) / F.when(F.col(f"_std_{s}") < 1e-6, 1.0).otherwise(F.col(f"_std_{s}")) for s in sensors}
    return joined.select(*[adjusted[c].alias(c) if c in adjusted else c for c in cycles.columns])


def compare_feature_sets(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Whether recent variability predicts failure better than recent level, with and without adjusting for operating conditions.

    One classifier is trained and tested on the same split for each of the six combinations.
    """
    work, f = work_dir or new_work_dir(spark, "feature-sets"), fleet(spark, root)
    kept = f.kept
    labelled_cycles(f.raw).select(S.UNIT, S.CYCLE, "failure", "op_setting_1", BLOCK, IDX, *kept).write.option("compression", "zstd").parquet(os.path.join(work, "cycles"))
    cycles = spark.read.parquet(os.path.join(work, "cycles"))
    sets = {"level": [S.roll_mean(s) for s in kept], "variability": [S.roll_std(s) for s in kept]}
    sets["both"] = sets["level"] + sets["variability"]
    tables = {}
    for readings, rows in (("raw", cycles), ("adjusted", regime_adjusted(cycles, kept))):
        path = os.path.join(work, readings)
        split = SM.mark_split(add_rolling(rows, kept).select(S.UNIT, S.CYCLE, "failure", *sets["both"]), cycles)
        split.select("failure", "split", *sets["both"]).write.option("compression", "zstd").parquet(path)
        tables[readings] = spark.read.parquet(path)

    found = []
    for kind, table in tables.items():
        scores = scores_of_sets(table, sets, os.path.join(work, f"{kind}-tested"))
        found += [(kind, name, *scores[name]) for name in sets]
    return spark.createDataFrame(found, "readings string, feature_set string, test_macro_f1 double, test_auc double")


def running_scales(groups: list[tuple], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and divisor of each feature over several groups of rows, from (count, mean, variance) of each group and feature."""
    count, mean, variance = np.array(groups, dtype=float).reshape(len(groups), len(names), 3).transpose(2, 0, 1)
    total = np.maximum(count.sum(axis=0), 1)
    middle = (count * mean).sum(axis=0) / total
    spread = np.sqrt((count * (variance + (mean - middle) ** 2)).sum(axis=0) / total)
    return middle, np.where(spread == 0, 1.0, spread)


def backtest_retraining(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Each month, the classifier trained on the units that had failed before it and tested on that month's cycles of all others.

    The features are written once, and all months' classifiers are fitted in shared passes over them.
    """
    work, f = work_dir or new_work_dir(spark, "retraining"), fleet(spark, root)
    names = f.feature_names
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int")), "month")
    complete = F.forall(F.array(*S.SETTINGS), lambda setting: setting.isNotNull())
    path = os.path.join(work, "features")
    f.features.select(S.UNIT, "failure", month.alias("month"), "rul", complete.alias("complete"), *names).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    # A unit's failure falls into the month of its last clean cycle, whether or not that cycle lacks a setting.
    # Written, this small table is known to be small, so that joining it moves no feature row.
    rows.where("rul = 0").select(S.UNIT, F.col("month").alias("failed")).write.parquet(os.path.join(work, "failures"))
    rows = rows.where("complete").join(spark.read.parquet(os.path.join(work, "failures")), S.UNIT)

    # Small tables: one row per month of failure, and per month of failure, month and class.
    values = [part(F.col(name).cast("double")) for name in names for part in (F.count, F.avg, F.var_pop)]
    ended = rows.groupBy("failed").agg(F.count_distinct(S.UNIT), *[F.coalesce(value, F.lit(0.0)) for value in values]).collect()
    counts = rows.groupBy("failed", "month", "failure").agg(F.count("*").alias("n")).collect()
    months = sorted({row.month for row in counts if row.month is not None})

    def before(row, month) -> bool:
        return row.failed is not None and row.failed < month

    fits, weights, sizes = {}, [], {}
    for month in months:
        train, test = {0: 0, 1: 0}, {0: 0, 1: 0}
        for row in counts:
            if before(row, month):
                train[row.failure] += row.n
            elif row.month == month:
                test[row.failure] += row.n
        past = [row for row in ended if before(row, month)]
        sizes[month] = sum(row[1] for row in past), sum(train.values()), sum(test.values())
        if names and all(train.values()) and all(test.values()):
            fits[str(month)] = L.Fit(np.arange(len(names)), *running_scales([row[2:] for row in past], names))
            weights.append(F.when(F.col("failed") < F.lit(month), balanced(train)))
    scores = {}
    if fits:
        table = readings(rows, names, "failed", "month")
        L.minimise(table, weights, list(fits.values()))
        test = table.where("month is not null and (failed is null or failed >= month)").withColumn("models", F.array(F.col("month").cast("string")))
        scores = tested(scored_rows(test, fits), os.path.join(work, "scores"))
    found = [(month, *sizes[month], *scores.get(str(month), (None, None))) for month in months]
    return spark.createDataFrame(found, "month date, training_units bigint, train_rows bigint, test_rows bigint, test_macro_f1 double, test_auc double")
