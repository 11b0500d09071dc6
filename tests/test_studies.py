"""Parts of the model studies, on rows made up for these tests."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetspark.operators.profile import column_quantiles
from fleetspark.plans.studies import outside_fences, regime_adjusted, running_scales, scores_of_logistic, scores_of_sets
from fleetspark.session import new_work_dir


def test_sensors_are_standardised_within_their_regime(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [0.4, -0.5, 20.2, None][i % 4], float(rng.normal() + i % 4), 5.0) for i in range(80)]
    found = regime_adjusted(spark.createDataFrame(rows, "unit_id bigint, op_setting_1 double, s2 double, s3 double"), ["s2", "s3"]).collect()
    for kind in range(4):
        values = np.array([row[2] for row in rows if row[0] % 4 == kind])
        wanted = dict(zip(range(kind, 80, 4), (values - values.mean()) / values.std(), strict=True))
        mine = {row.unit_id: row for row in found if row.unit_id % 4 == kind}
        assert all(mine[i].s2 == pytest.approx(wanted[i]) and mine[i].s3 == 0 for i in wanted)


def test_only_values_beyond_the_healthy_fences_count(spark):
    healthy = [(1, 0, float(i), 0.1 * i) for i in range(11)]  # fences at -5 and 15, and at -0.5 and 1.5
    failing = [(1, 1, 15.0, 1.6), (1, 1, 3.0, 0.2), (2, 1, 15.1, 1.5), (3, 1, -5.0, -0.5)]
    table = spark.createDataFrame(healthy + failing, "unit_id bigint, failure int, roll_mean_s2 double, roll_std_s2 double")
    found = {row.unit_id: tuple(row)[1:] for row in outside_fences(table, ["s2"]).collect()}
    assert found == {1: (2, 0, 1), 2: (1, 1, 0), 3: (1, 0, 0)}
    assert {tuple(row)[2:] for row in outside_fences(table.where("failure = 1"), ["s2"]).collect()} == {(0, 0)}


def test_a_missing_class_or_feature_gives_no_scores(spark):
    rows = spark.createDataFrame([("train", 0, 1.0), ("train", 1, 2.0), ("test", 0, 1.5), ("test", 1, 2.5)] * 5, "split string, failure int, x double")
    path = new_work_dir(spark, "study")
    assert scores_of_logistic(rows, [], path) == scores_of_logistic(rows.where(F.expr("split = 'train' or failure = 0")), ["x"], path) == (None, None)
    assert scores_of_logistic(rows, ["x"], path)[1] == 1.0


def test_each_feature_set_gets_its_own_fit_and_only_scores_are_written(spark):
    rng = np.random.default_rng(8)
    table = pd.DataFrame({"a": rng.normal(size=800) * 3 + 7, "b": rng.normal(size=800)})
    table["failure"] = (table["a"] - 7 + 2 * table["b"] + rng.normal(size=800) > 2).astype(int)
    table["split"] = np.where(np.arange(800) % 3 == 0, "test", "train")
    rows, path = spark.createDataFrame(table), new_work_dir(spark, "study")
    found = scores_of_sets(rows, {"a": ["a"], "both": ["b", "a"]}, path)
    assert os.listdir(path) == ["scores"]
    assert found["a"] == pytest.approx(scores_of_logistic(rows, ["a"], new_work_dir(spark, "study"))) and found["both"][1] > found["a"][1] > 0.5


def test_scales_of_groups_add_up(spark):
    groups = [np.array([1.0, 4.0]), np.array([7.0]), np.array([2.0, 2.0, 9.0])]
    parts = [(len(g), g.mean(), g.var(), len(g), 5.0, 0.0) for g in groups]
    means, scales = running_scales(parts, ["x", "constant"])
    assert means == pytest.approx([np.concatenate(groups).mean(), 5.0]) and scales == pytest.approx([np.concatenate(groups).std(), 1.0])


def test_quantiles_of_columns_are_exact_without_shuffling_their_values(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"a": rng.normal(size=20_000), "b": np.where(rng.random(20_000) < 0.6, 0.0, rng.normal(size=20_000)), "c": [np.nan] * 20_000})
    rows = spark.createDataFrame(table).select("a", "b", F.lit(None).cast("double").alias("c"))
    # A coarse sketch misses at first, so its bounds have to widen.
    for accuracy in (10_000, 50):
        found = column_quantiles(rows, ["a", "b", "c"], [0.25, 0.75], accuracy)
        assert found == {name: pytest.approx(list(table[name].quantile([0.25, 0.75])), rel=1e-12) for name in ("a", "b")}
    for n in (1, 2, 3, 11):
        assert column_quantiles(rows.limit(0).select("a").union(spark.range(n).selectExpr("double(id)")), ["a"], [0.25, 0.75]) == {"a": [(n - 1) / 4, (n - 1) * 0.75]}
