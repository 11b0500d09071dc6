"""Streams over landed files against batch results, with stops, late and corrected rows made up for the test."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.models.trees import Node, TreeModel
from fleetspark.operators.cleaning import current_cycles
from fleetspark.operators.features import add_rolling, label_blocks
from fleetspark.sources.telemetry import normalise_cycles
from fleetspark.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark):
    """Two deliveries: the second brings late rows and corrections of the first."""
    draw, at = random.Random(4), datetime(2025, 1, 1)
    rows = [(unit, cycle, *[draw.random() for _ in S.MEASUREMENTS], at, at + timedelta(minutes=version), "f", cycle)
            for unit in (1, 2, 3) for cycle in range(1, 41) for version in range(1 + (cycle % 9 == 0))]
    draw.shuffle(rows)
    return [[row for row in rows if row[0] < 3][:70], [row for row in rows if row[0] < 3][70:] + [row for row in rows if row[0] == 3]]


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, S.ENGINE_CYCLES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def whole(spark, landed):
    raw = normalise_cycles(spark.createDataFrame(landed[0] + landed[1], S.ENGINE_CYCLES_SCHEMA))
    return add_rolling(label_blocks(current_cycles(raw, keep_block=True)), S.SENSORS)


def test_streams_equal_batch_after_a_restart(spark, landed, tmp_path):
    leaf = {side: Node(None, None, -1, -1, 1.0, value) for side, value in ((1, 0.1), (2, 0.9))}
    model = TreeModel(1, "decision_tree", {0: {0: Node("roll_mean_s2", 0.5, 1, 2, 2.0, None)} | leaf}, {0: 1.0})
    source, features, alerts = (str(tmp_path / name) for name in ("landed", "features", "alerts"))
    for rows in landed:
        deliver(spark, source, rows)
        rolled = jobs.rolling_features(spark, source, features)
        warned = jobs.risk_alerts(spark, source, model, alerts)
    wanted = whole(spark, landed).select(S.UNIT, *S.feature_names(S.SENSORS))
    mine, theirs = ({(row.unit_id, row.cycle): tuple(row) for row in table.select(wanted.columns).collect()} for table in (rolled, wanted))
    assert rolled.count() == len(mine) == 120 and mine.keys() == theirs.keys()
    assert all(mine[key] == pytest.approx(theirs[key], abs=1e-9) for key in mine)
    high = {(row.unit_id, row.cycle) for row in wanted.where(F.col("roll_mean_s2") > 0.5).collect()}
    assert {(row.unit_id, row.cycle) for row in warned.collect()} == high and warned.count() == len(high) > 0
    assert os.path.isdir(os.path.join(features, "derived"))


def test_kept_tables_are_written_densely(spark, landed, tmp_path):
    source, features = str(tmp_path / "landed"), tmp_path / "features"
    deliver(spark, source, landed[0])
    jobs.rolling_features(spark, source, str(features))
    written = [path.name for part in ("current", "derived") for path in (features / part).rglob("part-*")]
    assert written and all(name.endswith(".zstd.parquet") for name in written)
