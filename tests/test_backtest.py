"""Warnings of a replayed model against a plain loop, on telemetry made up for the test."""

from datetime import datetime

from fleetspark import schema as S
from fleetspark.models.trees import Node, TreeModel
from fleetspark.plans.backtest import warnings_by_unit


def landed(spark, levels):
    """Rows whose sensor s2 follows ``levels``; the other readings are constant."""
    at = datetime(2025, 1, 1)
    rows = [(unit, cycle, *[level if name == "s2" else 1.0 for name in S.MEASUREMENTS], at, at, "f", cycle)
            for unit, series in levels.items() for cycle, level in enumerate(series, 1)]
    return spark.createDataFrame(rows, S.ENGINE_CYCLES_SCHEMA)


def test_warnings_match_a_plain_loop(spark):
    levels = {7: [0.0] * 50 + [9.0] * 40, 8: [9.0] * 45 + [0.0] * 60, 9: [None, None, 9.0], 10: [0.0] * 5, 11: [None]}
    tree = {0: Node("roll_mean_s2", 3.0, 1, 2, 2.0, None), 1: Node(None, None, -1, -1, 1.0, 0.1), 2: Node(None, None, -1, -1, 1.0, 0.9)}
    found = {row.unit_id: tuple(row)[1:] for row in warnings_by_unit(landed(spark, levels), TreeModel(1, "decision_tree", {0: tree}, {0: 1.0})).collect()}
    for unit, series in levels.items():
        last, scored, true, false = len(series), 0, [], []
        for cycle in range(1, last + 1):
            seen = [x for x in series[max(0, cycle - 20) : cycle] if x is not None]
            scored += bool(seen)
            if seen and sum(seen) / len(seen) > 3.0 * (1 + 1e-9):
                (true if last - cycle <= 30 else false).append(last - cycle)
        assert found[unit] == (last, scored, len(true), len(false), max(true, default=None))


def test_rounding_and_broken_splits():
    tree = {0: Node("cycle", 0.3, 1, 2, 2.0, None), 1: Node(None, None, -1, -1, 1.0, 0.1), 2: Node("cycle", None, 1, 1, 1.0, None)}
    lenient = TreeModel(1, "decision_tree", {0: tree}, {0: 1.0}).lenient().trees[0]
    assert 0.1 + 0.2 <= lenient[0].threshold < 0.3001
    assert (lenient[2].left, lenient[2].value) == (-1, None)
