"""Labels and rolling features on a tiny fleet, including block halos and shuffled input."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.operators.cleaning import current_cycles, pruning_report
from fleetspark.operators.features import add_rolling, label_blocks, add_labels
from fleetspark.sources.telemetry import normalise_cycles


def fleet_frame(spark, rows):
    """Telemetry rows made up for the test: (unit, cycle, s1, s2, s3) plus landing columns."""
    t0 = datetime.datetime(2025, 1, 1)
    recs = []
    for i, (u, c, s1, s2, s3) in enumerate(rows):
        vals = {m: 1.0 for m in S.MEASUREMENTS}
        vals.update({"s1": s1, "s2": s2, "s3": s3})
        recs.append((u, c, *[vals[m] for m in S.MEASUREMENTS], t0, t0 + datetime.timedelta(minutes=i),
                     "landing/a.dat", i))
    return normalise_cycles(spark.createDataFrame(recs, S.ENGINE_CYCLES_SCHEMA))


TINY = [
    (1, 1, 10.0, 5.0, 1.0), (1, 2, 12.0, 5.0, None), (1, 3, 11.0, 5.0, 3.0), (1, 4, 15.0, 5.0, 4.0),
    (2, 1, 20.0, 5.0, 1.0), (2, 2, 18.0, 5.0, 2.0), (2, 3, 16.0, 5.0, 3.0), (3, 1, 7.0, 5.0, 1.0),
]


def features(spark, rows, block_size, window=3, horizon=1):
    raw = fleet_frame(spark, rows)
    blocked = current_cycles(raw, block_size=block_size, keep_block=True)
    return add_rolling(add_labels(label_blocks(blocked), horizon), ["s1"], window=window, block_size=block_size)


def test_tiny_fleet_labels_and_windows(spark):
    for block in (2, 3, 8192):
        pdf = features(spark, TINY, block).toPandas().sort_values(["unit_id", "cycle"])
        assert pdf["rul"].tolist() == [3, 2, 1, 0, 2, 1, 0, 0]
        assert pdf["failure"].tolist() == [0, 0, 1, 1, 0, 1, 1, 1]
        np.testing.assert_allclose(pdf["roll_mean_s1"], [10, 11, 11, 12.666667, 20, 19, 18, 7], rtol=1e-6)
        np.testing.assert_allclose(pdf["roll_std_s1"], [0, 1.414214, 1, 2.081666, 0, 1.414214, 2, 0], rtol=1e-6)


def test_long_unit_matches_pandas_with_gaps_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    cycles = [c for c in range(1, 400) if c % 37 != 0]  # gaps in the cycle sequence
    rows = [(7, c, float(rng.normal()), 5.0, 1.0) for c in cycles] + [(8, c, float(c), 5.0, 1.0) for c in range(1, 30)]
    rng.shuffle(rows)
    got = features(spark, rows, block_size=16, window=20).toPandas().sort_values(["unit_id", "cycle"])
    ref = pd.DataFrame(rows, columns=["unit_id", "cycle", "s1", "s2", "s3"]).sort_values(["unit_id", "cycle"])
    g = ref.groupby("unit_id")["s1"]
    ref["m"] = g.transform(lambda s: s.rolling(20, min_periods=1).mean())
    ref["sd"] = g.transform(lambda s: s.rolling(20, min_periods=1).std()).fillna(0)
    np.testing.assert_allclose(got["roll_mean_s1"].to_numpy(), ref["m"].to_numpy(), atol=1e-12)
    np.testing.assert_allclose(got["roll_std_s1"].to_numpy(), ref["sd"].to_numpy(), atol=1e-12)


def test_latest_version_wins_and_nan_is_null(spark):
    t0 = datetime.datetime(2025, 1, 1)
    base = {m: 1.0 for m in S.MEASUREMENTS}

    def rec(s1, received_min, src, line):
        v = dict(base, s1=s1)
        return (5, 1, *[v[m] for m in S.MEASUREMENTS], t0, t0 + datetime.timedelta(minutes=received_min), src, line)

    rows = [rec(1.0, 1, "a", 1), rec(2.0, 5, "a", 2), rec(3.0, 5, "b", 1), rec(float("nan"), 0, "z", 9)]
    raw = normalise_cycles(spark.createDataFrame(rows, S.ENGINE_CYCLES_SCHEMA))
    out = current_cycles(raw).collect()
    assert len(out) == 1 and out[0]["s1"] == 3.0
    nan_only = normalise_cycles(spark.createDataFrame([rec(float("nan"), 0, "z", 9)], S.ENGINE_CYCLES_SCHEMA))
    assert current_cycles(nan_only).collect()[0]["s1"] is None


def test_pruning_reasons(spark):
    rep = {r["sensor"]: r for r in pruning_report(current_cycles(fleet_frame(spark, TINY))).collect()}
    assert rep["s3"]["reason"] == "incomplete"
    assert rep["s2"]["reason"] == "low_variance"
    assert rep["s1"]["kept"] and abs(rep["s1"]["variance"] - 19.125) < 1e-12


def test_rolling_statistics_equal_windows_across_small_batches(spark):
    rng = np.random.default_rng(6)
    readings = [(u, i, None if rng.random() < 0.2 else float(rng.normal(100, 0.1))) for u, n in ((1, 50), (2, 1), (3, 23)) for i in range(n)]
    rows = spark.createDataFrame(readings, "unit_id bigint, _idx bigint, s2 double")
    frame = Window.partitionBy("unit_id").orderBy("_idx").rowsBetween(-4, 0)
    wanted = rows.select("*", F.when(F.count("s2").over(frame) >= 2, F.avg("s2").over(frame)), F.coalesce(F.stddev_samp("s2").over(frame), F.lit(0.0)))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        found = add_rolling(rows, ["s2"], window=5, min_periods=2, block_size=16)
        # An aggregate above must not cost the rows their order.
        total = found.groupBy("unit_id").agg(F.sum("roll_std_s2").alias("x")).orderBy("unit_id").collect()
        assert {row[:2]: row[2:] for row in map(tuple, found.collect())} == {row[:2]: row[2:] for row in map(tuple, wanted.collect())}
        sums = wanted.toPandas().groupby("unit_id").sum().iloc[:, -1]
        np.testing.assert_allclose([row.x for row in total], sums, rtol=1e-12)
    finally:
        spark.conf.set(size, before)
