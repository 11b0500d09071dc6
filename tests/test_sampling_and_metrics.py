"""Hash ranks, largest-remainder quotas, approximate metrics and the landing stores."""

import datetime
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.operators import evaluation as E
from fleetspark.operators import sampling as SM
from fleetspark.operators.sampling import hash_rank, largest_remainder
from fleetspark.plans import model_reports, reports
from fleetspark.sources.cycle_store import CycleStore
from fleetspark.sources.text_ingest import parse_lines
from fleetspark.sources.telemetry import read_table


def test_largest_remainder():
    assert largest_remainder(3, {0: 5, 1: 3}) == {0: 2, 1: 1}
    assert largest_remainder(7, {0: 10, 1: 10}) == {0: 4, 1: 3}  # tie goes to the smaller class
    assert sum(largest_remainder(11, {0: 9, 1: 4, 2: 7}).values()) == 11


def test_hash_rank_equals_plain_window(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"),
                                  F.md5(F.col("id").cast("string")).alias("h"))
    got = hash_rank(df, "h", ["g"], ["k"], "r")
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("h", "k")))
    bad = got.join(ref, ["k"]).filter(F.col("r") != F.col("r2")).count()
    assert bad == 0


def test_approx_auc_within_bound(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        root = os.path.join(data_dir, folder)
        exact = {r[0]: r[1] for r in model_reports.roc_auc(spark, root).select("model_name", "auc").collect()}
        approx = {r[0]: r[1] for r in model_reports.approx_roc_auc(spark, root).select(
            "model_name", "auc_approx").collect()}
        for m, a in exact.items():
            assert abs(approx[m] - a) <= 0.002


def test_approx_auc_splits_narrow_bands(spark):
    random = np.random.default_rng(3)
    rows = []
    for model, width in (("narrow", 1e-6), ("narrower", 1e-12), ("ties", 0.0)):
        for i in range(4000):
            failed = i % 4 == 0
            rows.append((model, i, int(failed), 0.4 + width * float(random.beta(4, 2) if failed else random.beta(2, 3))))
    rows += [("one class", i, 0, 0.3 + i * 1e-9) for i in range(50)]
    scored = spark.createDataFrame(rows, "model_name string, row_id long, failure int, probability double")
    exact = {row.model_name: row.auc for row in E.exact_auc(scored).collect()}
    found = {row.model_name: row for row in E.approx_auc(scored).collect()}
    assert exact["narrow"] > 0.7 and found["ties"].auc_approx == 0.5 and found["one class"].auc_approx is None
    assert all(abs(found[name].auc_approx - exact[name]) <= 0.001 for name in ("narrow", "narrower", "ties"))
    assert all((found[name].positives, found[name].negatives) == (1000, 3000) for name in ("narrow", "narrower", "ties"))


def test_score_bucket_is_monotone(spark):
    ps = sorted(set([0.0, 1.0, 0.5, 1e-300, 1 - 1e-16, 0.25, 0.75] + list(np.random.default_rng(1).random(500))))
    df = spark.createDataFrame([(float(p),) for p in ps], "probability double")
    keys = [r[0] for r in df.select(E.score_bucket("probability")).collect()]
    assert keys == sorted(keys)


def test_approx_quantiles_rank_condition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = reports.approx_sensor_quantiles(spark, root).toPandas()
    exact = reports.sensor_box_stats(spark, root).toPandas()
    merged = approx.merge(exact, on=["sensor", "failure"], suffixes=("", "_x"))
    assert len(merged) == len(exact) and (merged["n"] == merged["n_x"]).all()


def test_text_lines_quarantine(spark):
    # Lines made up for the test, including malformed ones.
    lines = [
        ("f", 1, "1 1 0.5 0.5 100 " + " ".join(["1.5"] * 21)),
        ("f", 2, "  2\t3  NaN 1e-3 -4 \r"),
        ("f", 3, "   "),
        ("f", 4, "7"),
        ("f", 5, "x 1 2"),
        ("f", 6, "1 2 1.2.3"),
        ("f", 7, " ".join(["1"] * 27)),
        ("f", 8, "99999999999999999999 1 2"),
    ]
    good, bad = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    g = {r["line_no"]: r for r in good.collect()}
    assert set(g) == {1, 2}
    assert g[2]["op_setting_1"] is None and g[2]["op_setting_2"] == 1e-3 and g[2]["s1"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "too_few_tokens", 5: "bad_key", 6: "bad_number", 7: "too_many_tokens",
                       8: "key_out_of_range"}


def test_cycle_store_order_free_and_idempotent(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "engine_cycles")
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=7)
    a = CycleStore(spark, str(tmp_path / "a"))
    for i, p in enumerate(parts):
        a.merge(p, i)
    a.merge(parts[1], 1)  # replaying a batch changes nothing
    b = CycleStore(spark, str(tmp_path / "b"))
    for i, p in reversed(list(enumerate(parts))):
        b.merge(p, f"r{i}")
    once = CycleStore(spark, str(tmp_path / "c"))
    once.merge(raw, "all")
    cols = [S.UNIT, S.CYCLE, "received_at", "source_file", "line_no"]
    ta, tb, tc = (s.current().select(*cols) for s in (a, b, once))
    assert ta.exceptAll(tc).count() == 0 and tc.exceptAll(ta).count() == 0
    assert tb.exceptAll(tc).count() == 0 and ta.count() == tc.count()


def test_marked_rows_are_on_the_side_of_the_split(spark):
    rows = spark.range(3000).selectExpr("id % 40 AS unit_id", "int(id / 40) AS cycle", "int(id % 7 = 0) AS failure")
    for some, size in ((rows, 0.3), (rows.where("unit_id < 2 and cycle < 3"), 0.3), (rows.where("failure = 0"), 0.1), (rows.limit(0), 0.3)):
        wanted = SM.stratified_split(some, size).select("unit_id", "cycle", "failure", "split")
        assert sorted(SM.mark_split(some, some, size).collect()) == sorted(wanted.collect())
