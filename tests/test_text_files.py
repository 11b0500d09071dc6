"""Raw telemetry text files, made up for the test, from their lines to the risk of each unit."""

import pytest
from pyspark.errors import AnalysisException

from fleetspark import schema as S
from fleetspark.plans.ingest import score_telemetry_files
from fleetspark.sources.text_ingest import read_text_lines


def test_lines_keep_their_numbers_when_files_are_read_in_parts(spark, tmp_path):
    lines = {"a.txt": [f"{i} {'x' * (i % 40)}" for i in range(3000)], "b.txt": ["one\r", "", "three"], "c.txt": []}
    for name, content in lines.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in content), newline="")
    sizes = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        read = read_text_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 1
        rows = {(row.file_name.rsplit("/", 1)[1], row.line_no): row.line for row in read.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == {(name, i): line for name, content in lines.items() for i, line in enumerate(content, 1)}
    with pytest.raises(AnalysisException):
        read_text_lines(spark, str(tmp_path / "missing")).collect()


def test_files_become_risk_by_unit(spark, tmp_path):
    def line(unit, cycle, level="1.0"):
        return " ".join([str(unit), str(cycle), *[level if name == "s2" else "1.0" for name in S.MEASUREMENTS]])

    first = [line(1, c, "0.0") for c in range(1, 31)] + [line(2, 1, "nan"), "3 x 1.0", line(4, 1, "9.0")]
    second = [line(1, c, "9.0") for c in range(12, 31)] + [line(4, 1, "0.0")]
    for name, content in (("1.txt", first), ("2.txt", second)):
        (tmp_path / name).write_text("\r\n".join(content))
    nodes = [(0, "roll_mean_s2", 5.0, 1, 2, None), (1, None, None, -1, -1, 0.1), (2, None, None, -1, -1, 0.9)]
    table = [(13, "decision_tree", 0, node, feature, threshold, left, right, 1.0, value, 0.0, 1.0) for node, feature, threshold, left, right, value in nodes]
    schema = ("model_id int, model_kind string, tree_id int, node_id int, feature string, threshold double, left_child int, right_child int, "
              "cover double, value double, gain double, tree_weight double")
    spark.createDataFrame(table, schema).write.parquet(str(tmp_path / "tables" / "tree_nodes.parquet"))
    found = score_telemetry_files(spark, str(tmp_path / "tables"), files=str(tmp_path / "*.txt"), out_dir=str(tmp_path / "out"))
    assert {tuple(row) for row in found.collect()} == {
        (1, 30, 30, 0.9, 1, "critical"), (2, 1, 1, None, None, None), (4, 1, 1, 0.1, 0, "nominal")}
    assert [row.reason for row in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == ["bad_key"]
