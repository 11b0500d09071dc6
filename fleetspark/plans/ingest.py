"""Landing jobs: text ingestion, batch upserts and the streaming pipelines over landed telemetry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import risk_band
from fleetspark.models.trees import load_model
from fleetspark.operators.cleaning import current_cycles
from fleetspark.operators.features import latest_features
from fleetspark.session import new_work_dir
from fleetspark.sources import text_ingest as TI
from fleetspark.sources.cycle_store import CycleStore
from fleetspark.sources.telemetry import read_table, table_path
from fleetspark.streaming import jobs as J


def ingest_telemetry_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed cycle rows parsed from raw telemetry lines; unreadable lines go to a quarantine table."""
    out = out_dir or new_work_dir(spark, "text-ingest")
    good, _ = TI.ingest_text(read_table(spark, root, "telemetry_lines"), out)
    return spark.read.parquet(good)


def score_telemetry_files(spark: SparkSession, root: str, files: str | None = None, model_id: int = 13,
                          out_dir: str | None = None) -> DataFrame:
    """Risk of every unit's latest cycle, from raw telemetry lines to a stored model's score in one job.

    Reads the text files under ``files`` if given, else the table of lines. Unreadable lines go to a
    quarantine table. Of several lines for one cycle, the last one of the last file counts. A unit
    whose latest cycle lacks a reading that the model needs has no probability.
    """
    lines = TI.read_text_lines(spark, files) if files else read_table(spark, root, "telemetry_lines")
    ids = tuple(name for name in ("line_id",) if name in lines.columns)
    good, _ = TI.ingest_text(lines, out_dir or new_work_dir(spark, "file-scores"), ids)
    model = load_model(spark, read_table(spark, root, "tree_nodes"), model_id)
    newest = ["file_name", "line_no", *ids, *S.MEASUREMENTS]
    latest = latest_features(current_cycles(spark.read.parquet(good), keep_block=True, newest_by=newest), model.rolled_sensors)
    return latest.select(S.UNIT, "cycles", F.col(S.CYCLE).alias("last_cycle"), model.known_probability().alias("probability")).select(
        "*", (F.col("probability") > 0.5).cast("int").alias("predicted"), risk_band("probability").alias("band"))


_TOKENS = "regexp_extract_all(regexp_replace(line, '\\r$', ''), '([^ \\t]+)', 1)"
_NUM = "CASE WHEN regexp_full_match(tok[{i}], '(?i)nan') THEN NULL ELSE CAST(tok[{i}] AS DOUBLE) END"
INGEST_TELEMETRY_TEXT_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_TOKENS} AS tok FROM telemetry_lines),
v AS (SELECT * FROM l WHERE len(tok) BETWEEN 2 AND 26
        AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND regexp_full_match(tok[2], '[+-]?[0-9]+')
        AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL AND TRY_CAST(tok[2] AS INTEGER) IS NOT NULL
        AND coalesce(list_bool_and(list_transform(tok[3:], lambda x: regexp_full_match(x,
              '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(x, '(?i)nan'))), true))
SELECT file_name, line_no, CAST(tok[1] AS BIGINT) AS unit_id, CAST(tok[2] AS INTEGER) AS cycle,
  {", ".join(_NUM.format(i=i + 3) + " AS " + c for i, c in enumerate(S.MEASUREMENTS))}
FROM v"""


def upsert_engine_cycles(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Landed telemetry merged into a current-state table: one latest row per unit and cycle."""
    store = CycleStore(spark, os.path.join(work_dir or new_work_dir(spark, "upsert"), "current"))
    store.merge(read_table(spark, root, "engine_cycles"), "landed")
    return store.current()


def stream_cycle_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Landed telemetry streamed into the current-state table, restartable from its checkpoint."""
    work = work_dir or new_work_dir(spark, "stream-ingest")
    return J.ingest_cycles(spark, table_path(root, "engine_cycles"), work).current()


def stream_late_arrivals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streaming landing-delay monitor per UTC day: records, late records and worst delay."""
    work = work_dir or new_work_dir(spark, "stream-late")
    out = J.late_arrivals(spark, table_path(root, "engine_cycles"), work)
    return J.latest_version(spark, out)


def stream_risk_alerts(spark: SparkSession, root: str, model_id: int = 13, work_dir: str | None = None) -> DataFrame:
    """Streaming critical-band alerts from a stored tree model over the current telemetry."""
    work = work_dir or new_work_dir(spark, "stream-alerts")
    model = load_model(spark, read_table(spark, root, "tree_nodes"), model_id)
    return J.risk_alerts(spark, table_path(root, "engine_cycles"), model, work)


def stream_rolling_features(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rolling features of every unit and cycle, kept up to date while telemetry arrives."""
    work = work_dir or new_work_dir(spark, "stream-features")
    return J.rolling_features(spark, table_path(root, "engine_cycles"), work)


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id, cycle
                               ORDER BY received_at DESC, source_file DESC, line_no DESC, recorded_at DESC, {order})
            AS rn
  FROM (SELECT unit_id, cycle, {cols}, recorded_at, received_at, source_file, line_no FROM engine_cycles))
WHERE rn = 1""".format(
    cols=", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in S.MEASUREMENTS),
    order=", ".join(f"{c} DESC" for c in S.MEASUREMENTS))

UPSERT_ENGINE_CYCLES_SQL = _CURRENT_SQL
STREAM_CYCLE_INGEST_SQL = _CURRENT_SQL

STREAM_LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS records,
  count(*) FILTER (WHERE recorded_at IS NOT NULL AND received_at - recorded_at > INTERVAL 24 HOUR) AS late_records,
  max(epoch_us(received_at) - epoch_us(recorded_at)) / 3600000000.0 AS max_delay_hours
FROM engine_cycles GROUP BY 1"""
