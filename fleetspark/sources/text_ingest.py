"""Parsing headerless whitespace-separated telemetry text into typed cycle rows.

Lines are validated with built-in regular expressions (no Python per line). Readable lines
become typed rows; the rest go to a quarantine table with file, line number and reason.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark import schema as S

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN = r"\A(?i)nan\z"
MAX_TOKENS = len(S.TELEMETRY_COLUMNS)


def _tokens(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    body = F.regexp_replace(c, r"\r\z", "")
    return F.regexp_extract_all(body, F.lit(r"([^ \t]+)"), 1)


def _reason(tok: Column) -> Column:
    n = F.size(tok)
    numbers_ok = F.forall(F.slice(tok, 3, MAX_TOKENS), lambda t: t.rlike(DECIMAL) | t.rlike(NAN))
    keys_ok = F.get(tok, 0).rlike(INTEGER) & F.get(tok, 1).rlike(INTEGER)
    keys_fit = F.get(tok, 0).try_cast("bigint").isNotNull() & F.get(tok, 1).try_cast("int").isNotNull()
    return (
        F.when(n > MAX_TOKENS, F.lit("too_many_tokens"))
        .when(n < 2, F.lit("too_few_tokens"))
        .when(~keys_ok, F.lit("bad_key"))
        .when(~keys_fit, F.lit("key_out_of_range"))
        .when(~numbers_ok, F.lit("bad_number"))
    )


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) from a (file_name, line_no, line) table; blank lines are skipped.

    Typed rows also carry the columns named in ``keep``.
    """
    tok = lines.select("file_name", "line_no", *keep, _tokens("line").alias("_tok")).filter(F.size("_tok") > 0)
    checked = tok.withColumn("reason", _reason(F.col("_tok")))
    quarantine = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")

    def number(i: int) -> Column:
        t = F.get(F.col("_tok"), i)
        return F.when(t.rlike(NAN), F.lit(None).cast("double")).otherwise(t.try_cast("double"))

    good = checked.filter(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        F.get(F.col("_tok"), 0).try_cast("bigint").alias(S.UNIT), F.get(F.col("_tok"), 1).try_cast("int").alias(S.CYCLE),
        *[number(i + 2).alias(c) for i, c in enumerate(S.MEASUREMENTS)], *keep,
    )
    return good, quarantine


def ingest_text(lines: DataFrame, out_dir: str, keep: tuple[str, ...] = ()) -> tuple[str, str]:
    """Writes the typed table and the quarantine under ``out_dir``; returns both paths."""
    good, bad = parse_lines(lines, keep)
    good_path, bad_path = os.path.join(out_dir, "telemetry"), os.path.join(out_dir, "quarantine")
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(bad_path)
    return good_path, bad_path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as (file_name, line_no, line); a missing path is an error.

    Large files are read in parts. A line's number is its place in its part plus the lines of the parts before.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines")).select(
        "file_name", "_part", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(parts, ["file_name", "_part"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")
