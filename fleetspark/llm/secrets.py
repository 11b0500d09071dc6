"""Incremental secret scans of versioned texts.

Every version of a text is addressed by the hash of its content. A ledger remembers which rule
versions have scanned which content, so a run scans each new content once per new rule version,
however many paths or versions hold it, and then joins the findings back to all of them. The scan
uses Spark's own string functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import written
from fleetspark.storage import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` is at least ``least`` characters long."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("repo", r"gh[opsur]_[A-Za-z0-9]{36,}", version=2),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", version=2),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    # The whole key where its end is there, else its first line.
    Rule("private", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,\\-]*?-----END [A-Z ]{0,40}PRIVATE KEY-----)?", version=2),
)
RULES = BASE_RULES + MORE_RULES

BROADCAST_HASHES = 20_000
SCANS = "blob string, rules array<string>"
FINDINGS = "blob string, rule string, kind string, start bigint, stop bigint"


def _lengths(strings: Column) -> Column:
    return F.transform(strings, F.char_length)


def _matches(content: Column, rule: Rule, wanted: Column) -> Column:
    """Lengths of each match, of the text before it since the last one, and of its checked group."""
    found = F.struct(
        F.lit(rule.key).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.least).alias("least"),
        F.arrays_zip(
            _lengths(F.split(content, rule.pattern, -1)).alias("gap"),
            _lengths(F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0))).alias("width"),
            _lengths(F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.group))).alias("checked"),
        ).alias("matches"),
    )
    return F.when(wanted & content.rlike(rule.pattern), found)


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, rule, kind, start, stop) of every secret in ``blobs(blob, content, todo)``.

    ``todo`` lists the rules to apply to each content. Positions count characters from 0, and the
    stop is exclusive. Matches of one kind are leftmost and do not overlap.
    """
    content = F.col("content")
    per_rule = F.array(*[_matches(content, rule, F.array_contains("todo", rule.key)) for rule in rules])
    found = blobs.select("blob", F.explode(F.filter(per_rule, lambda x: x.isNotNull())).alias("x"))
    rows = found.select("blob", "x.rule", "x.kind", "x.least", F.posexplode("x.matches").alias("at", "m"))
    before = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    width = F.coalesce("m.width", F.lit(0))
    stop = F.sum(F.col("m.gap") + width).over(before)
    placed = rows.select("blob", "rule", "kind", (stop - width).alias("start"), stop.alias("stop"), "m.checked", "least")
    # The text after the last match has no match of its own.
    return placed.where("checked >= least").select("blob", "rule", "kind", "start", "stop")


def content_address(content: Column) -> Column:
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan what the ledger folder has not seen yet; return all its findings of these rules.

    Texts are fetched only for hashes that the ledger lacks. Findings are written before the record of the scan. A run that breaks off in between scans
    those contents again, and the repeated findings are dropped on reading.
    """
    spark = versions.sparkSession
    seen = _read(spark, f"{ledger}/scans", SCANS).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    every = F.array(*[F.lit(rule.key) for rule in rules])
    address = content_address(F.col(text_col)).alias("blob")
    left = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
    unseen = versions.select(address).distinct().join(seen, "blob", "left").select("blob", left.alias("todo")).where(F.size("todo") > 0)
    unseen = written(unseen, "unseen-contents")
    texts = versions.select(address, F.coalesce(F.col(text_col), F.lit("")).alias("content"))
    # A few new hashes pick out their texts before anything is shuffled. For many, copies are merged first, so that they do not meet in one task.
    few = unseen.count() <= BROADCAST_HASHES
    new_texts = texts.join(F.broadcast(unseen), "blob").dropDuplicates(["blob"]) if few else texts.dropDuplicates(["blob"]).join(unseen, "blob")
    new = written(find_secrets(new_texts, rules), "secret-findings")
    new.write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(f"{ledger}/scans")
    return _read(spark, f"{ledger}/findings", FINDINGS).where(F.col("rule").isin([rule.key for rule in rules])).distinct()


def scan_versions(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, blob, spans) for every row of ``versions``; spans are (start, kind, stop) in text order.

    Spans that start together follow the order of ``rules``. Null texts count as empty, repeated
    rows get the same findings each, and clean texts get an empty array.
    """
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    span = F.struct("start", F.array_position(order, F.col("kind")).alias("place"), "kind", "stop")
    by_blob = written(
        update_ledger(versions, ledger, rules, text_col).groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans")),
        "secrets-by-content",
    )
    paths = versions.select(F.col(id_col), content_address(F.col(text_col)).alias("blob"))
    none = F.array().cast(by_blob.schema["spans"].dataType)
    return paths.join(by_blob, "blob", "left").select(id_col, "blob", F.coalesce("spans", none).alias("spans"))


def without_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose text no rule finds a secret."""
    tainted = written(update_ledger(docs, ledger, rules, text_col).select(F.col("blob").alias("tainted_")).distinct(), "tainted-contents")
    return docs.join(tainted, content_address(F.col(text_col)) == F.col("tainted_"), "left_anti")
