"""The operators applied to the standard tables; each takes the session and the folder of the tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.common import written
from fleetspark.llm.html_text import extract_main_text
from fleetspark.llm.licenses import detect_licenses
from fleetspark.llm.line_cleaning import clean_lines
from fleetspark.llm.mixing import mix_sources, word_count
from fleetspark.llm.neighbours import nearest_neighbours
from fleetspark.llm.packing import pack_documents
from fleetspark.llm.secrets import BASE_RULES, scan_versions
from fleetspark.llm.simhash import near_duplicates
from fleetspark.llm.source_audit import source_divergence
from fleetspark.llm.token_counts import token_counts
from fleetspark.llm.tokenizing import vocabulary_path
from fleetspark.llm.topk import exact_top_k
from fleetspark.llm.toxicity import fit_toxicity, held_out
from fleetspark.llm.vector_codes import codebook_digest, compress_vectors
from fleetspark.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
DOCUMENT_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _spelled(spans: Column) -> Column:
    """Spans as kind:start:stop, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels)
    scored = model.score(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic findings, and all spans."""
    found = scan_versions(_table(spark, folder, "documents"), new_work_dir(spark, "secret-ledger"))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(F.filter("spans", partial(_is_kind, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_spelled(base), 256).alias("base_sha256"), _spelled(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary_path(VOCABULARY), SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return detect_licenses(_table(spark, folder, "documents")).drop("spans")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    return exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mix_sources(_table(spark, folder, "documents"), F.array("source"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(_table(spark, folder, "documents"), vocabulary_path(VOCABULARY), limit=DOCUMENT_LIMIT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found of every hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether enough of its lines are prose to keep it."""
    return clean_lines(_table(spark, folder, "documents"), with_text=False)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every source lies from the others of its language, and the terms that show it."""
    return source_divergence(_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the summed error of its label."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"), tag=F.col("label"))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("tag").alias("label")).agg(F.try_sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return codes.join(by_label, codes["tag"].eqNullSafe(by_label["label"])).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
