"""Prepares a document collection for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.mixing import mixed_documents, word_count
from fleetspark.llm.packing import pack_documents
from fleetspark.llm.secrets import without_secrets
from fleetspark.llm.simhash import one_per_group
from fleetspark.llm.tokenizing import vocabulary_path
from fleetspark.llm.toxicity import fit_toxicity, held_out, without_toxic
from fleetspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it learns from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels)
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ by four bits or fewer."""
    return one_per_group(docs, shingle_words=4, max_distance=4)


def drop_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a credential."""
    return without_secrets(docs, new_work_dir(spark, "secret-ledger"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source as often as its target weight asks."""
    return mixed_documents(docs, F.array("source"), word_count(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; the token ids are part of the result."""
    # The workers still hold memory from earlier stages, so they remember fewer words here.
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"), capacity=4096, with_ids=True, remembered_words=100_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", drop_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the whole documents table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
