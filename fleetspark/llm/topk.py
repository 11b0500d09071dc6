"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of the vectors are cut into a few lists, each of which gives every candidate a partial
score. Phase one gathers the best entries of each list from every block of rows; the k-th best of their
totals is a cutoff that the k best overall certainly reach. The cutoff goes back to the blocks. A total
can only reach it if some partial score reaches its even share, so phase two looks at just those entries
and collects the ones that suffice. Phase three resolves their scores exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import written
from fleetspark.llm.vectors import block_pairs, same_width, search_rows, unpacked, usable

LISTS = 4
SCALE = 1024
QUERIES_SCORED_AT_ONCE = 32
ROUNDING = 1e-9


def quantized(vector: Column) -> Column:
    """Every component x as the whole number floor(1024 x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def _partial_scores(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, candidate ids, scores by list, query and candidate) for a few queries at a time."""
    names, vectors = unpacked(row["ids"], row["data"], row["width"])
    asked, queries = unpacked(row["query_ids"], row["query_data"], row["query_width"])
    queries, vectors = same_width(queries, vectors)
    parts = [part.T for part in np.array_split(vectors, LISTS, axis=1)]
    for start in range(0, len(asked), QUERIES_SCORED_AT_ONCE):
        some = slice(start, start + QUERIES_SCORED_AT_ONCE)
        yield asked[some], names, np.stack([a @ b for a, b in zip(np.array_split(queries[some], LISTS, axis=1), parts, strict=True)])


def _local_lists(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, total) of the k best entries of each list in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for asked, names, scores in _partial_scores(row):
                # One more than k, since a query's own row is no candidate.
                most = min(k + 1, len(names))
                best = np.concatenate(np.argpartition(-scores, most - 1, axis=2)[:, :, :most], axis=1)
                totals = np.take_along_axis(scores.sum(axis=0), best, axis=1)
                columns = [np.repeat(asked, best.shape[1]), names[best].ravel(), totals.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "total"])

    return pairs.mapInArrow(run, "query_id bigint, vec_id bigint, total double").where("query_id <> vec_id").distinct()


def _sufficient_entries(pairs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """(query_id, vec_id) of all candidates whose total reaches the query's cutoff."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known = {found["query_id"]: found["cutoff"] for found in row["cutoffs"]}
            for asked, names, scores in _partial_scores(row):
                cutoff = np.array([known.get(query, -np.inf) for query in asked.tolist()])
                floors = scores.min(axis=2)
                share = (cutoff - floors.sum(axis=0)) / LISTS
                reached = (scores - floors[:, :, None] >= (share - 1)[None, :, None]).any(axis=0)
                a, b = np.nonzero(reached & (asked[:, None] != names[None, :]))
                enough = scores[:, a, b].sum(axis=0) >= cutoff[a]
                yield pa.RecordBatch.from_arrays([pa.array(asked[a[enough]]), pa.array(names[b[enough]])], ["query_id", "vec_id"])

    # Each block of queries carries the cutoffs of its own queries.
    listed = pairs.select("query_ids").distinct().mapInArrow(_listed, "query_ids binary, query_id bigint").join(cutoffs, "query_id")
    grouped = listed.groupBy("query_ids").agg(F.collect_list(F.struct("query_id", "cutoff")).alias("cutoffs"))
    with_cutoffs = pairs.join(written(grouped, "block-cutoffs"), "query_ids", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.array().cast("array<struct<query_id: bigint, cutoff: double>>"))
    )
    return with_cutoffs.mapInArrow(run, "query_id bigint, vec_id bigint")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0).to_pylist():
            names = np.frombuffer(packed, dtype="<i8")
            yield pa.RecordBatch.from_arrays([pa.array([packed] * len(names), pa.binary()), pa.array(names)], ["query_ids", "query_id"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query among all other rows.

    Components are whole numbers (see ``quantized``). Ties go to the smaller id. Vectors that are null
    or hold a null or non-finite component take no part, nor do rows without an id; shorter vectors
    count as ending in zeros. Rows with the query's own id are not its candidates. Fewer than k
    candidates are all returned. Scores must fit 64-bit integers.
    """
    vector = F.col(vector_col)
    clean = search_rows(vectors, usable(vector), quantized(vector), is_query, id_col)
    queries = clean.where("asked").select("id", "vector")
    pairs = block_pairs(queries, clean.select("id", "vector"), copies=k + 1)

    # Phase one: the k-th best total among the local lists is certainly reached by the k best overall.
    ranked = _local_lists(pairs, k).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("total"))))
    # Double precision may round very large sums; the allowance keeps the cutoff safe.
    safe = F.col("total") - F.abs("total") * ROUNDING
    cutoffs = written(ranked.where(F.col("rank") == k).select("query_id", safe.alias("cutoff")), "cutoffs")

    # Phase two: what reaches the cutoff. A query with fewer than k candidates has none and keeps all.
    open_pairs = written(_sufficient_entries(pairs, cutoffs), "sufficient-entries")

    # Phase three: exact totals of what is left.
    named = clean.select("id", "vector")
    resolved = open_pairs.join(named.toDF("vec_id", "vector"), "vec_id").join(queries.toDF("query_id", "query"), "query_id")
    product = F.aggregate(
        F.zip_with("query", "vector", lambda a, b: F.coalesce(a * b, F.lit(0).cast("long"))), F.lit(0).cast("long"), lambda total, x: total + x
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = resolved.select("query_id", "vec_id", product.alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
