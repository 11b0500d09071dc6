"""Blocks of vectors, for searches that hold a set of queries against all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import written

CANDIDATES_AT_ONCE = 16_384
QUERIES_AT_ONCE = 1_024
BLOCK = "ids binary, data binary, width int"


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    # NaN is the largest number in comparisons, so this leaves it out too.
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def search_rows(vectors: DataFrame, keep: Column, vector: Column, is_query: Column, id_col: str) -> DataFrame:
    """(id, vector, asked) of the rows that take part. Repeated rows of one id count once."""
    rows = vectors.where(keep & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asked"))
    return written(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")), "search-vectors")


def _block(ids: np.ndarray, rows: list[np.ndarray], copies: int) -> dict:
    width = max(map(len, rows), default=0)
    data = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        data[i, : len(row)] = row
    order = np.argsort(ids, kind="stable")
    if copies and len(rows) > copies:
        # Of equal vectors only those with the smallest ids can rank, so a block keeps no more.
        _, same = np.unique(data[order], axis=0, return_inverse=True)
        same = same.ravel()
        by_group = np.argsort(same, kind="stable")
        begins = np.r_[0, np.flatnonzero(np.diff(same[by_group])) + 1]
        place = np.arange(len(same)) - np.repeat(begins, np.diff(np.r_[begins, len(same)]))
        order = order[np.sort(by_group[place < copies])]
    return {"ids": ids[order].astype("<i8").tobytes(), "data": data[order].astype("<f8").tobytes(), "width": width}


def blocks(vectors: DataFrame, rows: int, copies: int = 0) -> DataFrame:
    """``vectors(id, vector)`` in blocks of up to ``rows``; shorter vectors count as ending in zeros.

    With ``copies``, a block keeps that many of its equal vectors, those with the smallest ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        data: list[np.ndarray] = []
        schema = pa.schema([("ids", pa.binary()), ("data", pa.binary()), ("width", pa.int32())])
        for batch in batches:
            values = batch.column(1)
            flat, ends = values.flatten().to_numpy(zero_copy_only=False), values.offsets.to_numpy()
            ends = ends - ends[0]
            for i, name in enumerate(batch.column(0).to_pylist()):
                ids.append(name)
                data.append(flat[ends[i] : ends[i + 1]])
                if len(ids) == rows:
                    yield pa.RecordBatch.from_pylist([_block(np.array(ids), data, copies)], schema)
                    ids, data = [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_block(np.array(ids), data, copies)], schema)

    return vectors.select("id", F.col("vector").cast("array<double>")).mapInArrow(run, BLOCK)


def unpacked(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, dtype="<i8")
    return names, np.frombuffer(data, dtype="<f8").reshape(len(names), width)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def block_pairs(queries: DataFrame, candidates: DataFrame, copies: int) -> DataFrame:
    """Every block of the stated queries beside every block of candidates, one pair per row.

    The blocks are few and large, so the pairs number far below the pairs of vectors.
    """
    count = queries.count()
    dealt = queries.repartition(max(1, -(-count // QUERIES_AT_ONCE)), "id")
    asked = written(blocks(dealt, QUERIES_AT_ONCE), "query-blocks").toDF("query_ids", "query_data", "query_width")
    return written(blocks(candidates, CANDIDATES_AT_ONCE, copies), "candidate-blocks").crossJoin(asked)
