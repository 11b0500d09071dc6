"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint in which each bit is the majority vote of its word shingles.
Fingerprints within a few differing bits are found exactly with pigeonhole blocks: the bits are cut
into more blocks than bits may differ, so two close fingerprints agree on some choice of whole
blocks. Joining on every such choice finds all close pairs, whose distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import slices, written
from fleetspark.llm.components import connected_components

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 65536


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a whole text as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased, and words are separated by ASCII white space. A text shorter than
    a shingle is one shingle. Repeated shingles vote repeatedly.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words)))
    starts = [0, *ends]
    shingles = len(words) - size + 1
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, shingles, SHINGLES_AT_ONCE):
        last = min(shingles, first + SHINGLES_AT_ONCE)
        hashes = b"".join(
            [digest(joined[a : b - 1]) for a, b in zip(starts[first:last], ends[first + size - 1 : last + size - 1], strict=True)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, content, fingerprint) for every row of ``docs``; content is a hash of the text, and a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle_words) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["id", "content", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, content bigint, fingerprint bigint")


def block_masks(max_distance: int, rows: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` bits agree under at least one.

    With ``max_distance + keep`` blocks, close fingerprints agree on at least ``keep`` whole blocks.
    ``keep`` is the smallest number whose masks cover enough bits to tell ``rows`` fingerprints
    apart, so that the rows meeting under one mask stay few however many there are.
    """
    keep = 2
    while BITS * keep // (max_distance + keep) < min(rows, 1 << 36).bit_length() and keep < 5:
        keep += 1
    blocks = max_distance + keep
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = (sum(chosen) for chosen in combinations(masks, keep))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in signed]


def close_pairs(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints at most ``max_distance`` bits apart."""
    masks = block_masks(max_distance, distinct.count())
    keyed = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("choice", "bits")
    )
    left, right = (keyed.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, ["choice", "bits"]).where(close).select("a", "b").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, content, fingerprint, component_id, root) for every row; ``root`` tells groups apart even if they share their smallest id."""
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    roots = written(connected_components(close_pairs(classes.select("fingerprint"), max_distance)), "fingerprint-roots")
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = written(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"), "fingerprint-members")
    return prints.join(members, "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_distance`` bits
    apart, the row's own included. Equal texts share a fingerprint and enter the search once, so
    large groups of copies cost no pairs. Texts without words have fingerprint zero and are linked
    like any other. A null id takes no part in choosing the smallest; an empty table gives an
    empty result.
    """
    found = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Different texts under one id each stand for their own group; repeated rows of one id and text are reduced
    to one. Rows without an id stay, as nothing can name them.
    """
    first = _grouped(docs, id_col, text_col, shingle_words, max_distance).where(F.col("id") == F.col("component_id"))
    kept = first.groupBy("root").agg(F.min(F.struct("id", "content")).alias("first")).select(F.col("first.id").alias(id_col), F.col("first.content").alias("content_"))
    named = docs.withColumn("content_", F.xxhash64(text_col)).join(written(kept, "kept-ids"), [id_col, "content_"], "left_semi")
    return named.dropDuplicates([id_col, "content_"]).drop("content_").unionByName(docs.where(F.col(id_col).isNull()))
