"""How far the word use of text sources diverges, per language and exactly.

Terms get a whole-number share per source, smoothed so that absent terms have one too, and two sources
differ by the sum over all terms of (p - q)^2 / q. Each task merges the sorted term counts of two
sources within one block of terms: shared terms are found by binary search, and both directions
are priced at once. Terms that neither source has all cost the same, so they are only counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import written

PARTS = 1000  # shares are billionths, found in three steps of a thousand so that 64 bits suffice
STEPS = 3
TERMS_PER_BLOCK = 8192
COUNTED_AT_ONCE = 200_000

# ASCII letters in lower case and every byte of other characters stay; all else separates terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def counted_terms(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """(lang, source, term, count, docs): occurrences of each term, and documents that hold it."""

    def flushed(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in found.items():
            if counts:
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(list(counts.values()), pa.int64()), pa.array([docs[term] for term in counts], pa.int64())],
                    ["lang", "source", "term", "count", "docs"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group, text in zip(groups, batch.column(2).cast(pa.binary()), strict=True):
                terms = text.as_py().translate(TERM_BYTES).split()
                counts, docs = found.setdefault(group, (Counter(), Counter()))
                held -= len(counts)
                counts.update(terms)
                docs.update(set(terms))
                held += len(counts)
                if held > COUNTED_AT_ONCE:
                    yield from flushed(found)
                    found, held = {}, 0
        yield from flushed(found)

    columns = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    partial = docs.select(*columns).mapInArrow(run, "lang string, source string, term string, count bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share_column(count: Column, total: Column) -> Column:
    """1 + floor(10^9 (count + 1) / total), exact while ``total`` is below 9e15."""
    rest, share = count + 1, F.lit(0).cast("bigint")
    for _ in range(STEPS):
        share = share * PARTS + F.call_function("div", rest * PARTS, total)
        rest = (rest * PARTS) % total
    return share + 1


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``share_column`` for an array."""
    rest, share = counts + 1, np.zeros(len(counts), dtype=np.int64)
    for _ in range(STEPS):
        share = share * PARTS + rest * PARTS // total
        rest = rest * PARTS % total
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of shares ``p`` from shares ``q``."""
    return (p - q) * (p - q) // q


def merged(terms: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], size: int) -> tuple[int, int]:
    """Divergence of the first source from the second and back, over a block of ``size`` terms.

    ``terms`` are the sorted numbers of the terms that each source has, ``counts`` their occurrences.
    """
    (a, b), (p, q) = terms, (shares(counts[side], totals[side]) for side in (0, 1))
    absent_p, absent_q = (shares(np.zeros(1, dtype=np.int64), total) for total in totals)
    # The shorter list is looked up in the longer one.
    if len(a) <= len(b):
        place = np.searchsorted(b, a)
        in_a = np.flatnonzero(b[np.minimum(place, len(b) - 1)] == a) if len(b) else place
        in_b = place[in_a]
    else:
        place = np.searchsorted(a, b)
        in_b = np.flatnonzero(a[np.minimum(place, len(a) - 1)] == b)
        in_a = place[in_b]
    only_p, only_q = np.delete(p, in_a), np.delete(q, in_b)
    both = (p[in_a], q[in_b])
    absent = size - len(a) - len(b) + len(in_a)
    forth = gap(*both).sum() + gap(only_p, absent_q).sum() + gap(absent_p, only_q).sum() + absent * gap(absent_p, absent_q)[0]
    back = gap(*both[::-1]).sum() + gap(absent_q, only_p).sum() + gap(only_q, absent_p).sum() + absent * gap(absent_q, absent_p)[0]
    return int(forth), int(back)


def pair_values(blocks: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of a language's sources.

    ``blocks`` holds (lang, block, size, source, total, entries) with a row for each source and block of terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = {name: batch.column(name) for name in ("entries_a", "entries_b")}
            forth, back = [], []
            for i, (total_a, total_b, size) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("total_a", "total_b", "size")), strict=True)):
                sides = [lists[name][i].values for name in ("entries_a", "entries_b")]
                terms = tuple(side.field("term").to_numpy() for side in sides)
                counts = tuple(side.field("count").to_numpy() for side in sides)
                one, other = merged(terms, counts, (total_a, total_b), size)
                forth.append(one)
                back.append(other)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("source_a"), batch.column("source_b"), pa.array(forth, pa.int64()), pa.array(back, pa.int64())],
                ["lang", "source_a", "source_b", "forth", "back"],
            )

    a, b = (
        blocks.select("lang", "block", *[F.col(name).alias(f"{name}_{side}") for name in ("source", "total", "entries")], *(["size"] if side == "a" else []))
        for side in ("a", "b")
    )
    pairs = a.join(b, ["lang", "block"]).where(F.col("source_a") < F.col("source_b")).drop("block")
    priced = pairs.mapInArrow(run, "lang string, source_a string, source_b string, forth bigint, back bigint")
    summed = priced.groupBy("lang", "source_a", "source_b").agg(F.sum("forth").alias("forth"), F.sum("back").alias("back"))
    ways = F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("forth").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("back").alias("value")),
    )
    return summed.select("lang", F.inline(ways))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 3, top_terms: int = 200
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart from the others of its language.

    Part ``pair`` has one row for every other source, ranked by how far this source's term shares lie from
    its. Part ``term`` has the ``top_terms`` terms that the source uses most beyond their share in the
    whole language. Terms are runs of letters (every non-ASCII character counts as one), ASCII letters in lower
    case; a language keeps those in at least ``min_docs`` of its documents.

    Null texts, languages and sources count as empty ones. A source without terms still has its pairs, with
    value 0 if the language keeps no term. Repeated rows are documents of their own. Ties go to the smaller item.
    """
    counted = written(counted_terms(docs, lang_col, source_col, text_col), "term-counts")
    groups = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in ((lang_col, "lang"), (source_col, "source"))]).distinct()
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all_count")).where(F.col("docs") >= min_docs)
    # Numbers of rows in a written table are unique and stay the same when it is read again.
    terms = written(kept.select("lang", "term", "all_count", F.monotonically_increasing_id().alias("number")), "kept-terms")
    terms = terms.withColumn("block", F.floor(F.col("number") / TERMS_PER_BLOCK))
    entries = written(counted.join(terms, ["lang", "term"]).select("lang", "source", "term", "count", "all_count", "number", "block"), "kept-counts")

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_count").alias("all_total"))
    own = entries.groupBy("lang", "source").agg(F.sum("count").alias("own"))
    totals = groups.join(langs, "lang", "left").join(own, ["lang", "source"], "left").select(
        "lang", "source", (F.coalesce("own", F.lit(0)) + F.col("kept")).alias("total"), (F.col("all_total") + F.col("kept")).alias("all_total")
    )
    totals = written(totals, "source-totals")

    sizes = terms.groupBy("lang", "block").agg(F.count("*").alias("size"))
    places = totals.join(sizes, "lang").select("lang", "source", "total", "block", "size")
    lists = entries.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct(F.col("number").alias("term"), "count"))).alias("entries"))
    nothing = F.array().cast("array<struct<term:bigint,count:bigint>>")
    blocks = places.join(lists, ["lang", "source", "block"], "left").withColumn("entries", F.coalesce("entries", nothing))
    pairs = pair_values(written(blocks, "term-blocks"))
    without_terms = totals.where(F.col("total").isNull()).select("lang", "source")
    zero = without_terms.join(without_terms.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item")).withColumn("value", F.lit(0).cast("bigint"))

    p, q = share_column(F.col("count"), F.col("total")), share_column(F.col("all_count"), F.col("all_total"))
    priced = entries.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    telling = priced.select("lang", "source", "item", F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs.unionByName(zero), telling)]
    result = ranked[0].withColumn("part", F.lit("pair")).unionByName(ranked[1].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
    return result.select("lang", "source", "part", "item", "value", "rank")
