"""Mixing overlapping sources to target weights.

Documents are summed by membership pattern, the set of sources they belong to. Tokens then flow from
patterns to sources: a pattern first offers its size once, and a second and third use of the same
documents only where single use cannot fill the quotas. Since a repetition costs the same wherever it
goes, the cheapest flow comes from filling the network one repetition level after another. Each
pattern's flow is then drawn from its documents in a seeded random order.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BUCKETS = 4096
# Documents tried one by one where the rest of a pattern runs out.
TRIED = 2000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.char_length(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]+", "")).cast("long")


def capped_shares(sizes: dict[Hashable, float], weights: dict[Hashable, float], total: float, most: float = MOST_REPEATS) -> dict[Hashable, float]:
    """Share ``total`` by weight, no key getting over ``most`` times its size; the excess is shared anew."""
    shares: dict[Hashable, float] = {}
    open_weight, rest = sum(weights[key] for key in sizes), total
    # Keys reach their cap in the order of size by weight.
    for key in sorted(sizes, key=lambda k: sizes[k] / weights[k]):
        shares[key] = min(most * sizes[key], rest * weights[key] / open_weight)
        rest -= shares[key]
        open_weight -= weights[key]
    return shares


def cheapest_flow(
    supply: dict[Hashable, int], edges: dict[Hashable, Iterable[Hashable]], quota: dict[Hashable, int], most: int = MOST_REPEATS
) -> dict[tuple[Hashable, Hashable], int]:
    """Flow from patterns to their sources that fills the quotas as far as possible with the least repetition."""
    flow: dict[tuple[Hashable, Hashable], int] = defaultdict(int)
    members: dict[Hashable, list[Hashable]] = defaultdict(list)
    for pattern, sources in edges.items():
        for source in sources:
            members[source].append(pattern)
    sent, need = dict.fromkeys(supply, 0), dict(quota)
    for level in range(1, most + 1):
        for pattern in supply:
            while sent[pattern] < level * supply[pattern]:
                # Shortest way to a source with an open quota, passing on what other patterns sent.
                came: dict[tuple[str, Hashable], tuple[str, Hashable] | None] = {("pattern", pattern): None}
                queue, end = deque(came), None
                while queue and end is None:
                    side, node = here = queue.popleft()
                    if side == "pattern":
                        following = [("source", source) for source in edges[node]]
                    elif need[node] > 0:
                        end = here
                        continue
                    else:
                        following = [("pattern", other) for other in members[node] if flow[other, node] > 0]
                    for step in following:
                        if step not in came:
                            came[step] = here
                            queue.append(step)
                if end is None:
                    break
                way = [end]
                while came[way[-1]] is not None:
                    way.append(came[way[-1]])
                way.reverse()
                back = [flow[after[1], node[1]] for node, after in zip(way, way[1:], strict=False) if node[0] == "source"]
                amount = min([level * supply[pattern] - sent[pattern], need[end[1]], *back])
                for node, after in zip(way, way[1:], strict=False):
                    if node[0] == "pattern":
                        flow[node[1], after[1]] += amount
                    else:
                        flow[after[1], node[1]] -= amount
                sent[pattern] += amount
                need[end[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def _take_fitting(rows: pa.Table) -> pa.Table:
    """Mark as taken, in drawing order, every row that fits what the rows before it left ``open``."""
    rows = rows.sort_by([("draw", "ascending"), ("row", "ascending")])
    left, extra = rows["open"][0].as_py(), []
    for size in rows["size"].to_pylist():
        extra.append(int(size <= left))
        left -= size * extra[-1]
    return rows.set_column(rows.schema.get_field_index("extra"), "extra", pc.cast(pa.array(extra), pa.int64())).drop_columns(["open"])


def draw_rest(rows: DataFrame, rest: dict[str, int]) -> DataFrame:
    """``rows`` with ``extra`` 1 for documents, in drawing order, that fill the ``rest`` of their key until no other fits.

    Whole buckets are taken first; only where the rest runs out are documents tried one by one. Documents larger than what
    is still open are passed over, so a long one does not end the draw.
    """
    spark, names = rows.sparkSession, rows.columns
    fits = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    along, whole_key = Window.partitionBy("key").orderBy("bucket"), Window.partitionBy("key")
    gaps = {key: amount for key, amount in rest.items() if amount > 0}
    while gaps:
        gap_table = F.broadcast(spark.createDataFrame(list(gaps.items()), "key string, gap bigint"))
        buckets = rows.join(gap_table, "key").where(fits).groupBy("key", "gap", "bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        running = buckets.select("key", "gap", "bucket", F.sum("size").over(along).alias("sum"), F.sum("n").over(along).alias("seen"))
        whole = F.col("sum") <= F.col("gap")
        tried = F.col("seen") - F.coalesce(F.max(F.when(whole, F.col("seen"))).over(whole_key), F.lit(0))
        # One row per combination of sources.
        cuts = running.withColumn("tried", tried).groupBy("key", "gap").agg(
            F.coalesce(F.min(F.when(~whole, F.col("bucket"))), F.lit(BUCKETS)).alias("cut"),
            F.coalesce(F.min(F.when(~whole & (F.col("tried") >= TRIED), F.col("bucket"))), F.lit(BUCKETS)).alias("until"),
            (F.col("gap") - F.coalesce(F.max(F.when(whole, F.col("sum"))), F.lit(0))).alias("open"),
        )
        limits = cuts.collect()
        if not limits:
            break
        placed = rows.join(F.broadcast(spark.createDataFrame(limits, cuts.schema)), "key", "left")
        one_by_one = F.coalesce(fits & F.col("bucket").between(F.col("cut"), F.col("until")), F.lit(False))
        tries = placed.where(one_by_one).select(*names, "open").groupBy("key").applyInArrow(_take_fitting, rows.schema)
        taken = F.when(fits & (F.col("bucket") < F.col("cut")), F.lit(1)).otherwise(F.col("extra")).cast("long")
        rows = written(placed.where(~one_by_one).withColumn("extra", taken).select(*names).unionByName(tries), "mix-drawn")
        used = {row.key: row.used for row in rows.where("extra = 1").groupBy("key").agg(F.sum("size").alias("used")).collect()}
        gaps = {row.key: rest[row.key] - used.get(row.key, 0) for row in limits if rest[row.key] > used.get(row.key, 0)}
    return rows


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    id_col: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 17,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """(id, pattern, size, source_size, target, uses, taken) for every row of ``docs``.

    ``sources`` is the array of sources that a row belongs to; null is a source of its own. Sources in
    code-point order, null last, get the ``weights`` in turn. ``taken`` counts what the mix takes of
    the row, repetitions included: a whole multiple of its size, at most ``most`` times. For a row of
    several sources, source_size and target are the sums over them. The same rows give the same mix.
    Targets are planned on one number per membership pattern, so plans stay small at any size.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("id").cast("string"), F.col("size"))
    rows = written(
        docs.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(sources)).alias("pattern"), size.alias("size"))
        .withColumn("draw", order)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKETS.bit_length() + 1).cast("int"))
        .withColumn("key", F.to_json("pattern"))
        .withColumn("extra", F.lit(0).cast("long")),
        "mix-rows",
    )
    # One row per combination of sources, not per document.
    patterns = rows.groupBy("key").agg(F.first("pattern").alias("pattern"), F.sum("size").alias("size")).collect()
    supply = {tuple(row.pattern): row.size for row in patterns}
    keys = {tuple(row.pattern): row.key for row in patterns}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, amount in supply.items():
        for source in pattern:
            sizes[source] += amount
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    by_weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = capped_shares(sizes, by_weight, sum(supply.values()), most)
    flow = cheapest_flow(supply, {pattern: pattern for pattern in supply}, {name: round(targets[name]) for name in names}, most)
    taken: dict[tuple, int] = defaultdict(int)
    for (pattern, _), amount in flow.items():
        taken[pattern] += amount
    rest = {keys[pattern]: taken[pattern] % amount if amount else 0 for pattern, amount in supply.items()}
    plan = spark.createDataFrame(
        [
            (
                keys[pattern],
                sum(sizes[s] for s in pattern),
                float(sum(targets[s] for s in pattern)),
                taken[pattern] // amount if amount else 0,
                rest[keys[pattern]],
            )
            for pattern, amount in supply.items()
        ],
        "key string, source_size bigint, target double, repeats bigint, rest bigint",
    )
    # What is left after whole repetitions comes from documents in drawing order.
    chosen = draw_rest(rows, rest).join(F.broadcast(plan), "key")
    # One more document closes the gap that is left: the one whose size comes nearest to it.
    gaps = chosen.groupBy("key").agg((F.first("rest") - F.sum(F.col("extra") * F.col("size"))).alias("gap")).where("gap > 0")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (
        chosen.where("extra = 0")
        .join(F.broadcast(gaps), "key")
        .where(off < F.col("gap"))
        .groupBy("key")
        .agg(F.min_by("row", F.struct(off, "draw", "row")).alias("row"))
        .select("row", F.lit(1).cast("long").alias("last"))
    )
    uses = F.col("repeats") + F.col("extra") + F.coalesce("last", F.lit(0))
    return chosen.join(F.broadcast(closing), "row", "left").select(
        F.col("id").alias(id_col), "pattern", "size", "source_size", "target", uses.alias("uses"), (F.col("size") * uses).alias("taken")
    )


def mixed_documents(docs: DataFrame, sources: Column, size: Column, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them; unused and empty ones are left out.

    Rows that share an id are used as often as the one of them that the mix uses most.
    """
    uses = mix_sources(docs, sources, size, id_col, **options).where("taken > 0").groupBy(F.col(id_col).alias("mixed_")).agg(F.max("uses").alias("uses_"))
    used = docs.join(written(uses, "mix-uses"), F.col(id_col).eqNullSafe(F.col("mixed_")))
    return used.withColumn("uses_", F.explode(F.array_repeat(F.lit(0), F.col("uses_").cast("int")))).drop("mixed_", "uses_")
