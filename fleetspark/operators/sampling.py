"""Reproducible, partition-independent splits, folds and samples from keyed MD5 hashes.

Exact ranks by hash are computed without a global sort: rows are grouped by the first hex digits
of their hash (at most 16**4 buckets per stratum, so the bucket table has a fixed upper size and
is safe to broadcast), bucket counts are prefix-summed, and each row's rank is its bucket's
offset plus its position inside the bucket, which a bounded window computes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import keyed_hash

PREFIX_DIGITS = 4  # 65,536 buckets per stratum


def row_hash(seed: int = S.DEFAULT_SEED, salt: str | None = None) -> Column:
    """md5 of 'seed:unit_id:cycle' (or 'salt:seed:unit_id:cycle')."""
    parts = ([F.lit(salt)] if salt else []) + [F.lit(seed), F.col(S.UNIT), F.col(S.CYCLE)]
    return keyed_hash(*parts)


def hash_rank(df: DataFrame, h: str, strata: list[str], ties: list[str], out: str = "_rank") -> DataFrame:
    """1-based rank of each row by (h, *ties) within its stratum, exact and without a global sort."""
    bucket = F.substring(F.col(h), 1, PREFIX_DIGITS)
    keyed = df.withColumn("_hb", bucket)
    counts = keyed.groupBy(*strata, "_hb").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy(*strata).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_hb", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*strata, "_hb").orderBy(h, *ties)
    return (
        keyed.join(F.broadcast(offsets), [*strata, "_hb"])
        .withColumn(out, F.col("_off") + F.row_number().over(inside))
        .drop("_hb", "_off")
    )


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` among classes in proportion to ``counts``; leftovers by largest remainder.

    Remainder ties go to the smaller class value.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, test_size: float = 0.3, seed: int = S.DEFAULT_SEED,
                     label: str = "failure") -> DataFrame:
    """Adds ``h``, ``class_rank`` and ``split``: the lowest-hash rows of each class are the test set.

    The test set has ceil(test_size n) rows shared among classes by largest remainder, so both
    parts keep the class shares. Only the two class counts reach the driver.
    """
    counts = {int(r[0]): int(r[1]) for r in rows.groupBy(label).count().collect() if r[0] is not None}
    n = sum(counts.values())
    t = math.ceil(test_size * n)
    quota = largest_remainder(t, counts)
    quota_col = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))]) if quota else None
    ranked = hash_rank(rows.withColumn("h", row_hash(seed)), "h", [label], [S.UNIT, S.CYCLE], "class_rank")
    take = quota_col[F.col(label)] if quota_col is not None else F.lit(0)
    return ranked.withColumn("_quota", take).withColumn(
        "split", F.when(F.col("class_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))
    ).withColumn("train_rank", F.col("class_rank") - F.col("_quota")).drop("_quota")


def mark_split(rows: DataFrame, keys: DataFrame, test_size: float = 0.3, seed: int = S.DEFAULT_SEED, label: str = "failure") -> DataFrame:
    """``rows`` with the side that ``stratified_split`` gives them, without moving any row.

    ``keys`` has the unit, cycle and label of all rows. Each class needs only its last test row: a row with a
    hash up to that one's is a test row.
    """
    keys = keys.select(S.UNIT, S.CYCLE, label)
    counts = {int(r[0]): int(r[1]) for r in keys.groupBy(label).count().collect()}
    quota = largest_remainder(math.ceil(test_size * sum(counts.values())), counts)
    hashed = keys.withColumn("h", row_hash(seed)).withColumn("_hb", F.substring("h", 1, PREFIX_DIGITS))
    up_to = F.sum("n").over(Window.partitionBy(label).orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0))
    buckets = hashed.groupBy(label, "_hb").agg(F.count("*").alias("n")).withColumn("_to", up_to)
    wanted = F.lit(False)
    for c, q in quota.items():
        wanted |= (F.col(label) == c) & (F.col("_to") - F.col("n") < q) & (F.col("_to") >= q)
    test, row = F.lit(False), F.struct(row_hash(seed).alias("h"), F.col(S.UNIT), F.col(S.CYCLE))
    for bucket in buckets.where(wanted).collect():
        place = quota[bucket[label]] - (bucket["_to"] - bucket["n"])
        inside = hashed.where((F.col(label) == bucket[label]) & (F.col("_hb") == bucket["_hb"]))
        last = inside.orderBy("h", S.UNIT, S.CYCLE).select("h", S.UNIT, S.CYCLE).limit(place).tail(1)[0]
        end = F.struct(F.lit(last["h"]).alias("h"), F.lit(last[S.UNIT]).cast(keys.schema[S.UNIT].dataType).alias(S.UNIT),
                       F.lit(last[S.CYCLE]).cast(keys.schema[S.CYCLE].dataType).alias(S.CYCLE))
        test |= (F.col(label) == bucket[label]) & (row <= end)
    return rows.withColumn("split", F.when(test, "test").otherwise("train"))


def folds(split: DataFrame, k: int = 3) -> DataFrame:
    """Training rows with a stratified fold number: (rank among the class's training rows - 1) mod k."""
    return split.filter(F.col("split") == "train").withColumn(
        "fold", ((F.col("train_rank") - 1) % F.lit(k)).cast("int"))


def holdout(split: DataFrame, fraction: float = 0.2, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Training rows tagged 'fit' or 'validation': the last fraction by a differently salted hash."""
    train = split.filter(F.col("split") == "train").withColumn("hv", row_hash(seed, salt="val"))
    n = train.count()
    keep = math.floor((1 - fraction) * n)
    ranked = hash_rank(train, "hv", [], [S.UNIT, S.CYCLE], "_vr")
    return ranked.withColumn(
        "role", F.when(F.col("_vr") <= F.lit(keep), F.lit("fit")).otherwise(F.lit("validation"))).drop("_vr")


def unit_split(rows: DataFrame, test_size: float = 0.3, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Whole units to one side: the ceil(test_size units) units with the smallest unit hash are test."""
    units = rows.select(S.UNIT).distinct().withColumn("hu", keyed_hash(F.lit(seed), F.col(S.UNIT)))
    n_units = units.count()
    t = math.ceil(test_size * n_units)
    ranked = hash_rank(units, "hu", [], [S.UNIT], "_ur")
    sides = ranked.select(S.UNIT, F.when(F.col("_ur") <= F.lit(t), F.lit("test")).otherwise(F.lit("train")).alias(
        "split"))
    return rows.join(sides, S.UNIT)
