"""Fleet profiling: counts, exact and approximate quantiles, histograms and correlations.

Exact quantiles are computed from a (group, value) -> count table with running counts. The distinct
values of a group are cut into ordered ranges of about equal size, so no task holds all of them
(unlike ``percentile``, which buffers every value of a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import safe_corr
from fleetspark.session import new_work_dir

RANGES = 64


def melt(df: DataFrame, ids: list[str], columns: list[str], name: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long, one row per id and column; null readings are kept."""
    if not columns:
        return df.select(*ids, F.lit(None).cast("string").alias(name),
                         F.lit(None).cast("double").alias(value)).filter(F.lit(False))
    return df.unpivot(ids, columns, name, value)


def inline_structs(df: DataFrame, head: list, structs: list, fields: dict[str, str]) -> DataFrame:
    """``select(*head, inline(array(*structs)))``; with no structs an empty table of the same shape."""
    if structs:
        return df.select(*head, F.inline(F.array(*structs)))
    return df.select(*head, *[F.lit(None).cast(t).alias(n) for n, t in fields.items()]).filter(F.lit(False))


def value_counts(long: DataFrame, groups: list[str], value: str = "value", ranges: int = RANGES) -> DataFrame:
    """Distinct non-null values per group with their multiplicity and running position.

    ``_before`` is the number of values strictly smaller within the group, ``_n`` the group size.
    Counts run within one range of values and start from the totals of the ranges below it.
    """
    counts = long.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))
    # Edges, totals and positions all start from these counts, so they are made once.
    path = new_work_dir(long.sparkSession, "value-counts")
    counts.write.parquet(path)
    counts = long.sparkSession.read.parquet(path)
    # Approximate edges are enough: they only decide how evenly the values are spread.
    shares = [i / ranges for i in range(1, ranges)]
    edges = counts.groupBy(*groups).agg(F.percentile_approx(value, shares).alias("_edges"))
    ranged = counts.join(F.broadcast(edges), groups).withColumn(
        "_range", F.size(F.filter("_edges", lambda edge: edge < F.col(value)))).drop("_edges")
    below = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(F.sum("_cnt").alias("_sum")).select(
        *groups, "_range", F.coalesce(F.sum("_sum").over(below), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias("_n"))
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(totals), [*groups, "_range"]).select(
        *groups,
        value,
        "_cnt",
        (F.col("_offset") + F.coalesce(F.sum("_cnt").over(within), F.lit(0))).alias("_before"),
        "_n",
    )


def _value_at(value: str, position) -> "F.Column":
    """Value whose 0-based sorted positions cover ``position``."""
    hit = (F.col("_before") <= position) & (position < F.col("_before") + F.col("_cnt"))
    return F.max(F.when(hit, F.col(value)))


def exact_quantiles(counted: DataFrame, groups: list[str], probs: dict[str, float],
                    value: str = "value") -> DataFrame:
    """Linear-interpolation quantiles at 0-based position (n - 1) p, as NumPy and pandas define them."""
    pos = {k: (F.col("_n") - 1) * F.lit(p) for k, p in probs.items()}
    aggs = [F.first("_n").alias("n")]
    with_pos = counted
    for k, expr in pos.items():
        with_pos = with_pos.withColumn(f"_p_{k}", expr).withColumn(f"_lo_{k}", F.floor(f"_p_{k}"))
    for k in probs:
        lo = F.col(f"_lo_{k}")
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [
            _value_at(value, lo).alias(f"_vlo_{k}"),
            _value_at(value, hi).alias(f"_vhi_{k}"),
            F.first(F.col(f"_p_{k}") - lo).alias(f"_fr_{k}"),
        ]
    agg = with_pos.groupBy(*groups).agg(*aggs)
    out = [*groups, F.col("n").cast("bigint").alias("n")]
    for k in probs:
        out.append(
            (F.col(f"_vlo_{k}") + F.col(f"_fr_{k}") * (F.col(f"_vhi_{k}") - F.col(f"_vlo_{k}"))).alias(k)
        )
    return agg.select(*out)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> dict[str, list[float]]:
    """Exact quantiles of many columns, as ``exact_quantiles`` defines them; columns without values are left out.

    A sketch gives narrow bounds around each quantile. Only the values within them are sorted, and the smaller ones
    are counted, so hardly any value is shuffled however many differ. Bounds that miss their quantile are widened.
    """
    sizes = df.agg(*[F.count(c).alias(c) for c in columns]).first() if columns else {}
    open_slots = [(c, p) for c in columns if sizes[c] for p in probs]
    found, width = {}, 3 / accuracy
    while open_slots:
        margins = {c: width + 2 / sizes[c] for c, _ in open_slots}
        shares = {c: [x for p in probs for x in (max(0.0, p - margin), min(1.0, p + margin))] for c, margin in margins.items()}
        sketch = df.agg(*[F.percentile_approx(c, shares[c], accuracy).alias(c) for c in shares]).first()
        bounds = [(c, *sketch[c][2 * probs.index(p):][:2]) for c, p in open_slots]
        below = df.agg(*[F.count_if(F.col(c) < low).alias(f"n{i}") for i, (c, low, _) in enumerate(bounds)]).first()
        inside = [F.when(F.col(c).between(low, high), F.struct(F.lit(i).alias("slot"), F.col(c).alias("value"))) for i, (c, low, high) in enumerate(bounds)]
        counts = df.select(F.explode(F.array_compact(F.array(*inside))).alias("x")).groupBy("x.slot", "x.value").agg(F.count("*").alias("_cnt"))
        running = F.sum("_cnt").over(Window.partitionBy("slot").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
        start = F.get(F.array(*[F.lit(n) for n in below]), F.col("slot"))
        placed = counts.select("slot", "value", "_cnt", (start + running - F.col("_cnt")).alias("_before"))
        positions = [(sizes[c] - 1) * p for c, p in open_slots]
        lower = F.get(F.array(*[F.lit(int(position)) for position in positions]), F.col("slot"))
        upper = F.get(F.array(*[F.lit(min(int(position) + 1, sizes[c] - 1)) for position, (c, _) in zip(positions, open_slots, strict=True)]), F.col("slot"))
        ends = {row.slot: row for row in placed.groupBy("slot").agg(_value_at("value", lower).alias("low"), _value_at("value", upper).alias("high")).collect()}
        for i, slot in enumerate(open_slots):
            if i in ends and ends[i].low is not None and ends[i].high is not None:
                found[slot] = ends[i].low + (positions[i] - int(positions[i])) * (ends[i].high - ends[i].low)
        open_slots, width = [slot for slot in open_slots if slot not in found], 4 * width
    return {c: [found[c, p] for p in probs] for c in columns if sizes[c]}


def box_stats(long: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group."""
    counted = value_counts(long, groups, value)
    q = exact_quantiles(counted, groups, {"q1": 0.25, "median": 0.5, "q3": 0.75}, value)
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lf", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_uf", F.col("q3") + 1.5 * F.col("_iqr"))
    fences = q.select(*groups, "_lf", "_uf")
    tails = counted.join(F.broadcast(fences), groups).groupBy(*groups).agg(
        F.min(F.when(F.col(value) >= F.col("_lf"), F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= F.col("_uf"), F.col(value))).alias("upper_whisker"),
        F.sum(F.when((F.col(value) < F.col("_lf")) | (F.col(value) > F.col("_uf")), F.col("_cnt"))
              .otherwise(0)).cast("bigint").alias("outliers"),
    )
    return q.join(tails, groups).select(*groups, "n", "q1", "median", "q3", "lower_whisker",
                                        "upper_whisker", "outliers")


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum; the last bin is closed.

    Edge k is lo + k (hi - lo) / bins in double arithmetic; a constant column widens to
    [lo - 0.5, hi + 0.5]. The bounds are one row, joined to every row by a broadcast.
    """
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )

    def edge(k):
        return F.col("_lo") + (k * (F.col("_hi") - F.col("_lo"))) / F.lit(float(bins))

    guess = F.floor((x - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int")
    adj = (
        F.when(x < edge(F.col("_b0").cast("double")), F.col("_b0") - 1)
        .when(x >= edge((F.col("_b0") + 1).cast("double")), F.col("_b0") + 1)
        .otherwise(F.col("_b0"))
    )
    binned = (
        df.filter(F.col(column).isNotNull())
        .select(x.alias(column))
        .crossJoin(F.broadcast(bounds))
        .withColumn("_b0", guess)
        .withColumn("bin", F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1)))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        grid.join(binned, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin").cast("double")).alias("lower"),
            edge((F.col("bin") + 1).cast("double")).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def correlation_pairs(df: DataFrame, variables: list[str], complete: bool = False) -> DataFrame:
    """Pearson correlation of every ordered pair; null when a side is constant or under two rows.

    With ``complete=True`` (no variable has a missing value, as for kept sensors and the label)
    the k x k matrix comes from one distributed Gramian aggregate (``Correlation.corr``); only that
    small matrix reaches the driver. Otherwise each pair uses the rows where both are present.
    """
    spark = df.sparkSession
    data = df.select(*[F.col(v).cast("double").alias(v) for v in variables])
    if complete:
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.stat import Correlation

        vec = VectorAssembler(inputCols=variables, outputCol="_v", handleInvalid="error").transform(data)
        ends = data.agg(F.count(F.lit(1)).alias("n_"), *[(F.min(v) == F.max(v)).alias(v) for v in variables]).first()
        # A constant variable correlates with nothing, itself included.
        constant = {v for v in variables if ends[v]}
        if ends["n_"] < 2:
            rows = [(a, b, None) for a in variables for b in variables]
        else:
            m = Correlation.corr(vec.select("_v"), "_v", "pearson").head()[0].toArray()
            rows = [
                (a, b, None if a in constant or b in constant or m[i, j] != m[i, j] else float(max(-1.0, min(1.0, m[i, j]))))
                for i, a in enumerate(variables) for j, b in enumerate(variables)
            ]
        return spark.createDataFrame(rows, "col_a string, col_b string, corr double")
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    wide = data.agg(*[safe_corr(a, b).alias(f"_c_{k}") for k, (a, b) in enumerate(pairs)])
    structs = []
    for k, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_c_{k}").alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_c_{k}").alias("corr")))
    return wide.select(F.inline(F.array(*structs)))


def sensor_order(col: str = "sensor") -> "F.Column":
    """Numeric order of a sensor name such as 's11'."""
    return F.substring(F.col(col), 2, 10).cast("int")


def kept_long(clean_labelled: DataFrame, kept: list[str], extra: list[str] = ()) -> DataFrame:
    """Long table (unit_id, cycle, *extra, variable, value) over kept sensors."""
    return melt(clean_labelled.select(S.UNIT, S.CYCLE, *extra, *kept), [S.UNIT, S.CYCLE, *extra], kept)
