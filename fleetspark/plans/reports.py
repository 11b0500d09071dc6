"""Fleet reports over clean telemetry: labels, KPIs, pruning, distributions, trends and ranges.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants restate each report in DuckDB SQL over the raw tables and serve as its test.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.functions import keyed_hash
from fleetspark.operators import profile as P
from fleetspark.operators.cleaning import pruning_report
from fleetspark.plans.fleet import Fleet, fleet
from fleetspark.plans.fleet_sql import with_fleet
from fleetspark.session import new_work_dir
from fleetspark.sources.telemetry import read_table


# ---------------------------------------------------------------- labels and pruning

def remaining_life_labels(spark: SparkSession, root: str, horizon: int = S.HORIZON) -> DataFrame:
    """Every clean cycle with remaining useful life, failure flag, status text and life fraction."""
    f = Fleet(spark, root, horizon=horizon)
    return f.labels.select(S.UNIT, S.CYCLE, F.col("max_cycle").cast("int"), "rul", "failure", "status",
                             "life_fraction")


REMAINING_LIFE_LABELS_SQL = with_fleet("""
SELECT unit_id, cycle, CAST(max_cycle AS INTEGER) AS max_cycle, rul, failure,
       CASE failure WHEN 1 THEN 'Imminent Failure (RUL <= 30)' ELSE 'Healthy (RUL > 30)' END AS status,
       cycle / max_cycle AS life_fraction
FROM labelled""")


def sensor_pruning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: missing readings, sample variance and the reason cleaning drops it."""
    return pruning_report(fleet(spark, root).clean)


SENSOR_PRUNING_REPORT_SQL = with_fleet("""
SELECT sensor, null_rows, variance,
       CASE WHEN null_rows > 0 THEN 'incomplete' WHEN variance < 1e-5 THEN 'low_variance' END AS reason,
       NOT (null_rows > 0 OR coalesce(variance < 1e-5, false)) AS kept
FROM pruning""")


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units, clean cycles, imminent-failure rows and the healthy-to-failing ratio."""
    lab = fleet(spark, root).labels
    agg = lab.agg(
        F.count_distinct(S.UNIT).alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("failure").cast("bigint").alias("failure_rows"),
    )
    return agg.select(
        "units", "rows", F.coalesce("failure_rows", F.lit(0)).cast("bigint").alias("failure_rows"),
        F.try_divide((F.col("rows") - F.col("failure_rows")).cast("double"), F.col("failure_rows")).alias(
            "imbalance_ratio"),
    )


FLEET_KPIS_SQL = with_fleet("""
SELECT count(DISTINCT unit_id) AS units, count(*) AS rows, CAST(coalesce(sum(failure), 0) AS BIGINT) AS failure_rows,
       CASE WHEN sum(failure) > 0 THEN (count(*) - sum(failure)) / sum(failure) END AS imbalance_ratio
FROM labelled""")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of healthy and imminent-failure cycles."""
    counts = fleet(spark, root).labels.groupBy("failure").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select("failure", "rows", (F.col("rows") / total).alias("share"))


CLASS_DISTRIBUTION_SQL = with_fleet("""
SELECT failure, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY failure""")


def recent_level_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Mean rolling level and noise per failure class and kept sensor."""
    f = fleet(spark, root)
    kept = f.kept
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in kept:
        aggs += [F.avg(S.roll_mean(s)).alias(f"m_{s}"), F.avg(S.roll_std(s)).alias(f"d_{s}")]
    wide = f.features.groupBy("failure").agg(*aggs)
    structs = [
        F.struct(F.lit(s).alias("sensor"), F.col(f"m_{s}").alias("mean_roll_mean"),
                 F.col(f"d_{s}").alias("mean_roll_std"))
        for s in kept
    ]
    return P.inline_structs(wide, ["failure", "rows"], structs, {
        "sensor": "string", "mean_roll_mean": "double", "mean_roll_std": "double"}).select(
        "failure", "sensor", "rows", "mean_roll_mean", "mean_roll_std")


RECENT_LEVEL_BY_STATUS_SQL = with_fleet("""
SELECT failure, sensor, count(*) AS rows, avg(roll_mean) AS mean_roll_mean, avg(roll_std) AS mean_roll_std
FROM feat_long GROUP BY failure, sensor""")


# ---------------------------------------------------------------- landing quality

def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: records, exact repeats, late arrivals, missing readings, units, time range.

    Exact repeats compare every column with null equal to null and NaN equal to NaN (Spark's
    grouping does both), so the raw table is read without NaN normalisation. One shuffle groups
    identical records; a second, partial aggregate rolls them up per file.
    """
    raw = read_table(spark, root, "engine_cycles")
    cols = raw.columns
    missing = sum(
        (F.col(s).isNull() | F.isnan(F.col(s))).cast("int") for s in S.SENSORS
    )
    late = (F.col("recorded_at").isNotNull()
            & ((F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(24 * 3600 * 1_000_000)))
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.sum(F.when(late, F.col("_copies")).otherwise(0)).cast("bigint").alias("late_records"),
        F.sum(missing * F.col("_copies")).cast("bigint").alias("missing_values"),
        F.count_distinct(S.UNIT).alias("units"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


_MISSING_SUM = " + ".join(f"CAST(({s} IS NULL OR isnan({s})) AS INTEGER)" for s in S.SENSORS)
LANDING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM engine_cycles GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
  CAST(sum(CASE WHEN recorded_at IS NOT NULL AND received_at - recorded_at > INTERVAL 24 HOUR THEN copies ELSE 0 END) AS BIGINT) AS late_records,
  CAST(sum(({_MISSING_SUM}) * copies) AS BIGINT) AS missing_values,
  count(DISTINCT unit_id) AS units, min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY source_file"""


# ---------------------------------------------------------------- feature ranges and baseline

def _feature_stats(features: DataFrame, names: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(names):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.avg(c).alias(f"av{i}")]
    wide = features.select(*[F.col(c).cast("double").alias(c) for c in names]).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value"), F.col(f"av{i}").alias("mean_value"))
        for i, c in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*structs)))


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean of every model feature over all feature rows."""
    f = fleet(spark, root)
    return _feature_stats(f.features, f.feature_names)


FEATURE_RANGES_SQL = with_fleet("""
SELECT feature, CAST(position AS INTEGER) AS position, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM feature_values GROUP BY feature, position""")


def baseline_row(spark: SparkSession, root: str) -> DataFrame:
    """The fleet-average feature row (all rows, training and test alike) for what-if scoring."""
    return feature_ranges(spark, root).select("feature", "position", "mean_value")


BASELINE_ROW_SQL = with_fleet("""
SELECT feature, CAST(position AS INTEGER) AS position, avg(value) AS mean_value
FROM feature_values GROUP BY feature, position""")


# ---------------------------------------------------------------- distributions

def rul_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Remaining useful life over all clean cycles in equal-width bins, empty bins included."""
    return P.equal_width_histogram(fleet(spark, root).labels, "rul", bins)


RUL_HISTOGRAM_SQL = with_fleet("""
, b AS (SELECT CASE WHEN min(rul) = max(rul) THEN min(rul) - 0.5 ELSE min(rul) END AS lo,
               CASE WHEN min(rul) = max(rul) THEN max(rul) + 0.5 ELSE max(rul) END AS hi FROM labelled),
g AS (SELECT CAST(k AS INTEGER) AS bin, lo + (k * (hi - lo)) / 50.0 AS lower, lo + ((k + 1) * (hi - lo)) / 50.0 AS upper, hi
      FROM b, range(50) t(k))
SELECT g.bin, g.lower, g.upper,
  (SELECT count(*) FROM labelled l WHERE l.rul >= g.lower AND (l.rul < g.upper OR (g.bin = 49 AND l.rul <= g.hi))) AS rows
FROM g""")


def sensor_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of every kept sensor per failure class, exact."""
    f = fleet(spark, root)
    long = P.kept_long(f.labelled, f.kept, ["failure"]).withColumnRenamed("variable", "sensor")
    return P.box_stats(long, ["sensor", "failure"]).select(
        "sensor", "failure", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


SENSOR_BOX_STATS_SQL = with_fleet("""
, q AS (SELECT sensor, failure, count(value) AS n, quantile_cont(value, 0.25) AS q1,
              quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
       FROM kept_long WHERE value IS NOT NULL GROUP BY sensor, failure)
SELECT q.sensor, q.failure, q.n, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN kept_long k ON k.sensor = q.sensor AND k.failure = q.failure AND k.value IS NOT NULL
GROUP BY q.sensor, q.failure, q.n, q1, median, q3""")


def median_shift(spark: SparkSession, root: str) -> DataFrame:
    """Healthy and failing medians per kept sensor, their gap and its rank; empty without both classes."""
    f = fleet(spark, root)
    long = P.kept_long(f.labelled, f.kept, ["failure"]).withColumnRenamed("variable", "sensor")
    med = P.exact_quantiles(P.value_counts(long, ["sensor", "failure"]), ["sensor", "failure"], {"median": 0.5})
    wide = med.groupBy("sensor").agg(
        F.max(F.when(F.col("failure") == 0, F.col("median"))).alias("median_healthy"),
        F.max(F.when(F.col("failure") == 1, F.col("median"))).alias("median_failing"),
        F.count_if(F.col("failure") == 0).alias("_h"),
        F.count_if(F.col("failure") == 1).alias("_f"),
    )
    # Both classes must be present somewhere; one class missing empties the whole report.
    both = wide.agg(F.sum("_h").alias("_hs"), F.sum("_f").alias("_fs")).filter(
        (F.col("_hs") > 0) & (F.col("_fs") > 0))
    gap = wide.crossJoin(F.broadcast(both)).withColumn(
        "gap", F.abs(F.col("median_failing") - F.col("median_healthy")))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("gap"), P.sensor_order("sensor")))
    return gap.select("sensor", "median_healthy", "median_failing", "gap", rank.cast("int").alias("gap_rank"))


MEDIAN_SHIFT_SQL = with_fleet("""
, m AS (SELECT sensor, quantile_cont(value, 0.5) FILTER (WHERE failure = 0) AS median_healthy,
              quantile_cont(value, 0.5) FILTER (WHERE failure = 1) AS median_failing
       FROM kept_long GROUP BY sensor),
ok AS (SELECT 1 FROM labelled HAVING count(*) FILTER (WHERE failure = 0) > 0 AND count(*) FILTER (WHERE failure = 1) > 0)
SELECT sensor, median_healthy, median_failing, abs(median_failing - median_healthy) AS gap,
  CAST(row_number() OVER (ORDER BY abs(median_failing - median_healthy) DESC NULLS LAST,
                          CAST(substr(sensor, 2) AS INTEGER)) AS INTEGER) AS gap_rank
FROM m WHERE EXISTS (SELECT * FROM ok)""")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of kept raw sensors and the failure label."""
    f = fleet(spark, root)
    variables = [*f.kept, "failure"]
    # Kept sensors have no missing readings and the label is never null.
    return P.correlation_pairs(f.labelled, variables, complete=True)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Kept sensors ranked by absolute correlation with the failure label, sign kept."""
    f = fleet(spark, root)
    from fleetspark.functions import safe_corr

    wide = f.labelled.agg(F.count(F.lit(1)).alias("_n"), *[safe_corr(s, "failure").alias(s) for s in f.kept])
    structs = [F.struct(F.lit(s).alias("sensor"), F.col(s).alias("corr")) for s in f.kept]
    long = P.inline_structs(wide, [], structs, {"sensor": "string", "corr": "double"}).withColumn(
        "abs_corr", F.abs("corr"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("abs_corr"), P.sensor_order("sensor")))
    return long.select("sensor", "corr", "abs_corr", rank.cast("int").alias("rank"))


def unit_trend(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading of every kept sensor per unit, the change, its direction, last cycle.

    One grouped aggregate with partial aggregation, so a very long-lived unit is combined map-side
    instead of being gathered into one task.
    """
    f = fleet(spark, root)
    kept = f.kept
    aggs = [F.max(S.CYCLE).alias("last_cycle")]
    for s in kept:
        aggs += [F.min_by(s, S.CYCLE).alias(f"f_{s}"), F.max_by(s, S.CYCLE).alias(f"l_{s}")]
    wide = f.clean.groupBy(S.UNIT).agg(*aggs)
    structs = [F.struct(F.lit(s).alias("sensor"), F.col(f"f_{s}").alias("first_value"),
                        F.col(f"l_{s}").alias("last_value")) for s in kept]
    long = P.inline_structs(wide, [S.UNIT, "last_cycle"], structs, {
        "sensor": "string", "first_value": "double", "last_value": "double"})
    delta = F.col("last_value") - F.col("first_value")
    return long.select(
        S.UNIT, "sensor", "first_value", "last_value", delta.alias("delta"),
        F.when(delta >= 0, "increased").when(delta < 0, "decreased").alias("direction"),
        F.col("last_cycle").cast("int").alias("last_cycle"),
    )


UNIT_TREND_SQL = with_fleet("""
, ends AS (SELECT unit_id, min(cycle) AS c0, max(cycle) AS c1 FROM labelled GROUP BY unit_id)
SELECT k.unit_id, k.sensor, f.value AS first_value, l.value AS last_value, l.value - f.value AS delta,
  CASE WHEN l.value - f.value >= 0 THEN 'increased' WHEN l.value - f.value < 0 THEN 'decreased' END AS direction,
  CAST(e.c1 AS INTEGER) AS last_cycle
FROM (SELECT DISTINCT unit_id, sensor FROM kept_long) k JOIN ends e USING (unit_id)
JOIN kept_long f ON f.unit_id = k.unit_id AND f.sensor = k.sensor AND f.cycle = e.c0
JOIN kept_long l ON l.unit_id = k.unit_id AND l.sensor = k.sensor AND l.cycle = e.c1""")


def melt_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Long table of every kept sensor reading with its failure label and status."""
    f = fleet(spark, root)
    return P.melt(f.labelled.select(S.UNIT, S.CYCLE, "failure", "status", *f.kept),
                  [S.UNIT, S.CYCLE, "failure", "status"], f.kept).select(
        S.UNIT, S.CYCLE, "variable", "value", "failure", "status")


MELT_SENSORS_SQL = with_fleet("""
SELECT unit_id, cycle, sensor AS variable, value, failure,
       CASE failure WHEN 1 THEN 'Imminent Failure (RUL <= 30)' ELSE 'Healthy (RUL > 30)' END AS status
FROM kept_long""")


def unit_trajectory(spark: SparkSession, root: str, unit: int = 1,
                    sensors: tuple[str, ...] = ("s11", "s4", "s14")) -> DataFrame:
    """One unit's history of the requested sensors that survived cleaning."""
    f = fleet(spark, root)
    wanted = [s for s in sensors if s in f.kept]
    one = f.raw.filter(F.col(S.UNIT) == F.lit(unit))
    from fleetspark.operators.cleaning import current_cycles

    clean = current_cycles(one)
    if not wanted:
        return clean.select(S.UNIT, S.CYCLE, F.lit(None).cast("string").alias("sensor"),
                            F.lit(None).cast("double").alias("value")).limit(0)
    return P.melt(clean.select(S.UNIT, S.CYCLE, *wanted), [S.UNIT, S.CYCLE], wanted, "sensor", "value")


UNIT_TRAJECTORY_SQL = with_fleet("""
SELECT unit_id, cycle, sensor, value FROM kept_long WHERE unit_id = 1 AND sensor IN ('s11', 's4', 's14')""")


def unit_life_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: cycle span, rows, missing cycles, recorded time range and superseded versions."""
    f = fleet(spark, root)
    clean = f.clean.groupBy(S.UNIT).agg(
        F.min(S.CYCLE).alias("first_cycle"), F.max(S.CYCLE).alias("last_cycle"),
        F.count(F.lit(1)).alias("rows"), F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"))
    landed = f.raw.groupBy(S.UNIT).agg(F.count(F.lit(1)).alias("_landed"))
    return clean.join(landed, S.UNIT).select(
        S.UNIT, "first_cycle", "last_cycle", "rows",
        (F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("rows")).cast("bigint").alias("missing_cycles"),
        "first_recorded", "last_recorded", (F.col("_landed") - F.col("rows")).cast("bigint").alias("versions"))


UNIT_LIFE_SUMMARY_SQL = with_fleet("""
, landed AS (SELECT unit_id, count(*) AS n FROM engine_cycles GROUP BY unit_id)
SELECT c.unit_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS rows,
  CAST(max(cycle) - min(cycle) + 1 - count(*) AS BIGINT) AS missing_cycles,
  min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded, CAST(any_value(l.n) - count(*) AS BIGINT) AS versions
FROM clean c JOIN landed l USING (unit_id) GROUP BY c.unit_id""")


def first_units(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n smallest unit ids with their rank, as offered in a unit picker (a top-k report)."""
    units = read_table(spark, root, "engine_cycles").select(S.UNIT).distinct()
    top = units.orderBy(S.UNIT).limit(n)
    return top.select(S.UNIT, F.row_number().over(Window.orderBy(S.UNIT)).cast("int").alias("rank"))


FIRST_UNITS_SQL = """
SELECT unit_id, CAST(row_number() OVER (ORDER BY unit_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT unit_id FROM engine_cycles) ORDER BY unit_id LIMIT 10"""


def sample_trajectories(spark: SparkSession, root: str, n: int = 10, seed: int = S.DEFAULT_SEED,
                        sensor: str = "s11") -> DataFrame:
    """Histories of the units owning n hash-sampled clean cycles, sensor against life fraction.

    Sampling rows favours long-lived units, as picking rows at random does; the chosen units (at
    most n) are broadcast into a semi join.
    """
    f = fleet(spark, root)
    lab = f.labelled
    h = keyed_hash(F.lit(seed), S.UNIT, S.CYCLE)
    picks = lab.select(S.UNIT, S.CYCLE, h.alias("_h")).orderBy("_h", S.UNIT, S.CYCLE).limit(n)
    units = picks.select(S.UNIT).distinct()
    value = F.col(sensor) if sensor in f.kept else F.lit(None).cast("double")
    return lab.join(F.broadcast(units), S.UNIT, "left_semi").select(
        S.UNIT, S.CYCLE, "life_fraction", value.alias("value"))


SAMPLE_TRAJECTORIES_SQL = with_fleet("""
, picks AS (SELECT DISTINCT unit_id FROM (SELECT unit_id, cycle FROM labelled
            ORDER BY md5('42:' || unit_id || ':' || cycle), unit_id, cycle LIMIT 10))
SELECT unit_id, cycle, cycle / max_cycle AS life_fraction,
  CASE WHEN EXISTS (SELECT * FROM kept WHERE sensor = 's11') THEN s11 END AS value
FROM labelled WHERE unit_id IN (SELECT unit_id FROM picks)""")


# ---------------------------------------------------------------- approximate, for very large tables

def approx_sensor_quantiles(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate quartiles of kept sensors per failure class with an exact count.

    ``percentile_approx`` merges bounded sketches map-side; rank error is at most n / accuracy.
    """
    f = fleet(spark, root)
    long = P.kept_long(f.labelled, f.kept, ["failure"]).withColumnRenamed("variable", "sensor")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.filter(F.col("value").isNotNull()).groupBy("sensor", "failure").agg(
        F.count("value").alias("n"), q.alias("_q")).select(
        "sensor", "failure", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))


def approx_median_shift(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate medians per kept sensor and class and their gap; empty without both classes."""
    q = approx_sensor_quantiles(spark, root, accuracy)
    wide = q.groupBy("sensor").agg(
        F.max(F.when(F.col("failure") == 0, F.col("median"))).alias("median_healthy"),
        F.max(F.when(F.col("failure") == 1, F.col("median"))).alias("median_failing"),
    )
    both = q.agg(F.count_if(F.col("failure") == 0).alias("_h"), F.count_if(F.col("failure") == 1).alias("_f")).filter(
        (F.col("_h") > 0) & (F.col("_f") > 0))
    return wide.crossJoin(F.broadcast(both)).select(
        "sensor", "median_healthy", "median_failing",
        F.abs(F.col("median_failing") - F.col("median_healthy")).alias("gap"))


def approx_fleet_counts(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Records and approximate distinct units per UTC landing date (HyperLogLog++)."""
    raw = read_table(spark, root, "engine_cycles")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return raw.groupBy(day.alias("received_date")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct(S.UNIT, rsd).alias("units_approx"))


CORRELATION_MATRIX_SQL = with_fleet("""
, vars AS (SELECT unit_id, cycle, sensor AS v, value FROM kept_long
           UNION ALL SELECT unit_id, cycle, 'failure', CAST(failure AS DOUBLE) FROM labelled)
SELECT a.v AS col_a, b.v AS col_b,
  CASE WHEN count(*) >= 2 AND stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0
       THEN covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value)) END AS corr
FROM vars a JOIN vars b USING (unit_id, cycle)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.v, b.v""")

TARGET_CORRELATION_SQL = with_fleet("""
, c AS (SELECT sensor,
  CASE WHEN count(*) >= 2 AND stddev_samp(value) > 0 AND stddev_samp(CAST(failure AS DOUBLE)) > 0
       THEN covar_samp(value, failure) / (stddev_samp(value) * stddev_samp(CAST(failure AS DOUBLE))) END AS corr
  FROM kept_long WHERE value IS NOT NULL GROUP BY sensor)
SELECT sensor, corr, abs(corr) AS abs_corr,
  CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, CAST(substr(sensor, 2) AS INTEGER)) AS INTEGER) AS rank
FROM c""")


def build_feature_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The written feature table: every clean cycle with its settings, rolling features and labels.

    The features of sensors that cleaning drops are null, so the columns never depend on the data.
    """
    f = fleet(spark, root)
    kept = set(f.feature_names)
    columns = [F.col(name) if name in kept else F.lit(None).cast("double").alias(name) for name in S.feature_names(S.SENSORS)]
    path = os.path.join(out_dir or new_work_dir(spark, "feature-table"), "features")
    f.features.select(S.UNIT, *columns, "rul", "failure").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
