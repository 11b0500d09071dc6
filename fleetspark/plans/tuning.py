"""Reports over the tuning log: winners, slices, heat-map pivots, ranges and per-search summaries.

All reports group by search, so they scale with the number of searches; a search itself is a
handful of trials. ``*_SQL`` constants restate each report in DuckDB SQL as its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.sources import trials as TR

_TRIALS_CTE = """WITH t0 AS (SELECT DISTINCT * FROM tuning_trials),
t AS (SELECT trial_id, search_id, trial_index,
        CAST(regexp_extract_all(hidden_layers, '(\\d+)', 1) AS INTEGER[]) AS layers,
        learning_rate, dropout_rate, metric, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM t0),
tc AS (SELECT *, '(' || array_to_string(layers, ', ') || CASE WHEN len(layers) = 1 THEN ',' ELSE '' END || ')'
                 AS hidden_layers FROM t),
best AS (SELECT search_id, arg_max(trial_id, (score, -trial_index)) AS trial_id FROM tc
         WHERE score IS NOT NULL GROUP BY search_id),
bt AS (SELECT tc.* FROM tc JOIN best USING (search_id, trial_id))"""


def best_of(trials: DataFrame) -> DataFrame:
    """Per search with a non-null score: the top-scoring trial, the smallest trial_index on ties."""
    key = F.struct(F.col("score"), (-F.col("trial_index")).alias("_i"))
    win = F.max_by(F.struct(*[c for c in trials.columns if c != "search_id"]), key)
    return trials.filter(F.col("score").isNotNull()).groupBy("search_id").agg(win.alias("_w")).select(
        "search_id", "_w.*")


def read_trials(spark: SparkSession, root: str) -> DataFrame:
    """Typed tuning log: one row per trial with layer sizes parsed and canonical layer text."""
    return TR.read_trials(spark, root).select(
        "trial_id", "search_id", "trial_index", "layers", "hidden_layers", "learning_rate", "dropout_rate",
        "metric", "score")


READ_TRIALS_SQL = _TRIALS_CTE + """
SELECT trial_id, search_id, trial_index, layers, hidden_layers, learning_rate, dropout_rate, metric, score FROM tc"""


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """The winning trial of every search."""
    return best_of(TR.read_trials(spark, root)).select(
        "search_id", "trial_id", "trial_index", "hidden_layers", "learning_rate", "dropout_rate", "metric", "score")


BEST_TRIAL_SQL = _TRIALS_CTE + """
SELECT search_id, trial_id, trial_index, hidden_layers, learning_rate, dropout_rate, metric, score FROM bt"""


def slice_at_best(spark: SparkSession, root: str, param: str = "dropout_rate") -> DataFrame:
    """Trials sharing their search winner's value of one parameter (null scores included)."""
    t = TR.read_trials(spark, root)
    win = best_of(t).select("search_id", F.col(param).alias("_v"))
    return t.join(win, "search_id").filter(F.col(param) == F.col("_v")).select(
        "search_id", "trial_id", "trial_index", "hidden_layers", "learning_rate", "dropout_rate", "score")


SLICE_AT_BEST_SQL = _TRIALS_CTE + """
SELECT tc.search_id, tc.trial_id, tc.trial_index, tc.hidden_layers, tc.learning_rate, tc.dropout_rate, tc.score
FROM tc JOIN bt ON tc.search_id = bt.search_id AND tc.dropout_rate = bt.dropout_rate"""


def pivot_trials(spark: SparkSession, root: str) -> DataFrame:
    """Heat-map cells: mean score per search, architecture and learning rate at the winning dropout."""
    s = slice_at_best(spark, root)
    return s.groupBy("search_id", "hidden_layers", "learning_rate").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("trials"))


PIVOT_TRIALS_SQL = _TRIALS_CTE + """
SELECT tc.search_id, tc.hidden_layers, tc.learning_rate, avg(tc.score) AS mean_score, count(*) AS trials
FROM tc JOIN bt ON tc.search_id = bt.search_id AND tc.dropout_rate = bt.dropout_rate
GROUP BY tc.search_id, tc.hidden_layers, tc.learning_rate"""


def trial_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of learning rate, dropout rate and score within every search."""
    t = TR.read_trials(spark, root)
    names = ["learning_rate", "dropout_rate", "score"]
    wide = t.groupBy("search_id").agg(*[F.min(c).alias(f"mn_{c}") for c in names],
                                      *[F.max(c).alias(f"mx_{c}") for c in names])
    structs = [F.struct(F.lit(c).alias("variable"), F.col(f"mn_{c}").alias("min_value"),
                        F.col(f"mx_{c}").alias("max_value")) for c in names]
    return wide.select("search_id", F.inline(F.array(*structs)))


TRIAL_RANGES_SQL = _TRIALS_CTE + """
SELECT search_id, 'learning_rate' AS variable, min(learning_rate) AS min_value, max(learning_rate) AS max_value
FROM tc GROUP BY search_id
UNION ALL SELECT search_id, 'dropout_rate', min(dropout_rate), max(dropout_rate) FROM tc GROUP BY search_id
UNION ALL SELECT search_id, 'score', min(score), max(score) FROM tc GROUP BY search_id"""


def index_architectures(spark: SparkSession, root: str) -> DataFrame:
    """Each search's distinct architectures numbered from 0 in order of first appearance."""
    t = TR.read_trials(spark, root)
    firsts = t.groupBy("search_id", "hidden_layers").agg(F.min("trial_index").alias("first_index"))
    w = Window.partitionBy("search_id").orderBy("first_index", "hidden_layers")
    return firsts.select("search_id", "hidden_layers", "first_index",
                         (F.row_number().over(w) - 1).cast("int").alias("arch_index"))


INDEX_ARCHITECTURES_SQL = _TRIALS_CTE + """
SELECT search_id, hidden_layers, min(trial_index) AS first_index,
  CAST(row_number() OVER (PARTITION BY search_id ORDER BY min(trial_index), hidden_layers) - 1 AS INTEGER) AS arch_index
FROM tc GROUP BY search_id, hidden_layers"""


def tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per search: trials, failures, best and worst score, spread, ties at the top and the winner."""
    t = TR.read_trials(spark, root)
    summary = t.groupBy("search_id").agg(
        F.min("metric").alias("metric"), F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("score").isNull()).alias("failed"),
        F.max("score").alias("best_score"), F.min("score").alias("worst_score"),
    )
    ties = t.join(summary.select("search_id", "best_score"), "search_id").groupBy("search_id").agg(
        F.count_if(F.col("score") == F.col("best_score")).alias("tied_best"))
    win = best_of(t).select("search_id", "hidden_layers", "learning_rate", "dropout_rate")
    return summary.join(ties, "search_id").join(win, "search_id", "left").select(
        "search_id", "metric", "trials", "failed", "best_score", "worst_score",
        (F.col("best_score") - F.col("worst_score")).alias("spread"), "tied_best", "hidden_layers",
        "learning_rate", "dropout_rate")


TUNING_REPORT_SQL = _TRIALS_CTE + """
, s AS (SELECT search_id, min(metric) AS metric, count(*) AS trials, count(*) FILTER (WHERE score IS NULL) AS failed,
              max(score) AS best_score, min(score) AS worst_score FROM tc GROUP BY search_id)
SELECT s.search_id, s.metric, trials, failed, best_score, worst_score, best_score - worst_score AS spread,
  (SELECT count(*) FROM tc WHERE tc.search_id = s.search_id AND tc.score = s.best_score) AS tied_best,
  bt.hidden_layers, bt.learning_rate, bt.dropout_rate
FROM s LEFT JOIN bt USING (search_id)"""


def write_trials_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes one CSV per search under ``out_dir`` and returns what reading the files back gives."""
    out = out_dir or TR.default_out_dir(spark, "trials-csv")
    TR.write_trials_csv(TR.read_trials(spark, root), out)
    return TR.read_trials_csv(spark, out)


WRITE_TRIALS_CSV_SQL = _TRIALS_CTE + """
SELECT search_id, trial_index, hidden_layers, learning_rate, dropout_rate, score FROM tc"""
