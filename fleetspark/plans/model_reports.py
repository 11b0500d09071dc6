"""Model comparison reports over scored test rows (one row per test row and model).

Repeated identical rows count once, and rows without a usable probability are left out of the
metrics. ``*_SQL`` constants restate each report in DuckDB SQL as its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions import nan_to_null, risk_band
from fleetspark.operators import evaluation as E
from fleetspark.sources.telemetry import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return E.dedupe_scored(read_table(spark, root, "scored_rows"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return E.valid_scores(_scored(spark, root))


_VALID_CTE = """WITH d AS (SELECT DISTINCT * FROM scored_rows),
v AS (SELECT * FROM d WHERE probability IS NOT NULL AND NOT isnan(probability))"""

_LADDER_CTE = _VALID_CTE + """,
cls AS (SELECT model_name, count(*) FILTER (WHERE failure = 1) AS positives,
               count(*) FILTER (WHERE failure = 0) AS negatives FROM v GROUP BY model_name),
at_p AS (SELECT model_name, probability, count(*) FILTER (WHERE failure = 1) AS pos,
              count(*) FILTER (WHERE failure = 0) AS neg FROM v GROUP BY model_name, probability),
ladder AS (SELECT at_p.*, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
                  row_number() OVER w AS point, positives, negatives
           FROM at_p JOIN cls USING (model_name)
           WINDOW w AS (PARTITION BY model_name ORDER BY probability DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
                 CASE WHEN negatives > 0 THEN 0.0 END AS fpr, CASE WHEN positives > 0 THEN 0.0 END AS tpr FROM cls
          UNION ALL
          SELECT model_name, point, probability, CASE WHEN negatives > 0 THEN cum_neg / negatives END,
                 CASE WHEN positives > 0 THEN cum_pos / positives END FROM ladder),
auc AS (SELECT model_name, any_value(positives) AS positives, any_value(negatives) AS negatives,
               CASE WHEN any_value(positives) > 0 AND any_value(negatives) > 0 THEN
                 sum(pos * (negatives - cum_neg + 0.5 * neg)) / (any_value(positives) * any_value(negatives)) END AS auc
        FROM ladder GROUP BY model_name),
near AS (SELECT model_name, arg_min(threshold, (abs(fpr - 0.2), fpr, -tpr)) AS threshold,
                arg_min(fpr, (abs(fpr - 0.2), fpr, -tpr)) AS fpr, arg_min(tpr, (abs(fpr - 0.2), fpr, -tpr)) AS tpr
         FROM curve WHERE fpr IS NOT NULL GROUP BY model_name),
conf AS (SELECT model_name, count(*) FILTER (WHERE probability > 0.5 AND failure = 1) AS tp,
                count(*) FILTER (WHERE probability > 0.5 AND failure = 0) AS fp,
                count(*) FILTER (WHERE probability <= 0.5 AND failure = 1) AS fn,
                count(*) FILTER (WHERE probability <= 0.5 AND failure = 0) AS tn FROM v GROUP BY model_name),
f1 AS (SELECT *, CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1_healthy,
              CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_failure FROM conf),
ll AS (SELECT model_name,
              avg(-(failure * ln(least(greatest(probability, 1e-7), 1 - 1e-7))
                    + (1 - failure) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7)))) AS log_loss,
              avg(CASE WHEN CAST(probability > 0.5 AS INTEGER) = failure THEN 1.0 ELSE 0.0 END) AS accuracy
       FROM v GROUP BY model_name)"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per model at the 0.5 threshold."""
    c = E.confusion(_valid(spark, root))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(E.MODEL, "tp", "fp", "fn", "tn",
                    F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0)).alias("recall"))


CONFUSION_COUNTS_SQL = _LADDER_CTE + """
SELECT model_name, tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM conf"""


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per-class F1 and their plain mean per model, failure predicted when probability > 0.5."""
    return E.f1_scores(E.confusion(_valid(spark, root))).select(E.MODEL, "f1_healthy", "f1_failure", "macro_f1")


MACRO_F1_SQL = _LADDER_CTE + """
SELECT model_name, f1_healthy, f1_failure, (f1_healthy + f1_failure) / 2 AS macro_f1 FROM f1"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC per model with class counts; ties count one half."""
    return E.exact_auc(_valid(spark, root))


ROC_AUC_SQL = _LADDER_CTE + """
SELECT model_name, positives, negatives, auc FROM auc"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per model at every distinct probability, from the origin."""
    return E.roc_points(_valid(spark, root))


ROC_CURVE_SQL = _LADDER_CTE + """
SELECT model_name, CAST(point AS INTEGER) AS point, threshold, fpr, tpr FROM curve"""


def tpr_at_fpr(spark: SparkSession, root: str, target: float = 0.20) -> DataFrame:
    """True-positive rate at the ROC point nearest the target false-positive rate."""
    return E.nearest_point(E.roc_points(_valid(spark, root)), target)


TPR_AT_FPR_SQL = _LADDER_CTE + """
SELECT model_name, threshold, fpr, tpr FROM near"""


def training_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean clipped log loss and accuracy per model."""
    return E.log_loss_accuracy(_valid(spark, root))


TRAINING_METRICS_SQL = _LADDER_CTE + """
SELECT model_name, log_loss, accuracy FROM ll"""


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """One row per model: rows used, rows excluded, macro-F1, AUC, TPR at 20% FPR, log loss, accuracy."""
    scored = _scored(spark, root)
    valid = E.valid_scores(scored)
    excluded = scored.groupBy(E.MODEL).agg(
        F.count_if(F.col(E.PROB).isNull() | F.isnan(E.PROB)).alias("excluded_rows"))
    rows = valid.groupBy(E.MODEL).agg(F.count(F.lit(1)).alias("rows"))
    f1 = E.f1_scores(E.confusion(valid)).select(E.MODEL, "macro_f1")
    auc = E.exact_auc(valid).select(E.MODEL, "auc")
    near = E.nearest_point(E.roc_points(valid)).select(E.MODEL, F.col("tpr").alias("tpr_at_fpr_20"))
    ll = E.log_loss_accuracy(valid)
    return (excluded.join(rows, E.MODEL, "left").join(f1, E.MODEL, "left").join(auc, E.MODEL, "left")
            .join(near, E.MODEL, "left").join(ll, E.MODEL, "left")
            .select(E.MODEL, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("excluded_rows").cast("bigint"), "macro_f1", "auc", "tpr_at_fpr_20", "log_loss",
                    "accuracy"))


COMPARE_MODELS_SQL = _LADDER_CTE + """
, ex AS (SELECT model_name, count(*) FILTER (WHERE probability IS NULL OR isnan(probability)) AS excluded_rows
         FROM d GROUP BY model_name),
n AS (SELECT model_name, count(*) AS rows FROM v GROUP BY model_name)
SELECT ex.model_name, coalesce(n.rows, 0) AS rows, excluded_rows, (f1_healthy + f1_failure) / 2 AS macro_f1, auc.auc,
       near.tpr AS tpr_at_fpr_20, log_loss, accuracy
FROM ex LEFT JOIN n USING (model_name) LEFT JOIN f1 USING (model_name) LEFT JOIN auc USING (model_name)
LEFT JOIN near USING (model_name) LEFT JOIN ll USING (model_name)"""


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scored row's probability as a percentage and a risk band."""
    s = _scored(spark, root)
    p = nan_to_null(E.PROB)
    return s.select("row_id", E.MODEL, p.alias("probability"), (p * 100).alias("risk_pct"),
                    risk_band(p).alias("band"))


RISK_BANDS_SQL = """
WITH d AS (SELECT DISTINCT row_id, model_name, CASE WHEN isnan(probability) THEN NULL ELSE probability END AS p
           FROM scored_rows)
SELECT row_id, model_name, p AS probability, 100 * p AS risk_pct,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.3 THEN 'nominal' WHEN p < 0.7 THEN 'caution' ELSE 'critical' END AS band
FROM d"""


def risk_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per model, risk band (null kept as its own group) and true label, with the model share."""
    s = _scored(spark, root).select(E.MODEL, E.LABEL, risk_band(nan_to_null(E.PROB)).alias("band"))
    counts = s.groupBy(E.MODEL, "band", E.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(E.MODEL))
    return counts.select(E.MODEL, "band", E.LABEL, "rows", (F.col("rows") / total).alias("share"))


RISK_BAND_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT row_id, model_name, failure,
             CASE WHEN isnan(probability) THEN NULL ELSE probability END AS p FROM scored_rows),
b AS (SELECT model_name, failure,
        CASE WHEN p IS NULL THEN NULL WHEN p < 0.3 THEN 'nominal' WHEN p < 0.7 THEN 'caution' ELSE 'critical' END AS band
      FROM d)
SELECT model_name, band, failure, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share
FROM b GROUP BY model_name, band, failure"""


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Approximate AUC per model from score-bucket counts, with exact class counts."""
    return E.approx_auc(_valid(spark, root))
