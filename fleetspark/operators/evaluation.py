"""Classifier evaluation on scored rows: confusion counts, F1, exact ROC and AUC, log loss.

Exact ROC needs running counts over the distinct probabilities of a model in descending order. A
plain window per model would put every distinct probability of a model in one task, so the
running counts are built in two levels: probabilities are grouped into ordered *score buckets*
(log-spaced towards 0 and towards 1, so near-certain scores still spread out),
bucket totals are prefix-summed in a small table, and each bucket then adds its own running
counts in a bounded window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import new_work_dir

MODEL = "model_name"
LABEL = "failure"
PROB = "probability"

_PER_OCTAVE = 4096  # buckets per halving of the distance to 0 or 1
_FINE = 65_536
_OCTAVES = 1100  # more than a double has
_PIECES = 1024  # pieces of a bucket that is split again


def score_bucket(p: str | Column = PROB, per_octave: int = _PER_OCTAVE) -> Column:
    """Order-preserving bucket of a probability in [0, 1]; finer near 0 and near 1."""
    c = F.col(p) if isinstance(p, str) else p
    span = _OCTAVES * per_octave
    low = F.floor(F.log2(c) * F.lit(float(per_octave)))
    high = F.lit(2 * span) - F.floor(F.log2(F.lit(1.0) - c) * F.lit(float(per_octave)))
    return (
        F.when(c <= 0, F.lit(-2 * span))
        .when(c <= 0.5, low)
        .when(c >= 1, F.lit(4 * span))
        .otherwise(high)
    ).cast("long")


def dedupe_scored(scored: DataFrame) -> DataFrame:
    """Identical repeated rows count once; a (model_name, row_id) pair identifies a row."""
    return scored.dropDuplicates([MODEL, "row_id"])


def valid_scores(scored: DataFrame) -> DataFrame:
    """Rows with a usable probability (not null, not NaN)."""
    return scored.filter(F.col(PROB).isNotNull() & ~F.isnan(PROB))


def class_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(MODEL).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def score_ladder(valid: DataFrame) -> DataFrame:
    """Per model and distinct probability: class counts at it and at or above it, and its rank.

    Columns: model_name, probability, pos, neg, cum_pos, cum_neg (counts with probability >= p),
    point (1 for the highest probability), positives, negatives.
    """
    at = valid.withColumn("_b", score_bucket(PROB)).groupBy(MODEL, "_b", PROB).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    buckets = at.groupBy(MODEL, "_b").agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.count(F.lit(1)).alias("_bk"))
    higher = Window.partitionBy(MODEL).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(MODEL)
    offsets = buckets.select(
        MODEL, "_b",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bk").over(higher), F.lit(0)).alias("_ok"),
        F.sum("_bp").over(whole).alias("positives"),
        F.sum("_bn").over(whole).alias("negatives"),
    )
    within = Window.partitionBy(MODEL, "_b").orderBy(F.desc(PROB)).rowsBetween(Window.unboundedPreceding, 0)
    return at.join(offsets, [MODEL, "_b"]).select(
        MODEL, PROB, "pos", "neg",
        (F.col("_op") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).alias("cum_neg"),
        (F.col("_ok") + F.row_number().over(within)).cast("int").alias("point"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )


def roc_points(valid: DataFrame) -> DataFrame:
    """ROC points per model: the origin (point 0, null threshold), then one per distinct score."""
    ladder = score_ladder(valid)
    pts = ladder.select(
        MODEL, "point", F.col(PROB).alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("negatives")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("positives")).alias("tpr"),
    )
    origin = class_counts(valid).select(
        MODEL, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("negatives") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("positives") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts)


def exact_auc(valid: DataFrame) -> DataFrame:
    """Probability that a positive outranks a negative, ties counting one half; exact."""
    ladder = score_ladder(valid)
    below = F.col("negatives") - F.col("cum_neg")
    return ladder.groupBy(MODEL).agg(
        F.first("positives").alias("positives"), F.first("negatives").alias("negatives"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_wins"),
    ).select(
        MODEL, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def approx_auc(valid: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """AUC from score-bucket counts only, within ``tolerance`` of the exact value for any band of scores.

    Scores sharing a bucket count as ties, which is wrong by at most half its pairs. A bucket that holds more
    than ``tolerance`` of both classes, and more than one score, is cut into equal pieces until none is left.
    The other buckets' errors add up to at most ``tolerance``. Only bucket totals are shuffled, and each further
    pass needs at most 1 / ``tolerance`` buckets of a model.
    """
    spark = valid.sparkSession
    totals, settled = class_counts(valid), None
    rows = valid.select(MODEL, LABEL, PROB, F.array(score_bucket(PROB, _FINE)).alias("_b"))
    while True:
        path = new_work_dir(spark, "score-buckets")
        counts = rows.groupBy(MODEL, "_b").agg(
            F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"),
            F.min(PROB).alias("_low"), F.max(PROB).alias("_high"))
        shares = [F.try_divide(F.col(n), F.col(total)) for n, total in (("pos", "positives"), ("neg", "negatives"))]
        heavy = F.coalesce((F.least(*shares) > tolerance) & (F.col("_low") < F.col("_high")), F.lit(False))
        counts.join(totals, MODEL).withColumn("_heavy", heavy).write.parquet(path)
        counts = spark.read.parquet(path)
        done = counts.where(~F.col("_heavy")).select(MODEL, "_b", "pos", "neg")
        settled = done if settled is None else settled.unionByName(done)
        if counts.where("_heavy").isEmpty():
            break
        piece = F.floor((F.col(PROB) - F.col("_low")) / (F.col("_high") - F.col("_low")) * F.lit(float(_PIECES)))
        rows = rows.join(counts.where("_heavy").select(MODEL, "_b", "_low", "_high"), [MODEL, "_b"]).select(
            MODEL, LABEL, PROB, F.concat("_b", F.array(piece)).alias("_b"))
    lower = Window.partitionBy(MODEL).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w = settled.select(MODEL, "pos", "neg", F.coalesce(F.sum("neg").over(lower), F.lit(0)).alias("_below"))
    return w.groupBy(MODEL).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_wins"),
    ).select(
        MODEL, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc_approx"))


def confusion(valid: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per model with failure predicted when probability > threshold."""
    pred = F.col(PROB) > F.lit(threshold)
    y = F.col(LABEL) == 1
    return valid.groupBy(MODEL).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
    )


def f1_scores(conf: DataFrame) -> DataFrame:
    """Per-class F1 (0 when undefined) and their unweighted mean."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    f1_fail = F.coalesce(F.try_divide(2.0 * tp, 2 * tp + fp + fn), F.lit(0.0))
    f1_ok = F.coalesce(F.try_divide(2.0 * tn, 2 * tn + fn + fp), F.lit(0.0))
    return conf.select("*", f1_ok.alias("f1_healthy"), f1_fail.alias("f1_failure")).withColumn(
        "macro_f1", (F.col("f1_healthy") + F.col("f1_failure")) / 2)


def log_loss_accuracy(valid: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean clipped cross-entropy and accuracy at 0.5 per model."""
    p = F.least(F.greatest(F.col(PROB), F.lit(eps)), F.lit(1 - eps))
    y = F.col(LABEL).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((F.col(PROB) > 0.5).cast("int") == F.col(LABEL)).cast("double")
    return valid.groupBy(MODEL).agg(F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy"))


def nearest_point(points: DataFrame, target: float = 0.20) -> DataFrame:
    """The ROC point nearest a target false-positive rate; ties to lower fpr, then higher tpr."""
    key = F.struct(F.abs(F.col("fpr") - F.lit(target)).alias("d"), F.col("fpr"), (-F.col("tpr")).alias("t"))
    key = F.when(F.col("fpr").isNotNull(), key)
    best = F.min_by(F.struct("threshold", "fpr", "tpr"), key)
    # A model without negatives has no rate to compare and keeps a row of nulls.
    return points.groupBy(MODEL).agg(best.alias("_b")).select(
        MODEL, "_b.threshold", "_b.fpr", "_b.tpr")
