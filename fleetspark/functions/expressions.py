"""Reusable column expressions.

They are compositions of built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark import schema as S


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark would otherwise propagate NaN through averages and sort it last."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def risk_band(p: str | Column) -> Column:
    """Band of a failure probability; null or NaN gives a null band."""
    col = F.col(p) if isinstance(p, str) else p
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
        .when(col < S.BAND_LOW, F.lit(S.BAND_NOMINAL))
        .when(col < S.BAND_HIGH, F.lit(S.BAND_CAUTION))
        .otherwise(F.lit(S.BAND_CRITICAL))
    )


def status_text(label: str | Column) -> Column:
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col == 1, F.lit(S.STATUS_FAILING)).when(col == 0, F.lit(S.STATUS_HEALTHY))


def keyed_hash(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ':'.

    It depends only on the key values, never on partitioning or row order, so samples, splits
    and folds built on it are reproducible on any cluster layout.
    """
    cols = [F.lit(p) if isinstance(p, (int, float)) else (F.col(p) if isinstance(p, str) else p) for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def safe_corr(a: str, b: str) -> Column:
    """Pearson correlation over rows where both values are present; null when undefined.

    Spark's corr raises on a constant column under ANSI mode; this returns null instead.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    cov = F.covar_samp(xa, xb)
    sa = F.stddev_samp(xa)
    sb = F.stddev_samp(xb)
    return F.when((sa > 0) & (sb > 0), F.try_divide(cov, sa * sb))
