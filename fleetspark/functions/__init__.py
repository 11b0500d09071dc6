"""Column expressions shared by the jobs; all are JVM-side Spark built-ins."""

from fleetspark.functions.expressions import (
    nan_to_null,
    risk_band,
    keyed_hash,
    status_text,
    safe_corr,
)

__all__ = ["nan_to_null", "risk_band", "keyed_hash", "status_text", "safe_corr"]
