"""fleetspark: predictive-maintenance analytics on run-to-failure fleet telemetry, on Spark.

Every public function takes and returns Spark DataFrames (or small result tables) so that the
work runs as distributed jobs: cleaning and merging landed telemetry, labelling remaining useful
life, rolling features, fleet profiling, exact and approximate model evaluation, tree-model
scoring and SHAP explanations, what-if scenarios, tuning-log reports, model training and
streaming ingestion.
"""

__all__ = [
    "functions",
    "sources",
    "operators",
    "plans",
    "streaming",
    "models",
]
