"""Standardisation fitted on training rows: mean and population std per named feature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FeatureScaler:
    """Statistics of each feature, kept with the feature names so scoring binds by name."""

    stats: DataFrame  # feature, position, mean, std, scale

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> "FeatureScaler":
        aggs = []
        for i, c in enumerate(features):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        wide = train.agg(*aggs)
        structs = [
            F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"),
                     F.col(f"s{i}").alias("std"))
            for i, c in enumerate(features)
        ]
        stats = wide.select(F.inline(F.array(*structs))).withColumn(
            "scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
        return cls(stats)

    @property
    def features(self) -> list[str]:
        return [r[0] for r in self.stats.orderBy("position").select("feature").collect()]

    def wide(self) -> DataFrame:
        """One row holding mean and scale of every feature (a fixed, small size to broadcast)."""
        rows = self.stats.orderBy("position").collect()
        spark = self.stats.sparkSession
        data = {}
        for r in rows:
            data[f"_mean_{r['feature']}"] = float(r["mean"]) if r["mean"] is not None else None
            data[f"_scale_{r['feature']}"] = float(r["scale"]) if r["scale"] is not None else None
        cols = list(data)
        return spark.createDataFrame([tuple(data[c] for c in cols)], ", ".join(f"`{c}` double" for c in cols))

    def transform(self, df: DataFrame, features: list[str] | None = None, suffix: str = "") -> DataFrame:
        """Replace (or add with ``suffix``) each feature by (value - mean) / scale."""
        names = features or self.features
        w = self.wide()
        joined = df.crossJoin(F.broadcast(w))
        out = joined
        for c in names:
            out = out.withColumn(c + suffix, (F.col(c).cast("double") - F.col(f"_mean_{c}")) / F.col(f"_scale_{c}"))
        return out.drop(*w.columns)

    def save(self, path: str) -> None:
        self.stats.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureScaler":
        return cls(spark.read.parquet(path))
