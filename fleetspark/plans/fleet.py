"""Shared inputs of the fleet jobs: clean cycles, labels, kept sensors and the feature table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetspark import schema as S
from fleetspark.operators.cleaning import BLOCK, current_cycles, kept_sensors
from fleetspark.operators.features import IDX, add_rolling, labelled_cycles, labelled_keys
from fleetspark.sources.telemetry import read_engine_cycles


@dataclass
class Fleet:
    """Lazy views over one telemetry folder; only ``kept`` runs an action (one aggregate row)."""

    spark: SparkSession
    root: str
    horizon: int = S.HORIZON
    window: int = S.WINDOW
    _kept: list[str] | None = None
    _stored: DataFrame | None = None

    @property
    def raw(self) -> DataFrame:
        return read_engine_cycles(self.spark, self.root)

    def store(self, path: str) -> Fleet:
        """Writes the labelled cycles, so that everything made from them later merges the telemetry only once."""
        self.cycles.write.option("compression", "zstd").parquet(path)
        self._stored = self.spark.read.parquet(path)
        return self

    @property
    def cycles(self) -> DataFrame:
        """Labelled clean cycles with their block and position within the unit."""
        return labelled_cycles(self.raw, horizon=self.horizon) if self._stored is None else self._stored

    @property
    def clean(self) -> DataFrame:
        """One current row per (unit_id, cycle)."""
        return current_cycles(self.raw)

    @property
    def labelled(self) -> DataFrame:
        """Clean cycles with max_cycle, rul, failure, status and life_fraction."""
        return labelled_cycles(self.raw, horizon=self.horizon).drop(BLOCK, IDX)

    @property
    def labels(self) -> DataFrame:
        """The labels of ``labelled`` by unit_id and cycle alone, for jobs that read no measurement."""
        return labelled_keys(self.raw, horizon=self.horizon)

    @property
    def kept(self) -> list[str]:
        if self._kept is None:
            self._kept = kept_sensors(self.clean if self._stored is None else self._stored)
        return self._kept

    @property
    def features(self) -> DataFrame:
        """Feature rows: labels plus rolling mean and std of every kept sensor."""
        return add_rolling(self.cycles, self.kept, window=self.window).drop(BLOCK, IDX)

    @property
    def feature_names(self) -> list[str]:
        return S.feature_names(self.kept)


def fleet(spark: SparkSession, root: str) -> Fleet:
    return Fleet(spark, root)
