"""Feature standardization (z-scores)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature (0 for a constant feature)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute each feature's mean and standard deviation. Expects no missing feature values."""
        means = [F.zeroifnull(F.avg(name)) for name in features]
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in features
        ]
        stats = df.agg(F.array(*means), F.array(*stddevs)).first()
        return cls(tuple(features), *map(tuple, stats))

    def scores(self) -> list[Column]:
        """Return a z-score column for each feature. A constant feature scores 0."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.when(F.isnotnull(name), 0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
