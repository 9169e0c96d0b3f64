"""Fuzzy matching rule for identifying listing rows that refer to the same property."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lodgemart.functions.similarity import (
    may_reach_threshold,
    name_signature,
    passes_signature_filter,
    similarity_score,
)
from lodgemart.operators.proximity import SpatialGrid


@dataclass(frozen=True)
class MatchRule:
    """Distance and name similarity thresholds for matching two rows.

    The rows must be less than ``radius`` degrees apart on both axes (about 100 metres by
    default), and their name similarity must be at least ``min_score`` out of 100.
    """

    radius: float = 0.001
    min_score: int = 85

    @property
    def grid(self) -> SpatialGrid:
        """Return the spatial grid for this radius."""
        return SpatialGrid(self.radius)

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Prefilter candidate pairs using the signatures from ``with_name_signature``."""
        return pairs.filter(
            passes_signature_filter(
                _pair_columns("name"), _pair_columns("signature"), self.min_score
            )
        )

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Score pairs of ``with_name_signature`` rows and keep those that reach ``min_score``."""
        names = _pair_columns("name")
        signatures = _pair_columns("signature")
        return (
            pairs.filter(may_reach_threshold(names, signatures, self.min_score))
            .withColumn("similarity_score", similarity_score(*names))
            .filter(col("similarity_score") >= self.min_score)
        )


DEFAULT_RULE = MatchRule()


def with_name_signature(df: DataFrame) -> DataFrame:
    """Add each name's ``signature``, used to cheaply prune most dissimilar pairs."""
    return df.withColumn("signature", name_signature(col("name")))


def _pair_columns(column: str) -> tuple[Column, Column]:
    return col(f"{column}_1"), col(f"{column}_2")
