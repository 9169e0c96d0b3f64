"""Spatial proximity joins, implemented as equi-joins on grid cells.

Two points match if their latitudes and their longitudes each differ by less than a radius in
degrees. Grid cells are squares with a side of twice that radius. One side of the join is assigned
to its containing cell and the other is exploded to the roughly four cells within its search radius,
so no pair is duplicated or missed. The optional ``family`` column is a blocking key: points only
match within the same family.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, xxhash64

from lodgemart.functions.numeric import is_finite
from lodgemart.operators.joins import SALT_COLUMN, HeavyKeys
from lodgemart.settings import CELL_SKEW_THRESHOLD, get_setting, get_task_count

BLOCKING_KEY = "family"
_AXES = {"cell_row": "latitude", "cell_column": "longitude"}
CELL_KEY = [*_AXES, BLOCKING_KEY]

# Pad the search radius slightly so that floating-point error cannot exclude a candidate cell.
_RADIUS_SAFETY_FACTOR = 1.001


def filter_finite_coordinates(points: DataFrame) -> DataFrame:
    """Keep the points whose coordinates are both finite."""
    return points.filter(is_finite(col("latitude")) & is_finite(col("longitude")))


@dataclass(frozen=True)
class SpatialGrid:
    """Grid index for one radius. Points have a unique ``point``, ``latitude`` and ``longitude``."""

    radius: float

    def homes(self, points: DataFrame) -> DataFrame:
        """Add the key of the grid cell that contains each point."""
        cells = {cell: self._index(col(axis)) for cell, axis in _AXES.items()}
        return _with_blocking_key(points).withColumns(cells)

    def visits(self, points: DataFrame) -> DataFrame:
        """Explode each point to one row per candidate cell within its search radius."""
        padded_radius = self.radius * _RADIUS_SAFETY_FACTOR
        for cell, axis in _AXES.items():
            indices = sequence(
                self._index(col(axis) - padded_radius),
                self._index(col(axis) + padded_radius),
            )
            points = points.withColumn(cell, explode(indices))
        return _with_blocking_key(points)

    def near(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join points within the radius, suffixing left columns ``_1`` and right columns ``_2``."""
        candidates = join_by_cell(self.visits(left), self.homes(right))
        return candidates.filter(
            (axis_distance("latitude") < self.radius)
            & (axis_distance("longitude") < self.radius)
        )

    def pairs(self, points: DataFrame) -> DataFrame:
        """Return each pair of distinct nearby points once, with the smaller ``point`` first."""
        return self.near(points, points).filter(col("point_1") < col("point_2"))

    def _index(self, degrees: Column) -> Column:
        return floor(degrees / (2 * self.radius))


def join_by_cell(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on the cell key, suffixing left columns ``_1`` and right columns ``_2``.

    ``left`` is keyed by candidate cell and ``right`` by containing cell. Skewed cells are salted on
    the right and replicated across the salts on the left. A shuffle join is forced because the
    planner estimates both sides from their compressed source files and would otherwise broadcast
    millions of exploded rows.
    """
    spark = right.sparkSession
    skewed_keys = HeavyKeys(right, CELL_KEY, get_setting(spark, CELL_SKEW_THRESHOLD))
    right = skewed_keys.split(right, xxhash64(*right.columns))
    left = skewed_keys.copy(left)
    join_keys = [*CELL_KEY, SALT_COLUMN]

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        renames = {name: name + suffix for name in df.columns if name not in join_keys}
        return df.withColumnsRenamed(renames).repartition(
            get_task_count(spark), *join_keys
        )

    return (
        prepare_side(left, "_1")
        .join(prepare_side(right, "_2").hint("merge"), join_keys)
        .drop(*join_keys)
    )


def axis_distance(axis: str) -> Column:
    """Return the absolute distance between a pair of points along one axis."""
    return F.abs(col(f"{axis}_1") - col(f"{axis}_2"))


def _with_blocking_key(points: DataFrame) -> DataFrame:
    return (
        points
        if BLOCKING_KEY in points.columns
        else points.withColumn(BLOCKING_KEY, lit(0).cast("long"))
    )
