"""Leader selection and match edges without all-pairs comparison in dense grid cells.

A resort or a default address can put a large share of all listings into one grid cell. In such
cells, only a small sample of points is compared with all neighbours. The remaining points are
compared only where that can affect the result, so the result stays exact. Outside dense cells,
the sample includes every point.

Each point has a unique, ordered ``point`` number, an ``id``, a ``name`` with its ``signature``,
and coordinates. Only tables with one row per dense cell are broadcast; points, names and matches
are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    min_by,
    struct,
    when,
    xxhash64,
)

from lodgemart.frames import union_all
from lodgemart.operators.graph import connected_components, find_followers, relabel
from lodgemart.operators.joins import lookup_join, shuffle_join
from lodgemart.operators.matching import MatchRule
from lodgemart.operators.ordering import first_rows
from lodgemart.operators.proximity import CELL_KEY, SpatialGrid, join_by_cell
from lodgemart.settings import CELL_SKEW_THRESHOLD, get_setting
from lodgemart.sources.scratch import (
    materialize,
    materialize_with_size,
    stage_to_parquet,
)

SAMPLES_PER_CELL = 8
SAMPLE_GROWTH_FACTOR = 8

# District width in match radii. Edges in one district go to the same task if they fit.
_LOCALITY_SIZE_IN_RADII = 100


def find_earliest_leaders(points: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the earliest matching ``leader`` and similarity score for each non-leader ``point``.

    Leaders are selected from the sample only. If every remaining point is assigned to one, the
    result is exact: an assigned point is never a leader, so sampling it would change nothing.
    Otherwise, each cell's earliest unassigned points are added to the sample, in batches that
    grow with each iteration.
    """
    grid = rule.grid
    is_ordered = col("point_1") < col("point_2")
    samples, remaining = _sample_dense_cells(points, grid)
    edges = stage_to_parquet(_build_match_edges(grid.pairs(samples), rule), "matches")
    nearby_samples = (
        None if remaining is None else _filter_nearby_samples(samples, remaining, grid)
    )
    sample_size = SAMPLES_PER_CELL
    while True:
        followers = find_followers(edges, ["district"]).withColumnRenamed(
            "node", "point"
        )
        leader_edges = shuffle_join(
            edges, followers.toDF("earlier"), ["earlier"], "anti"
        )
        if remaining is None:
            return _earliest_match_per_point(leader_edges)
        candidate_pairs = grid.near(
            _exclude_points(nearby_samples, followers), remaining
        ).filter(is_ordered)
        assignments = stage_to_parquet(
            _earliest_match_per_point(
                leader_edges.unionByName(_build_match_edges(candidate_pairs, rule))
            ),
            "claims",
        )
        sample_size *= SAMPLE_GROWTH_FACTOR
        unassigned = _exclude_points(remaining, assignments)
        new_samples = stage_to_parquet(
            _first_per_cell(unassigned, grid, col("point"), sample_size), "scouts"
        )
        if new_samples.isEmpty():
            return assignments
        new_pairs = grid.near(new_samples, nearby_samples).unionByName(
            grid.pairs(new_samples)
        )
        edges = stage_to_parquet(
            edges.unionByName(_build_match_edges(new_pairs, rule)), "matches"
        )
        nearby_samples = nearby_samples.unionByName(new_samples)
        remaining = stage_to_parquet(_exclude_points(remaining, new_samples), "crowd")


def find_spanning_edges(points: DataFrame, rule: MatchRule) -> DataFrame:
    """Return enough edges between matching ids to preserve the match graph's connected components."""
    grid = rule.grid

    def build_id_edges(nearby_pairs: DataFrame) -> DataFrame:
        different_id_pairs = nearby_pairs.filter(col("id_1") != col("id_2"))
        return (
            rule.alike(different_id_pairs).select("id_1", "id_2").toDF("one", "other")
        )

    samples, remaining = _sample_dense_cells(points, grid)
    if remaining is None:
        return build_id_edges(grid.pairs(samples))

    candidate_pairs = grid.near(
        _filter_nearby_samples(samples, remaining, grid), remaining
    )
    sample_edges = stage_to_parquet(
        build_id_edges(grid.pairs(samples).unionByName(candidate_pairs)), "links"
    )
    singletons = remaining.withColumn("component", col("id"))
    labelled = stage_to_parquet(
        relabel(singletons, "component", connected_components(sample_edges)), "crowd"
    )
    return sample_edges.unionByName(
        build_id_edges(
            _filter_cross_component_pairs(
                grid.near(_find_bridge_candidates(labelled, rule), labelled)
            )
        )
    )


def _sample_dense_cells(
    points: DataFrame, grid: SpatialGrid
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sampled points and the remainder, which is ``None`` if no cell is dense.

    All points outside dense cells are sampled. Each dense cell contributes its earliest points,
    which are the most likely leaders, and a few selected by hash, which are likely to belong to
    its largest duplicate groups.
    """
    threshold = get_setting(points.sparkSession, CELL_SKEW_THRESHOLD)
    cell_points = grid.homes(points)
    dense_cells = materialize_with_size(
        cell_points.groupBy(*CELL_KEY)
        .count()
        .filter(col("count") > threshold)
        .select(*CELL_KEY)
    )
    if not dense_cells.rows:
        return points, None
    dense_points = lookup_join(cell_points, dense_cells, CELL_KEY, "semi").select(
        *points.columns
    )
    sort_keys = (col("point"), xxhash64("point"))
    samples = union_all(
        _first_per_cell(dense_points, grid, sort_key, SAMPLES_PER_CELL)
        for sort_key in sort_keys
    )
    remaining = materialize(_exclude_points(dense_points, samples))
    return materialize(_exclude_points(points, remaining)), remaining


def _filter_nearby_samples(
    samples: DataFrame, remaining: DataFrame, grid: SpatialGrid
) -> DataFrame:
    """Keep samples that probe a cell containing ``remaining`` points; no others can be near them."""
    cells = grid.homes(remaining).select(*CELL_KEY).distinct()
    probes = lookup_join(grid.visits(samples), cells, CELL_KEY, "semi")
    return materialize(probes.select(*samples.columns).distinct())


def _first_per_cell(
    points: DataFrame, grid: SpatialGrid, sort_key: Column, limit: int
) -> DataFrame:
    return first_rows(grid.homes(points), CELL_KEY, [sort_key], limit).select(
        *points.columns
    )


def _exclude_points(points: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_keys = excluded.select("point").hint("merge")
    return points.join(excluded_keys, "point", "anti").select(*points.columns)


def _build_match_edges(nearby_pairs: DataFrame, rule: MatchRule) -> DataFrame:
    """Convert matching nearby pairs into directed edges from the earlier to the later point."""

    def district_key(side: int) -> Column:
        coordinates = (col(f"{axis}_{side}") for axis in ("latitude", "longitude"))
        return array(
            *[
                floor(coord / (rule.radius * _LOCALITY_SIZE_IN_RADII))
                for coord in coordinates
            ]
        )

    second_is_later = col("point_1") < col("point_2")
    return rule.alike(nearby_pairs).select(
        least("point_1", "point_2").alias("earlier"),
        greatest("point_1", "point_2").alias("later"),
        when(second_is_later, district_key(2))
        .otherwise(district_key(1))
        .alias("district"),
        "similarity_score",
    )


def _earliest_match_per_point(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("later").alias("point")).agg(
        F.min("earlier").alias("leader"),
        min_by("similarity_score", "earlier").alias("similarity_score"),
    )


def _find_bridge_candidates(points: DataFrame, rule: MatchRule) -> DataFrame:
    """Keep at least one endpoint of every match between components that sampling left separate.

    A point is skipped if its component is the most common one in every cell it probes, since a
    matching point from another component then cannot meet that condition. It is also skipped if
    no other nearby component has a similar name, which is checked once per distinct name.
    """
    grid, join_keys = rule.grid, ["name", "component"]
    component_sizes = grid.homes(points).groupBy(*CELL_KEY, "component").count()
    dominant_component = F.max(struct("count", "component"))["component"].alias(
        "commonest"
    )
    probes = lookup_join(
        grid.visits(points),
        component_sizes.groupBy(*CELL_KEY).agg(dominant_component),
        CELL_KEY,
    )
    minority_points = materialize(
        probes.filter(col("component") != col("commonest"))
        .select(*points.columns)
        .distinct()
    )
    name_pairs = join_by_cell(
        grid.visits(minority_points)
        .select(*CELL_KEY, *join_keys, "signature")
        .distinct(),
        grid.homes(points).select(*CELL_KEY, *join_keys, "signature").distinct(),
    )
    matched_names = (
        rule.alike(_filter_cross_component_pairs(name_pairs))
        .select("name_1", "component_1")
        .toDF(*join_keys)
    )
    return shuffle_join(minority_points, matched_names.distinct(), join_keys, "semi")


def _filter_cross_component_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("component_1") != col("component_2"))
