"""Detection of likely duplicate listings by proximity and name similarity.

The two pair reports return every pair, so their size is quadratic in the number of nearby
listings. Leader assignments and clusters have one row per listing and avoid pairing exact
duplicates: rows with the same name and coordinates are first collapsed into one *point*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lodgemart.operators.crowds import find_earliest_leaders, find_spanning_edges
from lodgemart.operators.families import with_name_groups
from lodgemart.operators.graph import connected_components
from lodgemart.operators.joins import shuffle_join
from lodgemart.operators.matching import DEFAULT_RULE, MatchRule, with_name_signature
from lodgemart.operators.proximity import axis_distance, filter_finite_coordinates
from lodgemart.sources.scratch import materialize

_POINT_KEYS = ["name", "latitude", "longitude"]


def proximity_pairs(listings: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return all pairs of nearby rows with non-null names, regardless of name similarity."""
    points = _with_stable_ids(_select_candidates(listings).drop("name"), "point")
    return rule.grid.pairs(points).select(
        least("id_1", "id_2").alias("id_1"),
        greatest("id_1", "id_2").alias("id_2"),
        axis_distance("latitude").alias("latitude_gap"),
        axis_distance("longitude").alias("longitude_gap"),
    )


def similar_name_pairs(
    listings: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return all pairs of matching rows, with the smaller ``(id, name)`` on the left."""
    sides = [
        struct(col(f"id_{side}").alias("id"), col(f"name_{side}").alias("name"))
        for side in (1, 2)
    ]
    first = least(*sides)
    second = greatest(*sides)
    points = with_name_groups(
        _with_stable_ids(with_name_signature(_select_candidates(listings)), "point"),
        rule,
    )
    return rule.alike(rule.grid.pairs(points)).select(
        first["id"].alias("id_1"),
        second["id"].alias("id_2"),
        first["name"].alias("name_1"),
        second["name"].alias("name_2"),
        "similarity_score",
    )


def fuzzy_duplicates(listings: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Pair each non-leader row with its earliest matching leader.

    Rows are ordered by id, name and coordinates, and a row is a leader unless an earlier leader
    matches it. Matching is not transitive: given A~B~C, B is assigned to A and C is a new leader.
    """
    rows = _with_stable_ids(_select_candidates(listings), "row")
    points = _collapse_to_points(rows)
    leader_matches = find_earliest_leaders(with_name_groups(points, rule), rule)
    leaders = points.select(
        col("point").alias("leader"),
        col("id").alias("id_1"),
        col("name").alias("name_1"),
    )
    # Exact duplicates within a leader point are assigned to that point.
    is_leader = col("leader").isNull()
    points_with_leaders = points.join(leader_matches.hint("merge"), "point", "left")
    duplicate_points = points_with_leaders.filter(~is_leader | (col("copies") > 1))
    assignments = duplicate_points.select(
        *_POINT_KEYS,
        coalesce("leader", "point").alias("leader"),
        coalesce("similarity_score", lit(100)).alias("similarity_score"),
        when(is_leader, col("first_row")).alias("leading_row"),
    )
    enriched_assignments = shuffle_join(materialize(assignments), leaders, ["leader"])
    assigned_rows = shuffle_join(rows, enriched_assignments, _POINT_KEYS)
    return assigned_rows.filter(~col("row").eqNullSafe(col("leading_row"))).select(
        "id_1",
        col("id").alias("id_2"),
        "name_1",
        col("name").alias("name_2"),
        "similarity_score",
        lit("fuzzy").alias("duplicate_type"),
    )


def duplicate_clusters(
    listings: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Cluster transitively matching ids, using the smallest id as the ``cluster_id``."""
    rows = _with_stable_ids(_select_candidates(listings), "row")
    points = _collapse_to_points(rows)
    first_ids = points.filter(col("copies") > 1).select(
        *_POINT_KEYS, col("id").alias("one")
    )
    exact_match_edges = shuffle_join(rows, first_ids, _POINT_KEYS).select(
        "one", col("id").alias("other")
    )
    edges = exact_match_edges.unionByName(
        find_spanning_edges(with_name_groups(points, rule), rule)
    )
    members = connected_components(edges.filter(col("one") != col("other")))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return shuffle_join(members, clusters, ["component"]).select(
        col("node").alias("id"), "cluster_id", "cluster_size"
    )


def _select_candidates(listings: DataFrame) -> DataFrame:
    return filter_finite_coordinates(listings.filter(col("name").isNotNull())).select(
        "id", *_POINT_KEYS
    )


def _with_stable_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add unique, monotonically increasing ids and checkpoint them so retries cannot change them."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))


def _collapse_to_points(df: DataFrame) -> DataFrame:
    """Deduplicate rows by name and coordinates into points, numbered in order of their first row."""
    deduplicated = df.groupBy(*_POINT_KEYS).agg(
        F.min(struct("id", col("row").alias("first_row"))).alias("first"),
        count("*").alias("copies"),
    )
    ordered = deduplicated.select("first.*", *_POINT_KEYS, "copies").orderBy(
        "id", *_POINT_KEYS
    )
    return _with_stable_ids(with_name_signature(ordered), "point")
