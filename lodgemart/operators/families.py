"""Name-based blocking to avoid comparing dissimilar names in dense grid cells.

A default address can hold a million listings with unrelated names. Points are only compared
within their block (the ``family`` column), and names that could match always share a block. In
very dense cells, blocks come from an equi-join on short substrings, at least one of which any
two matching names must share. Large groups of similar names are first identified by matching
against a few sampled names, since the join would otherwise produce all of their pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from lodgemart.functions.similarity import blocking_keys
from lodgemart.operators.graph import connected_components, relabel
from lodgemart.operators.joins import lookup_join, shuffle_join
from lodgemart.operators.matching import MatchRule
from lodgemart.operators.ordering import first_rows
from lodgemart.operators.proximity import CELL_KEY, BLOCKING_KEY, join_by_cell
from lodgemart.settings import CELL_SKEW_THRESHOLD, get_setting
from lodgemart.sources.scratch import materialize_with_size, stage_to_parquet

# Name blocking applies to cells larger than this multiple of the cell skew threshold.
DENSE_CELL_THRESHOLD = 8
SCOUT_NAMES = 64

# Sentinel node that merges all names matching a sampled name into a single block.
_SAMPLED_GROUP_ID = 0


def with_name_groups(points: DataFrame, rule: MatchRule) -> DataFrame:
    """Add a ``family`` blocking key, shared by matching points, if any cell is very dense.

    ``points`` must have the ``signature`` column added by ``with_name_signature``.
    """
    candidates = find_name_candidates(points, rule)
    if candidates is None:
        return points
    grouped_names, candidate_pairs = candidates
    matches = rule.alike(rule.plausible(candidate_pairs).distinct())
    edges = matches.select(xxhash64("name_1"), xxhash64("name_2"))
    edges = edges.union(
        grouped_names.select(xxhash64("name"), lit(_SAMPLED_GROUP_ID))
    ).toDF("one", "other")
    keyed_points = points.withColumn(BLOCKING_KEY, xxhash64("name"))
    return stage_to_parquet(
        relabel(keyed_points, BLOCKING_KEY, connected_components(edges)), "families"
    )


def find_name_candidates(
    points: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame] | None:
    """Return the names grouped by sampling, and candidate name pairs covering all other matches.

    Return ``None`` if no cell is dense enough to benefit from name blocking.
    """
    grid = rule.grid
    threshold = DENSE_CELL_THRESHOLD * get_setting(
        points.sparkSession, CELL_SKEW_THRESHOLD
    )
    dense_cells = materialize_with_size(
        grid.homes(points).groupBy(*CELL_KEY).count().filter(col("count") > threshold)
    )
    if not dense_cells.rows:
        return None

    def stage_cell_names(cell_points: DataFrame) -> DataFrame:
        distinct_names = cell_points.select(*CELL_KEY, "name", "signature").distinct()
        return stage_to_parquet(
            lookup_join(distinct_names, dense_cells, CELL_KEY, "left"), "names"
        )

    def explode_blocking_keys(names: DataFrame) -> DataFrame:
        keys = when(isnotnull("count"), blocking_keys(col("name"), rule.min_score))
        return names.withColumn(
            BLOCKING_KEY, explode(coalesce(keys, array(BLOCKING_KEY)))
        ).drop("count")

    cell_names = stage_cell_names(grid.homes(points))
    samples = first_rows(
        cell_names.dropna(subset="count"), CELL_KEY, [xxhash64("name")], SCOUT_NAMES
    )
    sample_matches = rule.alike(
        join_by_cell(samples, cell_names).filter(col("name_1") != col("name_2"))
    )
    matched_name = explode(array("name_1", "name_2")).alias("name")
    grouped_names = stage_to_parquet(
        sample_matches.select(matched_name).distinct(), "gathered-names"
    )
    ungrouped_names = stage_cell_names(
        grid.visits(shuffle_join(points, grouped_names, ["name"], "anti"))
    )
    cell_names = shuffle_join(
        cell_names, grouped_names.withColumn("gathered", lit(True)), ["name"], "left"
    )
    # Pairs of ungrouped names appear in both directions, so keep only one.
    keep_pair = col("gathered_2") | (col("name_1") < col("name_2"))
    return grouped_names, join_by_cell(
        explode_blocking_keys(ungrouped_names), explode_blocking_keys(cell_names)
    ).filter(keep_pair).drop("gathered_2")
