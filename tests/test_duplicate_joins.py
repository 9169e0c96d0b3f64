"""Tests that duplicate detection does not broadcast listings through the driver."""

import re

import pytest

from lodgemart import settings
from lodgemart.operators.matching import MatchRule
from lodgemart.operators.proximity import CELL_KEY
from lodgemart.plans.quality import jobs
from tests import brute_force
from tests.support import assert_same_rows, read_rows, write_tables

# Join keys of the small lookup tables of dense grid cells and skewed keys.
DENSE_CELL_JOIN_KEYS = {*CELL_KEY, "_key"}


@pytest.fixture
def street(tmp_path):
    """Return a folder with two nearby duplicate listings and a distant one with the same name."""
    locations = enumerate([46.5, 46.5005, 46.9], start=1)
    rows = [
        {"id": n, "name": "Loft", "latitude": lat, "longitude": 6.5}
        for n, lat in locations
    ]
    return write_tables(tmp_path, listings_detailed=rows)


@pytest.fixture
def cell_joins(monkeypatch, capsys):
    """Return a function that extracts the grid-cell join strategies from captured plans."""
    original_alike = MatchRule.alike

    def explain_and_match(rule, pairs):
        pairs.explain()
        return original_alike(rule, pairs)

    monkeypatch.setattr(MatchRule, "alike", explain_and_match)
    return lambda: set(re.findall(r"(\w+Join) \[cell_row", capsys.readouterr().out))


@pytest.fixture
def resort(tmp_path, configure):
    """Return a folder with a dense cell, an adjoining listing chain and many exact duplicates."""
    configure({settings.CELL_SKEW_THRESHOLD: "3", settings.ROWS_PER_TASK: "60"})
    latitudes = [46.5015 + n / 1e5 for n in range(30)] + [
        46.5022 + n * 0.0007 for n in range(5)
    ]
    locations = [*enumerate(reversed(latitudes)), *[(99, 46.9)] * 70]
    rows = [
        {"id": n, "name": f"Resort unit {n % 3}", "latitude": lat, "longitude": 6.501}
        for n, lat in locations
    ]
    return write_tables(tmp_path, listings_detailed=rows)


@pytest.fixture
def broadcast_keys(spark, monkeypatch, capsys):
    """Return a function that extracts broadcast join keys from intermediate and final plans."""
    dataframe_cls = type(spark.range(0))

    def wrap_with_explain(action):
        def wrapper(df):
            df.explain()
            return action(df)

        return wrapper

    def get_broadcast_keys(result_df):
        result_df.explain()
        join_pattern = r"BroadcastHashJoin \[(?P<Left>.*?)\], \[(?P<Right>.*?)\], \w+, Build(?P<side>\w+)"
        plans = capsys.readouterr().out
        build_side_keys = " ".join(
            match[match["side"]] for match in re.finditer(join_pattern, plans)
        )
        return set(re.findall(r"(?:_right_)?(\w+)#", build_side_keys))

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", wrap_with_explain(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(wrap_with_explain(dataframe_cls.write.fget))
    )
    return get_broadcast_keys


def test_fuzzy_duplicates_use_sort_merge_join_on_cells(spark, street, cell_joins):
    assert_same_rows(
        jobs.fuzzy_duplicates(spark, street), [(1, 2, "Loft", "Loft", 100, "fuzzy")]
    )
    assert cell_joins() == {"SortMergeJoin"}


def test_quality_checks_use_sort_merge_join_on_cells(spark, street, cell_joins):
    summary_df = jobs.run_quality_checks(spark, street)
    assert_same_rows(summary_df.filter("findings > 0"), [("duplicates_fuzzy", 1, 1)])
    assert cell_joins() == {"SortMergeJoin"}


def test_duplicate_clusters_use_sort_merge_join_on_cells(spark, street, cell_joins):
    assert_same_rows(jobs.duplicate_clusters(spark, street), [(1, 1, 2), (2, 1, 2)])
    assert cell_joins() == {"SortMergeJoin"}


def test_quality_checks_do_not_broadcast_listings_names_or_matches(
    spark, resort, broadcast_keys
):
    summary_df = jobs.run_quality_checks(spark, resort)
    fuzzy_count = len(
        brute_force.assign_duplicates(read_rows(resort, "listings_detailed"))
    )
    expected = [
        ("duplicates_exact", 70, 70),
        ("duplicates_fuzzy", fuzzy_count, fuzzy_count),
    ]
    assert_same_rows(summary_df.filter("findings > 0"), expected)
    assert broadcast_keys(summary_df) == {*DENSE_CELL_JOIN_KEYS, "column_name"}


def test_duplicate_clusters_do_not_broadcast_listings_names_or_labels(
    spark, resort, broadcast_keys
):
    clusters_df = jobs.duplicate_clusters(spark, resort)
    assert_same_rows(
        clusters_df,
        brute_force.cluster_duplicates(read_rows(resort, "listings_detailed")),
    )
    assert broadcast_keys(clusters_df) == DENSE_CELL_JOIN_KEYS
