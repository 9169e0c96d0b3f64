"""Tests for dashboard panels with batched saved selections and single ad hoc selections."""

import math
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lodgemart.operators import panels
from lodgemart.operators.selections import Cohort, Selection
from lodgemart.plans.dashboard.panels import room_type_mix
from lodgemart.plans.dashboard.refresh import refresh_dashboard
from lodgemart.specifications import (
    load_specifications,
    read_sql_file,
    prepend_shared_views,
)
from lodgemart.warehouse import Warehouse
from tests.odd_market import FILTER_SELECTIONS, make_edge_case_tables
from tests.support import assert_same_table, run_duckdb_query, to_tuples, write_tables


@pytest.fixture(scope="module")
def selected(odd):
    """Return the listings matching each saved selection, computed with DuckDB."""
    listings = run_duckdb_query(
        odd, prepend_shared_views("SELECT * FROM selected_listings")
    )
    return [
        listings.filter(pc.field("filter_id") == filter_id)
        for filter_id in range(len(FILTER_SELECTIONS))
    ]


def run_panel_query(odd, panel_name, listings):
    sql = prepend_shared_views(
        read_sql_file(panel_name).replace("valid_listings", "chosen")
    )
    return run_duckdb_query(odd, sql, chosen=listings)


def test_refresh_matches_sql_for_1000_saved_selections(spark, tmp_path):
    choice = random.Random(1).choice

    def make_saved_selection(filter_id):
        filters = {
            "price_lo": choice([None, None, -5.0, 32.0, 45.25, 120.0]),
            "price_hi": choice([None, None, 0.0, 64.0, 181.0, math.inf]),
            "rating_lo": choice([None, None, 3.5, 4.5]),
            "accommodates_hi": choice([None, None, 1, 3, 2**62]),
            "host_type": choice(
                [None, "All", "Superhosts only", "Non-superhosts only"]
            ),
        }
        return {
            "filter_id": filter_id,
            **filters,
            **choice([{}, choice(FILTER_SELECTIONS)]),
        }

    folder = write_tables(
        tmp_path,
        **make_edge_case_tables()
        | {"dashboard_filters": map(make_saved_selection, range(1000))}
    )
    expected = run_duckdb_query(folder, load_specifications()["refresh_dashboard"])
    assert_same_table(refresh_dashboard(spark, folder), expected)


@pytest.mark.parametrize("number", range(len(FILTER_SELECTIONS)))
def test_ad_hoc_selection_matches_sql(spark, odd, selected, number):
    actual_df = room_type_mix(spark, odd, Selection(**FILTER_SELECTIONS[number]))
    assert_same_table(
        actual_df, run_panel_query(odd, "room_type_mix", selected[number])
    )


def test_nan_filter_bounds_are_ignored(spark, odd):
    actual_df = room_type_mix(
        spark, odd, Selection(price_lo=math.nan, rating_hi=math.nan)
    )
    assert_same_table(actual_df, room_type_mix(spark, odd))


def test_ranked_panels_are_sorted(spark, odd):
    cohort = Cohort.of(Warehouse(spark, odd).listings())
    for panel in (
        panels.room_type_mix,
        panels.region_summary,
        panels.top_neighbourhoods,
    ):
        counts = [row[1] for row in to_tuples(panel(cohort))]
        assert counts == sorted(counts, reverse=True)
    host_id_sql = prepend_shared_views(
        read_sql_file("top_hosts").replace("host_name", "host_id")
    )
    top_hosts_df = panels.top_hosts(cohort, host="host_id").drop("avg_price")
    assert to_tuples(top_hosts_df) == to_tuples(
        run_duckdb_query(odd, host_id_sql).drop(["avg_price"])
    )
