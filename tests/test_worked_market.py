"""Tests for dashboard panels and dimensions against hand-computed results on a small dataset.

The data includes a duplicate row, a mostly null listing, an invalid listing and ties in every
ranking. All names and review comments are synthetic.
"""

from datetime import date

import pytest

from tests.support import assert_same_rows, run_jobs, to_tuples, write_tables

ROOM, HOME = "private room", "entire home/apt"
LISTING_COLUMNS = (
    "id name host_id host_name host_is_superhost neighbourhood_cleansed"
    " neighbourhood_group_cleansed latitude longitude room_type accommodates price"
    " availability_365 number_of_reviews review_scores_rating review_scores_value"
    " hosts_time_as_host_years hosts_time_as_host_months"
).split()
LOFT_LISTING = (
    1,
    "Loft",
    7,
    "Zoe",
    "t",
    "orve",
    "Jura",
    46.5,
    6.5,
    ROOM,
    2,
    "$100",
    0,
    10,
    4.0,
    5.0,
    2,
    6,
)
HUT_LISTING = (
    2,
    "Hut",
    8,
    "Ben",
    "f",
    " ISK",
    "Jura",
    46.6,
    6.6,
    HOME,
    4,
    "$400",
    360,
    3,
    4.75,
    2.0,
    1,
    0,
)
SPARSE_LISTING = (3, None, 9, "Ben", None, "Isk", None, None, None, "Entire home/apt")
INVALID_LISTING = (
    4,
    "Odd",
    9,
    "Ben",
    "t",
    None,
    "Lake",
    46.5,
    6.5,
    "Hotel room",
    9,
    "-$50",
)

TABLES = {
    "listings_detailed": [
        dict(zip(LISTING_COLUMNS, row, strict=False))
        for row in (
            LOFT_LISTING,
            LOFT_LISTING,
            HUT_LISTING,
            SPARSE_LISTING,
            INVALID_LISTING,
        )
    ],
    "calendar": [
        {"listing_id": listing_id, "date": day, "available": available}
        for listing_id, day, available in [
            (1, "2024-03-31", "t"),
            (1, "2024-04-01", "f"),
            (2, "2024-03-31", None),
            (2, "2024-04-01", "f"),
            (2, "2024-04-01", "f"),
            (2, "soon", "f"),
            (9, "2024-04-01", "t"),
        ]
    ],
    "reviews_detailed": [
        {"id": review_id, "listing_id": listing_id, "date": day, "comments": comments}
        for review_id, listing_id, day, comments in [
            (11, 1, "2024-04-02", "Calm<br>bay"),
            (12, 2, "2024-04-02", "Cold"),
            (13, 2, "2024-03-31", None),
            (14, None, None, "Where?"),
        ]
    ],
    "neighbourhoods": [{"neighbourhood": "Orve", "neighbourhood_group": "Jura"}] * 2,
    "dashboard_filters": [
        {"filter_id": 1, "regions": [None], "price_lo": 400.0},
        {"filter_id": 2, "regions": ["Jura"], "room_types": [ROOM, ROOM]},
    ],
}

EXPECTED_LOFT_ROW = (
    1,
    7,
    "Zoe",
    "t",
    2.0,
    None,
    ROOM,
    2,
    0.0,
    0.0,
    100.0,
    4.0,
    3,
    True,
    "Orve",
    "Jura",
)
NO_NEIGHBOURHOOD_FIELDS = (None, None, True, None, None)
NULL_ASPECT_SCORES = [
    (name, None) for name in ("Accuracy", "Cleanliness", "Checkin", "Communication")
]
EXPECTED = {
    "market_kpis": [(4, 200.0, 4.25, 0.5, 1400.0, 2 / 3)],
    "room_type_mix": [(HOME, 2), (ROOM, 2)],
    "map_points": [
        *[(1, 46.5, 6.5, 100.0, 4.0, "Loft", ROOM, "Orve")] * 2,
        (2, 46.6, 6.6, 400.0, 4.75, "Hut", HOME, "Isk"),
    ],
    "top_neighbourhoods": [("Isk", 2, 400.0, 4.75), ("Orve", 2, 100.0, 4.0)],
    "price_histogram": [(0, 100.0, 106.0, 2), (49, 394.0, 400.0, 1)],
    "region_summary": [("Jura", 3, 200.0, 4.25), (None, 1, None, None)],
    "neighbourhood_detail": [
        ("Orve", "Jura", 2, 100.0, 4.0, 100.0),
        ("Isk", "Jura", 1, 400.0, 4.75, 0.0),
        ("Isk", None, 1, None, None, 0.0),
    ],
    "price_box_by_room": [(ROOM, 2, *[100.0] * 5, 0), (HOME, 1, *[400.0] * 5, 0)],
    "price_by_capacity": [(2, 100.0, 2), (4, 400.0, 1)],
    "price_rating_points": [
        (1, 4.0, 100.0, ROOM),
        (1, 4.0, 100.0, ROOM),
        (2, 4.75, 400.0, HOME),
    ],
    "availability_trend": [
        (2024, 3, "March", 2 / 3, 3, "Mar 2024"),
        (2024, 4, "April", 0.0, 4, "Apr 2024"),
    ],
    "availability_histogram": [(0, 0.0, 9.0, 2), (39, 351.0, 360.0, 1)],
    "occupancy_histogram": [(0, 0.5, 0.5125, 2), (39, 0.9875, 1.0, 1)],
    "review_volume_trend": [
        (2024, 3, 1, date(2024, 3, 1)),
        (2024, 4, 3, date(2024, 4, 1)),
    ],
    "review_subscores": [*NULL_ASPECT_SCORES, ("Location", None), ("Value", 4.0)],
    "recent_reviews": [
        *[(11, date(2024, 4, 2), "Loft", "Orve", "Calm\n\nbay")] * 2,
        (12, date(2024, 4, 2), "Hut", "Isk", "Cold"),
    ],
    "superhost_comparison": [
        ("Superhost", 2, 100.0, 4.0, 10.0, 2.5),
        ("Regular host", 1, 400.0, 4.75, 3.0, 1.0),
    ],
    "top_hosts": [("Ben", 2, 400.0), ("Zoe", 2, 100.0)],
    "filter_options": [
        ("Jura", "Orve", ROOM, None),
        ("Jura", "Isk", HOME, None),
        (None, "Isk", HOME, None),
    ],
    "filter_bounds": [(100.0, 400.0, 4.0, 4.75, 2, 4)],
    "filtered_listings": [
        (1, 2, "Jura", "Isk", HOME, None, "f", 400.0, 4.75, 4),
        (1, 3, None, "Isk", HOME, None, None, None, None, None),
        *[(2, 1, "Jura", "Orve", ROOM, None, "t", 100.0, 4.0, 2)] * 2,
    ],
    "build_dim_date": [
        (date(2024, 3, 31), 20240331, 31, 3, "March", 1, 2024, "Sunday", True),
        (date(2024, 4, 1), 20240401, 1, 4, "April", 2, 2024, "Monday", False),
        (date(2024, 4, 2), 20240402, 2, 4, "April", 2, 2024, "Tuesday", False),
    ],
    "build_dim_neighbourhood": [
        (1, None, None, -50.0, 1, None),
        (2, "Isk", None, 400.0, 2, 4.75),
        (3, "Orve", "Jura", 100.0, 2, 4.0),
    ],
    "build_dim_listing": [
        EXPECTED_LOFT_ROW,
        EXPECTED_LOFT_ROW,
        (
            2,
            8,
            "Ben",
            "f",
            1.0,
            None,
            HOME,
            4,
            0.0,
            0.0,
            400.0,
            4.75,
            2,
            True,
            "Isk",
            None,
        ),
        (
            3,
            9,
            "Ben",
            None,
            None,
            None,
            HOME,
            None,
            0.0,
            0.0,
            None,
            None,
            2,
            False,
            "Isk",
            None,
        ),
        (
            4,
            9,
            "Ben",
            "t",
            None,
            None,
            "hotel room",
            9,
            0.0,
            0.0,
            -50.0,
            *NO_NEIGHBOURHOOD_FIELDS,
        ),
    ],
    "build_fact_reviews": [
        (11, 1, 20240402, None, 11),
        (12, 2, 20240402, None, 4),
        (13, 2, 20240331, None, None),
        (14, None, None, None, 6),
    ],
    "fk_integrity": [
        ("fact_calendar", "listing_key", 7, 1),
        ("fact_calendar", "date_id", 7, 1),
        ("fact_reviews", "listing_key", 4, 1),
        ("fact_reviews", "date_id", 4, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs(
        spark, write_tables(tmp_path_factory.mktemp("worked"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_results_match_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", ["room_type_mix", "top_neighbourhoods", "top_hosts"])
def test_ties_are_broken_by_name(results, name):
    assert to_tuples(results[name].result()) == EXPECTED[name]
