"""Tests for the point-in-polygon join against hand-computed cases and brute-force ray casting."""

import json
import math
import random
from itertools import pairwise

from lodgemart.operators.boundaries import locate_listings
from tests.support import assert_same_rows, make_raw_df


def make_square(west, south, side):
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [[west + side * x, south + side * y] for x, y in corners]


def make_feature(name, coordinates, geometry_type="Polygon"):
    geometry = json.dumps({"coordinates": coordinates, "type": geometry_type})
    return {"properties": json.dumps({"neighbourhood": name}), "geometry": geometry}


def run_spatial_join(spark, points, features):
    columns = ("id", "longitude", "latitude", "neighbourhood_cleansed")
    rows = [
        dict(zip(columns, (listing_id, *point), strict=True))
        for listing_id, point in enumerate(points)
    ]
    listings_df = make_raw_df(spark, "listings_detailed", rows)
    located_df = locate_listings(
        listings_df, make_raw_df(spark, "neighbourhoods_geo", features)
    )
    return located_df.select("id", "matches", "status", "located_neighbourhood")


def test_spatial_join_edge_cases(spark, each_strategy):
    enclosing_ring = make_square(-50, -50, 100)
    valid_feature = make_feature("Broken", [enclosing_ring])
    # All features after the first four are deliberately malformed.
    features = [
        make_feature(" ring ", [make_square(0, 0, 4), make_square(1, 1, 2)]),
        make_feature("RING", [make_square(0, 0, 4)[::-1], make_square(1, 1, 2)]),
        make_feature(
            "Isles",
            [[make_square(3.5, 3.5, 1)], [make_square(-9, -9, 0.001)]],
            "MultiPolygon",
        ),
        make_feature(
            "Hill", [[[*position, 800] for position in make_square(20, 20, 1)]]
        ),
        make_feature(None, [enclosing_ring]),
        make_feature("Open", [enclosing_ring[:-1]]),
        make_feature("Short", [enclosing_ring, [[0, 0], [1, 1], [0, 0]]]),
        make_feature("Text", [[[str(x), y] for x, y in enclosing_ring]]),
        make_feature("Gap", [[enclosing_ring], [[[0, None]] * 4]], "MultiPolygon"),
        make_feature("Line", [enclosing_ring], "MultiLineString"),
        make_feature("Nothing", []),
        valid_feature | {"geometry": valid_feature["geometry"][:-1]},
        valid_feature | {"geometry": valid_feature["geometry"] + "]"},
    ]
    cases = {
        (0.5, 0.5, "Ring"): (1, "agrees", "Ring"),
        (0.5, 1.0, None): (1, "differs", "Ring"),
        (2.0, 2.0, "Ring"): (0, "outside", None),
        (2.0, 1.0, "Ring"): (1, "agrees", "Ring"),
        (-5e-10, 0.0, "Ring"): (1, "agrees", "Ring"),
        (-2e-9, 0.0, "Ring"): (0, "outside", None),
        (3.7, 3.7, "Ring"): (2, "agrees", "Ring"),
        (4.0, 4.0, "Hill"): (2, "differs", "Isles"),
        (-8.9995, -8.9995, "Isles"): (1, "agrees", "Isles"),
        (20.5, 20.5, "Hill"): (1, "agrees", "Hill"),
        (1e300, -1e300, "Ring"): (0, "outside", None),
        (None, 0.5, "Ring"): (0, "no_coordinates", None),
        (0.5, math.inf, "Ring"): (0, "no_coordinates", None),
    }
    expected = [
        (listing_id, *result) for listing_id, result in enumerate([*cases.values()] * 2)
    ]
    assert_same_rows(run_spatial_join(spark, [*cases] * 2, features), expected)


def test_spatial_join_matches_brute_force_ray_casting(spark):
    rng = random.Random(1)

    def make_random_ring():
        x = rng.uniform(-2, 2)
        y = rng.uniform(-2, 2)
        size = 2 ** rng.uniform(-2, 2)
        ring = [[x + size * rng.random(), y + size * rng.random()] for _ in range(15)]
        return [*ring, ring[0]]

    def is_inside(x, y, ring):
        spanning_edges = ((a, b) for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y))
        return (
            sum(
                x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                for a, b in spanning_edges
            )
            % 2
        )

    polygons = [
        (rng.choice("ABCDEFGH"), [make_random_ring(), make_random_ring()])
        for _ in range(40)
    ]
    points = [(rng.uniform(-2, 3), rng.uniform(-2, 3), None) for _ in range(800)]
    expected = []
    for listing_id, (x, y, _) in enumerate(points):
        names = {
            name
            for name, (exterior, hole) in polygons
            if is_inside(x, y, exterior) > is_inside(x, y, hole)
        }
        status = "differs" if names else "outside"
        expected.append((listing_id, len(names), status, min(names, default=None)))
    assert_same_rows(
        run_spatial_join(
            spark, points, [make_feature(*polygon) for polygon in polygons]
        ),
        expected,
    )
