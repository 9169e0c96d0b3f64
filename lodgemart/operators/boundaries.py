"""Point-in-polygon lookup for boundary polygons, implemented as an equi-join.

Each polygon is indexed on a grid whose cells are just larger than its bounding box, so it overlaps
at most four cells regardless of its size. Cells are split into horizontal strips, and each strip
stores only the edges in its latitude range. A point is tested only against the edges in its strip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    ceil,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    hypot,
    json_array_length,
    least,
    lit,
    log2,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from lodgemart.functions.numeric import is_finite
from lodgemart.functions.text import extract_json_string, normalize_place
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.proximity import filter_finite_coordinates
from lodgemart.sources.scratch import materialize_with_size

# A point within this many degrees of an edge counts as covered.
TOLERANCE = 1e-9

_POINT_COLUMNS = ["latitude", "longitude"]
_STRIP_KEYS = ["cell_size", "cell_column", "strip"]
_STRIPS_PER_CELL = 32
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def locate_listings(listings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Check whether each listing's coordinates fall within its declared neighbourhood.

    ``matches`` counts the neighbourhoods whose polygons cover the point. ``status`` is
    ``no_coordinates``, ``outside``, ``agrees`` or ``differs``. ``located_neighbourhood`` is the
    declared name if it matches, and otherwise the first matching name in sort order.
    """
    declared_name = col("neighbourhood_cleansed")
    matched_names = col("names")
    locations = listings.select("id", *_POINT_COLUMNS, declared_name)
    matches = find_covering_polygons(
        filter_finite_coordinates(locations).select(*_POINT_COLUMNS).distinct(),
        parse_polygons(boundaries),
    )
    matches_declared = array_contains(matched_names, declared_name)
    status = (
        when(matches_declared, "agrees")
        .when(matched_names.isNotNull(), "differs")
        .when(is_finite(col("latitude")) & is_finite(col("longitude")), "outside")
        .otherwise("no_coordinates")
    )
    return lookup_join(locations, matches, _POINT_COLUMNS, "left").select(
        *locations.columns,
        zeroifnull(array_size(matched_names)).cast("bigint").alias("matches"),
        status.alias("status"),
        when(matches_declared, declared_name)
        .otherwise(array_min(matched_names))
        .alias("located_neighbourhood"),
    )


def parse_polygons(boundaries: DataFrame) -> DataFrame:
    """Parse valid, named GeoJSON features into one row per polygon, with ``name`` and ``rings``.

    A feature is valid if it is a Polygon or MultiPolygon whose rings are all closed and have at
    least four numeric positions. Features repeated across loads are deduplicated before parsing.
    """
    geometry = col("geometry")

    def parse_coordinates(depth: int) -> Column:
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        return from_json(geometry, schema, _STRICT_JSON_OPTIONS)["coordinates"]

    def is_valid_position(position: Column) -> Column:
        return (array_size(position) >= 2) & forall(position, is_finite)

    def is_valid_ring(ring: Column) -> Column:
        is_closed = get(ring, 0) == try_element_at(ring, lit(-1))
        return (array_size(ring) >= 4) & is_closed & forall(ring, is_valid_position)

    geometry_type = extract_json_string(geometry, "type")
    polygons = when(geometry_type == "Polygon", array(parse_coordinates(3)))
    polygons = polygons.when(geometry_type == "MultiPolygon", parse_coordinates(4))
    # Spark's JSON parsers stop after the first value, so check for trailing content separately.
    is_single_value = json_array_length(concat(lit("["), geometry, lit(",0]"))) == 2
    valid_geometries = F.filter(
        array(when(is_single_value, polygons)),
        lambda multipolygon: forall(
            multipolygon, lambda rings: forall(rings, is_valid_ring)
        ),
    )
    name = normalize_place(
        extract_json_string(col("properties"), "neighbourhood")
    ).alias("name")
    features = boundaries.select(name, geometry).dropna().distinct()
    return features.select("name", explode(flatten(valid_geometries)).alias("rings"))


def find_covering_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return each distinct covered point with the ``names`` of the polygons that cover it.

    ``polygons`` is the output of ``parse_polygons``.
    """
    edge_index = materialize_with_size(_index_edges_by_strip(polygons))
    # Cell sizes are powers of two, so there are few distinct values to collect.
    cell_sizes = sorted(
        size for (size,) in edge_index.frame.select("cell_size").distinct().collect()
    )
    query_points = points.withColumn(
        "cell_size", explode(lit(cell_sizes).cast("array<double>"))
    )
    query_points = query_points.withColumns(
        {
            "cell_column": _grid_column_index(col("longitude")),
            "strip": _strip_index(col("latitude")),
        }
    )
    covered = lookup_join(query_points, edge_index, _STRIP_KEYS).filter(
        _covers_point(col("edges"))
    )
    return covered.groupBy(*_POINT_COLUMNS).agg(collect_set("name").alias("names"))


def _grid_column_index(longitude: Column) -> Column:
    return floor(longitude / col("cell_size"))


def _strip_index(latitude: Column) -> Column:
    return floor(latitude / col("cell_size") * _STRIPS_PER_CELL)


def _index_edges_by_strip(polygons: DataFrame) -> DataFrame:
    """Index each polygon's ``edges`` by the grid cells and strips its bounding box overlaps."""

    def build_ring_edges(ring: Column, ring_index: Column) -> Column:
        def build_edge(end: Column, index: Column) -> Column:
            endpoints = {
                "x1": ring[index][0],
                "y1": ring[index][1],
                "x2": end[0],
                "y2": end[1],
            }
            return struct(
                ring_index.alias("ring"),
                *(coord.alias(name) for name, coord in endpoints.items()),
            )

        return transform(F.slice(ring, 2, F.size(ring)), build_edge)

    def overlaps_strip(edge: Column) -> Column:
        min_y = least(edge["y1"], edge["y2"])
        max_y = greatest(edge["y1"], edge["y2"])
        return col("strip").between(
            _strip_index(min_y - margin), _strip_index(max_y + margin)
        )

    margin = 2 * TOLERANCE
    west, east, south, north = map(col, ("west", "east", "south", "north"))
    bounding_box = {
        "west": array_min("edges.x1") - margin,
        "east": array_max("edges.x1") + margin,
        "south": array_min("edges.y1") - margin,
        "north": array_max("edges.y1") + margin,
    }
    extent = greatest(east - west, north - south, lit(margin))
    return (
        polygons.select(
            "name", flatten(transform("rings", build_ring_edges)).alias("edges")
        )
        .withColumns(bounding_box)
        .withColumn("cell_size", F.pow(2.0, ceil(log2(extent))))
        .withColumn(
            "strip", explode(sequence(_strip_index(south), _strip_index(north)))
        )
        .withColumn("edges", F.filter("edges", overlaps_strip))
        .withColumn(
            "cell_column",
            explode(sequence(_grid_column_index(west), _grid_column_index(east))),
        )
        .select(*_STRIP_KEYS, "name", "edges")
    )


def _covers_point(edges: Column) -> Column:
    """Check whether the point is on an edge, or inside the exterior ring and outside all holes.

    Containment is tested by ray casting, applying the even-odd rule to each ring.
    """
    x, y = col("longitude"), col("latitude")

    def is_on_edge(edge: Column) -> Column:
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        offset_x = x - edge["x1"]
        offset_y = y - edge["y1"]
        projection = try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy)
        clamped = greatest(least(projection, lit(1.0)), lit(0.0))
        return hypot(offset_x - clamped * dx, offset_y - clamped * dy) <= TOLERANCE

    def crosses_ray(edge: Column) -> Column:
        inverse_slope = try_divide(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"])
        spans_latitude = (edge["y1"] > y) != (edge["y2"] > y)
        return spans_latitude & (x < edge["x1"] + (y - edge["y1"]) * inverse_slope)

    def toggle_ring(rings: Column, ring: Column) -> Column:
        with_ring = array_append(rings, ring)
        return when(array_contains(rings, ring), array_remove(rings, ring)).otherwise(
            with_ring
        )

    containing_rings = aggregate(
        F.filter(edges, crosses_ray)["ring"], array().cast("array<int>"), toggle_ring
    )
    return (containing_rings == lit([0])) | exists(edges, is_on_edge)
