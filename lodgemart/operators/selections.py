"""Dashboard selections: the available filter options and the listings matching each selection.

A selection has up to four category lists, a host type and three ranges. A list that is empty or
contains every available option applies no filter, so it also matches null categories. Range
bounds are inclusive, and a null value passes any range filter.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from lodgemart.frames import create_small_dataframe
from lodgemart.functions.numeric import nan_to_null
from lodgemart.operators.cleaning import valid_listings
from lodgemart.operators.joins import equi_join, lookup_join
from lodgemart.operators.ordering import number_rows
from lodgemart.schemas import SUPPORT_TABLES
from lodgemart.session import run_concurrently
from lodgemart.sources.scratch import Measured, materialize, materialize_with_size

SELECTION_COLUMNS = SUPPORT_TABLES["dashboard_filters"]


class Facet(NamedTuple):
    """A categorical dashboard filter: its name, selection field and listing column."""

    name: str
    choice: str
    column: str


REGION = Facet("region", "regions", "neighbourhood_group_cleansed")
NEIGHBOURHOOD = Facet("neighbourhood", "neighbourhoods", "neighbourhood_cleansed")
ROOM_TYPE = Facet("room_type", "room_types", "room_type")
PROPERTY_TYPE = Facet("property_type", "property_types", "property_type")
FACETS = (REGION, NEIGHBOURHOOD, ROOM_TYPE, PROPERTY_TYPE)

RANGES = {
    "price": "price_clean",
    "rating": "review_scores_rating",
    "accommodates": "accommodates",
}

# Scaling applied to each range before binning into ``_RANGE_BUCKETS`` unit-width buckets from 0.
_RANGE_SCALES: dict[str, Callable[[Column], Column]] = {
    "price": lambda price: 2 * log2(greatest(price, lit(1.0))),
    "rating": lambda rating: 6.0 * rating,
    "accommodates": lambda guests: guests,
}
_RANGE_BUCKETS = 32

# Host types that apply a filter, mapped to the required superhost flag.
HOST_TYPES = {"Superhosts only": "t", "Non-superhosts only": "f"}


@dataclass(frozen=True)
class Selection:
    """One dashboard selection. Unset fields apply no filter."""

    regions: Sequence[str] | None = None
    neighbourhoods: Sequence[str] | None = None
    room_types: Sequence[str] | None = None
    property_types: Sequence[str] | None = None
    host_type: str | None = None
    price_lo: float | None = None
    price_hi: float | None = None
    rating_lo: float | None = None
    rating_hi: float | None = None
    accommodates_lo: int | None = None
    accommodates_hi: int | None = None


@dataclass(frozen=True)
class Cohort:
    """The valid listings for a dashboard panel: a single group, or one per saved selection.

    Equivalent saved selections are deduplicated into one group, keyed by their minimum id.
    ``aliases`` maps that ``filter_id`` to each ``saved_id``.
    """

    listings: DataFrame
    aliases: Measured | None = None

    @classmethod
    def of(cls, listings: DataFrame, selection: Selection | None = None) -> "Cohort":
        """Build a cohort of valid listings, optionally filtered by a selection."""
        valid = valid_listings(listings)
        return cls(valid if selection is None else apply_selection(valid, selection))

    @classmethod
    def for_each(cls, listings: DataFrame, selections: DataFrame) -> "Cohort":
        """Build a cohort with one row per valid listing and distinct matching selection."""
        valid = valid_listings(listings)
        normalized = materialize(_normalize_selections(valid, selections))
        fields = normalized.drop("filter_id").columns
        deduplicated = normalized.groupBy(*fields).agg(
            F.min("filter_id").alias("filter_id")
        )
        id_mapping = equi_join(
            normalized.withColumnRenamed("filter_id", "saved_id"), deduplicated, fields
        )
        matched, aliases = run_concurrently(
            listings.sparkSession,
            lambda: _join_matching_selections(valid, deduplicated),
            lambda: materialize_with_size(id_mapping.select("filter_id", "saved_id")),
        )
        return cls(matched, aliases)

    @property
    def keys(self) -> list[str]:
        """Return the grouping keys, which are the leading columns of every panel."""
        return [] if self.aliases is None else ["filter_id"]

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate each group to exactly one row; a selection with no matches gets nulls."""
        summary = self.listings.groupBy(*self.keys).agg(*aggregates)
        if self.aliases is None:
            return summary
        filter_ids = self.aliases.frame.filter(
            col("filter_id") == col("saved_id")
        ).select("filter_id")
        return filter_ids.join(summary, "filter_id", "left")

    def for_all_selections(self, panel: DataFrame) -> DataFrame:
        """Replicate a computed panel's rows for every equivalent saved selection."""
        return lookup_join(panel, self.aliases, ["filter_id"]).select(
            col("saved_id").alias("filter_id"), *panel.drop("filter_id").columns
        )


def filter_options(listings: DataFrame) -> DataFrame:
    """Return the distinct combinations of the four facets, including those with nulls."""
    return listings.select(
        *[col(facet.column).alias(facet.name) for facet in FACETS]
    ).distinct()


def filter_bounds(listings: DataFrame) -> DataFrame:
    """Return the minimum and maximum price, rating and capacity as range filter bounds."""
    columns = dict(zip(("price", "rating", "acc"), RANGES.values(), strict=True))
    bounds = (
        agg_func(column).alias(f"{agg_func.__name__}_{label}")
        for label, column in columns.items()
        for agg_func in (F.min, F.max)
    )
    return listings.agg(*bounds)


def get_facet_values(listings: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the available values of each facet for each selection.

    Neighbourhoods are limited to the selected regions. Values are indexed by facet and ``scope``
    (a region, or null for the whole market) so that they can be looked up with an equi-join.
    """
    global_scope = lit(None).cast("string")
    entries = [
        _facet_struct(facet.name, scope=global_scope, value=col(facet.name))
        for facet in FACETS
    ]
    scoped_value = when(col(REGION.name).isNotNull(), col(NEIGHBOURHOOD.name))
    entries.append(
        _facet_struct(NEIGHBOURHOOD.name, scope=col(REGION.name), value=scoped_value)
    )
    index = (
        filter_options(listings).select(inline(array(*entries))).dropna(subset="value")
    )

    is_scoped = (col("facet") == NEIGHBOURHOOD.name) & (size(REGION.choice) > 0)
    scopes = when(is_scoped, _distinct_values(col(REGION.choice))).otherwise(
        array(global_scope)
    )
    facets = explode(lit([facet.name for facet in FACETS]))
    lookup_keys = selections.withColumn("facet", facets).select(
        "filter_id", "facet", explode(scopes).alias("scope")
    )
    options = lookup_join(index.distinct(), lookup_keys, ["facet", "scope"])
    return options.select("filter_id", "facet", "value").distinct()


def build_cascading_options(listings: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the options per selection and facet, with a menu ``position`` ordered by value."""
    options = get_facet_values(listings, selections)
    numbered = number_rows(options, "position", ["value"], ["filter_id", "facet"])
    return numbered.withColumn("position", col("position").cast("int"))


def match_selections(listings: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per listing and matching saved selection, tagged with its ``filter_id``."""
    return _join_matching_selections(
        listings, _normalize_selections(listings, selections)
    )


def apply_selection(listings: DataFrame, selection: Selection) -> DataFrame:
    """Filter listings by one selection, using a plain filter to allow predicate pushdown."""
    row = (0, *asdict(selection).values())
    selection_df = create_small_dataframe(
        listings.sparkSession, [row], SELECTION_COLUMNS
    )
    normalized = _normalize_selections(listings, selection_df).first()
    return listings.filter(
        _selection_predicate(
            lambda name: lit(normalized[name]).cast(SELECTION_COLUMNS[name])
        )
    )


def _join_matching_selections(listings: DataFrame, selections: DataFrame) -> DataFrame:
    """Join listings to the normalized selections that they match.

    Each selection is indexed by one of its conditions: the values of its most selective facet,
    else the buckets of a range, else its host type. Listings probe this inverted index with their
    own values, which prunes most non-matches before the full predicate is applied. Only a
    selection with no filters is joined to every listing.
    """
    facets_by_selectivity = (NEIGHBOURHOOD, REGION, PROPERTY_TYPE, ROOM_TYPE)
    index_values = {facet.name: col(facet.choice) for facet in facets_by_selectivity}
    probe_values = {facet.name: col(facet.column) for facet in facets_by_selectivity}
    for label, column in RANGES.items():
        index_values[label], probe_values[label] = _buckets_in_range(label), _bucket(
            label, col(column)
        )
    flags = (
        when(col("host_type") == host_type, lit([flag]))
        for host_type, flag in HOST_TYPES.items()
    )
    index_values |= {"host": coalesce(*flags), "all": lit([""])}
    probe_values |= {"host": col("host_is_superhost"), "all": lit("")}

    def build_index_keys(name: str) -> Column:
        return transform(
            index_values[name],
            lambda value: _facet_struct(name, value=value.cast("string")),
        )

    index = materialize_with_size(
        selections.select("*", inline(coalesce(*map(build_index_keys, index_values))))
    )
    indexed_facets = sorted(
        name for (name,) in index.frame.select("facet").distinct().collect()
    )
    probe_keys = (
        _facet_struct(name, value=probe_values[name].cast("string"))
        for name in indexed_facets or ["all"]
    )
    keyed_listings = listings.select("*", inline(array(*probe_keys)))
    matched = lookup_join(keyed_listings, index, ["facet", "value"]).filter(
        _selection_predicate(col)
    )
    return matched.select("filter_id", *listings.columns)


def _bucket(label: str, value: Column) -> Column:
    """Return a bucket index that is non-decreasing in ``value``, or null for null input."""
    scaled = least(
        greatest(_RANGE_SCALES[label](value), lit(0)), lit(_RANGE_BUCKETS - 1)
    )
    return when(value.isNotNull(), scaled.cast("int"))


def _buckets_in_range(label: str) -> Column:
    """Return the buckets a range overlaps plus the null bucket, or null if it has no bounds."""
    low, high = (_bucket(label, col(f"{label}_{end}")) for end in ("lo", "hi"))
    buckets = sequence(zeroifnull(low), coalesce(high, lit(_RANGE_BUCKETS - 1)))
    return when(coalesce(low, high).isNotNull(), array_append(buckets, None))


def _normalize_selections(listings: DataFrame, selections: DataFrame) -> DataFrame:
    """Convert selections to canonical form: sorted distinct lists, and null for no-op filters."""
    host_type = when(col("host_type").isin(*HOST_TYPES), col("host_type"))
    bound_columns = (f"{label}_{end}" for label in RANGES for end in ("lo", "hi"))
    selections = selections.select(
        "filter_id",
        *(
            sort_array(_distinct_values(col(facet.choice))).alias(facet.choice)
            for facet in FACETS
        ),
        host_type.alias("host_type"),
        *(_range_bound(name).alias(name) for name in bound_columns),
    )
    selected = selections.unpivot(
        "filter_id",
        [col(facet.choice).alias(facet.name) for facet in FACETS],
        "facet",
        "value",
    ).withColumn("value", explode("value"))
    unselected = get_facet_values(listings, selections).join(
        selected, selected.columns, "anti"
    )
    partial_facets = unselected.groupBy("filter_id").agg(
        collect_set("facet").alias("_partial")
    )
    facet_filters = {
        facet.choice: when(
            (size(facet.choice) > 0) & array_contains("_partial", facet.name),
            col(facet.choice),
        )
        for facet in FACETS
    }
    return (
        selections.join(partial_facets, "filter_id", "left")
        .withColumns(facet_filters)
        .drop("_partial")
    )


def _selection_predicate(get_field: Callable[[str], Column]) -> Column:
    """Build the listing predicate for a normalized selection, read through ``get_field``."""
    conditions = [
        get_field(facet.choice).isNull()
        | array_contains(get_field(facet.choice), col(facet.column))
        for facet in FACETS
    ]
    for host_type, flag in HOST_TYPES.items():
        is_selected = get_field("host_type").eqNullSafe(host_type)
        conditions.append(~is_selected | (col("host_is_superhost") == flag))
    for label, column in RANGES.items():
        value = col(column)
        low, high = (get_field(f"{label}_{end}") for end in ("lo", "hi"))
        conditions.append(value.isNull() | low.isNull() | (value >= low))
        conditions.append(value.isNull() | high.isNull() | (value <= high))
    return reduce(and_, conditions)


def _range_bound(name: str) -> Column:
    return nan_to_null(col(name)) if SELECTION_COLUMNS[name] == "double" else col(name)


def _facet_struct(facet: str, **fields: Column) -> Column:
    return struct(
        lit(facet).alias("facet"), *[c.alias(name) for name, c in fields.items()]
    )


def _distinct_values(values: Column) -> Column:
    return array_distinct(array_compact(values))
