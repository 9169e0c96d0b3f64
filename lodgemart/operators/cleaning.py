"""Type casting and standardisation of the raw tables. No step drops rows or imputes prices."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lodgemart.functions.numeric import is_finite, round_half_even, nan_to_null
from lodgemart.functions.parsing import parse_day, parse_flag, parse_price
from lodgemart.functions.text import normalize_category, normalize_place
from lodgemart.schemas import EXPORT_SCHEMAS, quoted
from lodgemart.settings import MARKET_BOUNDS

COORDINATE_PLACES = 5


@dataclass(frozen=True)
class MarketBounds:
    """Inclusive bounding box for valid listing coordinates."""

    latitude: tuple[float, float] = (46.0, 47.0)
    longitude: tuple[float, float] = (6.0, 7.5)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "MarketBounds":
        """Return the bounding box from the session config, or the default if unset."""
        configured_bounds = spark.conf.get(MARKET_BOUNDS, None)
        if configured_bounds is None:
            return cls()
        south, north, west, east = map(float, configured_bounds.split(","))
        return cls((south, north), (west, east))


DEFAULT_BOUNDS = MarketBounds()


def _export_schema_without(table: str, *excluded: str) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in EXPORT_SCHEMAS[table].items()
        if name not in excluded
    }


# Columns that are always present in a cleaned listings table, even if they are missing or empty
# in the export. All other columns are passed through.
CORE_COLUMNS = {
    "listings_detailed": _export_schema_without(
        "listings_detailed", "description", "host_response_rate", "minimum_nights"
    ),
    "listings_summary": _export_schema_without(
        "listings_summary", "host_name", "license"
    ),
}


def clean_listings_detailed(
    raw: DataFrame, bounds: MarketBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Standardise detailed listings and add ``price_clean`` and ``flag_invalid``."""
    rules = {
        "host_since": parse_day,
        "neighbourhood_cleansed": normalize_place,
        "property_type": normalize_category,
        "room_type": normalize_category,
        "bathrooms_text": normalize_category,
        "bedrooms": _zero_if_missing,
        "beds": _zero_if_missing,
        "calendar_last_scraped": parse_day,
        "first_review": parse_day,
        "last_review": parse_day,
    }
    return _clean_listings(
        _add_missing_columns(raw, CORE_COLUMNS["listings_detailed"]), rules, bounds
    )


def clean_listings_summary(
    raw: DataFrame, bounds: MarketBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Standardise summary listings and add ``price_clean`` and ``flag_invalid``."""
    rules = {
        "host_since": parse_day,
        "neighbourhood_group": normalize_place,
        "neighbourhood": normalize_place,
        "room_type": normalize_category,
        "beds": _zero_if_missing,
        "last_review": parse_day,
    }
    return _clean_listings(
        _add_missing_columns(raw, CORE_COLUMNS["listings_summary"]), rules, bounds
    )


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Parse calendar dates and flags and add parsed price columns, null where prices are missing."""
    return _add_missing_columns(raw, EXPORT_SCHEMAS["calendar"]).withColumns(
        {
            "date": parse_day(col("date")),
            "available": parse_flag(col("available")),
            "price_clean": parse_price(col("price")),
            "adjusted_price_clean": parse_price(col("adjusted_price")),
        }
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Parse the ``date`` column of either review export."""
    return _add_missing_columns(raw, {"date": "string"}).withColumn(
        "date", parse_day(col("date"))
    )


def clean_neighbourhoods(raw: DataFrame) -> DataFrame:
    """Normalise neighbourhood and region names to match the cleaned listings."""
    schema = EXPORT_SCHEMAS["neighbourhoods"]
    normalized_columns = {name: normalize_place(col(name)) for name in schema}
    return _add_missing_columns(raw, schema).withColumns(normalized_columns)


def clean_boundaries(raw: DataFrame) -> DataFrame:
    """Return boundary features unchanged; their JSON is only parsed when building a map."""
    return raw


def valid_listings(listings: DataFrame) -> DataFrame:
    """Keep the cleaned listings that are not flagged as invalid."""
    return listings.filter(~col("flag_invalid"))


def missing_to_null(name: str, dtype: str) -> Column:
    """Return the named column, converting NaN to null for floating-point types."""
    column = col(quoted(name))
    return nan_to_null(column) if dtype in ("double", "float") else column


def find_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> list[str]:
    """Return the sorted names of columns that are entirely null or NaN, excluding ``keep``."""
    candidates = [(name, dtype) for name, dtype in df.dtypes if name not in keep]
    if not candidates:
        return []
    counts = df.agg(
        *[F.count(missing_to_null(name, dtype)) for name, dtype in candidates]
    ).first()
    return sorted(
        name for (name, _), count in zip(candidates, counts, strict=True) if count == 0
    )


def _clean_listings(
    raw: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]],
    bounds: MarketBounds,
) -> DataFrame:
    dtypes = dict(raw.dtypes)
    columns = {name: missing_to_null(name, dtype) for name, dtype in dtypes.items()}
    for name, rule in {
        **rules,
        "latitude": _round_coordinate,
        "longitude": _round_coordinate,
    }.items():
        columns[name] = rule(columns[name])

    if dtypes["price"] == "string":
        price = parse_price(col("price"))
        # Most consumers only filter on the flag, so check for a minus sign first to skip parsing.
        is_negative = col("price").contains("-") & (price < 0)
    else:
        price = when(is_finite(col("price")), col("price").cast("double"))
        is_negative = price < 0
    is_invalid = (
        is_negative
        | ~columns["latitude"].between(*bounds.latitude)
        | ~columns["longitude"].between(*bounds.longitude)
    )
    columns |= {"price_clean": price, "flag_invalid": coalesce(is_invalid, lit(False))}
    return raw.select(*[column.alias(name) for name, column in columns.items()])


def _add_missing_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    existing = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def _round_coordinate(degrees: Column) -> Column:
    return round_half_even(degrees, COORDINATE_PLACES)


def _zero_if_missing(count: Column) -> Column:
    return coalesce(count, lit(0.0))
