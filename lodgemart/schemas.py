"""Schemas of the warehouse's input tables."""

from collections.abc import Mapping

# Added to every raw row at ingestion.
LINEAGE_COLUMNS = {
    "city": "string",
    "source_file": "string",
    "ingested_at": "timestamp",
}

REVIEW_ASPECTS = (
    "accuracy",
    "cleanliness",
    "checkin",
    "communication",
    "location",
    "value",
)

# Expected columns of each export. A file may have missing or extra columns.
EXPORT_SCHEMAS = {
    "listings_summary": {
        "id": "bigint",
        "name": "string",
        "host_id": "bigint",
        "host_name": "string",
        "host_since": "string",
        "neighbourhood_group": "string",
        "neighbourhood": "string",
        "latitude": "double",
        "longitude": "double",
        "room_type": "string",
        "beds": "double",
        "price": "double",
        "minimum_nights": "bigint",
        "number_of_reviews": "bigint",
        "last_review": "string",
        "availability_365": "bigint",
        "license": "string",
    },
    "listings_detailed": {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "host_id": "bigint",
        "host_name": "string",
        "host_since": "string",
        "hosts_time_as_host_years": "double",
        "hosts_time_as_host_months": "double",
        "host_response_rate": "string",
        "host_is_superhost": "string",
        "neighbourhood_cleansed": "string",
        "neighbourhood_group_cleansed": "string",
        "latitude": "double",
        "longitude": "double",
        "property_type": "string",
        "room_type": "string",
        "accommodates": "bigint",
        "bathrooms_text": "string",
        "bedrooms": "double",
        "beds": "double",
        "price": "string",
        "minimum_nights": "bigint",
        "availability_365": "bigint",
        "calendar_last_scraped": "string",
        "number_of_reviews": "bigint",
        "first_review": "string",
        "last_review": "string",
        "review_scores_rating": "double",
        **{f"review_scores_{aspect}": "double" for aspect in REVIEW_ASPECTS},
    },
    "reviews_summary": {"listing_id": "bigint", "date": "string"},
    "reviews_detailed": {
        "id": "bigint",
        "listing_id": "bigint",
        "date": "string",
        "reviewer_id": "bigint",
        "comments": "string",
    },
    "calendar": {
        "listing_id": "bigint",
        "date": "string",
        "available": "string",
        "price": "string",
        "adjusted_price": "string",
        "minimum_nights": "bigint",
        "maximum_nights": "bigint",
    },
    "neighbourhoods": {"neighbourhood": "string", "neighbourhood_group": "string"},
    "neighbourhoods_geo": {"properties": "string", "geometry": "string"},
}

RAW_TABLES = {
    name: {**columns, **LINEAGE_COLUMNS} for name, columns in EXPORT_SCHEMAS.items()
}

# Input tables that are maintained separately from the exports.
SUPPORT_TABLES = {
    "export_files": {
        "file_id": "bigint",
        "city": "string",
        "delivered_at": "timestamp",
        "file_path": "string",
        "file_bytes": "binary",
    },
    "load_ledger": {
        "id": "bigint",
        "city": "string",
        "source_file": "string",
        "file_hash": "string",
        "target_table": "string",
        "row_count": "bigint",
        "status": "string",
        "ingested_at": "timestamp",
    },
    "review_labels": {"review_id": "bigint", "stars": "int", "holdout": "boolean"},
    "sentiment_weights": {
        "token": "string",
        **{f"weight_{star}": "int" for star in range(1, 6)},
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "regions": "array<string>",
        "neighbourhoods": "array<string>",
        "room_types": "array<string>",
        "property_types": "array<string>",
        "host_type": "string",
        "price_lo": "double",
        "price_hi": "double",
        "rating_lo": "double",
        "rating_hi": "double",
        "accommodates_lo": "bigint",
        "accommodates_hi": "bigint",
    },
}


def quoted(name: str) -> str:
    """Quote a column name, since names in source files may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
