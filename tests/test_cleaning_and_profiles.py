"""Tests for the persisted clean layer and for approximate or non-deterministic profiles."""

import math
import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from lodgemart.operators import cleaning, profiling
from lodgemart.plans.cleaning.jobs import build_clean_layer
from lodgemart.plans.profiling import jobs
from lodgemart.schemas import EXPORT_SCHEMAS, RAW_TABLES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_raw_df,
    read_rows,
    records,
    to_tuples,
)


def test_cleaning_and_profiling_treat_nan_as_null(spark):
    nan_row = dict.fromkeys(["latitude", "beds", "price"], math.nan)
    raw_df = make_raw_df(
        spark, "listings_summary", [nan_row, {"price": math.inf, "latitude": 47.000004}]
    )
    clean_df = cleaning.clean_listings_summary(raw_df)
    expected = [(None, 0.0, None, None, False), (47.0, 0.0, math.inf, None, False)]
    assert_same_rows(clean_df.select(*nan_row, "price_clean", "flag_invalid"), expected)
    profile_df = profiling.profile_table(raw_df.select("beds", "price"))
    expected = [("beds", "double", 2, 2, 100.0, 0), ("price", "double", 2, 1, 50.0, 1)]
    assert_same_rows(profile_df, expected)


def test_clean_layer_handles_missing_and_extra_columns(spark, empty, tmp_path):
    folder = shutil.copytree(empty, tmp_path / "raw")
    listings = make_arrow_table("listings_detailed", [{"id": 1}]).drop(
        ["host_since", "description"]
    )
    listings = listings.append_column("host.url", [["x"]]).append_column(
        "score", [[math.nan]]
    )
    pq.write_table(listings, folder / "listings_detailed.parquet")
    calendar = make_arrow_table("calendar", [{"listing_id": 1}]).drop(
        ["price", "adjusted_price"]
    )
    pq.write_table(calendar, folder / "calendar.parquet")

    report_df = build_clean_layer(spark, str(folder), str(tmp_path / "out"))
    metrics_by_table = {name: metrics for name, *metrics in to_tuples(report_df)}
    dropped_columns = "host_response_rate,minimum_nights,score"
    assert metrics_by_table["listings_detailed_clean"] == [1, dropped_columns, 1, 0]
    assert metrics_by_table["calendar_clean"] == [1, "", 1, None]
    (stored_row,) = read_rows(str(tmp_path / "out"), "listings_detailed_clean")
    assert (stored_row["host.url"], stored_row["host_since"], stored_row["price"]) == (
        "x",
        None,
        None,
    )
    assert "score" not in stored_row


def test_profile_skips_unreadable_tables(spark, odd, tmp_path, caplog):
    folder = shutil.copytree(
        odd, tmp_path / "raw", ignore=shutil.ignore_patterns("calendar*")
    )
    # Simulate a corrupt Parquet file.
    (folder / "reviews_summary.parquet").write_bytes(b"not a table at all")
    report_df = jobs.profile_raw_tables(spark, str(folder), str(tmp_path / "out"))
    profiled_tables = {row["table_name"] for row in records(report_df)}
    assert profiled_tables == set(RAW_TABLES) - {"calendar", "reviews_summary"}
    assert "Cannot profile calendar" in caplog.text
    written_df = spark.read.csv(
        str(tmp_path / "out/reports/profiling_report.csv"), header=True
    )
    assert (written_df.columns, written_df.count()) == (
        report_df.columns,
        report_df.count(),
    )


@pytest.mark.parametrize("market", ["sample", "odd"])
def test_approx_cardinality_is_within_tolerance(spark, request, market):
    folder = request.getfixturevalue(market)
    estimates = to_tuples(jobs.approx_profile_cardinality(spark, folder))
    assert len(estimates) == sum(map(len, RAW_TABLES.values()))
    for table, name, row_count, null_count, estimate in estimates:
        column = pq.read_table(f"{folder}/{table}.parquet", columns=[name])[name]
        distinct_count = pc.count_distinct(column).as_py()
        assert (row_count, null_count) == (len(column), column.null_count)
        assert abs(estimate - distinct_count) <= (
            max(0.05 * distinct_count, 2) if distinct_count else 0
        )


def test_distinct_count_distinguishes_long_strings_by_last_character(spark):
    df = spark.range(40).select(concat(lit("x" * 5000), col("id") % 7).alias("text"))
    assert to_tuples(profiling.count_distinct_values(df)) == [("text", 7)]


def test_range_profile(spark, odd):
    profile = {
        (row[0], row[1]): row[2:] for row in to_tuples(jobs.range_profile(spark, odd))
    }
    schemas = {
        name: schema
        for name, schema in EXPORT_SCHEMAS.items()
        if name != "neighbourhoods_geo"
    }
    assert len(profile) == sum(map(len, schemas.values()))
    for table, schema in schemas.items():
        rows = read_rows(odd, table)
        for name, data_type in schema.items():
            values = {row[name] for row in rows} - {None}
            *stats, example = profile[table, name]
            if data_type == "string":
                assert stats == [len(rows), len(schema), False, None, None, len(values)]
                assert example in (values or {"N/A"})
            else:
                bounds = float(min(values)), float(max(values))
                assert stats == [len(rows), len(schema), True, *bounds, None]
                assert float(example) in values


def test_each_table_sample_matches_a_source_row(spark, odd):
    parsers = {
        "string": str,
        "bigint": int,
        "double": float,
        "timestamp": datetime.fromisoformat,
    }
    samples = {table: {} for table in RAW_TABLES}
    for table, name, position, value in to_tuples(jobs.table_samples(spark, odd)):
        assert list(RAW_TABLES[table])[position - 1] == name
        samples[table][name] = (
            None if value is None else parsers[RAW_TABLES[table][name]](value)
        )
    for table, row in samples.items():
        assert row in read_rows(odd, table)
