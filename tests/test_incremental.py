"""Tests for merges and refreshes: out-of-order loads, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from lodgemart.operators import merging
from lodgemart.operators.merging import LISTING_TIE_BREAK
from lodgemart.plans.incremental import master_refresh, merges
from lodgemart.sources import paths
from lodgemart.specifications import load_specifications
from lodgemart.warehouse import CALENDAR, LISTINGS, Warehouse
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    assert_same_table,
    march,
    run_duckdb_query,
    to_tuples,
    write_tables,
)


def filter_ingestion_week(df, first_day):
    return df.filter(
        col("ingested_at").between(march(first_day, 0), march(first_day + 6))
    )


def with_failing_column(df):
    return df.withColumn("minimum_nights", raise_error("stopped").cast("bigint"))


def test_listing_merge_handles_out_of_order_replayed_and_failed_loads(
    spark, odd, tmp_path
):
    listings_df = Warehouse(spark, odd).table(LISTINGS)
    path = str(tmp_path)
    snapshot = (
        merges.merge_listing_loads(filter_ingestion_week(listings_df, 15), path)
        .read()
        .toArrow()
    )
    with pytest.raises(Exception, match="stopped"):
        merges.merge_listing_loads(
            with_failing_column(filter_ingestion_week(listings_df, 1)), path
        )
    assert_same_table(
        merges.merge_listing_loads(listings_df.limit(0), path).read(), snapshot
    )

    for day in (1, 8, 1):
        current_df = merges.merge_listing_loads(
            filter_ingestion_week(listings_df, day), path
        ).read()
    actual_df = current_df.select("id", *LISTING_TIE_BREAK, "first_seen", "last_seen")
    assert_same_table(
        actual_df,
        run_duckdb_query(odd, load_specifications()["upsert_current_listings"]),
    )


def test_listing_merge_writes_only_upserted_rows(spark, odd, tmp_path):
    listings_df = Warehouse(spark, odd).table(LISTINGS)
    merges.merge_listing_loads(listings_df, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    merges.merge_listing_loads(listings_df.filter("id = 5"), str(tmp_path))
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )


def test_late_arriving_load_splits_scd2_version(spark, tmp_path):
    prices = {1: "$10", 8: "$20", 15: "$10", 22: "$10.00", 23: None, 24: "junk"}
    rows = [
        {"id": 1, "price": price, "ingested_at": march(day)}
        for day, price in prices.items()
    ]
    listings_df = Warehouse(
        spark, write_tables(tmp_path, listings_detailed=rows * 2)
    ).table(LISTINGS)

    def merge_history(*days):
        loads_df = listings_df.filter(col("ingested_at").isin(*map(march, days)))
        history_df = merges.merge_listing_history(
            loads_df, str(tmp_path / "history")
        ).read()
        return history_df.select("version", "price_clean", "valid_from", "valid_to")

    current_version = (None, march(23), None)
    assert_same_rows(
        merge_history(1, 15, 22, 23),
        [(1, 10.0, march(1), march(23)), (2, *current_version)],
    )
    expected = [(1, 10.0, march(1), march(8)), (2, 20.0, march(8), march(15))]
    expected += [(3, 10.0, march(15), march(23)), (4, *current_version)]
    assert_same_rows(merge_history(1, 8, 24), expected)


def test_calendar_merge_handles_out_of_order_replayed_and_failed_loads(
    spark, odd, tmp_path, caplog
):
    calendar_df = Warehouse(spark, odd).table(CALENDAR)
    path = str(tmp_path)
    snapshot = (
        merges.merge_calendar_loads(filter_ingestion_week(calendar_df, 8), path)
        .read()
        .toArrow()
    )
    with pytest.raises(Exception, match="stopped"):
        merges.merge_calendar_loads(
            with_failing_column(filter_ingestion_week(calendar_df, 15)), path
        )
    assert_same_table(
        merges.merge_calendar_loads(calendar_df.limit(0), path).read(), snapshot
    )

    for day in (15, 1, 15):
        current_df = merges.merge_calendar_loads(
            filter_ingestion_week(calendar_df, day), path
        ).read()
    assert_same_table(
        current_df,
        run_duckdb_query(odd, load_specifications()["merge_calendar_reloads"]),
    )
    assert "calendar rows without a usable date" in caplog.text


def test_calendar_merge_rewrites_only_affected_partitions(spark, odd, tmp_path):
    calendar_df = Warehouse(spark, odd).table(CALENDAR)
    merges.merge_calendar_loads(calendar_df, str(tmp_path))
    table = merges.merge_calendar_loads(
        calendar_df.filter("date >= '2024-12-01'"), str(tmp_path)
    )
    rewritten_partitions = {
        file.split("/")[-2] for file in table.read().inputFiles() if "version=2" in file
    }
    assert rewritten_partitions == {"part=202412"}
    assert table.superseded() == [f"{tmp_path}/version=1/part=202412"]


def make_calendar_rows(listing_ids, ingestion_day, available):
    common_fields = {"available": available, "ingested_at": march(ingestion_day)}
    return [
        {"listing_id": n, "date": f"2025-04-0{d}", **common_fields}
        for n in listing_ids
        for d in (1, 2)
    ]


def test_calendar_deduplication_uses_one_shuffle(spark, tmp_path, capsys):
    folder = write_tables(tmp_path, calendar=make_calendar_rows([1], 1, "t"))
    calendar_df = Warehouse(spark, folder).table(CALENDAR)
    merging.current_calendar(merging.calendar_versions(calendar_df)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_calendar_merge_deduplicates_only_reloaded_listings(
    spark, tmp_path, monkeypatch
):
    rows = make_calendar_rows(range(20), 1, "t") + make_calendar_rows([7], 8, "f")[:1]
    calendar_df = Warehouse(spark, write_tables(tmp_path, calendar=rows)).table(
        CALENDAR
    )
    original_current_calendar = merging.current_calendar
    input_counts = []

    def spy_current_calendar(versions):
        input_counts.append(versions.count())
        return original_current_calendar(versions)

    monkeypatch.setattr(merging, "current_calendar", spy_current_calendar)
    for day in (1, 8):
        current_df = merges.merge_calendar_loads(
            filter_ingestion_week(calendar_df, day), str(tmp_path / "out")
        ).read()
    assert input_counts == [40, 3]
    expected = [(n, day, (n, day) != (7, 1)) for n in range(20) for day in (1, 2)]
    assert_same_rows(
        current_df.select("listing_id", F.day("date"), "is_available"), expected
    )


def test_master_refresh_does_not_require_processed_fact_rows(spark, odd, tmp_path):
    tables = make_edge_case_tables()
    output_path = str(tmp_path / "out")
    fact_tables = ("calendar", "reviews_detailed")

    def filter_loads(table_names, predicate):
        return {
            name: [row for row in tables[name] if predicate(row["ingested_at"])]
            for name in table_names
        }

    initial_loads = filter_loads(
        [*fact_tables, "listings_detailed"], lambda ts: ts < march(15, 0)
    )
    initial_folder = write_tables(tmp_path / "older", **initial_loads)
    master_refresh.refresh_master_incrementally(spark, initial_folder, output_path)
    new_facts = filter_loads(fact_tables, lambda ts: ts >= march(15, 0))
    incremental_folder = write_tables(tmp_path / "newest", **tables | new_facts)
    expected = run_duckdb_query(
        odd, load_specifications()["refresh_master_incrementally"]
    )
    assert_same_table(
        master_refresh.refresh_master_incrementally(
            spark, incremental_folder, output_path
        ),
        expected,
    )
    rerun_df = master_refresh.refresh_master_incrementally(spark, odd, output_path)
    assert_same_table(rerun_df, expected)


def test_master_refresh_applies_loads_exactly_once_after_failure(
    spark, odd, tmp_path, monkeypatch
):
    state = master_refresh.MasterState(Warehouse(spark, odd, str(tmp_path)))
    state.apply(before=march(8, 0))
    committed_loads = to_tuples(state.applied_loads())

    def fail_before_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "mark_committed", fail_before_commit)
        state.apply()
    assert to_tuples(state.applied_loads()) == committed_loads != []

    master_df = master_refresh.refresh_master_incrementally(spark, odd, str(tmp_path))
    assert_same_table(
        master_df,
        run_duckdb_query(odd, load_specifications()["refresh_master_incrementally"]),
    )
