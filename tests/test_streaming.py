"""Check that streaming results match batch results despite out-of-order data and crashes."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lodgemart.frames import create_small_dataframe
from lodgemart.operators.cleaning import valid_listings
from lodgemart.operators.star_models import WordWeights
from lodgemart.schemas import RAW_TABLES
from lodgemart.sources.merged import UpsertTable
from lodgemart.sources.paths import list_children
from lodgemart.sources.raw import RawLayer
from lodgemart.sources.scratch import scratch_root
from lodgemart.specifications import load_specifications
from lodgemart.streaming import jobs, tables
from lodgemart.streaming.file_ingest import FileIngest
from lodgemart.streaming.following import run_until_caught_up
from lodgemart.streaming.inbox import LandingZone
from lodgemart.warehouse import LISTINGS, Warehouse
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    march,
    read_rows,
    run_duckdb_query,
    write_tables,
)


def expected_latest_scores(data_dir):
    scored = brute_force.score_reviews(
        read_rows(data_dir, "reviews_detailed"),
        read_rows(data_dir, "sentiment_weights"),
    )
    scored.sort(key=lambda review: (review["listing_id"] or 0, review["confidence"]))
    scored.sort(
        key=lambda review: (review["ingested_at"], review["stars"], review["day"])
    )
    fields = "id", "listing_id", "day", "stars", "score", "confidence", "ingested_at"
    return {
        review["id"]: tuple(review[field] for field in fields) for review in scored
    }.values()


def expected_ledger_entries(data_dir):
    return {
        (
            *(file[field] for field in ("file_path", "hash", "table")),
            "failed" if file["records"] is None else "success",
            len(file["records"] or []),
        )
        for file in brute_force.load_in_order(read_rows(data_dir, "export_files"))
    }


def stream_newest_first_with_crash(
    warehouse, sink, source_df, is_new, monkeypatch, crash_point
):
    """Stream newer rows first, inject a crash in the second micro-batch, then restart.

    The crash occurs after ``crash_point``, a (class, method name) pair, has written its
    output but before Spark commits the batch.
    """
    landing_zone = LandingZone(
        warehouse.spark, f"{warehouse.output.root}/inbox", dict(source_df.dtypes)
    )
    landing_zone.deliver(source_df.filter(is_new), "new")
    run_until_caught_up(sink.writer(landing_zone.stream()))
    landing_zone.deliver(source_df.filter(~is_new), "old")
    original_write = getattr(*crash_point)

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*crash_point, write_and_crash)
        run_until_caught_up(sink.writer(landing_zone.stream()))
    landing_zone.deliver(source_df.limit(0), "nothing")
    run_until_caught_up(sink.writer(landing_zone.stream()))
    return sink.read()


@pytest.mark.parametrize(
    "name", ["review_stats", "calendar_stats", "review_volume", "sentiment"]
)
def test_tables_handle_late_data_and_recover_from_crash(
    spark, odd, tmp_path, monkeypatch, name
):
    warehouse = Warehouse(spark, odd, str(tmp_path))
    store = warehouse.output
    listings_df = valid_listings(warehouse.table(LISTINGS))
    model = WordWeights(warehouse.table("sentiment_weights"))
    source_df = warehouse.table(
        "calendar" if name == "calendar_stats" else "reviews_detailed"
    )
    sink = {
        "review_stats": lambda: tables.ReviewStats(store),
        "calendar_stats": lambda: tables.CalendarStats(store),
        "review_volume": lambda: tables.ReviewVolume(store, listings_df, source_df),
        "sentiment": lambda: tables.ReviewSentiment(store, model),
    }[name]()
    is_new = col("ingested_at") > march(2)
    crash_point = UpsertTable, "upsert"
    result_df = stream_newest_first_with_crash(
        warehouse, sink, source_df, is_new, monkeypatch, crash_point
    )
    if name == "sentiment":
        assert_same_rows(result_df, expected_latest_scores(odd))
    else:
        assert_same_table(
            result_df, run_duckdb_query(odd, load_specifications()[f"stream_{name}"])
        )


def test_file_stream_handles_late_files_and_recovers_from_crash(
    spark, sample, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, sample, str(tmp_path))
    files_df = warehouse.table("export_files")
    is_new = col("file_id") % 2 == 0
    sink = FileIngest(warehouse.output)
    crash_point = (RawLayer, "append")
    result_df = stream_newest_first_with_crash(
        warehouse, sink, files_df, is_new, monkeypatch, crash_point
    )
    assert_same_rows(result_df, expected_ledger_entries(sample))


def test_file_stream_job_cleans_up_scratch_files(spark, tiny, tmp_path):
    paths_before = list_children(spark, scratch_root(spark))
    assert_same_rows(
        jobs.stream_export_ingest(spark, tiny, str(tmp_path)),
        expected_ledger_entries(tiny),
    )
    assert set(list_children(spark, scratch_root(spark))) == set(paths_before)


def test_distinct_files_with_same_city_timestamp_and_path_are_ingested_separately(
    spark, tmp_path
):
    shared_metadata = {
        "city": "a",
        "delivered_at": march(1),
        "file_path": "reviews.csv",
    }
    files = [
        {**shared_metadata, "file_bytes": b"listing_id\n" + b"1\n" * row_count}
        for row_count in range(1, 8)
    ]
    result_df = jobs.stream_export_ingest(
        spark, write_tables(tmp_path, export_files=files)
    )
    assert_same_rows(result_df.select("stored_rows"), zip(range(1, 8)))


def test_sentiment_stream_job_cleans_up_scratch_files(spark, tiny, tmp_path):
    paths_before = list_children(spark, scratch_root(spark))
    assert_same_rows(
        jobs.stream_review_sentiment(spark, tiny, str(tmp_path)),
        expected_latest_scores(tiny),
    )
    assert set(list_children(spark, scratch_root(spark))) == set(paths_before)


def test_job_rerun_is_idempotent(spark, odd, tmp_path):
    first_result = jobs.stream_review_stats(spark, odd, str(tmp_path)).toArrow()
    assert len(list(tmp_path.glob("live_review_stats.parquet/changes=*"))) > 1
    assert_same_table(jobs.stream_review_stats(spark, odd, str(tmp_path)), first_result)


def test_active_stream_updates_table_as_files_arrive(spark, odd, tmp_path):
    warehouse = Warehouse(spark, odd, str(tmp_path / "live"))
    stats = tables.ReviewStats(warehouse.output)
    landing_zone = LandingZone(
        spark, str(tmp_path / "inbox"), RAW_TABLES["reviews_detailed"]
    )
    query = stats.writer(landing_zone.stream()).start()
    try:
        for count, day in enumerate(["2024-05-01", "2012-01-01"], start=1):
            review = make_arrow_table(
                "reviews_detailed", [{"id": count, "listing_id": 7, "date": day}]
            )
            pq.write_table(review, tmp_path / "draft")
            (tmp_path / "draft").rename(tmp_path / "inbox" / f"{count}.parquet")
            query.processAllAvailable()
            assert_same_rows(
                stats.read(), [(7, count, date.fromisoformat(day), date(2024, 5, 1))]
            )
    finally:
        query.stop()


def test_compaction_limits_directories_scanned_on_read(spark, tmp_path):
    schema = {"key": "int", "value": "int"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], max_folders=3)
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.upsert(
            create_small_dataframe(spark, [(batch_id, 0), (None, -batch_id)], schema),
            batch_id,
        )
    assert_same_rows(table.read(), [(None, -4), *[(key, 0) for key in range(5)]])
    active_dirs = {"snapshot=3", "changes=4"}
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == active_dirs
    assert table.superseded() == [
        f"{tmp_path}/changes={batch_id}" for batch_id in range(3)
    ]
