"""Tests that rerunning a job after late-arriving data matches a full run over all the data.

Two late loads are added: one with the same timestamp as the initial load and one with an earlier
timestamp. The reviews and files are synthetic.
"""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from lodgemart.jobs import JOBS
from lodgemart.plans.ingestion.jobs import ingest_folder
from lodgemart.sources.deliveries import find_files
from lodgemart.sources.loader import store_rows
from lodgemart.sources.raw import RawLayer
from lodgemart.warehouse import MARTS
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_same_rows,
    deliver,
    march,
    write_tables,
)

LOADS = [("a", march(8)), ("b", march(8)), ("c", march(1))]
WEIGHTS = [
    {
        "token": "great",
        **{f"weight_{star}": 10_000 * (star == 5) for star in range(1, 6)},
    }
]
DAYS = [date(2024, month, 5) for month in (1, 2, 3)]

# Job name -> (columns to compare, expected rows after the second run).
EXPECTED = {
    "stream_review_stats": ("*", [(0, 3, DAYS[0], DAYS[2])]),
    "stream_calendar_stats": ("*", [(0, 3, 3, 1.0)]),
    "stream_review_volume": ("*", [(day.replace(day=1), 1, 1) for day in DAYS]),
    "stream_review_sentiment": ("review_id sentiment_stars", [(0, 5), (1, 5), (2, 5)]),
    "stream_export_ingest": (
        "status stored_rows",
        [("success", row_count) for row_count in (1, 2, 3)],
    ),
    "refresh_master_incrementally": (
        "id review_count_scraped days_booked",
        [(0, 3, 3), (1, None, None), (2, None, None)],
    ),
    "build_listings_master": ("id days_booked", [(0, 3), (1, None), (2, None)]),
    "publish_marts": (
        "table_name target_rows",
        list(zip([*MARTS, "reviews_text"], [61, 1, 3, 3, 3, 3, 3], strict=True)),
    ),
    "publish_review_sentiment": ("*", [(0, 3, 3, 1.0, 1.0, True)]),
}


def load(load_number):
    city, loaded_at = LOADS[load_number]
    lineage = {"city": city, "ingested_at": loaded_at}
    day = DAYS[load_number].isoformat()
    listing = {
        "id": load_number,
        "neighbourhood_cleansed": "Orve",
        "review_scores_rating": 4.0,
    }
    file = {
        "file_path": "reviews.csv",
        "file_bytes": b"listing_id\n" + b"1\n" * (load_number + 1),
    }
    return {
        "listings_detailed": [listing | lineage],
        "reviews_detailed": [
            {
                "id": load_number,
                "listing_id": 0,
                "date": day,
                "comments": "Great",
                **lineage,
            }
        ],
        "calendar": [{"listing_id": 0, "date": day, "available": "f", **lineage}],
        "export_files": [
            {"file_id": load_number, "city": "a", "delivered_at": loaded_at, **file}
        ],
    }


def add_as_files(folder, numbers):
    for load_number in numbers:
        seed_tables = (
            {}
            if load_number
            else dict.fromkeys(INPUT_TABLES, []) | {"sentiment_weights": WEIGHTS}
        )
        for name, rows in (seed_tables | load(load_number)).items():
            table_dir = folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{load_number}.parquet"
            )


def add_by_rewriting(folder, numbers):
    batches = [load(load_number) for load_number in range(max(numbers) + 1)]
    tables = {
        name: [row for batch in batches for row in batch[name]] for name in batches[0]
    }
    write_tables(folder, **tables, sentiment_weights=WEIGHTS)


def corrupt_file_preserving_metadata(file):
    """Deliberately corrupt a file so that any read fails, preserving its size and timestamps."""
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.fixture(scope="module", params=[add_as_files, add_by_rewriting])
def second_results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("growing")

    def run_job(name):
        result_df = JOBS[name](spark, str(base_dir / "tables"), str(base_dir / name))
        return result_df.select(*EXPECTED[name][0].split()).toArrow()

    for load_numbers in ([0], [1, 2]):
        request.param(base_dir / "tables", load_numbers)
        with ThreadPoolExecutor(6) as pool:
            results = dict(zip(EXPECTED, pool.map(run_job, EXPECTED), strict=True))
    return results


@pytest.mark.parametrize("name", EXPECTED)
def test_rerun_includes_late_arriving_loads(second_results, name):
    assert_same_rows(second_results[name], EXPECTED[name][1])


def test_reports_do_not_read_stale_sentiment_scores(spark, tmp_path):
    add_as_files(tmp_path, [0])
    JOBS["score_review_sentiment"](spark, str(tmp_path), str(tmp_path))
    input_files = JOBS["sentiment_distribution"](spark, str(tmp_path)).inputFiles()
    assert input_files and all("review_sentiment" in file for file in input_files)
    add_as_files(tmp_path, [1, 2])
    for name, count_column in [
        ("sentiment_distribution", "review_count"),
        ("monthly_sentiment", "review_count"),
        ("sentiment_rating_correlation", "n"),
        ("sentiment_by_neighbourhood", "review_count"),
    ]:
        assert (
            sum(row[count_column] for row in JOBS[name](spark, str(tmp_path)).collect())
            == 3
        )


@pytest.mark.parametrize(
    "name", ["refresh_master_incrementally", "stream_calendar_stats"]
)
def test_processed_files_are_not_reread(spark, tmp_path, name):
    add_as_files(tmp_path / "tables", [0])
    JOBS[name](spark, str(tmp_path / "tables"), str(tmp_path / "out"))
    corrupt_file_preserving_metadata(
        tmp_path / "tables" / "calendar.parquet" / "0.parquet"
    )
    add_as_files(tmp_path / "tables", [1, 2])
    result_df = JOBS[name](spark, str(tmp_path / "tables"), str(tmp_path / "out"))
    assert_same_rows(result_df.select(*EXPECTED[name][0].split()), EXPECTED[name][1])


def test_stream_reads_only_committed_batches(spark, tmp_path):
    folder = str(tmp_path / "tables")
    output = str(tmp_path / "out")

    def deliver_calendar(listing_id):
        content = gzip.compress(f"listing_id,available\n{listing_id},f\n".encode())
        return deliver(tmp_path / str(listing_id), "a", 1, {"calendar.csv.gz": content})

    def run_stream():
        return JOBS["stream_calendar_stats"](spark, folder, output).select("listing_id")

    ingest_folder(spark, deliver_calendar(1), folder)
    store_rows(find_files(spark, deliver_calendar(2)), RawLayer(spark, folder))
    assert_same_rows(run_stream(), [(1,)])
    ingest_folder(spark, deliver_calendar(3), folder)
    assert_same_rows(run_stream(), [(1,), (3,)])
    assert not list((tmp_path / "out" / "checkpoints").rglob("*.parquet"))
