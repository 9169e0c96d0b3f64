"""Tests for file ingestion: parsing, the load ledger, reruns and recovery."""

import csv
import gzip
import hashlib
import io
import json
import logging
import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from lodgemart import settings
from lodgemart.plans.dashboard.panels import availability_trend, market_kpis
from lodgemart.plans.ingestion import jobs
from lodgemart.schemas import EXPORT_SCHEMAS, RAW_TABLES
from lodgemart.sources import exports
from lodgemart.sources.deliveries import find_files, with_target_table, unpack_archive
from lodgemart.sources.exports import NULL_MARKERS, stored_names
from lodgemart.sources.loader import load_files, store_rows
from lodgemart.sources.raw import RawLayer
from lodgemart.sources.splitting import MalformedExportError, checked, csv_parts
from tests.brute_force import load_in_order
from tests.support import (
    assert_same_rows,
    deliver,
    march,
    make_raw_df,
    read_rows,
    records,
    to_tuples,
    write_tables,
)

# Synthetic, deliberately corrupted files.
MALFORMED_FILES = [
    ("reviews.csv", b""),
    ("reviews.csv", b"\r\n\n"),
    ("reviews.csv", b"listing_id,date\n1,2024-01-01\n2,caf\xe9\n"),
    ("reviews.csv", b'listing_id,date\n1,2024-01-01\n2,"never closed'),
    ("reviews.csv", b'listing_id,date\n2,"never closed\n\n'),
    ("reviews.csv", b"listing_id,date\n" + b"1,2024-01-01\n" * 9000 + b"1,2,3\n"),
    ("reviews.csv.gz", b"id\n1\n"),
    ("reviews.csv.gz", gzip.compress(b"")),
    ("reviews.csv.gz", gzip.compress(b"id\n1\n2\n")[:-6]),
    ("reviews.csv.gz", gzip.compress(b"id\n1\n2\n")[:-8] + bytes(8)),
    ("reviews.csv.gz", gzip.compress("\n".join(map(str, range(20_000))).encode())[:-6]),
    ("neighbourhoods.geojson", b'{"features": [{}'),
    ("neighbourhoods.geojson", b'{"features": [{"geometry": NaN}]}'),
    ("reviews.csv", b'listing_id,date\n1,"never closed\n' + b"1,2024-01-01\n" * 9000),
]


def cast_value(text: str | None, data_type: str):
    if text is None or text in NULL_MARKERS:
        return None
    return {"string": str, "bigint": int, "double": float}[data_type](text)


@pytest.fixture(scope="module")
def attempts(sample):
    return load_in_order(read_rows(sample, "export_files"))


def iter_loaded_records(attempts, table):
    for file in attempts:
        for record in (file["records"] or []) if file["table"] == table else []:
            yield record, (file["city"], file["file_path"], file["delivered_at"])


def test_ledger_matches_sequential_load(spark, sample, attempts):
    ledger = jobs.ingest_export_files(spark, sample)
    expected = [
        (
            *(file[name] for name in ("city", "file_path", "hash", "table")),
            len(file["records"] or []),
            "failed" if file["records"] is None else "success",
            file["delivered_at"],
        )
        for file in attempts
    ]
    assert_same_rows(ledger.drop("id"), expected)
    assert ledger.select("id").distinct().count() == len(expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.load_review_files, "reviews_detailed"),
        (jobs.load_listing_files, "listings_detailed"),
    ],
)
def test_loaded_rows_match_source_files(spark, sample, attempts, job, table):
    stored_df = job(spark, sample)
    column_types = {
        name: EXPORT_SCHEMAS[table].get(name, "string")
        for name in stored_df.columns[:-3]
    }
    expected = [
        (
            *[
                cast_value(record.get(name), data_type)
                for name, data_type in column_types.items()
            ],
            *lineage,
        )
        for record, lineage in iter_loaded_records(attempts, table)
    ]
    assert_same_rows(stored_df, expected)


def test_loaded_geojson_features_match_source_files(spark, sample, attempts):
    def canonicalize(properties, geometry, *rest):
        return json.dumps([properties, geometry], sort_keys=True), *rest

    actual = [
        canonicalize(json.loads(properties), json.loads(geometry), *rest)
        for properties, geometry, *rest in to_tuples(
            jobs.load_geojson_features(spark, sample)
        )
    ]
    expected = []
    for feature, lineage in iter_loaded_records(attempts, "neighbourhoods_geo"):
        properties, geometry = feature.get("properties", {}), feature.get(
            "geometry", {}
        )
        extracted_fields = properties.get("neighbourhood"), geometry.get("type")
        expected.append(canonicalize(properties, geometry, *extracted_fields, *lineage))
    assert Counter(actual) == Counter(expected)


def test_resumed_load_matches_uninterrupted_load(spark, sample, attempts):
    load_counts, row_counts = Counter(), Counter()
    for file in attempts:
        if file["records"] is not None:
            load_counts[file["city"], file["table"]] += 1
            row_counts[file["city"], file["table"]] += len(file["records"])
    expected = [
        (*key, load_counts[key], row_counts[key], row_counts[key])
        for key in load_counts
    ]
    assert_same_rows(jobs.ingest_resume_after_stop(spark, sample), expected)


def test_loads_valid_edge_case_files(spark, tmp_path, each_strategy):
    # Synthetic review text.
    reviews = (
        '\N{BYTE ORDER MARK}\r\ncomments,id,listing_id\r\n"two\r\n\r\nlines, ""quoted""",1,NA\r\n'
        '\r\n  \r\n back\\slash\\,9007199254740993,x\n"NA",3\n5" screen,4,7'
    ).encode()
    features = [
        {"properties": None},
        {"geometry": {"type": "Point", "at": [0.1, 2**70]}},
    ]
    files = {
        "reviews.csv.gz": gzip.compress(reviews[:30]) + gzip.compress(reviews[30:]),
        "reviews.csv": b"listing_id,date",
        "neighbourhoods.geojson": json.dumps({"features": features}).encode(),
        "Reviews.csv": b"listing_id\n1\n",
        "old/reviews.csv": b"listing_id\n1\n",
    }
    deliver(
        tmp_path / "in",
        "b",
        1,
        {"neighbourhoods.geojson": b'{"type": "FeatureCollection"}'},
    )
    source = deliver(tmp_path / "in", "a", 1, files)
    ledger = jobs.ingest_folder(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        ledger.select("status", "row_count"), [("success", n) for n in (4, 0, 2, 0)]
    )

    raw = RawLayer(spark, str(tmp_path / "out"))
    expected = [
        (1, None, None, 'two\r\n\r\nlines, "quoted"'),
        (2**53 + 1, None, None, " back\\slash\\"),
        (3, None, None, None),
        (4, 7, None, '5" screen'),
    ]
    stored_df = raw.declared("reviews_detailed")
    assert_same_rows(stored_df.select("id", "listing_id", "date", "comments"), expected)
    assert set(to_tuples(stored_df.select("city", "ingested_at"))) == {("a", march(1))}
    boundaries = to_tuples(
        raw.declared("neighbourhoods_geo").select("properties", "geometry")
    )
    parsed = [[json.loads(field) for field in row] for row in sorted(boundaries)]
    assert parsed == [[None, {}], [{}, features[1]["geometry"]]]


@pytest.mark.parametrize("part_bytes", ["20000", "20000000"])
def test_malformed_files_write_no_rows_and_do_not_abort_load(
    spark, tmp_path, configure, part_bytes
):
    configure({settings.FILE_PART_BYTES: part_bytes})
    for index, (name, content) in enumerate(MALFORMED_FILES):
        deliver(tmp_path / "in", f"town{index}", 1, {name: content})
    source = deliver(tmp_path / "in", "sound", 1, {"reviews.csv": b"listing_id\n5\n"})
    ledger = records(jobs.ingest_folder(spark, source, str(tmp_path / "out")))
    failed = [entry for entry in ledger if entry["city"] != "sound"]
    assert len(failed) == len(MALFORMED_FILES)
    assert all(
        e["status"] == "failed" and e["row_count"] == 0 and e["failure"] for e in failed
    )
    assert to_tuples(
        RawLayer(spark, str(tmp_path / "out")).lineage().select("city")
    ) == [("sound",)]


def test_reruns_skip_loaded_content_retry_failures_and_evolve_schema(
    spark, tmp_path, each_strategy
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    initial_files = {"listings.csv": b"id,price\n1,10\n", "reviews.csv": b""}
    deliver(source, "b", 1, initial_files)
    deliver(source, "a", 2, initial_files)
    jobs.ingest_folder(spark, str(source), output)
    deliver(source, "a", 9, {"listings.csv": b"Host.URL,id,city\nx,1,Elsewhere\n"})
    ledger = jobs.ingest_folder(spark, str(source), output)

    status_counts = Counter(to_tuples(ledger.select("city", "status")))
    per_city = {"success": 1, "failed": 2}
    assert status_counts == {
        (city, status): n for city in "ab" for status, n in per_city.items()
    }
    assert ledger.select("id").distinct().count() == 6
    stored_df = RawLayer(spark, output).stored("listings_summary")
    actual_df = stored_df.select("id", "price", "`host.url`", "city_3", "city")
    assert_same_rows(
        actual_df, [(1, 10.0, None, None, "b"), (1, None, "x", "Elsewhere", "a")]
    )


def test_uncommitted_load_is_hidden_then_replaced(spark, tmp_path):
    output = str(tmp_path / "out")
    raw = RawLayer(spark, output)
    committed_source = deliver(tmp_path / "1", "a", 1, {"reviews.csv": b"date\nx\n"})
    jobs.ingest_folder(spark, committed_source, output)
    uncommitted_source = deliver(tmp_path / "2", "a", 2, {"reviews.csv": b"date\ny\n"})
    store_rows(find_files(spark, uncommitted_source), raw)
    assert to_tuples(raw.declared("reviews_summary").select("date")) == [("x",)]

    jobs.ingest_folder(
        spark, deliver(tmp_path / "3", "a", 3, {"listings.csv": b"id\n1\n"}), output
    )
    on_disk_df = spark.read.parquet(f"{output}/reviews_summary.parquet")
    assert to_tuples(on_disk_df.select("date")) == [("x",)]
    jobs.ingest_folder(spark, uncommitted_source, output)
    assert_same_rows(raw.declared("reviews_summary").select("date"), [("x",), ("y",)])


def test_storage_error_retries_task_without_failing_file(spark, tmp_path, monkeypatch):
    def fail_midway_on_first_attempt(content, _, reopen):
        for index, part in enumerate(csv_parts(content, 5000, reopen)):
            if index == 4 and TaskContext.get().attemptNumber() == 0:
                raise OSError("connection reset")
            yield part

    monkeypatch.setattr(exports, "csv_parts", fail_midway_on_first_attempt)
    content = "listing_id\n" + "\n".join(map(str, range(9000)))
    source = deliver(tmp_path / "in", "a", 1, {"reviews.csv": content.encode()})
    jobs.ingest_folder(spark, source, str(tmp_path / "out"))
    report = jobs.reconcile_ledger(spark, str(tmp_path / "out"))
    load_key = "reviews_summary", "a", "reviews.csv", march(1)
    assert to_tuples(report) == [(*load_key, 1, 0, 9000, 9000, 0, "OK")]


def test_small_files_are_packed_into_shared_staging_files(spark, tmp_path):
    common_fields = {"delivered_at": march(1), "file_path": "reviews.csv"}
    contents = [
        b'listing_id,date\r\n%d,"a\n,b"\r\n\r\nNA,\r\n' % (n % 100) for n in range(200)
    ]
    archive = [
        {**common_fields, "city": f"{n:03}", "file_bytes": text}
        for n, text in enumerate(contents)
    ]
    archive_df = make_raw_df(spark, "export_files", archive).coalesce(2)
    files = unpack_archive(archive_df, str(tmp_path / "in"), apart=True)
    exports.prepare_files(
        with_target_table(files).selectExpr("*", "true AS wanted", "'' AS file_hash"),
        f"file:{tmp_path}/parts",
    )

    def count_files(folder):
        return sum(path.is_file() for path in (tmp_path / folder).rglob("*"))

    assert count_files("in") <= 2
    assert count_files("parts") <= spark.sparkContext.defaultParallelism
    raw = RawLayer(spark, str(tmp_path / "out"))
    load_files(files, raw)
    expected = [
        (f"{n:03}", *row) for n in range(100) for row in [(n, "a\n,b"), (None, None)]
    ]
    assert_same_rows(
        raw.declared("reviews_summary").select("city", "listing_id", "date"), expected
    )


def test_external_ledger_is_reconciled_per_load(spark, tmp_path):
    entries = [
        ("calendar", "a", 1, "success", 2),
        ("calendar", "a", 1, "success", 1),
        ("calendar", "a", 1, None, 5),
        ("calendar", "A", 1, "success", None),
        ("calendar", "a", 2, "SUCCESS", 1),
        ("elsewhere", "a", 1, "success", 4),
    ]
    columns = "target_table", "city", "ingested_at", "status", "row_count"
    ledger = [dict(zip(columns, entry, strict=True)) for entry in entries]
    ledger = [
        e | {"ingested_at": march(e["ingested_at"]), "source_file": "f"} for e in ledger
    ]
    calendar_rows = [
        {"city": "a", "source_file": "f", "ingested_at": march(day)}
        for day in (1, 1, 1, 2, 3)
    ]
    report = jobs.reconcile_ledger(
        spark, write_tables(tmp_path, load_ledger=ledger, calendar=calendar_rows)
    )
    expected = [
        ("calendar", "a", march(1), 2, 1, 3, 3, 0, "OK"),
        ("calendar", "A", march(1), 1, 0, 0, 0, 0, "OK"),
        ("calendar", "a", march(2), 0, 1, 0, 1, 1, "MISMATCH"),
        ("calendar", "a", march(3), 0, 0, 0, 1, 1, "MISMATCH"),
        ("elsewhere", "a", march(1), 1, 0, 4, 0, -4, "MISMATCH"),
    ]
    assert_same_rows(report.drop("source_file"), expected)


def test_loads_unpartitioned_folder_for_given_city(spark, tmp_path):
    (tmp_path / "my files").mkdir()
    (tmp_path / "my files" / "reviews.csv").write_text("listing_id\n1\n2\n")
    ledger = jobs.ingest_delivery(
        spark, str(tmp_path / "my files"), "Orve", delivered_at=march(4)
    )
    assert to_tuples(ledger.select("city", "row_count", "ingested_at")) == [
        ("Orve", 2, march(4))
    ]


def test_invalid_delivery_timestamp_falls_back_to_file_mtime(spark, tmp_path):
    file = tmp_path / "city=a" / "delivered_at=yesterday" / "reviews.csv"
    file.parent.mkdir(parents=True)
    file.touch()
    os.utime(file, (march(9).timestamp(),) * 2)
    assert to_tuples(find_files(spark, str(tmp_path)).select("delivered_at")) == [
        (march(9),)
    ]


def test_unpack_round_trips_partition_values_and_blocks_path_traversal(spark, tmp_path):
    cities = ["Saint-Orve / 100%", "..", "", "a+b=c:é"]
    rows = [{"city": city, "file_path": "_notes"} for city in cities]
    rows += [
        {"city": "x", "file_path": path}
        for path in ("../../../escaped", "/escaped", "..")
    ]
    delivered_at = march(1).replace(microsecond=7)
    archive = [{**row, "delivered_at": delivered_at, "file_bytes": b""} for row in rows]
    unpacked_df = unpack_archive(
        make_raw_df(spark, "export_files", archive), str(tmp_path / "in")
    )
    discovered_df = find_files(spark, str(tmp_path / "in"))
    assert_same_rows(
        discovered_df.select("city", "delivered_at"),
        [(city, delivered_at) for city in cities],
    )
    assert_same_rows(discovered_df, to_tuples(unpacked_df))
    assert not list(tmp_path.rglob("escaped"))


def test_loaded_files_are_skipped_until_mtime_changes(spark, tmp_path):
    source = deliver(tmp_path / "in", "a", 1, {"reviews.csv": b"listing_id\n1\n"})
    (file,) = (tmp_path / "in").rglob("reviews.csv")
    jobs.ingest_folder(spark, source, str(tmp_path / "out"))
    original_mtime = file.stat().st_mtime_ns
    file.write_bytes(b"listing_id\n2\n")
    for mtime, expected_count in ((original_mtime, 1), (original_mtime + 10**9, 2)):
        os.utime(file, ns=(mtime, mtime))
        assert (
            jobs.ingest_folder(spark, source, str(tmp_path / "out")).count()
            == expected_count
        )


def parse_csv(text):
    """Parse CSV text into records, header first, or return ``None`` if it is malformed."""
    *rows, last_row = csv.reader([*io.StringIO(text, newline=""), "\n"])
    rows = list(filter(None, rows))
    is_valid = (
        rows and not last_row and all(len(record) <= len(rows[0]) for record in rows)
    )
    return rows if is_valid else None


@given(
    st.text('a,"\r\né', max_size=60),
    st.integers(1, 20),
    st.sampled_from(["", "a,b,c,d\n"]),
)
def test_csv_splitting_preserves_records(text, part_bytes, header):
    def open_stream():
        return io.BytesIO((header + text).encode())

    try:
        parts = list(map(checked, csv_parts(open_stream(), part_bytes, open_stream)))
    except MalformedExportError:
        assert parse_csv(header + text) is None
        return
    part_rows = [
        list(csv.reader(io.StringIO(part.content.decode(), newline="")))
        for part in parts
    ]
    assert [part.records for part in parts] == list(map(len, part_rows))
    assert sum(part_rows, [parts[-1].header]) == parse_csv(header + text)


def test_file_below_max_part_size_is_still_split_for_parallelism():
    body = (b"x" * 999 + b"\n") * 40_000

    def open_stream():
        return io.BytesIO(b"name\n" + body)

    part_bytes = settings.DEFAULTS[settings.FILE_PART_BYTES]
    parts = list(map(checked, csv_parts(open_stream(), part_bytes, open_stream)))
    assert b"".join(part.content for part in parts) == body
    assert sum(part.records for part in parts) == 40_000
    assert max(part.records for part in parts) < 40_000 / 8


def test_csv_splitting_defers_validation_and_normalization():
    # Synthetic, deliberately corrupted input: the last record has an extra field.
    body = b'1,"x"y\r\n\r\n1,2,3\n'

    def open_stream():
        return io.BytesIO(b"a,b\n" + body)

    (part,) = csv_parts(open_stream(), 1_000, open_stream)
    assert part.content.startswith(body)
    with pytest.raises(MalformedExportError, match="more fields"):
        checked(part)


def test_single_malformed_part_fails_entire_file(spark, tmp_path, configure):
    configure({settings.FILE_PART_BYTES: "2000"})
    valid_lines = b"1,2024-01-01\r\n" * 500
    # Two of these synthetic files are deliberately corrupted.
    for city, middle in {
        "sound": b"2,x\n",
        "wide": b"1,2,3\n",
        "latin": b"2,caf\xe9\n",
    }.items():
        content = b"listing_id,date\n" + valid_lines + middle + valid_lines
        source = deliver(tmp_path / "in", city, 1, {"reviews.csv": content})
    ledger = jobs.ingest_folder(spark, source, str(tmp_path / "out"))
    expected = [
        ("sound", "success", 1_001),
        ("wide", "failed", 0),
        ("latin", "failed", 0),
    ]
    assert_same_rows(ledger.select("city", "status", "row_count"), expected)
    stored_df = RawLayer(spark, str(tmp_path / "out")).declared("reviews_summary")
    assert to_tuples(stored_df.groupBy("city").count()) == [("sound", 1_001)]


def test_spark_parsing_matches_csv_module_on_edge_case_fields(spark, tmp_path):
    rng, expected = random.Random(1), []
    tokens = [*'a,,"""\r\n\\#\0\'', "\r\n", " x", "x ", '" "', "é🏔"]
    for index in range(150):
        text = "neighbourhood,neighbourhood_group,more\n" + "".join(
            rng.choices(tokens, k=14)
        )
        deliver(tmp_path / "in", str(index), 1, {"neighbourhoods.csv": text.encode()})
        for record in (parse_csv(text) or [])[1:]:
            expected.append(
                (str(index), *[field or None for field in [*record, "", ""][:3]])
            )
    deliver(
        tmp_path / "in", "space", 1, {"neighbourhoods.csv": b'neighbourhood\n \n" "\n'}
    )
    jobs.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    stored_df = RawLayer(spark, str(tmp_path / "out")).stored("neighbourhoods")
    actual_df = stored_df.select("city", "neighbourhood", "neighbourhood_group", "more")
    assert_same_rows(actual_df, [*expected, ("space", " ", None, None)])


def test_nonstandard_geojson_features_are_stored_as_valid_json(spark, tmp_path):
    features = [
        {"properties": 'a "b"', "geometry": 46.0},
        {"properties": [True]},
        None,
        5,
        [],
    ]
    content = "\N{BYTE ORDER MARK}" + json.dumps(
        {"features": features, "crs": {"features": [1]}}
    )
    source = deliver(
        tmp_path / "in", "a", 1, {"neighbourhoods.geojson": content.encode()}
    )
    assert (
        jobs.ingest_folder(spark, source, str(tmp_path / "out")).first().row_count == 5
    )
    stored_df = RawLayer(spark, str(tmp_path / "out")).declared("neighbourhoods_geo")
    expected = [('"a \\"b\\""', "46.0"), ("[true]", "{}"), *[("{}", "{}")] * 3]
    assert_same_rows(stored_df.select("properties", "geometry"), expected)


def test_reports_all_skipped_and_failed_files(
    spark, sample, attempts, tmp_path, caplog
):
    def get_file_key(file):
        return file["city"], file["delivered_at"], file["file_path"]

    failed = {get_file_key(file) for file in attempts if file["records"] is None}
    valid_files = (file for file in attempts if file["records"] is not None)
    loaded = {
        (file["file_path"], file["hash"]): get_file_key(file) for file in valid_files
    }
    expected = []
    for file in read_rows(sample, "export_files"):
        original_key = loaded.get(
            (file["file_path"], hashlib.md5(file["file_bytes"]).hexdigest())
        )
        if original_key is not None:
            expected.append((*get_file_key(file), "unchanged", *original_key[:2]))
        elif "/" not in file["file_path"]:
            reason = "failed" if get_file_key(file) in failed else "unknown_name"
            expected.append((*get_file_key(file), reason, None, None))
    expected_first_run = [row for row in expected if row[:3] not in loaded.values()]
    with caplog.at_level(logging.INFO, "lodgemart"):
        assert_same_rows(
            jobs.report_unloaded_files(spark, sample, str(tmp_path)), expected_first_run
        )
    for reason, count in Counter(row[3] for row in expected_first_run).items():
        assert f"'{reason}': {count}" in caplog.text
    assert "files with unknown names" in caplog.text
    assert_same_rows(jobs.report_unloaded_files(spark, sample, str(tmp_path)), expected)


def test_conflicting_headers_get_unique_column_names():
    names = stored_names(
        ["date", "Date", "date", "", "New", "new", "city"], "reviews_summary"
    )
    assert names == ["date", "date_2", "date_3", "_4", "new", "new_6", "city_7"]


def test_warehouse_build_from_files_is_complete_and_idempotent(
    spark, sample, attempts, tmp_path
):
    output = str(tmp_path)
    first_run = to_tuples(jobs.build_warehouse_from_files(spark, sample, output))
    table_counts = {
        name: (row_count, listing_count) for name, row_count, listing_count in first_run
    }
    assert len(table_counts) == 20
    for table in RAW_TABLES:
        rows = [record for record, _ in iter_loaded_records(attempts, table)]
        key = "id" if table.startswith("listings") else "listing_id"
        listing_count = len(
            {cast_value(record.get(key), "bigint") for record in rows} - {None}
        )
        expected = len(rows), (
            None if table.startswith("neighbourhoods") else listing_count
        )
        assert table_counts[table] == table_counts[f"{table}_clean"] == expected
    assert table_counts["fact_calendar"] == table_counts["calendar"]
    assert table_counts["fact_reviews"] == table_counts["reviews_detailed"]
    assert table_counts["listings_master"] == table_counts["listings_detailed"]
    assert table_counts["dim_listing"][1] == table_counts["listings_detailed"][1]
    assert (
        table_counts["dim_date"][1] is None
        and table_counts["dim_neighbourhood"][1] is None
    )
    assert len(list((tmp_path / "reports").glob("*.csv"))) == 6

    assert market_kpis(spark, output).first().total_listings > 0
    assert availability_trend(spark, output).count() >= 12
    assert_same_rows(jobs.build_warehouse_from_files(spark, sample, output), first_run)
