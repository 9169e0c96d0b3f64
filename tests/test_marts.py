"""Tests for materializing, publishing and querying the listings master and star schema."""

import logging
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import raise_error

from lodgemart.jobs import JOBS
from lodgemart.plans.marts import jobs, serving
from lodgemart.sources.stores import FolderStore, JdbcStore
from lodgemart.specifications import load_specifications, prepend_shared_views
from lodgemart.warehouse import MARTS, Warehouse
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_duckdb_query,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return the path of a warehouse with marts materialized from the edge-case dataset."""
    folder = write_tables(tmp_path_factory.mktemp("built"), **make_edge_case_tables())
    jobs.store_marts(Warehouse(spark, folder, folder))
    return folder


def test_master_metrics_and_logged_counters(spark, odd, each_strategy, caplog):
    with caplog.at_level(logging.INFO, "lodgemart"):
        master_df = jobs.build_listings_master(spark, odd)
    actual_df = master_df.drop("built_at")
    query = f"""
        SELECT {", ".join(actual_df.columns)}
        FROM master_rows
        LEFT JOIN (SELECT neighbourhood_name,
                          round_even(avg_rating * 100, 0) / 100 AS neighbourhood_avg_rating
                   FROM neighbourhood_figures) ON neighbourhood_name = neighbourhood_cleansed"""
    expected = run_duckdb_query(odd, prepend_shared_views(query))
    assert_same_table(actual_df, expected)
    assert master_df.select("built_at").distinct().dropna().count() == 1
    assert (
        f"'without_occupancy': {expected['occupancy_rate_calc'].null_count}"
        in caplog.text
    )
    assert (
        f"'without_reviews': {expected['review_count_scraped'].null_count}"
        in caplog.text
    )


def test_fact_calendar_preserves_rows_and_assigns_sequential_keys(
    spark, odd, each_strategy, caplog
):
    fact_df = jobs.build_fact_calendar(spark, odd)
    query = """
        SELECT listing_id AS listing_key, strftime(date, '%Y%m%d')::INT AS date_id,
               available AS is_available, minimum_nights, maximum_nights
        FROM clean_days"""
    expected = run_duckdb_query(odd, prepend_shared_views(query))
    assert_same_table(fact_df.drop("calendar_key"), expected)
    assert_same_rows(fact_df.select("calendar_key"), zip(range(1, len(expected) + 1)))
    assert "rows of fact_calendar have an unknown listing_key" in caplog.text
    assert f"{expected['date_id'].null_count} of {len(expected)} rows" in caplog.text


@pytest.mark.parametrize(
    "name", ["market_kpis", "availability_trend", "fk_integrity", "group_size_profile"]
)
def test_queries_on_materialized_marts_match_sql_specifications(spark, built, name):
    assert_same_table(
        JOBS[name](spark, built), run_duckdb_query(built, load_specifications()[name])
    )


def test_materialized_marts_are_read_and_listed_in_catalog(spark, built):
    input_files = JOBS["availability_trend"](spark, built).inputFiles()
    tables = {file.split("/")[-2] for file in input_files}
    assert tables == {"fact_calendar.parquet", "listings_master.parquet"}
    catalog_df = JOBS["catalog_inventory"](spark, built).select("table_name").distinct()
    assert set(MARTS) < {name for (name,) in to_tuples(catalog_df)}


def test_failed_write_does_not_mark_table_as_stored(spark, odd, tmp_path):
    warehouse = Warehouse(spark, odd, str(tmp_path))
    with pytest.raises(Exception, match="cut short"):
        warehouse.store(
            "dim_date", spark.range(1).filter(raise_error("cut short").isNull())
        )
    assert not warehouse.is_stored("dim_date")
    assert "month_name" in warehouse.table("dim_date").columns


def test_publish_marts_is_idempotent(spark, odd, tmp_path):
    source = FolderStore(spark, str(tmp_path / "1"))
    target = FolderStore(spark, str(tmp_path / "2"))
    report = to_tuples(serving.publish_marts(spark, odd, source.root, target.root))
    assert_same_rows(
        serving.publish_marts(spark, odd, source.root, target.root), report
    )
    assert [row[0] for row in report] == [*MARTS, "reviews_text"]
    assert all(
        source_rows == target_rows > 0 and status == "OK"
        for _, source_rows, target_rows, status in report
    )
    for name in MARTS:
        assert_same_table(target.read(name), source.read(name))
    assert target.has("reviews_text") and not source.has("reviews_text")


def test_row_count_mismatch_is_reported_without_aborting_publish(
    spark, built, tmp_path
):
    class LossyStore(FolderStore):
        def write(self, name, df):
            return super().write(name, df.limit(1) if name == "dim_date" else df)

    report = serving.publish_marts(
        spark, built, target=LossyStore(spark, str(tmp_path))
    )
    statuses = dict(to_tuples(report.select("table_name", "status")))
    assert statuses == dict.fromkeys([*MARTS, "reviews_text"], "OK") | {
        "dim_date": "MISMATCH"
    }


def test_jdbc_store_batches_inserts_and_partitions_reads():
    mock_spark, mock_df = MagicMock(), MagicMock()
    mock_spark.read.load.return_value.first.return_value = (1, 900)
    # The URL and user are placeholders; no database connection is made.
    store = JdbcStore(mock_spark, "jdbc:example://db.invalid/marts", {"user": "reader"})
    jdbc_options = {
        "format": "jdbc",
        "url": store.url,
        "user": "reader",
        "numPartitions": 16,
    }
    jdbc_options["dbtable"] = "dim_date"

    store.write("dim_date", mock_df)
    mock_df.write.save.assert_called_with(
        mode="overwrite", batchsize=5000, **jdbc_options
    )
    store.read("dim_date", split_by="date_id")
    partition_options = {
        "partitionColumn": "date_id",
        "lowerBound": 1,
        "upperBound": 900,
    }
    mock_spark.read.load.assert_called_with(
        fetchsize=5000, **partition_options, **jdbc_options
    )


def test_sql_parameters_are_bound_as_literals(spark, built):
    query = """
        SELECT count(*) FROM dim_listing JOIN DIM_NEIGHBOURHOOD USING (neighbourhood_id)
        WHERE array_contains(:names, neighbourhood_name) OR neighbourhood_name = :name"""

    def count_listings(names, name):
        return serving.run_sql(
            spark, built, query, {"names": names, "name": name}
        ).first()[0]

    assert (
        count_listings(["Lac-D'Urva (Nord)"], None)
        == count_listings([], "Lac-D'Urva (Nord)")
        > 0
    )
    assert count_listings(("x') OR ('1'='1",), "' OR 1=1 --") == 0
    assert not spark.catalog.tableExists("dim_listing")
