"""Smoke tests for running jobs on empty tables and from the command line."""

import inspect
from unittest.mock import MagicMock

import pytest

from lodgemart import cli
from lodgemart.jobs import JOBS
from lodgemart.sources import scratch
from tests.support import run_jobs

# Expected row counts on empty input. Jobs not listed here return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_profile_cardinality": 90,
    "build_clean_layer": 7,
    "build_warehouse_from_files": 20,
    "catalog_inventory": 90,
    "completeness_summary": 7,
    "domain_violations": 4,
    "effect_size_summary": 4,
    "filter_bounds": 1,
    "fk_integrity": 4,
    "group_size_profile": 1,
    "iqr_outliers": 3,
    "market_kpis": 1,
    "profile_raw_tables": 90,
    "publish_marts": 7,
    "range_profile": 67,
    "review_subscores": 6,
    "run_quality_checks": 4,
    "sentiment_rating_correlation": 1,
    "unmatched_dimensions": 1,
    **{name: 1 for name in JOBS if name.endswith("_test")},
}


def requires_only_folder(job):
    parameters = inspect.signature(job).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]


FOLDER_JOBS = [name for name, job in JOBS.items() if requires_only_folder(job)]


@pytest.fixture(scope="module")
def results_without_input(spark, empty):
    return run_jobs(spark, empty, FOLDER_JOBS)


@pytest.mark.parametrize("name", FOLDER_JOBS)
def test_job_on_empty_tables(results_without_input, name):
    assert len(results_without_input[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_cli_accepts_options_and_saves_output(
    spark, odd, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    selection = '{"room_types": ["hotel room"]}'
    cli.main(
        [
            "room_type_mix",
            odd,
            "--selection",
            selection,
            "--save",
            str(tmp_path / "mix"),
        ]
    )
    assert "hotel room" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "mix")).count() == 1
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///checkpoints"
    scratch.scratch_root(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///checkpoints"
    )
