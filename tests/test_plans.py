"""Tests for physical plans: column pruning, predicate pushdown, shuffles, joins and Python UDFs."""

import re

import pytest

from lodgemart.jobs import JOBS
from lodgemart.operators.loads import loaded_since
from lodgemart.operators.selections import Selection
from lodgemart.plans.marts.jobs import build_listings_master
from lodgemart.warehouse import CALENDAR, Warehouse
from tests.support import march


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_availability_trend_prunes_columns_and_aggregates_before_shuffle(
    spark, tiny, plan_of
):
    plan = plan_of(JOBS["availability_trend"](spark, tiny))
    calendar_columns, listing_columns = get_scanned_columns(plan)
    assert calendar_columns == {"listing_id", "date", "available"}
    assert listing_columns == {"id", "latitude", "longitude", "price"}
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "Python" not in plan


def test_fact_calendar_assigns_surrogate_keys_without_shuffle(spark, tiny, plan_of):
    plan = plan_of(Warehouse(spark, tiny).derive("fact_calendar"))
    assert not re.search(r"\b(Exchange|Window|Sort)\b", plan)


def test_sentiment_scoring_evaluates_udf_once_and_does_not_shuffle_text(
    spark, tiny, plan_of
):
    plan = plan_of(JOBS["sentiment_distribution"](spark, tiny))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any(
        "comments" in columns or "token" in columns for columns in shuffle_inputs
    )


def test_selection_filters_are_pushed_down_to_materialized_master(
    spark, tiny, tmp_path, plan_of
):
    build_listings_master(spark, tiny, str(tmp_path))
    selection = Selection(host_type="Superhosts only", price_lo=80)
    plan = plan_of(JOBS["room_type_mix"](spark, str(tmp_path), selection))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert "EqualTo(host_is_superhost,t)" in pushed_filters
    assert "GreaterThanOrEqual(price_clean,80.0)" in pushed_filters


def test_loaded_since_filter_is_pushed_down(spark, tiny, plan_of):
    plan = plan_of(loaded_since(Warehouse(spark, tiny).table(CALENDAR), march(20)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingested_at", plan)


def test_signature_prefilter_runs_before_levenshtein(spark, tiny, plan_of):
    (condition,) = re.findall(
        ".*levenshtein.*", plan_of(JOBS["similar_name_pairs"](spark, tiny))
    )
    assert condition.index("bit_count") < condition.index("levenshtein")


@pytest.mark.parametrize(
    "name",
    ["proximity_pairs", "similar_name_pairs", "filtered_listings", "price_histogram"],
)
def test_band_and_filter_joins_are_equi_joins(spark, odd, each_strategy, plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(JOBS[name](spark, odd)))
