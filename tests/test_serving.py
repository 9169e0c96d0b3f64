"""Tests for scoring and analysis on a serving store against nested-loop joins of the source rows."""

from collections import defaultdict
from statistics import fmean

import pytest

from lodgemart.jobs import JOBS
from lodgemart.plans.marts import served
from lodgemart.sources.stores import FolderStore
from lodgemart.specifications import prepend_shared_views
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_table,
    read_rows,
    run_duckdb_query,
    to_tuples,
)


class NonFileStore:
    """Simulate a database by exposing only a FolderStore's read, write and count methods."""

    def __init__(self, delegate: FolderStore):
        self.read = delegate.read
        self.write = delegate.write
        self.count = delegate.count


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    """Return a populated serving store and its sentiment report."""
    store = NonFileStore(FolderStore(spark, str(tmp_path_factory.mktemp("serving"))))
    return store, served.publish_review_sentiment(spark, odd, target=store).toArrow()


@pytest.fixture(scope="module")
def scores(odd):
    tables = read_rows(odd, "reviews_detailed"), read_rows(odd, "sentiment_weights")
    return brute_force.score_reviews(*tables)


def mean(values):
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None


def test_report_aggregates_stored_scores(odd, published, scores):
    store, report = published
    fields = "id", "listing_id", "day", "stars", "score", "confidence"
    assert_same_rows(
        store.read("review_sentiment"), [tuple(map(row.get, fields)) for row in scores]
    )

    reviews = read_rows(odd, "reviews_detailed")
    comment_listing_ids = [
        row["listing_id"] for row in reviews if row["comments"] is not None
    ]
    listing_ids = {row["id"] for row in read_rows(odd, "listings_detailed")}
    expected = []
    for key in set(comment_listing_ids):
        listing_scores = [row for row in scores if row["listing_id"] == key]
        means = (
            mean(row[field] for row in listing_scores)
            for field in ("score", "confidence")
        )
        expected.append(
            (
                key,
                comment_listing_ids.count(key),
                len(listing_scores),
                *means,
                key in listing_ids,
            )
        )
    assert_same_rows(report, expected)


def test_trends_match_nested_loop_join_of_listings_and_facts(
    spark, odd, published, scores
):
    def query_rows(sql):
        return to_tuples(run_duckdb_query(odd, prepend_shared_views(sql)))

    fact_tables = [
        query_rows("SELECT listing_id, date, available IS TRUE FROM clean_days"),
        query_rows("SELECT listing_id, date, 1 FROM clean_detailed_reviews"),
        [(row["listing_id"], row["day"], row["score"]) for row in scores],
    ]
    groups = defaultdict(lambda: ([], [], []))
    selected_listings = query_rows(
        "SELECT filter_id, id, review_scores_rating FROM selected_listings"
    )
    for filter_id, listing_id, rating in selected_listings:
        for table_index, fact_rows in enumerate(fact_tables):
            for join_key, day, value in fact_rows:
                if join_key == listing_id and day is not None:
                    groups[filter_id, day.replace(day=1)][table_index].append(
                        (value, rating)
                    )
    expected = [
        (
            *group_key,
            *(
                len(days),
                mean(available for available, _ in days),
                len(reviews),
                len(scored),
            ),
            *(mean(pair[i] for pair in scored) for i in (0, 1)),
        )
        for group_key, (days, reviews, scored) in groups.items()
    ]
    assert_same_rows(served.served_trends(spark, published[0], odd), expected)


@pytest.mark.parametrize(
    "name",
    [
        "market_kpis",
        "availability_trend",
        "recent_reviews",
        "sentiment_by_neighbourhood",
    ],
)
def test_analysis_jobs_accept_store_as_source(spark, odd, published, name):
    assert_same_table(JOBS[name](spark, published[0]), JOBS[name](spark, odd))


def test_store_supports_sql_and_rejects_raw_table_reads(spark, published, scores):
    count_df = JOBS["run_sql"](
        spark, published[0], "SELECT count(*) FROM review_sentiment"
    )
    assert to_tuples(count_df) == [(len(scores),)]
    with pytest.raises(ValueError, match="only these tables"):
        JOBS["clean_calendar"](spark, published[0])
