"""Tests for sentiment scoring and reports against a plain Python reference implementation."""

import calendar
import statistics
from collections import Counter, defaultdict
from datetime import date
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from lodgemart.frames import create_small_dataframe
from lodgemart.operators import sentiment, star_models, transformer
from lodgemart.operators.star_models import TEXT_COLUMN, BatchModel, WordWeights
from lodgemart.plans.sentiment import reports, scoring
from lodgemart.specifications import prepend_shared_views
from tests import brute_force
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    run_duckdb_query,
    to_tuples,
    write_tables,
)


@pytest.fixture(params=["tiny", "odd"])
def market(request):
    """Provide the tiny dataset with default settings or the edge-case one with large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("large_data")
    return request.getfixturevalue(request.param)


@pytest.fixture
def scored(market):
    reviews = read_rows(market, "reviews_detailed")
    return brute_force.score_reviews(reviews, read_rows(market, "sentiment_weights"))


def select_fields(rows, *fields):
    return [tuple(row[field] for field in fields) for row in rows]


@pytest.mark.parametrize("limit", [3, None])
def test_small_vocabulary_gives_same_scores_without_shuffle(
    spark, monkeypatch, capsys, limit
):
    schema = {"token": "string", **{f"weight_{star}": "int" for star in range(1, 6)}}
    weights = [
        ("été", 0, 0, 0, 9, 80),
        ("bad", 70, None, 0, 0, -5),
        ("", 99, 0, 0, 0, 0),
    ]
    model = WordWeights(
        create_small_dataframe(spark, [*weights, (None, 1, 2, 3, 4, 0)], schema), limit
    )
    # Synthetic reviews.
    reviews = [
        "ÉTÉ—été🏔bad",
        "1 x, y; z bad",
        "!bad2bad_",
        "badé",
        "",
        "…",
        None,
        "bad",
        "bad",
    ]
    rows = [(review, review) for review in reviews]
    texts_df = create_small_dataframe(
        spark, rows, {"review": "string", TEXT_COLUMN: "string"}
    )
    no_shuffle_df = model.predict(texts_df)
    no_shuffle_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(star_models, "SMALL_VOCABULARY", 0)
    assert_same_rows(no_shuffle_df, to_tuples(model.predict(texts_df)))


def test_cleaned_text_and_scores_match_reference(spark, market, scored):
    keys = "id", "listing_id", "day"
    assert_same_rows(
        scoring.clean_review_text(spark, market), select_fields(scored, *keys, "text")
    )
    expected = select_fields(scored, *keys, "stars", "score", "confidence")
    assert_same_rows(scoring.score_review_sentiment(spark, market), expected)


def test_distribution_and_monthly_sentiment_match_reference(spark, market, scored):
    star_counts = Counter(review["stars"] for review in scored)
    assert_same_rows(reports.sentiment_distribution(spark, market), star_counts.items())

    by_month = defaultdict(list)
    for review in scored:
        by_month[review["day"].year * 12 + review["day"].month - 1].append(
            review["score"]
        )
    expected = []
    for month_index in range(min(by_month), max(by_month) + 1):
        year = month_index // 12
        month = month_index % 12 + 1
        scores = by_month[month_index]
        month_end = date(year, month, calendar.monthrange(year, month)[1])
        expected.append(
            (month_end, len(scores), statistics.fmean(scores) if scores else None)
        )
    assert_same_rows(reports.monthly_sentiment(spark, market), expected)


def test_correlation_with_ratings(spark, market, scored):
    ratings = select_fields(
        read_rows(market, "listings_detailed"), "id", "review_scores_rating"
    )
    points = [
        (review["score"], rating)
        for review in scored
        for listing_id, rating in ratings
        if listing_id == review["listing_id"] and rating is not None
    ]
    x, y = zip(*points, strict=True)
    r = statistics.correlation(x, y)
    dof = len(points) - 2
    p_value = brute_force.f_distribution_sf(r * r * dof / (1 - r * r), 1, dof)
    expected = len(points), r, p_value, *statistics.linear_regression(x, y)
    assert_same_rows(reports.sentiment_rating_correlation(spark, market), [expected])


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0.0, 4.1), (1.0, 4.1), (0.5, 4.1)], (3, None, None, 0.0, 4.1)),
        ([(0.5, 4.0), (0.5, 5.0), (0.5, 3.0)], (3, None, None, None, None)),
        ([(0.0, 4.0), (1.0, 5.0)], (2, None, None, 1.0, 4.0)),
        ([(-1.0, 5.0), (0.0, 4.0), (1.0, 3.0)], (3, -1.0, 0.0, -1.0, 4.0)),
    ],
)
def test_correlation_of_degenerate_points(spark, points, expected):
    schema = {
        "id": "bigint",
        "sentiment_score": "double",
        "review_scores_rating": "double",
    }
    points_df = create_small_dataframe(
        spark, [(i, *point) for i, point in enumerate(points)], schema
    )
    scores_df = points_df.withColumnRenamed("id", "listing_key")
    assert_same_rows(
        sentiment.sentiment_rating_correlation(scores_df, points_df), [expected]
    )


def test_sentiment_by_neighbourhood(spark, market, scored):
    sql = prepend_shared_views(
        "SELECT id, neighbourhood, review_scores_rating FROM valid_listings"
    )
    groups = defaultdict(list)
    for listing_id, neighbourhood, rating in to_tuples(run_duckdb_query(market, sql)):
        for review in scored:
            if review["listing_id"] == listing_id:
                groups[neighbourhood, review["day"].year].append(
                    (listing_id, review["score"], rating)
                )
    expected = []
    for group_key, rows in groups.items():
        listing_ids, scores, ratings = zip(*rows, strict=True)
        non_null_ratings = [rating for rating in ratings if rating is not None]
        means = statistics.fmean(scores), (
            statistics.fmean(non_null_ratings) if non_null_ratings else None
        )
        expected.append((*group_key, len(rows), len(set(listing_ids)), *means))
    assert_same_rows(reports.sentiment_by_neighbourhood(spark, market), expected)


def test_custom_model_receives_texts_in_batches(spark, tiny):
    def load_stub_scorer():
        return lambda texts: (
            [1 + len(text) % 5 for text in texts],
            [len(texts) / 64] * len(texts),
        )

    scores_df = scoring.score_review_sentiment(
        spark, tiny, model=BatchModel(load_stub_scorer, batch_size=4)
    )
    reviews = brute_force.extract_review_texts(read_rows(tiny, "reviews_detailed"))
    expected = [(review["id"], 1 + len(review["text"]) % 5) for review in reviews]
    assert_same_rows(scores_df.select("review_id", "sentiment_stars"), expected)
    assert max(to_tuples(scores_df.select("sentiment_confidence"))) == (4 / 64,)


def test_transformer_inputs_are_truncated_and_padded(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        transformer.pretrained_model(spark, str(tmp_path))
    tokenizer = Tokenizer(
        models.WordLevel({"[PAD]": 0, "[UNK]": 1, "good": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / transformer.TOKENIZER_FILE))
    (tmp_path / transformer.NETWORK_FILE).write_bytes(b"")
    captured_inputs = {}

    def fake_run(_, inputs):
        captured_inputs.update(inputs)
        return [np.log([[1, 1, 1, 1, 4], [1, 6, 1, 1, 1]])]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    fake_session = SimpleNamespace(get_inputs=lambda: input_specs, run=fake_run)
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: fake_session)
    stars, confidence = transformer.load_scorer(tmp_path.as_uri(), 3)(
        ["good " * 9, "bad"]
    )
    assert captured_inputs["input_ids"].tolist() == [[2, 2, 2], [1, 0, 0]]
    assert captured_inputs["attention_mask"].tolist() == [[1, 1, 1], [1, 0, 0]]
    assert (stars.tolist(), confidence.tolist()) == ([5, 2], pytest.approx([0.5, 0.6]))


def test_trained_classifier_beats_majority_class_baseline(spark, sample, tmp_path):
    rows = records(scoring.train_sentiment_classifier(spark, sample, str(tmp_path)))
    reviews = brute_force.extract_review_texts(read_rows(sample, "reviews_detailed"))
    assert sorted(row["review_id"] for row in rows) == sorted(
        {review["id"] for review in reviews}
    )
    majority_label = statistics.mode(
        row["label_stars"] for row in rows if row["split"] == "train"
    )
    holdout = [row for row in rows if row["split"] == "holdout"]
    mae = statistics.fmean(
        abs(row["sentiment_stars"] - row["label_stars"]) for row in holdout
    )
    assert len(holdout) >= 500
    assert mae <= 0.6 * statistics.fmean(
        abs(majority_label - row["label_stars"]) for row in holdout
    )
    report_df = spark.read.csv(
        str(tmp_path / "reports/sentiment_holdout_error.csv"), header=True
    )
    assert float(report_df.first().mean_absolute_error) == pytest.approx(mae)


def test_classifier_ignores_holdout_labels_and_scores_identical_texts_equally(
    spark, odd, tmp_path
):
    tables = make_edge_case_tables()
    for label in tables["review_labels"]:
        label["stars"] = 3 if label["holdout"] else label["stars"]
    predictions_df = scoring.train_sentiment_classifier(spark, odd).drop("label_stars")
    relabelled_df = scoring.train_sentiment_classifier(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(relabelled_df.drop("label_stars"), to_tuples(predictions_df))

    reviews = brute_force.extract_review_texts(read_rows(odd, "reviews_detailed"))
    versions = sorted(select_fields(reviews, "ingested_at", "text", "id"))
    latest_text_by_id = {review_id: text for _, text, review_id in versions}
    distinct_predictions = {
        (latest_text_by_id[row[0]], *row[2:]) for row in to_tuples(predictions_df)
    }
    assert len(distinct_predictions) == len(set(latest_text_by_id.values()))
    assert all(
        1 <= stars <= 5 and 0 <= confidence <= 1
        for _, stars, _, confidence in distinct_predictions
    )
