"""Test the compression-based classifier's accuracy and calibration on held-out documents."""

import zlib

import numpy as np
import pytest

from lodgemart.llm import jobs
from lodgemart.llm.calibration import Sigmoid, logistic
from lodgemart.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    prose,
    table,
    write_corpus,
)
from tests.support import read_rows, records


def junk(seed, count):
    """Generate synthetic spam consisting of uppercase words separated by symbols."""
    return prose(seed, count).upper().replace(" ", "!! | ")


def make_labelled_documents(count):
    rows = [(n, (prose if n % 2 else junk)(n, 200)) for n in range(count)]
    return rows, [(n, n % 2) for n in range(count)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    result = records(jobs.quality_scores(spark, sample))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in result)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in result)
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in labels
    ]
    true_labels = np.array([labels[row["doc_id"]] for row in held_out_rows])
    scores = np.array([row["score"] for row in held_out_rows])
    assert ((scores >= 0.5) == true_labels).mean() >= 0.95
    assert ((scores - true_labels) ** 2).mean() < true_labels.var() / 3


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows, labels = make_labelled_documents(40)
    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]

    def compute_scores(label_rows):
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=label_rows
        )
        return {
            row["doc_id"]: row["score"]
            for row in records(jobs.quality_scores(spark, corpus_dir))
        }

    assert compute_scores(labels) == compute_scores(flipped)


def test_handles_edge_cases_and_scores_full_text(spark):
    rows, labels = make_labelled_documents(60)
    labels += [(None, 1), (1, None), (1, 1), (-1, 0)]
    labels += [(9_001, 0), (9_004, 1), (9_005, 0), (9_005, 1)]
    train_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    model = QualityClassifier.fit(train_df, table(spark, "labels", labels), max_rows=50)
    test_rows = [
        (1, prose(100, 2_000) + junk(101, 200_000)),
        (2, junk(1, 900) + prose(2, 200_000)),
    ]
    scored_df = model.score(make_documents_df(spark, test_rows + EDGE_CASE_DOCUMENTS))
    result = records(scored_df)
    assert [row["predicted"] for row in result[:2]] == [0, 1]
    assert len(result) == 2 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] <= 1 for row in result)
    assert result[2]["margin"] == result[3]["margin"] == 0
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_missing_classes(spark, labels, expected):
    docs = make_documents_df(spark, make_labelled_documents(4)[0])
    scored_df = QualityClassifier.fit(docs, table(spark, "labels", labels)).score(docs)
    assert [row["score"] for row in records(scored_df)] == pytest.approx(
        [expected] * 4, abs=0.01
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0.02, 0.01, 20_000)
    fitted = Sigmoid.fit(
        margins, rng.random(len(margins)) < logistic(300 * margins - 5)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((300, -5), rel=0.05)
