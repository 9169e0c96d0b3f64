"""Test quality metrics against a Python reference and filter decisions on known text types."""

import base64
import random
import string
from collections import Counter

import corpus_pipeline
from lodgemart.llm import jobs
from lodgemart.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    judge_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    prose,
    split_words,
    table,
)
from tests.support import read_rows, records


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def make_encoded_attachment(size):
    """Return random bytes encoded as Base64, like an email attachment."""
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b\n",
        "é#",
        "\n",
        "\r\n",
        "\t",
        "<|>\x0c",
        "\N{GRINNING FACE}\x85",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_DOCUMENTS
    result = records(
        judge_quality(make_documents_df(spark, [*rows, (-1, prose(1, 200_000))]))
    )
    assert len(result) == len(rows) + 1
    for row in result:
        assert [
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ] == brute_force_quality_metrics(row["text"])
        assert not (row["base_failed"] and row["kept"])
    assert_conflicting_columns_preserved(result)


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    reasons = {
        **{prose(size, size): None for size in (10, 25, 60, 150, 400, 3_000, 50_000)},
        None: "too short",
        prose(1, 9): "too short",
        f"{prose(1, 100)} {prose(1, 100)}": "repeated words",
        " ".join(f"{'-' * 60}{number}" for number in range(300)): "repetitive",
        f"{prose(2, 2_000)} {'la' * 4_000}": "repetitive",
        make_encoded_attachment(5_000): "incompressible",
        f"{prose(3, 2_000)} {make_encoded_attachment(6_000)}": "incompressible",
        f"{prose(4, 2_000)} {make_encoded_attachment(1_000)}": None,
    }
    docs = make_documents_df(spark, enumerate(reasons))
    assert {
        row["text"]: row["reason"] for row in records(judge_quality(docs))
    } == reasons
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row["text"] for row in records(filtered_df)] == [
        text for text in reasons if not reasons[text]
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_short_encoded_texts_are_rejected(spark):
    rng, reasons = random.Random(1), {}
    for size in (256, 383, 384, 511, 512, 811, 1_023):
        # Synthetic Base64 and random characters, split to meet the minimum word count.
        noise = "".join(rng.choices(string.printable.strip(), k=size))
        for data in (base64.b64encode(rng.randbytes(size)).decode(), noise):
            spaced = " ".join(data[i : i + 20] for i in range(0, size, 20))
            reasons[spaced[:size]] = "incompressible"
        reasons[prose(size, size)[:size]] = None
    docs = make_documents_df(spark, enumerate(reasons))
    assert {
        row["text"]: row["reason"] for row in records(judge_quality(docs))
    } == reasons


def test_high_quality_documents_passing_base_rules_are_retained(spark, sample):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]
    }
    for row in records(jobs.quality_verdicts(spark, sample)):
        assert (
            row["kept"] or row["base_failed"] or row["doc_id"] not in high_quality_ids
        )


def test_most_low_quality_documents_passing_base_rules_are_rejected(spark, sample):
    low_quality_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"] == 0
    }
    result = records(jobs.quality_verdicts(spark, sample))
    keep_flags = [
        row["kept"]
        for row in result
        if row["doc_id"] in low_quality_ids and not row["base_failed"]
    ]
    assert sum(keep_flags) < len(keep_flags) / 2
    filtered_df = corpus_pipeline.apply_quality_rules(
        spark, jobs.read_documents(spark, sample), sample
    )
    expected = Counter(row["doc_id"] for row in result if row["kept"])
    assert Counter(row["doc_id"] for row in records(filtered_df)) == expected


def test_fitted_thresholds_apply_to_chunks_and_unseen_lengths(spark):
    def make_symbol_heavy_text(seed, count):
        # Synthetic prose with symbols between words.
        return prose(seed, count).replace(" ", "### ")

    train_df = make_documents_df(
        spark, [(n, prose(n, 300 + 3 * n)) for n in range(200)]
    )
    rules = QualityRules().fitted(
        train_df, table(spark, "labels", [(n, 1) for n in range(200)])
    )
    clean_texts = [prose(-size, size) for size in (25, 150, 500, 8_000, 200_000)]
    noisy_texts = [
        make_symbol_heavy_text(1, 500),
        make_symbol_heavy_text(2, 8_000),
        f"{prose(3, 8_000)} {make_symbol_heavy_text(4, 4_000)}",
    ]
    docs = make_documents_df(spark, enumerate(clean_texts + noisy_texts))
    assert filter_by_quality(docs).count() == len(clean_texts + noisy_texts)
    assert [
        row["text"] for row in records(filter_by_quality(docs, rules))
    ] == clean_texts


def test_fitting_on_identical_texts_keeps_default_rules(spark):
    duplicates_df = make_documents_df(spark, [(n, prose(1, 300)) for n in range(50)])
    labels = table(spark, "labels", [(n, 1) for n in range(50)])
    assert QualityRules().fitted(duplicates_df, labels) == QualityRules()
