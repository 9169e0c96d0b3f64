"""Test lattice likelihoods against brute-force segmentation and baseline scores against counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lodgemart.llm import jobs
from lodgemart.llm.lattice import Lattice, Vocabulary
from lodgemart.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    lower_ascii,
    prose,
    split_words,
)
from tests.support import assert_same_rows, read_rows, records

PIECES = (
    " ",
    "a",
    "b",
    "ab",
    "ba",
    "aba",
    " a",
    " ab",
    "abab",
    "é",
    "an",
    "ber",
    " co",
    "ster",
)
VOCABULARY = Vocabulary.from_scores(
    {piece: -1 - i / 3 for i, piece in enumerate(PIECES)}
)


def enumerate_segmentations(word, vocabulary):
    """Yield the piece indices and probability of every segmentation of a word."""
    if not word:
        yield [], 1.0
    for index, piece in enumerate(vocabulary.pieces if word else ()):
        if word.startswith(piece):
            for rest, prob in enumerate_segmentations(word[len(piece) :], vocabulary):
                yield [index, *rest], vocabulary.probabilities[index] * prob


def word_likelihood(word, vocabulary):
    return sum(prob for _, prob in enumerate_segmentations(word, vocabulary))


def expected_counts(counts, vocabulary):
    expected = np.zeros(len(vocabulary.pieces))
    for word, count in counts.items():
        total = word_likelihood(word, vocabulary)
        for piece_ids, prob in enumerate_segmentations(word, vocabulary):
            np.add.at(expected, piece_ids, count * prob / total)
    return expected


def tokenise(text):
    return [f" {word}".encode() for word in split_words(lower_ascii(text))] + [b"\n"]


def brute_force_scores(rows, is_held_out):
    counts = Counter(
        token for id_, text in rows if not is_held_out(id_) for token in tokenise(text)
    )
    fitted_vocabulary = VOCABULARY.updated(expected_counts(counts, VOCABULARY))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        tokens = tokenise(text)
        yield (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            sum(
                math.log10(word_likelihood(token, fitted_vocabulary))
                for token in tokens
            ),
        )


def test_lattice_sums_all_segmentations():
    words = [
        f" {''.join(chars)}".encode()
        for n in range(6)
        for chars in product("abé", repeat=n)
    ]
    lattice = Lattice(VOCABULARY)
    counts = np.arange(len(words))
    expected_log_likelihoods = [
        math.log(word_likelihood(word, VOCABULARY)) for word in words
    ]
    assert lattice.log_likelihoods(words) == pytest.approx(expected_log_likelihoods)
    expected_piece_counts = expected_counts(
        dict(zip(words, counts, strict=True)), VOCABULARY
    )
    assert lattice.expected_counts(words, counts) == pytest.approx(
        expected_piece_counts
    )


@pytest.mark.parametrize("broadcast_words", [0, 10, 100_000])
def test_scores_match_brute_force(spark, broadcast_words):
    rows = [(n, prose(n, n).title()) for n in range(20)] + EDGE_CASE_DOCUMENTS
    held_out = col("doc_id") % 3 == 0
    scores = score_texts(
        make_documents_df(spark, rows), VOCABULARY, held_out, 1, broadcast_words
    )
    assert_same_rows(
        scores, brute_force_scores(rows, lambda id_: id_ is not None and id_ % 3 == 0)
    )


def test_scores_long_words_and_texts_without_training_data(spark):
    docs = make_documents_df(spark, [(1, "z" * 30_000), (2, "z " * 3_000_000)])
    scores = {
        row["doc_id"]: row for row in records(score_texts(docs, VOCABULARY, lit(True)))
    }
    space, letter, newline = (
        math.log10(word_likelihood(byte, VOCABULARY)) for byte in (b" ", b"z", b"\n")
    )
    assert scores[1]["score"] == pytest.approx(space + 30_000 * letter + newline)
    assert scores[2]["score"] == pytest.approx(3_000_000 * (space + letter) + newline)
    assert scores[2]["n_tokens"] == 3_000_001
    assert scores[2]["n_known"] == scores[2]["train_tokens"] == 0


def test_held_out_prose_has_fewer_bits_per_byte_than_low_quality_text(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    byte_sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_rows(sample, "documents")
    }
    bits_per_byte = {0: [], 1: [], None: []}
    for row in records(jobs.likelihood_scores(spark, sample)):
        if row["held_out"]:
            bits = -row["score"] * math.log2(10)
            bits_per_byte[labels.get(row["doc_id"])].append(
                bits / byte_sizes[row["doc_id"]]
            )
    assert np.median(bits_per_byte[1]) < min(3.5, np.median(bits_per_byte[0]))
