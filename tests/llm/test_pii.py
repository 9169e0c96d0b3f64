"""Test high-confidence PII spans against reference regexes and other spans by model accuracy.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lodgemart.frames import create_small_dataframe
from lodgemart.llm import jobs
from lodgemart.llm.boosting import BoostedTrees
from lodgemart.llm.pii import PiiDetector
from lodgemart.llm.pii_candidates import CONTEXT_CHARS, GENERATORS, find_candidates
from lodgemart.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    prose,
    write_corpus,
)
from tests.support import records, to_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HEX = "0123456789abcdef0123456789abcdef01234567"


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def is_valid(kind, value):
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return (
        kind == "email"
        or (kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")))
        or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
        or (kind == "phone" and 9 <= len(digits) <= 15)
    )


def find_high_confidence_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [label for *_, label in sorted(spans)]


def test_high_confidence_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "1.2.3",
        "é\n",
    ]
    fragments += ["4111 1111 1111 1111", "000000000000", "5550100", "\N{GRINNING FACE}"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)]
    result = records(
        jobs.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    )
    assert len(result) == len(rows)
    for row in result:
        labels = find_high_confidence_spans(rows[row["doc_id"]][1])
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(label.startswith(kind) for label in labels)
    assert all(
        sum(row[f"n_{kind}"] for row in result) > 10 for kind in REFERENCE_PATTERNS
    )


def test_redacts_based_on_format_and_context(spark, detector):
    redacted = {
        "Schreib an jörg.müller@example.de!": "Schreib an [EMAIL]!",
        "jane [at] example [dot] org wrote": "[EMAIL] wrote",
        "\N{GRINNING FACE} Call 415-555-0134 now": "\N{GRINNING FACE} Call [PHONE] now",
        "The SSN 987-65-4320 is void": "The SSN [NATIONAL_ID] is void",
        "Pay to DE00 1234 5678 9012 3456 78.": "Pay to [IBAN].",
        "Seen at 2001:db8::8a2e:370:7334 and 192.0.2.1": "Seen at [IP] and [IP]",
        "Use 4111111111111112 4111111111111111": "Use [CARD] [CARD]",
        f'my_token = "{HEX}"': 'my_token = "[SECRET]"',
    }
    non_pii_texts = [
        f"Fixed in commit {HEX}.",
        "Your order 415-555-0134 has shipped",
        "Between 2019-03-14 and 1990-2020 some 12 500 000 people came.",
        "Licensed under the Example License, Version 2.0.",
        "Pi is 3.14159265358979.",
        prose(1, 50_000),
    ]
    rows = [*enumerate([*redacted, *non_pii_texts]), *EDGE_CASE_DOCUMENTS]
    redacted_df = detector.redact(make_documents_df(spark, rows))
    result = records(redacted_df)
    assert [row["text"] for row in result] == [
        redacted.get(text, text) for _, text in rows
    ]
    assert_conflicting_columns_preserved(result)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(redacted_df))


def test_uses_context_keyword_from_previous_line(spark, detector):
    redacted = {
        f"token:\n{HEX}": "token:\n[SECRET]",
        f"{prose(1, 30)} token:\r\n\r\n{HEX}": f"{prose(1, 30)} token:\r\n\r\n[SECRET]",
        "SSN\n123456789": "SSN\n[NATIONAL_ID]",
        f"commit\n{HEX}": f"commit\n{HEX}",
    }
    result = records(detector.redact(make_documents_df(spark, enumerate(redacted))))
    assert [row["text"] for row in result] == list(redacted.values())


def test_line_skipping_preserves_candidates_and_context(spark):
    def scan_full_text(text):
        for generator_id, generator in enumerate(GENERATORS):
            spans = [match.span() for match in regex.finditer(generator.pattern, text)]
            spans = [(0, 0), *spans, (len(text), None)]
            for i, (start, end) in enumerate(spans[1:-1]):
                before = text[spans[i][1] : start]
                after = text[end : spans[i + 2][0]]
                if not generator.certain or is_valid(generator.kind, text[start:end]):
                    yield generator_id, start, end, before[-CONTEXT_CHARS:], after[
                        :CONTEXT_CHARS
                    ]

    rng = random.Random(1)
    fragments = ["\n"] * 6 + [
        " ",
        "token:",
        HEX,
        "123456789",
        "a@b.c",
        "\N{GRINNING FACE}",
    ]
    fragments += ["x" * size for size in (5, 31, 32, 33, 80)]
    rows = [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(300)]
    for text, candidates in to_tuples(
        make_documents_df(spark, rows).select("text", find_candidates("text"))
    ):
        fields = ("generator", "start", "end", "before", "after")
        assert sorted(
            tuple(span[field] for field in fields) for span in candidates
        ) == [*scan_full_text(text)]


def test_recall_and_false_positive_rate_on_unseen_examples(spark, detector):
    test_df = generate_synthetic_examples(spark, 1_700, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    detected, false_positives = [], []
    for _, true_spans, spans in to_tuples(detector.find(test_df)):
        covered_offsets = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        detected += [
            covered_offsets >= set(range(span["start"], span["end"]))
            for span in true_spans
        ]
        if not true_spans:
            false_positives.append(any(not span["certain"] for span in spans))
    assert np.mean(detected) > 0.95
    assert np.mean(false_positives) < 0.05


def test_handles_adversarial_and_pii_dense_texts(spark, detector):
    texts = [
        fragment * 100_000
        for fragment in ("a", "a.", "7", "7 ", "+1", "a@", "f:", "1.000")
    ]
    rows = [
        *enumerate(texts),
        (-1, "é x@example.org " * 20_000),
        (-2, "a@" + "b." * 100_000),
    ]
    spans_df = detector.find(
        make_documents_df(spark, rows).repartitionByRange(len(rows), "doc_id")
    )
    email_count = F.size(
        F.filter("spans", lambda span: span["certain"] & (span["kind"] == "email"))
    )
    counts = dict(to_tuples(spans_df.select("doc_id", email_count)))
    assert counts == {**dict.fromkeys(range(len(texts)), 0), -1: 20_000, -2: 1}


def test_untrained_detector_redacts_only_high_confidence_spans(spark):
    untrained = PiiDetector.fit(generate_synthetic_examples(spark, 0))
    docs = make_documents_df(spark, [(1, "+41 192.0.2.123 or call 415-555-0134")])
    assert records(untrained.redact(docs))[0]["text"] == "[PHONE] or call 415-555-0134"


def test_boosted_trees_learn_xor_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 10, (1_000, 3))
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:800], labels[:800])
    margins = trees.of_values(features[800:])
    assert ((margins > 0) == labels[800:]).all()
    df = create_small_dataframe(
        spark, zip(features[800:].tolist()), {"features": "array<int>"}
    )
    spark_margins = [
        margin for (margin,) in to_tuples(df.select(trees.of_column(col("features"))))
    ]
    assert spark_margins == pytest.approx(margins)
