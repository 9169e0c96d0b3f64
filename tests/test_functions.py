"""Tests for column expressions on hand-picked and generated values."""

import html
import math
import random
import re
import time
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lodgemart.frames import create_small_dataframe
from lodgemart.functions import dates, distributions, parsing, similarity, text
from lodgemart.functions.numeric import round_half_even
from tests.brute_force import lcs_length, name_similarity


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_dataframe(spark, zip(values), {"x": data_type})
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_price(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "$1,250.00": 1250,
        "-$5": -5,
        "$-12.5": -12.5,
        "\t$85 ": 85,
        "+.5e1": 5,
        "7.": 7,
    }
    invalid_inputs = ["CHF 90", "nan", "Infinity", "12d", "1f", "0x1p3", "1e999"]
    invalid_inputs += ["$", "", "\xa05", "1 2", "٣", "$" + "9" * 400 + ".00"]
    assert_function_outputs(
        spark, parsing.parse_price, cases | dict.fromkeys([*invalid_inputs, None])
    )


def test_parse_integer_preserves_precision(spark):
    cases = {"9007199254740993": 2**53 + 1, " -4 ": -4, "4.0": 4}
    assert_function_outputs(
        spark,
        parsing.parse_integer,
        cases | dict.fromkeys(["4.5", "1e3", "9" * 20, "x", ""]),
    )


def test_parse_day_requires_valid_date_in_strict_format(spark):
    cases = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid_inputs = [
        "2023-02-29",
        "2024-2-3",
        "2024-02-03 ",
        "2024-02-03\n",
        "2024",
        "0000-01-01",
        None,
    ]
    assert_function_outputs(
        spark, parsing.parse_day, cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_flag(spark):
    assert_function_outputs(
        spark,
        parsing.parse_flag,
        {"t": True, "f": False, "T": None, "yes": None, " f": None},
    )


def test_round_half_even_rounds_after_scaling(spark):
    cases = {0.125: 0.12, 1.015: 1.01, 2.675: 2.68, -0.375: -0.38, None: None}
    assert_function_outputs(
        spark, lambda value: round_half_even(value, 2), cases, "double"
    )


def test_normalize_place_trims_and_title_cases_idempotently(spark):
    cases = {
        "\xa0lac-d'URVA  (nord)\t": "Lac-D'Urva  (Nord)",
        "ÉPRILLES 3x": "Éprilles 3X",
        "ßa ΟΔΟΣ": "Ssa Οδος",
        " \N{IDEOGRAPHIC SPACE}": "",
        None: None,
    }
    assert_function_outputs(spark, text.normalize_place, cases)
    assert_function_outputs(
        spark, lambda name: text.normalize_place(text.normalize_place(name)), cases
    )


def test_date_keys_round_trip(spark):
    days = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31), None]
    assert apply_column_function(spark, dates.date_id, days, "date") == [
        10101,
        20240229,
        99991231,
        None,
    ]
    assert (
        apply_column_function(
            spark, lambda day: dates.date_from_key(dates.date_id(day)), days, "date"
        )
        == days
    )


def test_plain_text_matches_python_reference(spark):
    # Synthetic, deliberately malformed markup.
    fragments = [
        "<",
        ">",
        "<br/>",
        " ",
        "\n",
        "\xa0",
        "&",
        "lt;",
        "&gt",
        "&amp;",
        "&nbsp;",
        "é",
        "🏔",
    ]
    fragments += ["&#", "x41", "0065", ";", "&notit;", "&#128;", "123456789", "a"]
    rng = random.Random(1)
    samples = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    expected = [
        " ".join(re.sub("<[^>]+>", " ", html.unescape(x)).split()) for x in samples
    ]
    assert apply_column_function(spark, text.plain_text, samples) == expected


def test_plain_text_handles_pathological_markup(spark):
    # Synthetic, deliberately malformed markup.
    samples = [
        "&#" + "9" * 5000 + ";",
        "&#" + "0" * 5000 + "65;",
        "a" + "<i> " * 100_000 + "b",
    ]
    assert apply_column_function(spark, text.plain_text, samples) == [
        "\N{REPLACEMENT CHARACTER}",
        "A",
        "a b",
    ]


def test_plain_text_handles_control_character_references(spark):
    cases = {
        "h&#1;i&#x7F;&#xFFFF;&#xFDD0;": "hi",
        "a&#9;b&#10;c&#11;d": "a b cd",
        "&#0;&#xD800;&#x110000;": "\N{REPLACEMENT CHARACTER}" * 3,
        "&#128;&amp;amp;&lt;b&gt;": "€&amp;",
    }
    assert_function_outputs(spark, text.plain_text, cases)


def test_plain_text_preserves_unclosed_tags_in_linear_time(spark):
    samples = ["a<b>c" + "<" * 1_000_000, "<>" * 500_000 + "1<2"]
    start_time = time.monotonic()
    assert apply_column_function(spark, text.plain_text, samples) == [
        "a c" + "<" * 1_000_000,
        samples[1],
    ]
    assert time.monotonic() - start_time < 60


def test_excerpts_count_code_points(spark):
    cases = {
        "a<br />b": "a\n\nb",
        "<BR>": "<BR>",
        "🏔" * 4: "🏔" * 4,
        "🏔" * 5: "🏔" * 4 + "…",
    }
    assert_function_outputs(spark, lambda comment: text.excerpt(comment, 4), cases)


def test_extract_json_string_requires_string_field_in_valid_json(spark):
    cases = {'{"a": "\\u00e9"}': "é", '{"b": {"a": "x"}, "a": ""}': ""}
    invalid_inputs = [
        '{"a": 5}',
        '{"a": null}',
        '{"a": ["x"]}',
        '{"a": "x"',
        '{"A": "x"}',
    ]
    invalid_inputs += ["{}", "null", ""]
    assert_function_outputs(
        spark,
        lambda document: text.extract_json_string(document, "a"),
        cases | dict.fromkeys(invalid_inputs),
    )


@given(st.text("abé🏔 ", max_size=90), st.text("abé🏔 ", max_size=90))
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    assert similarity.common_subsequence_length(left, right) == lcs_length(left, right)


def test_similarity_matches_reference_and_prefilter_has_no_false_negatives(spark):
    rng = random.Random(2)
    pairs = [
        ("Lake view", "Lake view 2"),
        ("Lake view", "LAKE VIEW"),
        ("", ""),
        ("", "a"),
    ]
    for _ in range(2000):
        base = rng.choices("abcé🏔 ", k=rng.randint(1, 40))
        pairs.append(
            tuple("".join(c for c in base if rng.random() > 0.15) for _ in "12")
        )
    name_columns = col("one"), col("other")
    signatures = [similarity.name_signature(column) for column in name_columns]
    scored_df = create_small_dataframe(
        spark, pairs, {"one": "string", "other": "string"}
    ).select(
        similarity.similarity_score(*name_columns),
        similarity.may_reach_threshold(name_columns, signatures, 85),
    )
    scores, prefilter_flags = zip(*scored_df.collect(), strict=True)
    assert scores[:4] == (90, 22, 100, 0)
    assert list(scores) == [name_similarity(*pair) for pair in pairs]
    assert all(
        passed
        for score, passed in zip(scores, prefilter_flags, strict=True)
        if score >= 85
    )
    assert not all(prefilter_flags)


def test_tail_probabilities_match_closed_forms(spark):
    values = [0.0, 0.3, 2.0, 30.0]
    normal_tails = apply_column_function(
        spark, distributions.normal_tail, values, "double"
    )
    assert normal_tails == pytest.approx(
        [math.erfc(z / 2**0.5) / 2 for z in values], rel=1e-10, abs=0
    )
    chi2_tails = apply_column_function(
        spark, lambda x: distributions.chi_squared_p_value(x, lit(2)), values, "double"
    )
    assert chi2_tails == pytest.approx([math.exp(-x / 2) for x in values], rel=1e-10)

    def f_p_value(residual_fraction):
        return distributions.f_test_p_value(residual_fraction, lit(2), lit(10))

    assert apply_column_function(
        spark, f_p_value, [0.0, 0.5, 1.0], "double"
    ) == pytest.approx([0, 0.5**5, 1])
    assert apply_column_function(spark, f_p_value, [None], "double") == [None]
    assert_function_outputs(
        spark,
        distributions.p_value,
        {1e-305: 0, 0.2: 0.2, 1.2: 1, None: None},
        "double",
    )
