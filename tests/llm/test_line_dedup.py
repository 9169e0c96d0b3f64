"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from lodgemart.frames import create_small_dataframe
from lodgemart.llm.line_dedup import remove_repeated_lines, within_one_edit
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import assert_same_rows, records, to_tuples


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_line_dedup(rows, max_edits=1, min_words=5):
    seen = []
    for doc_id, text in sorted(rows):
        retained_lines, num_lines = [], 0
        for line in text.split("\n"):
            words = split_words(line)
            candidates = (
                other for other in seen if min(len(words), len(other)) >= min_words
            )
            if words not in seen and all(
                edit_distance(words, other) > max_edits for other in candidates
            ):
                retained_lines.append(line)
            if words:
                seen.append(words)
                num_lines += 1
        yield doc_id, "\n".join(retained_lines), num_lines, len(text.split("\n")) - len(
            retained_lines
        )


def run_line_dedup(spark, rows, **options):
    result = remove_repeated_lines(make_documents_df(spark, rows), **options)
    return result.select("doc_id", "text", "n_lines", "n_removed")


def make_similar_line_documents():
    rng = random.Random(1)

    def make_line():
        return " ".join(rng.choices("abcd", k=rng.randint(0, 8)))

    return [
        (doc_id, "\n".join(make_line() for _ in range(8)))
        for doc_id in rng.sample(range(500), 50)
    ]


def test_matches_brute_force_with_many_near_duplicates(spark, each_strategy):
    rows = make_similar_line_documents()
    assert list(brute_force_line_dedup(rows)) != list(
        brute_force_line_dedup(rows, max_edits=0)
    )
    assert_same_rows(run_line_dedup(spark, rows), brute_force_line_dedup(rows))


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    rows = make_similar_line_documents()
    assert_same_rows(
        run_line_dedup(spark, rows, max_edits=0),
        brute_force_line_dedup(rows, max_edits=0),
    )


def test_handles_edge_cases_long_texts_and_boilerplate(spark, each_strategy):
    long_line = prose(1, 60_000)
    many_lines = "\n".join(map(str, range(50_000)))
    boilerplate_rows = [
        (100 + n, f"Page {n} of this site was printed today") for n in range(2_000)
    ]
    rows = [
        (1, f"{long_line}\nShort one"),
        (2, f"Short two\n\nAdded {long_line}\n Short   one\r"),
        (3, f"{many_lines}\n7"),
        *boilerplate_rows,
        *EDGE_CASE_DOCUMENTS,
    ]
    result = records(remove_repeated_lines(make_documents_df(spark, rows)))
    expected = [
        rows[0],
        (2, "Short two\n"),
        (3, many_lines),
        boilerplate_rows[0],
        *EDGE_CASE_DOCUMENTS,
    ]
    expected += [(doc_id, "") for doc_id, _ in boilerplate_rows[1:]]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert_conflicting_columns_preserved(result)


def test_matches_brute_force_with_many_insertion_variants_of_one_line(
    spark, large_data
):
    words = prose(1, 12).split()
    variants = [
        " ".join([*words[: n % 13], f"extra{n}", *words[n % 13 :]]) for n in range(150)
    ]
    rows = list(enumerate([*variants[:100], " ".join(words), *variants[100:]]))
    assert_same_rows(run_line_dedup(spark, rows), brute_force_line_dedup(rows))


def test_within_one_edit_matches_edit_distance(spark):
    sequences = [
        list(tokens) for size in range(5) for tokens in product("ab", repeat=size)
    ]
    columns = {"one": "array<string>", "other": "array<string>"}
    pairs_df = create_small_dataframe(spark, product(sequences, repeat=2), columns)
    for left, right, is_match in to_tuples(
        pairs_df.select("*", within_one_edit(*map(col, columns)))
    ):
        assert is_match == (edit_distance(left, right) <= 1)


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError, match="max_edits"):
        run_line_dedup(spark, [], max_edits=2)
