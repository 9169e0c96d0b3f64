"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

from lodgemart.llm.decontamination import (
    remove_contaminated_passages,
    drop_contaminated,
    find_contaminated_passages,
    mark_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    lower_ascii,
    prose,
    table,
)
from tests.support import records


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(text, items, window):
    words = normalise_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalise_words(item)
        length = min(window, len(item))
        for start in range(len(item) - length + 1 if item else 0):
            for pos in range(len(words)):
                if words[pos : pos + length] == item[start : start + length]:
                    matched_positions.update(range(pos, pos + length))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def test_matches_brute_force(spark, each_strategy):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbéÉ1") + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [(n, make_text(size)) for n, size in enumerate([9, 7, 6, 4, 3, 2])]
    items += [
        items[0],
        (1, make_text(5)),
        (None, make_text(4)),
        (7, None),
        (8, "?!"),
        (9, "IS THERE TWICE"),
    ]
    rows = [(n, make_text(n)) for n in range(80)] + EDGE_CASE_DOCUMENTS
    docs_df = make_documents_df(spark, rows)
    passages = find_contaminated_passages(
        docs_df, table(spark, "benchmark", items), window=4, max_hashes=15
    )
    result = records(mark_contamination(docs_df, passages))
    assert len(result) == len(rows)
    for row in result:
        matched_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        ]
        assert (
            row["n_words"],
            matched_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items, 4)
        assert (row["n_hit"], row["contaminated"]) == (
            len(matched_positions),
            bool(matched_positions),
        )
    assert 10 < sum(row["contaminated"] for row in result) < 80
    assert_conflicting_columns_preserved(result)


def test_removes_contaminated_spans_or_documents(spark):
    question = "What is the name of the longest river in all Europe"
    long_text = prose(1, 200_000)
    rows = [
        (1, f"Quiz: {question.upper()}? Volga.\n({question})"),
        (2, "What is the name of the longest river in Asia?"),
        (3, f"{long_text} {question.replace(' ', '-')}"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    passages = find_contaminated_passages(
        docs_df, table(spark, "benchmark", [(1, question)])
    )
    cleaned_texts = {
        row["doc_id"]: row["text"]
        for row in records(remove_contaminated_passages(docs_df, passages))
    }
    assert cleaned_texts == {
        1: "Quiz: ? Volga.\n()",
        2: rows[1][1],
        3: f"{long_text} ",
        4: None,
    }
    clean_df = drop_contaminated(docs_df, passages)
    assert clean_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(clean_df)) == [2, 4]
