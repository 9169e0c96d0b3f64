"""Test source mixing targets against exact fractions and verify per-source word budgets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from lodgemart.frames import create_small_dataframe
from lodgemart.llm.mixing import assign_cyclic_weights, materialize_mix, plan_mix
from lodgemart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, records

WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def compute_exact_targets(sizes, weights, scale, max_epochs):
    targets = dict.fromkeys(sizes, 0)
    budget, uncapped = scale * sizes.total(), {
        name for name in sizes if weights.get(name)
    }
    while uncapped:
        unit_share = Fraction(budget) / sum(weights[name] for name in uncapped)
        targets |= {
            name: min(unit_share * weights[name], max_epochs * sizes[name])
            for name in uncapped
        }
        capped = {
            name for name in uncapped if targets[name] < unit_share * weights[name]
        }
        if not capped:
            break
        budget, uncapped = (
            budget - sum(targets[name] for name in capped),
            uncapped - capped,
        )
    return targets


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def make_corpus():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "b", "c", "rare", "unweighted"], [30, 9, 6, 1, 2], k=400
    )
    rows = [
        (n, prose(n, rng.randint(0, 60)), source) for n, source in enumerate(sources)
    ]
    duplicates = [(500, prose(1, 45), "copies")] * 60
    return [*rows, *duplicates, (501, "", "silent"), *EDGE_CASE_DOCUMENTS]


def test_each_source_meets_its_word_budget(spark, each_strategy):
    weights = {"hot": 5, "b": 3, "c": 1, "rare": 2, "copies": 1, "silent": 1, None: 1}
    weight_rows = [
        *weights.items(),
        ("absent", 9),
        ("unweighted", None),
        ("b", -1),
        ("c", 0),
    ]
    docs = make_documents_df(spark, make_corpus())
    plan = materialize(
        plan_mix(
            docs, create_small_dataframe(spark, weight_rows, WEIGHT_SCHEMA), scale=1.25
        )
    )
    rows = records(plan)
    sizes = sum_by_source(rows, lambda row: len(split_words(row["text"])))
    targets = compute_exact_targets(sizes, weights, 1.25, 2)
    assert len(rows) == len(make_corpus())
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]), rel=1e-12)
        assert 0 <= row["taken"] <= 2 * row["size"] == 2 * len(split_words(row["text"]))
    sampled_words = sum_by_source(rows, lambda row: row["taken"])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            sum_by_source(
                rows, lambda row: row["taken"] % max(row["size"], 1) > 0
            ).values()
        )
        == 1
    )
    assert_conflicting_columns_preserved(rows)

    mix = records(materialize_mix(plan))
    assert (
        sum_by_source(mix, lambda row: len(split_words(row["text"]))) == sampled_words
    )
    assert all(row["n_words"] == len(split_words(row["text"])) > 0 for row in mix)


def test_plan_depends_on_seed_but_not_row_order(spark):
    weights = create_small_dataframe(spark, [("hot", 1), ("b", 1)], WEIGHT_SCHEMA)

    def get_allocations(rows, seed):
        plan = plan_mix(make_documents_df(spark, rows), weights, scale=0.3, seed=seed)
        return plan.select("doc_id", "taken").toArrow()

    baseline = get_allocations(make_corpus(), 0)
    assert_same_table(get_allocations(make_corpus()[::-1], 0), baseline)
    with pytest.raises(AssertionError):
        assert_same_table(get_allocations(make_corpus(), 1), baseline)


def test_long_document_is_repeated_and_truncated(spark):
    text = f"  {prose(1, 100_000)}\n\n{prose(2, 100_000)} "
    weights = create_small_dataframe(spark, [("a", 1)], WEIGHT_SCHEMA)
    plan = plan_mix(
        make_documents_df(spark, [(1, text, "a")]), weights, scale=9, max_epochs=2.5
    )
    expected = [(0, text), (1, text), (2, f"  {prose(1, 100_000)}")]
    assert_same_rows(materialize_mix(plan).select("epoch", "text"), expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uffff", "\N{GRINNING FACE}", None]
    docs = make_documents_df(spark, [(1, None, name) for name in names[::-1] * 2])
    expected = zip(names, [3.0, 1.0, 2.0] * 3, strict=False)
    assert_same_rows(assign_cyclic_weights(docs, (3, 1, 2)), expected)
