"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lodgemart.frames import create_small_dataframe
from lodgemart.llm import jobs
from lodgemart.llm.bit_slices import find_hamming_pairs
from lodgemart.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    lower_ascii,
    prose,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, records, to_tuples


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def make_fingerprint_clusters(count, n_variable_bits):
    """Return distinct fingerprints in three clusters, each varying in only a subset of bits."""
    rng, fingerprints = random.Random(count), set()
    for _ in range(3):
        centre, bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), n_variable_bits),
        ]
        for _ in range(count // 3):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            )
    return np.array(sorted(fingerprints), np.uint64)


def make_near_duplicates():
    rows = [(100 - n, f"{prose(n % 5, 400)} {prose(n, n % 7)}") for n in range(40)]
    return [
        *rows,
        (1, "One"),
        (2, "ONE\n"),
        (3, "one two"),
        (4, prose(9, 70_000)),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    fingerprints = np.repeat(make_fingerprint_clusters(300, 12), 2)[1:]
    bucket_ends = np.minimum(
        (np.arange(len(fingerprints)) // 150 + 1) * 150, len(fingerprints)
    )
    expected = {
        (i, j)
        for i, end in enumerate(bucket_ends)
        for j in range(i + 1, end)
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }
    assert (
        set(zip(*find_hamming_pairs(fingerprints, bucket_ends, radius), strict=True))
        == expected
    )


@pytest.mark.parametrize("max_bucket", [30, 4_096])
def test_splitting_oversized_buckets_preserves_components(spark, configure, max_bucket):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    fingerprints = make_fingerprint_clusters(1_200, 20).view(np.int64).tolist()
    df = create_small_dataframe(spark, zip(fingerprints), {"fingerprint": "bigint"})
    edges = to_tuples(link_fingerprints(df, 2, max_bucket))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_components_match_brute_force(spark, tmp_path, each_strategy):
    rows = make_near_duplicates()
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert any(len(component) > 1 for component in components.values())

    def get_component_id(fingerprint):
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints, strict=True)
            if fp in components[fingerprint]
        ]
        return min(set(ids) - {None}, default=None)

    expected = [
        (row[0], f"{fp:016x}", get_component_id(fp))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)

    deduplicated = records(drop_near_duplicates(make_documents_df(spark, rows)))
    assert len(deduplicated) == len(set(map(frozenset, components.values())))
    assert all(
        row["doc_id"] == get_component_id(reference_simhash(row["text"]))
        for row in deduplicated
    )
    assert_conflicting_columns_preserved(deduplicated)
