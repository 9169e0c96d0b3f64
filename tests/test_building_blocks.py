"""Tests for joins, running totals, quantiles and graph algorithms against plain Python."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64

from lodgemart import settings
from lodgemart.frames import create_small_dataframe
from lodgemart.operators import graph, joins, ordering, quantiles
from lodgemart.sources.scratch import materialize_with_size
from tests import brute_force
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_equi_join(spark, each_strategy, how):
    keys = [7] * 200 + [None] * 60 + list(range(30))
    df = create_small_dataframe(spark, zip(keys), {"key": "bigint"}).repartition(6)
    lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (3, "d"), (99, "e")]
    lookup_df = create_small_dataframe(
        spark, lookup_rows, {"key": "int", "label": "string"}
    )
    expected = to_tuples(joins.equi_join(df, lookup_df, ["key"], how))
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("chosen", [[7, 7, None, 3, 99], []])
def test_selective_join_returns_only_matching_rows(spark, each_strategy, chosen):
    keys = [7] * 200 + [None] * 60 + list(range(30))
    df = create_small_dataframe(spark, zip(keys), {"key": "bigint"})
    keys_df = create_small_dataframe(spark, zip(chosen), {"key": "int"})
    expected = [(key,) for key in keys if key in chosen]
    assert_same_rows(joins.selective_join(df, keys_df, ["key"]), expected)


@pytest.mark.parametrize(
    ("size", "most_passed"), [(10**6, 0.02), (2_000, 0.07), (16, 1.0)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, configure, size, most_passed
):
    configure({settings.FILTER_BYTES: str(size), settings.BROADCAST_BYTES: "-1"})
    df = spark.range(100_000)
    build_side = materialize_with_size(df.filter("id % 100 = 0"))
    passed_keys = {
        key for (key,) in to_tuples(joins.bloom_prefilter(df, build_side, ["id"]))
    }
    assert passed_keys >= set(range(0, 100_000, 100))
    assert len(passed_keys) <= most_passed * 100_000
    assert joins.bloom_prefilter(
        df, build_side, ["id"], "anti"
    ).count() == 100_000 - len(passed_keys)
    assert joins.should_bloom_prefilter(build_side) == (most_passed < 1)


def test_salted_join_distributes_rows_differing_only_in_struct_fields(
    spark, large_data, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(2_000, numPartitions=1).selectExpr(
        "id % 1 AS key", "struct(id) AS place"
    )
    joined_df = joins.salted_join(df, spark.range(1).toDF("key"), ["key"])
    assert (
        max(Counter(to_tuples(joined_df.select(spark_partition_id()))).values()) < 1_000
    )


def test_heavy_keys_beyond_broadcast_limit_are_salted(spark):
    df = spark.range(1_000).selectExpr("id", "id % 10 AS key")
    heavy_keys = joins.HeavyKeys(df, ["key"], 25, broadcast_keys=3)
    salted_keys = {(key, salt) for key in range(10) for salt in range(4)}
    assert (
        set(to_tuples(heavy_keys.split(df, xxhash64("id")).drop("id"))) == salted_keys
    )
    assert_same_rows(heavy_keys.copy(df.select("key").distinct()), salted_keys)


def test_only_heavy_keys_are_salted_and_replicated(spark):
    df = spark.range(3000, numPartitions=20).selectExpr("least(id % 1500, 1000) AS key")
    heavy_keys = joins.HeavyKeys(df, ["key"], 250)
    salted_df = heavy_keys.split(df, spark_partition_id())
    replicated_df = heavy_keys.copy(df.distinct())
    bucket_sizes = Counter(to_tuples(salted_df))
    assert len([key for key, _ in bucket_sizes if key == 1000]) == 4
    assert max(bucket_sizes.values()) <= 400
    assert Counter(key for key, _ in to_tuples(replicated_df)) == dict.fromkeys(
        range(1000), 1
    ) | {1000: 4}


def test_running_totals(spark, each_strategy):
    rows = [(group, step, step % 5) for group in ("a", None) for step in range(120)] + [
        ("b", 0, 9)
    ]
    df = create_small_dataframe(
        spark, rows[::-1], {"group": "string", "step": "int", "weight": "bigint"}
    )
    expected = []
    for group in ("a", "b", None):
        group_rows = [row for row in rows if row[0] == group]
        *prefix_sums, total = accumulate((row[2] for row in group_rows), initial=0)
        expected += [
            (*row, prefix_sum, total)
            for row, prefix_sum in zip(group_rows, prefix_sums, strict=True)
        ]
    assert_same_rows(
        ordering.running_total(df, ["group"], ["step"], col("weight")), expected
    )


def test_row_numbers_are_stable_across_file_splits(spark, tmp_path, configure):
    writer = spark.range(50_000, numPartitions=5).write.option(
        "parquet.block.size", 8192
    )
    writer.parquet(str(tmp_path / "rows"))

    def read_numbered_rows():
        df = spark.read.parquet(str(tmp_path / "rows"))
        return sorted(to_tuples(ordering.number_stored_rows(df, "number")))

    unsplit_rows = read_numbered_rows()
    assert sorted(row_number for _, row_number in unsplit_rows) == list(
        range(1, 50_001)
    )
    configure(
        {"spark.sql.files.maxPartitionBytes": "9000", settings.BROADCAST_BYTES: "-1"}
    )
    assert read_numbered_rows() == unsplit_rows


def test_row_numbering_rejects_filtered_scan(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    filtered_df = spark.read.parquet(str(tmp_path / "rows")).filter("id <> 3")
    with pytest.raises(PySparkException, match="whole Parquet files"):
        ordering.number_stored_rows(filtered_df, "number")


def test_first_rows_returns_top_n_per_group(spark, each_strategy):
    rows = [(None if n % 3 == 0 else n % 2, n // 4) for n in range(300)] + [(5, 1)]
    df = create_small_dataframe(
        spark, rows, {"group": "int", "value": "int"}
    ).repartition(7)
    expected = [
        row
        for group in (None, 0, 1, 5)
        for row in sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )[:5]
    ]
    assert_same_rows(ordering.first_rows(df, ["group"], [desc("value")], 5), expected)


def test_quantiles_match_numpy(spark, each_strategy):
    rng = random.Random(3)
    samples = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(301)],
        "tied": [float(rng.choice([1, 1, 1, 2, 30])) for _ in range(200)],
        "pair": [1.0, 2.0],
        None: [4.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("void", None)], {"group": "string", "x": "double"}
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranked_df = quantiles.rank_values(df, ["group"], "x")
    actual_df = ranked_df.groupBy("group").agg(*map(quantiles.quantile, probabilities))
    expected = [
        (name, *np.quantile(values, probabilities).tolist())
        for name, values in samples.items()
    ]
    assert_same_rows(actual_df, expected)


def test_box_statistics_and_histogram_edges(spark):
    rows = [("a", value) for value in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", 5.0)] * 2
    df = create_small_dataframe(spark, rows, {"group": "string", "x": "double"})
    expected_stats = [
        ("a", 2.0, 3.0, 4.0, -1.0, 7.0, 5, 1.0, 4.0, 1),
        ("b", *[5.0] * 5, 2, 5.0, 5.0, 0),
    ]
    assert_same_rows(
        quantiles.compute_box_statistics(df, ["group"], "x"), expected_stats
    )
    expected_bins = [
        ("a", 0, 1.0, 34.0, 4),
        ("a", 2, 67.0, 100.0, 1),
        ("b", 0, 5.0, 5.0, 2),
    ]
    assert_same_rows(quantiles.compute_histogram(df, ["group"], "x", 3), expected_bins)


def make_mixed_graph():
    """Return the edges of a long path, a star and a random graph, as (lower, higher) node IDs."""
    rng = random.Random(4)
    edges = {(node, node + 1) for node in range(80)} | {
        (100, node) for node in range(101, 140)
    }
    edges |= {tuple(sorted(rng.sample(range(130, 260), 2))) for _ in range(80)}
    return sorted(edges)


def test_find_followers_matches_sequential_greedy_pass(spark, each_strategy):
    followers = set()
    for src, dst in sorted(make_mixed_graph(), key=lambda edge: edge[1]):
        if src not in followers:
            followers.add(dst)
    edges_df = create_small_dataframe(
        spark, make_mixed_graph(), {"earlier": "bigint", "later": "bigint"}
    )
    assert_same_rows(graph.find_followers(edges_df), zip(followers))


def test_connected_components(spark, each_strategy):
    edges_df = create_small_dataframe(
        spark, make_mixed_graph(), {"one": "bigint", "other": "bigint"}
    )
    nodes_by_component = {}
    for node, component in to_tuples(graph.connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = brute_force.connected_components(make_mixed_graph())
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
