"""Tests for duplicate detection against a brute-force reference, and for data quality reports."""

import csv
import math
import random
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from lodgemart import settings
from lodgemart.functions.similarity import blocking_keys, common_subsequence_length
from lodgemart.operators import duplicates, families, quality
from lodgemart.operators.matching import DEFAULT_RULE, with_name_signature
from lodgemart.plans.quality import jobs
from lodgemart.sources.stores import FolderStore
from tests import brute_force
from tests.support import assert_same_rows, make_raw_df, read_rows, to_tuples


def make_listing(listing_id, name, latitude, longitude=6.5):
    return {
        "id": listing_id,
        "name": name,
        "latitude": latitude,
        "longitude": longitude,
    }


def assert_matches_brute_force(spark, rows):
    df = make_raw_df(spark, "listings_detailed", rows)
    assert_same_rows(
        duplicates.fuzzy_duplicates(df), brute_force.assign_duplicates(rows)
    )
    assert_same_rows(
        duplicates.duplicate_clusters(df), brute_force.cluster_duplicates(rows)
    )


@pytest.mark.parametrize("market", ["sample", "odd"])
def test_duplicates_and_clusters_match_brute_force_on_full_datasets(
    spark, request, market
):
    folder = request.getfixturevalue(market)
    rows = read_rows(folder, "listings_detailed")
    assert_same_rows(
        jobs.fuzzy_duplicates(spark, folder), brute_force.assign_duplicates(rows)
    )
    assert_same_rows(
        jobs.duplicate_clusters(spark, folder), brute_force.cluster_duplicates(rows)
    )


def test_matching_is_not_transitive(spark):
    indexed_ids = enumerate([1, 2, 3, 5, 4])
    rows = [
        make_listing(listing_id, "Loft", 46.5 + index * 0.0007)
        for index, listing_id in indexed_ids
    ]
    duplicates_df = duplicates.fuzzy_duplicates(
        make_raw_df(spark, "listings_detailed", rows)
    )
    assert_same_rows(duplicates_df.select("id_1", "id_2"), [(1, 2), (3, 5)])


def test_long_duplicate_chain_matches_brute_force(spark):
    assert_matches_brute_force(
        spark, [make_listing(n, "Loft", 46 + n * 0.0007) for n in range(1000)]
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_skewed_cells_match_brute_force(spark, configure, seed):
    configure({settings.CELL_SKEW_THRESHOLD: "10"})
    rng = random.Random(seed)
    common_names = ["Resort unit"] * 6 + [f"Resort unit {n}" for n in range(12)]
    rare_names = ["".join(rng.choices("ab", k=7)) for _ in range(20 * seed)]
    rows = [
        make_listing(
            rng.randint(1, 600),
            rng.choice(common_names + rare_names),
            *(-0.002 + rng.randint(0, 40) / 10_000 for _ in "xy"),
        )
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, rows + rows[:20])


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    """Comparing all pairs of these rows would take 1.8 billion comparisons."""
    listings_df = spark.range(60_000).selectExpr(
        "id",
        "'Holiday village' AS name",
        "46.5D + if(id % 2 = 0, 0, id / 7e7) AS latitude",
        "6.4995D + if(id % 2 = 0, 0, id % 997 / 1.1e6) AS longitude",
    )
    duplicates_df = duplicates.fuzzy_duplicates(listings_df)
    assert to_tuples(duplicates_df.groupBy("id_1", "similarity_score").count()) == [
        (0, 100, 59_999)
    ]
    clusters_df = duplicates.duplicate_clusters(listings_df)
    assert to_tuples(clusters_df.groupBy("cluster_id", "cluster_size").count()) == [
        (0, 60_000, 60_000)
    ]


def test_detects_two_dense_clusters_preceded_by_unrelated_listings(spark):
    """The listings with the lowest IDs at this location match neither cluster."""
    listings_df = spark.range(60_020).selectExpr(
        "id",
        "if(id < 20, md5(string(id)), if(id % 2 = 0, 'Holiday village', 'Camping')) AS name",
        "46.5001D + id / 7e7 AS latitude",
        "6.5001D + id % 997 / 1.2e6 AS longitude",
    )
    duplicates_df = duplicates.fuzzy_duplicates(listings_df)
    assert_same_rows(
        duplicates_df.groupBy("id_1").count(), [(20, 29_999), (21, 29_999)]
    )
    clusters_df = duplicates.duplicate_clusters(listings_df)
    assert_same_rows(
        clusters_df.groupBy("cluster_id").count(), [(20, 30_000), (21, 30_000)]
    )


def make_misspelt_names(rng, num_base_names, alphabet=ascii_lowercase):
    """Yield three variants of each random base name, a few edits apart."""
    for _ in range(num_base_names):
        chars = rng.choices(alphabet, k=rng.randint(0, 24))
        for _ in range(3):
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(chars))
                num_inserted = rng.randint(0, 1)
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=num_inserted
                )
            yield "".join(chars)


@pytest.mark.parametrize("threshold", [50, 70, 81, 85, 90, 100])
def test_matching_names_share_a_blocking_key(spark, threshold):
    rows = [
        {"name": name}
        for name in make_misspelt_names(random.Random(1), 120, "abcdef \n🏔\0")
    ]
    names_df = make_raw_df(spark, "listings_detailed", rows)
    names_with_keys = to_tuples(
        names_df.select("name", blocking_keys(col("name"), threshold))
    )
    for (left, left_keys), (right, right_keys) in combinations(names_with_keys, 2):
        if 200 * common_subsequence_length(left, right) >= (threshold - 0.5) * len(
            left + right
        ):
            assert set(left_keys) & set(right_keys)


def test_skewed_cells_with_many_distinct_names_match_brute_force(
    spark, configure, monkeypatch
):
    configure({settings.CELL_SKEW_THRESHOLD: "10"})
    monkeypatch.setattr(families, "SCOUT_NAMES", 5)
    rng = random.Random(2)
    names = [*make_misspelt_names(rng, 70), *(f"Resort unit {n}" for n in range(30))]
    rows = [
        make_listing(
            rng.randint(1, 900), name, rng.choice([0.0015, 0.0015, 0.0021, 0.003])
        )
        for name in names
    ]
    assert_matches_brute_force(spark, rows)
    pairs = combinations(brute_force.get_matchable_rows(rows), 2)
    expected = [
        (a[0], b[0], a[1], b[1])
        for a, b in pairs
        if brute_force.is_duplicate_pair(a, b)
    ]
    actual_df = duplicates.similar_name_pairs(
        make_raw_df(spark, "listings_detailed", rows)
    )
    assert_same_rows(actual_df.drop("similarity_score"), expected)


def test_blocking_limits_candidate_pairs_for_distinct_names_at_same_location(spark):
    rng, num_rows = random.Random(3), 30_000
    rows = [
        make_listing(n, "".join(rng.choices(ascii_lowercase, k=14)), 46.5)
        for n in range(num_rows)
    ]
    listings_df = with_name_signature(make_raw_df(spark, "listings_detailed", rows))
    grouped_df, candidates_df = families.find_name_candidates(listings_df, DEFAULT_RULE)
    assert grouped_df.isEmpty()
    assert candidates_df.count() < 0.02 * math.comb(num_rows, 2)


def test_proximity_pairs_handles_radius_boundary_and_extreme_coordinates(spark):
    latitudes = [0.0, 0.001, -0.0009999, 0.002, 0.0019999]
    latitudes += [1e300, 1e300, math.inf, math.inf, math.nan]
    rows = [
        make_listing(listing_id, "Loft", latitude)
        for listing_id, latitude in enumerate(latitudes)
    ]
    rows.append(make_listing(20, None, 0.0))
    pairs_df = duplicates.proximity_pairs(make_raw_df(spark, "listings_detailed", rows))
    assert_same_rows(pairs_df.select("id_1", "id_2"), [(0, 2), (1, 4), (3, 4), (5, 6)])


def test_nan_is_not_counted_as_domain_violation_or_outlier(spark):
    prices = [1.0, 2.0, 3.0, 4.0, 100.0, math.nan]
    rows = [{"price": price, "latitude": math.nan} for price in prices]
    listings_df = make_raw_df(spark, "listings_summary", rows)
    assert {
        count for _, count in to_tuples(quality.domain_violations(listings_df))
    } == {0}
    expected = [
        ("price", 2.0, 4.0, 2.0, -1.0, 7.0, 1, 20.0),
        ("beds", *[None] * 5, 0, None),
    ]
    assert_same_rows(quality.iqr_outliers(listings_df, ["price", "beds"]), expected)


def test_market_bounds_are_read_from_session_config(spark, odd, configure):
    configure({settings.MARKET_BOUNDS: "40,50,0,10"})
    violations = dict(to_tuples(jobs.domain_violations(spark, odd)))
    assert (
        violations["latitude in [40.0, 50.0]"]
        == violations["longitude in [0.0, 10.0]"]
        == 0
    )


def test_quality_reports_match_check_results_and_overwrite_previous_run(
    spark, odd, tiny, tmp_path
):
    jobs.run_quality_checks(spark, tiny, str(tmp_path))
    summary_df = jobs.run_quality_checks(spark, odd, str(tmp_path))
    exact_count = jobs.exact_duplicates(spark, odd).count()
    fuzzy_count = len(
        brute_force.assign_duplicates(read_rows(odd, "listings_detailed"))
    )
    outlier_count = sum(
        row.outlier_count for row in jobs.iqr_outliers(spark, odd).collect()
    )
    violation_count = sum(
        row.violations for row in jobs.domain_violations(spark, odd).collect()
    )
    expected = [
        ("duplicates_exact", exact_count, exact_count),
        ("duplicates_fuzzy", fuzzy_count, fuzzy_count),
    ]
    expected += [
        ("outliers_report", 3, outlier_count),
        ("domain_violations", 4, violation_count),
    ]
    assert_same_rows(summary_df, expected)


def test_csv_report_round_trips_edge_case_names(spark, tmp_path):
    names = ['a, "b"', "x\ny", "x\r\ny", "x\ry", " padded\t", "🏔"]
    names += ['back\\"slash\\', '"', "#1", "", None]
    df = make_raw_df(
        spark,
        "listings_detailed",
        [make_listing(n, x, 1.0) for n, x in enumerate(names)],
    )
    report = FolderStore(spark, str(tmp_path)).write_report(
        "names", df.select("name", "id")
    )
    assert_same_rows(
        report, [(name, listing_id) for listing_id, name in enumerate(names)]
    )

    parsed_names = {}
    for part in (tmp_path / "reports" / "names.csv").glob("part-*"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parsed_names |= {
                int(row["id"]): row["name"] for row in csv.DictReader(csv_file)
            }
    assert parsed_names == {
        listing_id: name or "" for listing_id, name in enumerate(names)
    }
