"""Check hypothesis tests, confidence intervals and the price model against textbook formulas."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.frames import create_small_dataframe
from lodgemart.operators import significance
from lodgemart.operators.bootstrap import bootstrap_means
from lodgemart.operators.cleaning import clean_listings_detailed
from lodgemart.operators.price_model import fit_segment_prices
from lodgemart.operators.quantiles import add_cumulative_counts
from lodgemart.operators.significance import Comparison
from lodgemart.plans.dashboard.reports import approx_price_quartiles
from lodgemart.plans.statistics import estimates, hypotheses
from lodgemart.specifications import prepend_shared_views
from lodgemart.warehouse import LISTINGS, Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_raw_df,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

# For each two-sample test: whether it is two-sided, and SQL returning (is_first_sample, value).
TWO_SAMPLE_TESTS = {
    "room_type_price_test": (
        False,
        """SELECT room_type = 'entire home/apt', price_base FROM listing_rows
           WHERE room_type IN ('entire home/apt', 'private room')""",
    ),
    "superhost_rating_test": (
        False,
        """SELECT host_is_superhost = 't', rating_overall FROM listing_rows
           WHERE host_is_superhost IN ('t', 'f')""",
    ),
    "review_count_price_test": (
        True,
        """SELECT (SELECT count(*) FROM reviews_detailed WHERE listing_id = listing_key) > 10,
                  price_base
           FROM listing_rows""",
    ),
    "weekend_price_test": (True, "SELECT isodow(date) > 5, price_clean FROM clean_days"),
}
PRICES_BY_ROOM_TYPE = "SELECT room_type, price_base FROM listing_rows"
PRICES_BY_NEIGHBOURHOOD = "SELECT neighbourhood_name, price_base FROM listing_rows"


@pytest.fixture(params=["sample", "odd"])
def market(request):
    """Provide the sample dataset with default settings or the edge-case one with large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("large_data")
    return request.getfixturevalue(request.param)


def query_samples(data_dir, sql, minimum=1):
    samples = defaultdict(list)
    for name, value in to_tuples(run_duckdb_query(data_dir, prepend_shared_views(sql))):
        if name is not None and value is not None:
            samples[name].append(float(value))
    return {name: values for name, values in samples.items() if len(values) >= minimum}


def compute_sample_counts(spark, samples):
    rows = [(name, float(value)) for name, values in samples.items() for value in values]
    df = create_small_dataframe(spark, rows, {"name": "string", "x": "double"})
    return significance.count_sample_values(df, [Comparison("h", F.col("name"), F.col("x"))])


def assert_row_close(df, expected):
    """Assert that the only row matches, using a relative tolerance even for tiny p-values."""
    approx_values = (x if x is None else pytest.approx(x, rel=1e-7, abs=1e-300) for x in expected)
    assert to_tuples(df) == [tuple(approx_values)]


@pytest.mark.parametrize("name", TWO_SAMPLE_TESTS)
def test_two_sample_tests_match_reference(spark, market, name):
    two_sided, sql = TWO_SAMPLE_TESTS[name]
    samples = query_samples(market, sql)
    pair = samples[True], samples[False]
    expected = []
    for values in pair:
        expected += len(values), statistics.fmean(values), statistics.median(values)
        expected += brute_force.dagostino_pearson(values)
    expected += *brute_force.levene(pair), *brute_force.mann_whitney(*pair, two_sided)
    assert_row_close(getattr(hypotheses, name)(spark, market), expected)


def test_neighbourhood_price_test_matches_reference(spark, market):
    samples = list(query_samples(market, PRICES_BY_NEIGHBOURHOOD, minimum=5).values())
    prices = [price for sample in samples for price in sample]
    assumption_checks = *brute_force.dagostino_pearson(prices), *brute_force.levene(samples)
    expected = len(samples), len(prices), *assumption_checks, *brute_force.kruskal_wallis(samples)
    assert_row_close(hypotheses.neighbourhood_price_test(spark, market), expected)


def test_minimum_nights_season_test_matches_reference(spark, market):
    sql = "SELECT month(date), minimum_nights FROM clean_days"
    samples = list(query_samples(market, sql).values())
    expected = len(samples), sum(map(len, samples)), *brute_force.kruskal_wallis(samples)
    assert_row_close(hypotheses.minimum_nights_season_test(spark, market), expected)


def test_effect_sizes(spark, market):
    def classify_magnitude(effect, cutoffs):
        return hypotheses.MAGNITUDES[sum(effect >= cutoff for cutoff in cutoffs)]

    expected = []
    for hypothesis_id, (two_sided, sql) in zip(["H1", "H2", "H3"], TWO_SAMPLE_TESTS.values(), strict=False):
        samples = query_samples(market, sql)
        _, p_value, effect = brute_force.mann_whitney(samples[True], samples[False], two_sided)
        size, label = sum(map(len, samples.values())), classify_magnitude(abs(effect), [0.1, 0.3, 0.5])
        expected.append((hypothesis_id, "Mann-Whitney U", size, p_value, effect, label))
    neighbourhood_samples = list(query_samples(market, PRICES_BY_NEIGHBOURHOOD, minimum=5).values())
    _, p_value, effect = brute_force.kruskal_wallis(neighbourhood_samples)
    label = classify_magnitude(effect, [0.01, 0.06, 0.14])
    expected.append(("H4", "Kruskal-Wallis", sum(map(len, neighbourhood_samples)), p_value, effect, label))
    assert_same_rows(hypotheses.effect_size_summary(spark, market), expected)


def test_price_summary(spark, odd):
    expected = []
    for room_type, prices in query_samples(odd, PRICES_BY_ROOM_TYPE).items():
        z_scores = (np.array(prices) - np.mean(prices)) / np.std(prices)
        summary_stats = len(prices), statistics.fmean(prices), statistics.median(prices)
        shape_stats = np.mean(z_scores**3), np.mean(z_scores**4), *brute_force.dagostino_pearson(prices)
        expected.append((room_type, *summary_stats, *shape_stats))
    assert_same_rows(estimates.price_summary_by_room_type(spark, odd), expected)


def test_approx_quartile_rank_error_is_within_one_percent(spark, tmp_path):
    rng = random.Random(5)
    prices = {"Big": [rng.lognormvariate(5, 1) for _ in range(60_000)], None: [9.0, -2.0, 4.0]}
    rows = [
        {"id": 1, "neighbourhood_cleansed": name, "price": str(price)}
        for name, values in {**prices, "Unpriced": ["on request"]}.items()
        for price in values
    ]
    data_dir = write_tables(tmp_path, listings_detailed=rows)
    quartile_rows = to_tuples(approx_price_quartiles(spark, data_dir))
    assert {row[:2] for row in quartile_rows} == {("Big", 60_000), (None, 3)}
    for name, n, *quartiles, lower, upper in quartile_rows:
        sorted_prices = sorted(prices[name])
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert sorted_prices[int((q - 0.01) * n)] <= estimate <= sorted_prices[int((q + 0.01) * n)]
        fence_offset = 1.5 * (quartiles[2] - quartiles[0])
        assert (lower, upper) == (quartiles[0] - fence_offset, quartiles[2] + fence_offset)


def test_significance_reports_match_known_values(spark):
    a, b, c = [100, 150, 150, 200, 400], [50, 80, 100, 150], [60, 60, 90]
    counts_df = compute_sample_counts(spark, {"1": a, "2": b})
    two_sample = significance.two_sample_report(counts_df, two_sided=False).first()
    assert two_sample[-3:] == pytest.approx((17.5, 0.039928, -0.75), abs=1e-6)
    assert two_sample.k2_1 is None
    multi_sample = significance.multi_sample_report(compute_sample_counts(spark, {"a": a, "b": b, "c": c})).first()
    assert multi_sample[-5:] == pytest.approx((0.75, 0.499735, 6.493601, 0.038898, 0.499289), abs=1e-6)

    # Body weight data from Shapiro and Wilk (1965).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    single_sample = significance.multi_sample_report(compute_sample_counts(spark, {"w": weights})).first()
    assert single_sample[:4] == pytest.approx((1, 11, 13.034263, 0.001478), abs=1e-6)
    assert single_sample[4:] == (None,) * 5


def test_undefined_results_are_null(spark):
    tied_df = compute_sample_counts(spark, {"1": [0.1] * 9, "2": [0.1] * 3})
    summary_stats = 9, 0.1, 0.1, None, None, 3, 0.1, 0.1, None, None
    assert_row_close(significance.two_sample_report(tied_df, True), [*summary_stats, None, None, 13.5, None, 0])
    single_sample_df = compute_sample_counts(spark, {"2": [1, 2]})
    expected = 0, *[None] * 4, 2, 1.5, 1.5, *[None] * 7
    assert_row_close(significance.two_sample_report(single_sample_df, True), expected)


def test_trillions_of_values_do_not_overflow(spark):
    frequency = 10**12
    rows = [("h", sample, float(value), frequency) for sample in "12" for value in range(4)]
    schema = {"hypothesis": "string", "sample": "string", "value": "double", "n": "bigint"}
    counts_df = add_cumulative_counts(create_small_dataframe(spark, rows, schema), significance.SAMPLE_KEY)
    result = significance.two_sample_report(counts_df, True).first()
    assert (result.n_1, result.median_1, result.k2_p_1, result.levene_w) == (4 * frequency, 1.5, 0, 0)
    assert result[-3:] == (8e24, 1.0, 0.0)


@pytest.mark.parametrize(
    ("job", "sql", "minimum", "reach"),
    [
        (estimates.bootstrap_by_room_type, PRICES_BY_ROOM_TYPE, 1, (1.5, 3.5)),
        (estimates.bootstrap_by_neighbourhood, PRICES_BY_NEIGHBOURHOOD, 5, (1, 5)),
    ],
)
def test_bootstrap_intervals_match_row_level_resampling(spark, market, job, sql, minimum, reach):
    samples = query_samples(market, sql, minimum)
    intervals = to_tuples(job(spark, market))
    assert {row[0] for row in intervals} == set(samples)
    assert [row[2] for row in intervals] == sorted((row[2] for row in intervals), reverse=True)
    for name, size, mean, lower, upper, width in intervals:
        values = samples[name]
        assert (size, mean, width) == pytest.approx((len(values), np.mean(values), upper - lower))
        means = np.random.default_rng(0).choice(values, (50_000, size)).mean(axis=1)
        lower_range = np.percentile(means, reach)
        upper_range = np.percentile(means, [100 - reach[1], 100 - reach[0]])
        assert lower_range[0] - 1e-6 <= lower <= lower_range[1] + 1e-6
        assert upper_range[0] - 1e-6 <= upper <= upper_range[1] + 1e-6


def test_multi_block_bootstrap_is_accurate_and_reproducible(spark):
    values_df = spark.range(4000).selectExpr("if(id < 7, 'flat', 'wide') g", "if(id < 7, 9.9D, id) x")

    def compute_intervals(df, seed):
        return sorted(to_tuples(bootstrap_means(df, "g", "x", resamples=2_200, seed=seed)))

    flat, wide = compute_intervals(values_df, 1)
    assert flat == pytest.approx(("flat", 7, 9.9, 9.9, 9.9, 0))
    margin = 1.96 * np.std(range(7, 4000)) / math.sqrt(3993)
    assert wide[3:5] == pytest.approx((2003 - margin, 2003 + margin), abs=margin / 10)
    reordered_df = values_df.repartition(5).sortWithinPartitions(F.desc("x"))
    assert compute_intervals(reordered_df, 1)[1] == pytest.approx(wide)
    assert compute_intervals(values_df, 2)[1] != pytest.approx(wide)


def fit_least_squares(rows):
    """Regress log price on one-hot encoded neighbourhood, room type and superhost flag."""
    priced_rows = [row for row in rows if (row[3] or 0) > 0]
    rows = [(neighbourhood, room_type, flag == "t", price) for neighbourhood, room_type, flag, price in priced_rows]
    levels = list({(factor, row[factor]) for row in rows for factor in range(3)})
    design_matrix = np.array([[row[factor] == level for factor, level in levels] for row in rows], float)
    log_prices = np.log([row[3] for row in rows])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, log_prices)[0]
    segments = defaultdict(list)
    for i, row in enumerate(rows):
        segments[row[:3]].append(i)
    return [
        (*segment, len(indices), math.exp(log_prices[indices].mean()), math.exp(fitted[indices[0]]))
        for segment, indices in segments.items()
    ]


def test_price_model(spark, market):
    sql = """SELECT neighbourhood_cleansed, room_type, host_is_superhost, price_clean
             FROM clean_listings"""
    expected = fit_least_squares(to_tuples(run_duckdb_query(market, prepend_shared_views(sql))))
    assert_same_rows(estimates.price_driver_model(spark, market), expected)


def test_price_model_handles_collinear_factors(spark):
    rows = [("A", "hut", "t", 10.0), ("A", "hut", "t", 40.0), ("B", "tent", "f", 7.0)]
    columns = ["neighbourhood_cleansed", "room_type", "host_is_superhost", "price"]
    listings = [dict(zip(columns, map(str, row), strict=True)) for row in rows]
    raw_df = make_raw_df(spark, "listings_detailed", listings)
    assert_same_rows(fit_segment_prices(clean_listings_detailed(raw_df)), fit_least_squares(rows))


def test_iterative_and_direct_price_solvers_agree(spark, odd):
    listings_df = Warehouse(spark, odd).table(LISTINGS)
    assert_same_table(fit_segment_prices(listings_df, direct_up_to=0), fit_segment_prices(listings_df))


def test_price_model_matches_category_geometric_means_with_2000_room_types(spark):
    listings_df = spark.range(8_000).selectExpr(
        "string(pmod(hash(id), 5)) AS neighbourhood_cleansed",
        "string(id % 2000) AS room_type",
        "if(id % 3 = 0, 't', 'f') AS host_is_superhost",
        "double(20 + pmod(hash(id, 1), 500)) AS price_clean",
    )
    fitted_df = fit_segment_prices(listings_df)
    mean_log_error = F.sum(F.col("n") * F.log(F.col("fitted_price") / F.col("observed_price"))) / F.sum("n")
    for factor, cardinality in {"neighbourhood": 5, "room_type": 2_000, "is_superhost": 2}.items():
        errors = [value for _, value in to_tuples(fitted_df.groupBy(factor).agg(mean_log_error))]
        assert errors == pytest.approx([0] * cardinality, abs=1e-9)


def test_two_sample_test_spark_job_count_is_bounded(spark, tiny):
    spark.sparkContext.setJobGroup("two-sample", "Count the jobs of one test")
    hypotheses.room_type_price_test(spark, tiny).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("two-sample")) <= 12
