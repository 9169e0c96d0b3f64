"""Test the Bloom filter cascade and the URL filter built on it."""

import pytest
from pyspark.sql.functions import array, col, concat, lit

from lodgemart.frames import create_small_dataframe
from lodgemart.llm.bloom_cascade import BloomCascade
from lodgemart.llm.jobs import URL_RULES
from lodgemart.llm.url_filter import evaluate_url_rules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    table,
    with_conflicting_columns,
)
from tests.support import records

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://a.example.net/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "HTTP://Example.NET/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "x://example.com/de/?u=http://a.org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://www.junk.org/de/": ("www.junk.org", "/de/", None, "block"),
    "http://junk.org": ("junk.org", "", None, "block"),
    "http://junk.org/fr/\n": ("junk.org", "/fr/\n", "org/fr/", "allow"),
    "http://nojunk.org/de/": ("nojunk.org", "/de/", None, "allow"),
    "http://both.io/a": ("both.io", "/a", "both.io", "block"),
    "http://É.example.com#/de/": ("É.example.com", "", None, "allow"),
    f"http://{'a.' * 100_000}net/": (f"{'a.' * 100_000}net", "/", "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, rules, blocked_hosts, **limits):
    return evaluate_url_rules(
        with_conflicting_columns(
            table(spark, "pages", [(None, url) for url in [*CASES, *CASES]])
        ),
        create_small_dataframe(
            spark, rules, dict.fromkeys(("host", "path", "verdict"), "string")
        ),
        create_small_dataframe(
            spark, [(host,) for host in blocked_hosts], {"host": "string"}
        ),
        **limits,
    )


def keys(spark, *bounds):
    return spark.range(*bounds).select("id", concat(lit("key "), "id").alias("key"))


def test_url_rules_produce_expected_verdicts(spark):
    edge_case_rules = [
        *URL_RULES[:1],
        ("Both.io", None, "allow"),
        ("both.io", "", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    verdicts = run_url_filter(
        spark, [*URL_RULES, *edge_case_rules], ["JUNK.org", "junk.org", None, ""]
    )
    result = records(verdicts)
    assert len(result) == 2 * len(CASES)
    for row in result:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == CASES[
            row["url"]
        ]
    assert_conflicting_columns_preserved(result)
    assert "Join" not in get_physical_plan(
        verdicts
    ) and "Exchange" not in get_physical_plan(verdicts)


def test_lists_exceeding_cascade_capacity_produce_same_verdicts(spark):
    rules = [*URL_RULES, ("both.io", "", "allow"), ("both.io", "", "block")]
    blocked_hosts = ["junk.org", *(f"unused-{number}.org" for number in range(50))]
    verdicts = run_url_filter(spark, rules, blocked_hosts, max_entries=20)
    result = records(verdicts)
    assert len(result) == 2 * len(CASES)
    for row in result:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == CASES[
            row["url"]
        ]
    assert_conflicting_columns_preserved(result)
    assert "Join" not in get_physical_plan(
        verdicts
    ) and "Exchange" not in get_physical_plan(verdicts)


def test_empty_lists_allow_all_urls(spark):
    assert {
        (row["rule"], row["verdict"]) for row in records(run_url_filter(spark, [], []))
    } == {(None, "allow")}


def test_cascade_is_exact_and_compact(spark):
    universe = keys(spark, 0, 200_000)
    cascade = BloomCascade.build(keys(spark, 0, 210_000, 7), universe.union(universe))
    is_member = cascade.contains(array("key"))[0]
    assert universe.filter(is_member != (col("id") % 7 == 0)).isEmpty()
    assert len(cascade.levels) > 2
    assert cascade.size_bytes < 3 * 30_000


def test_cascade_raises_when_size_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(keys(spark, 1_000), keys(spark, 2_000), max_bytes=100)
