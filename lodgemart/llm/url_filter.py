"""URL allowlist and blocklist filtering without joining pages to the lists.

Each URL is expanded into the lookup keys that a list entry could match. The keys of the whole
corpus form the universe of a Bloom filter cascade, which gives exact membership tests for them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lodgemart.llm.bloom_cascade import BloomCascade
from lodgemart.llm.rows import pack_rows, unpack_rows
from lodgemart.llm.text import ascii_lower, null_to_empty
from lodgemart.sources.scratch import materialize_with_size, stage_to_parquet

ALLOW, BLOCK = "allow", "block"

_SITE_KIND = "site"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame,
    max_entries: int = 16_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``site_listed`` columns for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its
    host and all subdomains by path prefix. The longest match sets the verdict, with block winning
    ties, and ``rule`` holds its concatenated host and path. If no rule matches, a page is blocked
    when its host or a parent domain is a ``host`` in ``blocked_sites``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. List entries
    with no host or an unknown verdict are ignored, a null path matches every path, and duplicate
    entries have no effect. Input columns are preserved unless an output column has the same name.

    Each cascade holds about ``max_entries`` entries, at roughly four bytes each. Larger lists are
    hash-sharded into multiple cascades that are applied sequentially, with the same result.
    """
    entries = materialize_with_size(_combine_rule_entries(rules, blocked_sites))
    parsed = pack_rows(
        pages, url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_candidates = parsed.withColumn("names", _candidate_names(entries.frame))
    listed_keys = entries.frame.select(
        _key(col("kind"), concat("host", "path")).alias("key")
    )
    rule = array_max(F.filter("names", lambda entry: entry["kind"] != _SITE_KIND))
    site_listed = exists("names", lambda entry: entry["kind"] == _SITE_KIND)
    return unpack_rows(
        _with_listed_names(
            with_candidates, listed_keys, max(1, math.ceil(entries.rows / max_entries))
        ),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["kind"], when(site_listed, BLOCK).otherwise(ALLOW)),
        site_listed=site_listed,
    )


def _key(kind: Column, name: Column) -> Column:
    return concat_ws(" ", kind, name)


def _with_listed_names(
    pages: DataFrame, listed_keys: DataFrame, num_shards: int
) -> DataFrame:
    """Filter each page's ``names`` to ``listed_keys``, keeping one cascade in memory at a time."""
    for shard in range(num_shards - 1):
        filtered, cascade = _filter_names_by_shard(
            pages, listed_keys, shard, num_shards
        )
        pages = stage_to_parquet(filtered, "possible-names")
        cascade.release()
    return _filter_names_by_shard(pages, listed_keys, num_shards - 1, num_shards)[0]


def _filter_names_by_shard(
    pages: DataFrame, listed_keys: DataFrame, shard: int, num_shards: int
) -> tuple[DataFrame, BloomCascade]:
    """Remove one shard's unlisted keys from ``names``; return the result and the cascade used."""

    def candidate_key(candidate: Column) -> Column:
        return _key(candidate["kind"], candidate["name"])

    def in_shard(key: Column) -> Column:
        return pmod(F.hash(key), lit(num_shards)) == shard

    keys = transform("names", candidate_key)
    shard_filter = in_shard(col("key"))
    universe = pages.select(explode(keys).alias("key"))
    cascade = BloomCascade.build(
        listed_keys.filter(shard_filter), universe.filter(shard_filter)
    )

    def null_if_unlisted(is_listed: Column, candidate: Column) -> Column:
        return when(is_listed | ~in_shard(candidate_key(candidate)), candidate)

    remaining = zip_with(cascade.contains(keys), "names", null_if_unlisted)
    return pages.withColumn("names", array_compact(remaining)), cascade


def _combine_rule_entries(rules: DataFrame, blocked_sites: DataFrame) -> DataFrame:
    """Union the rules and blocked sites, dropping entries that cannot match any URL."""
    host = ascii_lower("host").alias("host")
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    return (
        valid_rules.select(
            col("verdict").alias("kind"), host, null_to_empty("path").alias("path")
        )
        .union(blocked_sites.select(lit(_SITE_KIND), host, lit("")))
        .filter(col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)"))
    )


def _candidate_names(entries: DataFrame) -> Column:
    """Build the candidate entries that would match a page, one per distinct entry shape.

    A shape is an entry kind, host label count and path length, so there are few shapes regardless
    of list size. The structs sort by length and then by kind, with block after allow.
    """
    shapes = entries.select(
        "kind", size(split("host", r"\.")), length("path")
    ).distinct()
    literals = (
        f"struct('{kind}', {labels}, {chars})"
        for kind, labels, chars in sorted(shapes.collect())
    )
    shapes_type = "array<struct<kind: string, labels: int, chars: int>>"

    def build_candidate(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        name = concat(host_suffix, left("path", shape["chars"]))
        return struct(
            length(name).alias("n"), shape["kind"].alias("kind"), name.alias("name")
        )

    return transform(
        expr(f"array({', '.join(literals)})").cast(shapes_type), build_candidate
    )
