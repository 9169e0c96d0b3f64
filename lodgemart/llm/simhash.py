"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first. Their bits are then split into ``max_distance + 1`` blocks.
Two fingerprints within that Hamming distance must match on at least one block, so only those are
compared (Manku, Jain and Das Sarma, 2007). Oversized buckets are split again on their varying
bits, without losing any matches. Within a bucket, distances are computed with bit-sliced counters.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from lodgemart.frames import union_all
from lodgemart.llm.arrays import bind
from lodgemart.llm.bit_slices import BITS, find_hamming_pairs, pack_bits, unpack_bits
from lodgemart.llm.rows import DOCUMENT_KEY, document_key, unpack_rows, join_findings
from lodgemart.llm.text import utf8
from lodgemart.operators.graph import connected_components, min_connected_nodes
from lodgemart.operators.joins import lookup_join, salted_join
from lodgemart.sources.scratch import materialize_with_size, stage_to_parquet

SEED = 42
MAX_BUCKET_SIZE = 4_096

_HASH_BATCH_SIZE = 60_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Every
    occurrence counts. A shorter text is a single shingle, and null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_compute_simhash_bits(data.as_py(), shingle_words) for data in texts], bool
        )
        return pa.array(pack_bits(bits.ravel()).view(np.int64))

    return simhash(utf8(text))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Blank texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved, and ``component_id`` is null only
    if all ids in the component are null. Only ``doc_id`` and ``text`` are read.
    """
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then by
    full-row hash, so exact duplicates are also reduced to one row.
    """
    is_representative = struct(*DOCUMENT_KEY) == struct(
        "first.doc_id", "first.text_hash"
    )
    duplicate_keys = stage_to_parquet(
        _with_group_representative(docs, shingle_words, max_distance)
        .filter(isnotnull("first") & (~is_representative | col("first.repeated")))
        .select(*DOCUMENT_KEY, is_representative.alias("stays_once"))
        .distinct(),
        "duplicate-documents",
    )
    flagged = join_findings(docs, duplicate_keys)
    unique_rows = flagged.filter(isnull("stays_once")).select("row")
    if duplicate_keys.filter("stays_once").isEmpty():
        return unpack_rows(unique_rows)
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated = flagged.filter("stays_once").groupBy(*DOCUMENT_KEY).agg(min_hash_row)
    return unpack_rows(unique_rows.union(deduplicated.select("row")))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(one, other)`` connecting all distinct fingerprints within ``max_distance``.

    Each task emits a spanning forest of the pairs it finds, so the edge count scales with the
    number of fingerprints rather than pairs. Buckets hold at most ``max_bucket`` fingerprints.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_bucket."
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _align_batches_to_buckets(batches):
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            pairs = find_hamming_pairs(
                values.view(np.uint64), bucket_ends, max_distance
            )
            roots = values[min_connected_nodes(len(values), *pairs)]
            is_non_root = roots != values
            yield pa.record_batch(
                {"one": roots[is_non_root], "other": values[is_non_root]}
            )

    return (
        _assign_bounded_buckets(fingerprints, max_distance + 1, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(find_edges, "one bigint, other bigint")
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and representative ``first`` (null for singletons)."""
    fingerprinted = docs.select(
        *document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stage_to_parquet(fingerprinted, "fingerprints")
    is_duplicated = (col("count") > 1).alias("repeated")
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, is_duplicated)
    )
    distinct_fingerprints = stage_to_parquet(
        fingerprints.groupBy("fingerprint", *DOCUMENT_KEY)
        .count()
        .groupBy("fingerprint")
        .agg(representative.alias("first"), F.sum("count").alias("rows")),
        "distinct-fingerprints",
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    duplicate_groups = stage_to_parquet(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(isnotnull("component") | (col("rows") > 1))
        .select(
            "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
        ),
        "grouped-fingerprints",
    )
    representatives = duplicate_groups.groupBy("group").agg(
        F.min("first").alias("first")
    )
    representative_lookup = salted_join(
        duplicate_groups.drop("first"), representatives, ["group"]
    ).drop("group")
    return salted_join(fingerprints, representative_lookup, ["fingerprint"], "left")


def _assign_bounded_buckets(
    fingerprints: DataFrame, num_blocks: int, max_bucket: int
) -> DataFrame:
    """Assign each ``fingerprint`` to buckets so that any two near-duplicates share at least one."""
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    assignments = _split_buckets(
        fingerprints.select(
            "fingerprint",
            lit(0).alias("bucket"),
            lit(np.array(masks, np.uint64).view(np.int64)).alias("masks"),
        )
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    finalized = []
    while True:
        oversized = materialize_with_size(
            assignments.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > max_bucket)
            .select("bucket", _split_mask(col("varying"), num_blocks).alias("masks"))
        )
        if not oversized.rows:
            return union_all([*finalized, assignments])
        with_masks = stage_to_parquet(
            lookup_join(assignments, oversized, ["bucket"], "left"), "buckets"
        )
        finalized.append(with_masks.filter(isnull("masks")).drop("masks"))
        assignments = _split_buckets(with_masks)


def _split_buckets(assignments: DataFrame) -> DataFrame:
    """Split each ``bucket`` by the fingerprint's masked value, with one row per mask in ``masks``."""
    masked_value = col("fingerprint").bitwiseAND(col("mask"))
    exploded = assignments.withColumn("mask", explode("masks"))
    return exploded.select(
        xxhash64("bucket", "mask", masked_value).alias("bucket"), "fingerprint"
    )


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    single_bits = lit((np.uint64(1) << np.arange(BITS, dtype=np.uint64)).view(np.int64))

    def block_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return bind(
        F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0),
        lambda bits: array(*(block_mask(bits, block) for block in range(num_blocks))),
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input so that no bucket spans multiple batches."""
    buckets = values = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"]])
        values = np.concatenate([values, batch["fingerprint"]])
        if len(buckets) and (
            last_bucket_start := np.searchsorted(buckets, buckets[-1])
        ):
            yield buckets[:last_bucket_start], values[:last_bucket_start]
            buckets = buckets[last_bucket_start:]
            values = values[last_bucket_start:]
    if len(buckets):
        yield buckets, values
