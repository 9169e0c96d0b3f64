"""Fuzzy name similarity, from 0 to 100, based on the longest common subsequence (LCS)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    call_function,
    concat,
    floor,
    length,
    lit,
    pmod,
    regexp_extract_all,
    rint,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType


def similarity_score(left: Column, right: Column) -> Column:
    """Return ``200 * lcs_length / (len(left) + len(right))`` as an integer, rounded half to even.

    ``lcs_length`` is measured in code points. The comparison is case- and whitespace-sensitive.
    Identical names, including empty ones, score 100 without being sent to the Python UDF.
    """
    is_different = left != right
    lcs_length = _lcs_length_udf(when(is_different, left), when(is_different, right))
    score = rint(try_divide(200.0 * lcs_length, length(left) + length(right)))
    return when(left == right, 100).otherwise(score).cast("int")


def name_signature(name: Column) -> Column:
    """Build a 128-bit signature by hashing each (character, occurrence index) pair to one bit.

    Inserting or deleting a character flips at most one bit, so the Hamming distance between two
    signatures is a lower bound on the indel distance between the names.
    """

    def add_char(state: Column, char: Column) -> Column:
        occurrence = when(char == state["last"], state["occurrence"] + 1).otherwise(0)
        char_hash = F.hash(char, occurrence)
        bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(char_hash, 64))
        low = state["low"].bitwiseOR(when(char_hash < 0, bit).otherwise(0))
        high = state["high"].bitwiseOR(when(char_hash >= 0, bit).otherwise(0))
        return make_state(char, occurrence, low, high)

    def make_state(*fields: Column) -> Column:
        names = ("last", "occurrence", "low", "high")
        return struct(
            *[field.alias(name) for field, name in zip(fields, names, strict=True)]
        )

    empty_mask = lit(0).cast("bigint")
    initial = make_state(lit(""), lit(0), empty_mask, empty_mask)
    chars = sort_array(split(name, ""))
    return aggregate(
        chars, initial, add_char, lambda state: array(state["low"], state["high"])
    )


def may_reach_threshold(
    names: Sequence[Column], signatures: Sequence[Column], threshold: int
) -> Column:
    """Return whether two names may reach ``threshold``, with no false negatives and no Python UDF.

    The threshold implies a maximum indel distance. Two lower bounds on that distance are checked
    in order: the Hamming distance between signatures, which takes a few instructions, and the
    Levenshtein distance, which exits early once it exceeds the maximum.
    """
    left, right = names
    distance = call_function(
        "levenshtein", left, right, _max_indel_distance(names, threshold)
    )
    return passes_signature_filter(names, signatures, threshold) & (
        (left == right) | (distance >= 0)
    )


def passes_signature_filter(
    names: Sequence[Column], signatures: Sequence[Column], threshold: int
) -> Column:
    """Apply only the signature check, the cheaper of the two in ``may_reach_threshold``."""
    left, right = signatures
    distance = bit_count(left[0].bitwiseXOR(right[0])) + bit_count(
        left[1].bitwiseXOR(right[1])
    )
    return distance <= _max_indel_distance(names, threshold)


def blocking_keys(name: Column, threshold: int) -> Column:
    """Return blocking keys such that any two names reaching ``threshold`` share at least one.

    The keys are hashes of the padded name's character q-grams. Each character outside the LCS
    breaks at most ``q - 1`` of the LCS's q-grams, so a high score guarantees a minimum overlap.
    Prefix filtering can therefore drop the last ``min_overlap - 1`` q-grams in a global order,
    which sorts the less selective q-grams at the start and end of a name last.
    """
    lcs_ratio = (threshold - 0.5) / 200
    overlap_rates = {q: (2 * q - 1) * lcs_ratio - (q - 1) for q in range(2, 6)}
    q = max((q for q, rate in overlap_rates.items() if rate >= 0), default=None)
    if q is None:
        return array(lit(0).cast("bigint"))
    padding = "\0" * (q - 1)
    padded = concat(lit(padding), name, lit(padding))
    qgrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{q}}}))."), 1)
    ranked = transform(
        qgrams,
        lambda qgram: struct(
            qgram.contains("\0").alias("outer"), xxhash64(qgram).alias("key")
        ),
    )
    min_overlap = floor(length(name) * (overlap_rates[q] / (1 - lcs_ratio))).cast(
        "int"
    ) + (q - 1)
    return array_distinct(
        F.slice(sort_array(ranked)["key"], 1, length(name) + q - min_overlap)
    )


def common_subsequence_length(left: str, right: str) -> int:
    """Compute the LCS length with a bit-parallel algorithm (Hyyro, 2004)."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    full_mask = unmatched = (1 << len(left)) - 1
    for char in right:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def _max_indel_distance(names: Sequence[Column], threshold: int) -> Column:
    left, right = names
    return ((length(left) + length(right)) * (101.0 - threshold) / 100).cast("int")


def _batch_lcs_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = list(zip(left.to_pylist(), right.to_pylist(), strict=True))
    lengths = {
        pair: common_subsequence_length(*pair)
        for pair in set(pairs)
        if None not in pair
    }
    return pa.array([lengths.get(pair) for pair in pairs], pa.int32())


# Marked nondeterministic only so that a filter on the score does not evaluate the UDF twice.
_lcs_length_udf = arrow_udf(_batch_lcs_lengths, IntegerType()).asNondeterministic()
