"""Bloom filter cascade: exact set membership over a known key universe, in a few bits per member.

The first filter contains the members. The second contains the first filter's false positives from
the universe, the third contains the members that pass the second, and so on until a filter has no
false positives (Larisch et al., 2017). Lookups then require no join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    transform,
    xxhash64,
)

from lodgemart.sources.scratch import materialize_with_size

# One probe would give the smallest cascade, but the most levels, and each level costs Spark jobs.
_MIN_PROBES = 6
_MIN_WORDS = 16


@dataclass(frozen=True)
class _LevelLayout:
    """Parameters that map a key to bit positions in one level's Bloom filter."""

    level: int
    probes: int
    words: int

    def bits(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of bit positions for each fingerprint (a pair of 64-bit hashes)."""
        salts = _mix64(
            np.arange(self.probes, dtype=np.uint64) + np.uint64(self.level << 32)
        )
        hashes = _mix64(_mix64(fingerprints[:, :1] ^ salts) ^ fingerprints[:, 1:])
        return (hashes % np.uint64(64 * self.words)).astype(np.int64)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, each stored as a broadcast array of 64-bit words."""

    levels: Sequence[tuple[_LevelLayout, Broadcast]]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = 256 * 1024 * 1024
    ) -> "BloomCascade":
        """Build a cascade that encodes which ``key`` values of ``universe`` are in ``members``.

        Both inputs may contain duplicate keys. The bits are computed on executors, and only the
        finished filters are collected. Raises ``ValueError`` before building a filter that would
        take the total size, about four bytes per member, above ``max_bytes``.
        """
        spark = members.sparkSession
        included = materialize_with_size(
            members.select(_fingerprint(col("key")).alias("print")).distinct()
        )
        excluded = universe.select(_fingerprint(col("key")).alias("print"))
        excluded_count = excluded.count()
        levels = []
        while included.rows:
            num_probes = max(
                _MIN_PROBES, (excluded_count // included.rows).bit_length()
            )
            num_words = max(
                _MIN_WORDS, math.ceil(num_probes * included.rows / math.log(2) / 64)
            )
            if cls(levels).size_bytes + 8 * num_words > max_bytes:
                raise ValueError(
                    f"The filters for this list need more than {max_bytes} bytes."
                )
            layout = _LevelLayout(len(levels), num_probes, num_words)
            levels.append(
                (
                    layout,
                    spark.sparkContext.broadcast(
                        _build_filter_words(included.frame, layout)
                    ),
                )
            )
            might_contain = cls(levels[-1:])._contains(array("print"))[0]
            false_positives = (
                excluded.filter(might_contain)
                .distinct()
                .join(included.frame, "print", "anti")
            )
            excluded = included.frame
            excluded_count = included.rows
            included = materialize_with_size(false_positives)
        return cls(levels)

    @property
    def size_bytes(self) -> int:
        """Total size of all filters in bytes."""
        return sum(8 * layout.words for layout, _ in self.levels)

    def contains(self, keys: Column) -> Column:
        """Test each key in an array for membership. Results are exact for keys in the universe."""
        return self._contains(transform(keys, _fingerprint))

    def release(self) -> None:
        """Destroy the broadcast filters. Call only when no result still depends on them."""
        for _, words in self.levels:
            words.destroy()

    def _contains(self, fingerprints: Column) -> Column:
        levels = list(self.levels)

        @arrow_udf("array<boolean>")
        def in_cascade(batch: pa.Array) -> pa.Array:
            hashes = _to_uint64_matrix(batch.flatten())
            levels_passed = np.zeros(len(hashes), np.int64)
            candidates = np.arange(len(hashes))
            for layout, words in levels:
                bits = layout.bits(hashes[candidates])
                candidates = candidates[
                    ((words.value[bits >> 6] >> (bits & 63)) & 1).all(axis=1)
                ]
                levels_passed[candidates] += 1
            offsets = batch.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                offsets - offsets[0], pa.array(levels_passed % 2 == 1)
            )

        return in_cascade(fingerprints)


def _fingerprint(key: Column) -> Column:
    return array(xxhash64(key), xxhash64(lit(1), key))


def _to_uint64_matrix(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Mix all 64 bits using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _build_filter_words(included: DataFrame, layout: _LevelLayout) -> np.ndarray:
    """Build a Bloom filter over the ``print`` column and return it as 64-bit words."""

    @arrow_udf("array<bigint>")
    def filter_bits(fingerprints: pa.Array) -> pa.Array:
        offsets = np.arange(len(fingerprints) + 1, dtype=np.int32) * layout.probes
        return pa.ListArray.from_arrays(
            offsets, layout.bits(_to_uint64_matrix(fingerprints)).ravel()
        )

    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("bit") % 64).cast("int")
    )
    nonzero_words = (
        included.select(explode(filter_bits("print")).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    words = np.zeros(layout.words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["mask"].to_numpy()
    return words
