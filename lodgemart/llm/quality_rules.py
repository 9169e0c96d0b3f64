"""Quality rules that reject texts that are too short, repetitive or incompressible to be prose.

The compression ratio of prose falls within a band that depends on its length. Repetitive text
falls below the band and encoded data above it. Each text is compressed whole, to detect distant
repeats, and in fixed-size chunks, to detect bad sections that the overall ratio would hide.

The ratio varies by language and genre, and lists or symbol-heavy text score only slightly below
prose. The lower bounds are therefore fitted to the corpus's own high-quality documents.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrow_udf,
    col,
    element_at,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lodgemart.frames import arrow_schema
from lodgemart.llm.rows import pack_rows, unpack_rows
from lodgemart.llm.text import utf8
from lodgemart.operators.joins import selective_join
from lodgemart.schemas import to_ddl

COMPRESSION_LEVEL = 3
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Any other byte starts a character within a word.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = {
    **dict.fromkeys((*COUNT_COLUMNS, "n_bytes", "packed"), "bigint"),
    "chunks": "array<int>",
}
# Start lengths of the fitted bands: log-spaced, four per doubling, from 128 bytes to 4 MiB.
_FITTED_BAND_STARTS = tuple(round(128 * 2 ** (step / 4)) for step in range(61))


class CompressionBand(NamedTuple):
    """Bounds on the compressed-to-uncompressed size ratio for lengths from ``from_bytes`` up."""

    from_bytes: int
    low: float
    high: float


# The default lower bounds are loose enough for any prose and are replaced by fitting.
# Short texts barely compress, so they have no upper bound. Base64 stays above 0.75 at any length.
PROSE_BANDS = (
    CompressionBand(0, 0.35, math.inf),
    CompressionBand(128, 0.30, math.inf),
    CompressionBand(256, 0.28, 0.85),
    CompressionBand(384, 0.28, 0.80),
    CompressionBand(512, 0.25, 0.76),
    CompressionBand(1_024, 0.22, 0.76),
    CompressionBand(2_048, 0.20, 0.73),
    CompressionBand(4_096, 0.18, 0.70),
    CompressionBand(16_384, 0.15, 0.68),
    CompressionBand(65_536, 0.12, 0.68),
)


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Bands must be sorted by ascending length and start at 0."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_outlying_share: float = 0.3
    chunk_bands: tuple[CompressionBand, ...] = PROSE_BANDS

    def fitted(
        self,
        docs: DataFrame,
        labels: DataFrame,
        quantile: float = 0.01,
        margin: float = 0.02,
        min_examples: int = 20,
    ) -> "QualityRules":
        """Return a copy of the rules with lower bounds fitted to high-quality documents.

        Each band's bound is the ``quantile`` of its compression ratios times ``1 - margin``.
        Whole texts and chunks are fitted separately, using all documents that pass the word
        rules and whose ``labels`` all have a ``quality`` of 1. Duplicate texts count once. A band
        with fewer than ``min_examples`` gets a conservative estimate from the nearest bands with
        enough examples. If there are none, the bounds are unchanged. Only a histogram is
        collected to the driver.
        """
        histograms = defaultdict(dict)
        for is_whole, start, permille, count in _good_ratio_histogram(
            docs, labels, self
        ).collect():
            histograms[is_whole, start][permille / 1_000] = count
        lower_bounds = {True: {}, False: {}}
        for (is_whole, start), counts in histograms.items():
            if sum(weights := list(counts.values())) >= min_examples:
                ratio = np.quantile(
                    list(counts), quantile, weights=weights, method="inverted_cdf"
                )
                lower_bounds[is_whole][start] = (1 - margin) * float(ratio)
        return replace(
            self,
            bands=_with_lower_bounds(self.bands, lower_bounds[True]),
            chunk_bands=_with_lower_bounds(self.chunk_bands, lower_bounds[False]),
        )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for each ``text``, a ``kept`` flag and the rejection ``reason``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters and ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any 5-gram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``ratio``: compressed size divided by uncompressed size.
    - ``repetitive_share``, ``incompressible_share``: fraction of bytes in chunks below and above
      their compression band, respectively.

    Rows are evaluated independently, without a shuffle. Null or empty text has counts of 0 and
    null ratios, and is rejected as too short. Input columns are preserved unless an output column
    has the same name.
    """
    evaluated = _evaluate_rules(docs, rules)
    return unpack_rows(
        evaluated, **{name: col(name) for name in evaluated.drop("row").columns}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with only their original columns."""
    return unpack_rows(_evaluate_rules(docs, rules).filter("kept"))


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_bytes = col("n_bytes")
    chunk_bands = [
        band for band in rules.chunk_bands if band.from_bytes <= rules.chunk_bytes
    ]

    def outlier_share(side: int) -> Column:
        def outlier_bytes(compressed_size: Column, index: Column) -> Column:
            raw_size = _chunk_length(index, rules)
            return when(
                _is_outside_band(chunk_bands, side, compressed_size, raw_size), raw_size
            ).otherwise(0)

        sizes = transform("chunks", outlier_bytes)
        total = aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)
        return try_divide(total, n_bytes)

    def violates_bound(side: int, share_column: str) -> Column:
        text_is_outlier = _is_outside_band(rules.bands, side, col("packed"), n_bytes)
        return text_is_outlier | (col(share_column) > rules.max_outlying_share)

    too_short, too_many_repeats = _word_rule_violations(rules)
    reason = (
        when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(violates_bound(-1, "repetitive_share"), "repetitive")
        .when(violates_bound(1, "incompressible_share"), "incompressible")
    )
    ratios = {
        "ratio": try_divide("packed", n_bytes),
        "repetitive_share": outlier_share(-1),
        "incompressible_share": outlier_share(1),
    }
    return (
        pack_rows(docs, _text_metrics_column(utf8("text"), rules.chunk_bytes))
        .withColumns(ratios)
        .withColumns({"base_failed": too_short | too_many_repeats, "reason": reason})
        .select(
            "row",
            *COUNT_COLUMNS,
            "base_failed",
            isnull("reason").alias("kept"),
            "reason",
            *ratios,
        )
    )


def _word_rule_violations(rules: QualityRules) -> tuple[Column, Column]:
    """Return predicates on the text metrics for too few words and too many repeated words."""
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (
        n_words < rules.min_words,
        100 * n_repeat_words > rules.max_repeat_percent * n_words,
    )


def _chunk_length(index: Column, rules: QualityRules) -> Column:
    return least(col("n_bytes") - index * rules.chunk_bytes, lit(rules.chunk_bytes))


def _applicable_band_starts(starts: Sequence[int], raw_size: Column) -> Column:
    return F.filter(lit(list(starts)), lambda start: start <= raw_size)


def _is_outside_band(
    bands: Sequence[CompressionBand],
    side: int,
    compressed_size: Column,
    raw_size: Column,
) -> Column:
    """Check whether the compression ratio is below (-1) or above (1) the band for ``raw_size``."""
    starts, lows, highs = zip(*bands, strict=True)
    bound = element_at(
        lit(list(lows if side < 0 else highs)),
        F.size(_applicable_band_starts(starts, raw_size)),
    )
    return (raw_size > 0) & (side * compressed_size > side * bound * raw_size)


def _good_ratio_histogram(
    docs: DataFrame, labels: DataFrame, rules: QualityRules
) -> DataFrame:
    """Count high-quality ``whole`` texts and chunks by band ``start`` and ratio in ``permille``."""

    def histogram_bin(
        is_whole: bool, compressed_size: Column, raw_size: Column
    ) -> Column:
        return struct(
            lit(is_whole).alias("whole"),
            array_max(_applicable_band_starts(_FITTED_BAND_STARTS, raw_size)).alias(
                "start"
            ),
            floor(try_divide(1_000.0 * compressed_size, raw_size)).alias("permille"),
        )

    positive_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(col("quality").cast("int")).alias("quality"))
        .filter(col("quality") == 1)
    )
    too_short, too_many_repeats = _word_rule_violations(rules)
    chunk_bins = transform(
        "chunks",
        lambda size, index: histogram_bin(False, size, _chunk_length(index, rules)),
    )
    return (
        selective_join(docs.select("doc_id", "text"), positive_labels, ["doc_id"])
        .select(
            xxhash64("text").alias("content"),
            _text_metrics_column(utf8("text"), rules.chunk_bytes),
        )
        .filter(~too_short & ~too_many_repeats)
        .distinct()
        .select(
            inline(
                array_append(
                    chunk_bins, histogram_bin(True, col("packed"), col("n_bytes"))
                )
            )
        )
        .filter(isnotnull("start"))
        .groupBy("whole", "start", "permille")
        .count()
    )


def _with_lower_bounds(
    bands: tuple[CompressionBand, ...], lower_bounds: Mapping[int, float]
) -> tuple[CompressionBand, ...]:
    """Split bands at the fitted starts, applying ``lower_bounds`` and estimating missing ones."""
    if not lower_bounds:
        return bands

    def build_band(start: int) -> CompressionBand:
        prev_start = max(
            (length for length in lower_bounds if length <= start), default=None
        )
        next_start = min(
            (length for length in lower_bounds if length >= start), default=None
        )
        extrapolated = (
            lower_bounds[prev_start] * _ratio_decay(start) / _ratio_decay(prev_start)
            if prev_start
            else 0.0
        )
        high = next(band.high for band in reversed(bands) if band.from_bytes <= start)
        # Longer prose compresses better, so its lower bound is also safe for shorter prose.
        return CompressionBand(
            start, max(extrapolated, lower_bounds.get(next_start, 0.0)), high
        )

    return tuple(
        map(
            build_band,
            sorted({*_FITTED_BAND_STARTS, *(band.from_bytes for band in bands)}),
        )
    )


def _ratio_decay(length: int) -> float:
    """Return a factor that decays with length slightly faster than prose's compression ratio."""
    return (1 + 12 / math.sqrt(length)) * length**-0.03


def _text_metrics_column(text: Column, chunk_bytes: int) -> Column:
    result_type = pa.struct(arrow_schema(_METRICS_SCHEMA))

    @arrow_udf(to_ddl(_METRICS_SCHEMA))
    def text_measures(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)
        return pa.array(
            [
                _compute_text_metrics(data.as_py(), compressor, chunk_bytes)
                for data in texts
            ],
            result_type,
        )

    # Expand the struct with a generator so that downstream filters do not re-evaluate the UDF.
    return inline(array(text_measures(text)))


def _compute_text_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chunks = (
        text[offset : offset + chunk_bytes]
        for offset in range(0, len(text), chunk_bytes)
    )
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _UNCOUNTED_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": len(text),
        "packed": len(compressor.compress(text)),
        "chunks": [len(compressor.compress(chunk)) for chunk in chunks],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
