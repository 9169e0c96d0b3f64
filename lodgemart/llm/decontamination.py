"""Find benchmark passages in training text, and remove them or the documents that contain them.

Hashes of the benchmark's word windows (n-grams) are broadcast, and each corpus window is looked up
during the scan. Only the hits are materialized as text, verified by exact match, and shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lodgemart.frames import union_all
from lodgemart.llm.arrays import between, bind
from lodgemart.llm.rows import DOCUMENT_KEY, document_key, unpack_rows, join_findings
from lodgemart.llm.text import ascii_lower, words
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import stage_to_parquet

# Matches a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but checks ranges in sequence.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_hashes: int = 4_000_000
) -> DataFrame:
    """Return the key, ``item_ids`` and ``spans`` of each contaminated document.

    Texts are compared word by word, ignoring ASCII case and ASCII punctuation. The search covers
    every run of ``window`` consecutive words in a ``benchmark`` text, or the whole text if it is
    shorter. ``spans`` are the maximal runs of matched words, as 0-based word positions with an
    exclusive ``stop``. Null texts have no words. ``item_ids`` is deduplicated, and an item with a
    null ``item_id`` is matched but not listed.

    About ``max_hashes`` hashes are broadcast at a time; a larger benchmark needs multiple scans.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    benchmark_windows = stage_to_parquet(
        _benchmark_windows(benchmark, window), "test-windows"
    )
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    n_shards = max(1, math.ceil(sum(counts_by_length.values()) / max_hashes))
    hashes = benchmark_windows.select("hash").distinct()
    corpus_windows = _corpus_windows(docs, sorted(counts_by_length) or [window])

    def find_shard_hits(shard: int) -> DataFrame:
        shard_hashes = hashes.filter(pmod("hash", lit(n_shards)) == shard)
        hits = corpus_windows.join(broadcast(shard_hashes), "hash", "semi")
        return stage_to_parquet(
            hits.select(*DOCUMENT_KEY, "start", "length", _window_text()), "window-hits"
        )

    hits = union_all(map(find_shard_hits, range(n_shards)))
    verified_hits = lookup_join(
        hits, benchmark_windows.select("passage", "item_id"), ["passage"]
    )
    return verified_hits.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        _merge_spans(collect_set(struct("start", "length"))).alias("spans"),
    )


def mark_contamination(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``contaminated`` and the ``find_contaminated_passages`` results.

    Clean documents get empty arrays, and duplicate rows get the same result. Other columns are
    preserved unless an output column has the same name.
    """
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    zero = lit(0).cast("bigint")
    return unpack_rows(
        join_findings(docs, passages),
        n_words=size(words("row.text", WORD_PATTERN)).cast("bigint"),
        n_hit=aggregate(
            spans, zero, lambda total, span: total + span["stop"] - span["start"]
        ),
        contaminated=isnotnull("spans"),
        item_ids=coalesce(
            "item_ids", array().cast(passages.schema["item_ids"].dataType)
        ),
        spans=spans,
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the rows for which ``find_contaminated_passages`` found no matches."""
    return unpack_rows(join_findings(docs, passages.select(*DOCUMENT_KEY), "anti"))


def remove_contaminated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row with the ``find_contaminated_passages`` spans removed from ``text``.

    Each span is removed from the start of its first word to the end of its last; the rest of the
    text is unchanged. Joining the text on either side can create a new match, so rerun the search
    to confirm that the result is clean.
    """
    text, spans = col("row.text"), col("spans")
    # Interleave separators and words, so that word i is segment 2i + 1.
    segments = flatten(
        zip_with(
            split(text, WORD_PATTERN),
            words(text, WORD_PATTERN),
            lambda sep, word: array(sep, word),
        )
    )
    starts = array_prepend(transform(spans, lambda span: 2 * span["stop"]), 0)
    stops = transform(spans, lambda span: 2 * span["start"] + 1)

    def get_clean_slices(all_segments: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: between(
                all_segments, start, coalesce(stop, size(all_segments))
            ),
        )

    cleaned_text = array_join(flatten(bind(segments, get_clean_slices)), "")
    return unpack_rows(
        join_findings(docs, passages),
        text=when(spans.isNull(), text).otherwise(cleaned_text),
    )


def _normalised_words() -> Column:
    return words(ascii_lower("text"), WORD_PATTERN).alias("words")


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _window_text() -> Column:
    return array_join(_window_words(), " ").alias("passage")


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per window of ``length`` words, with ``start`` and ``hash``."""
    last_start = size("words") - col("length")
    starts = when((col("length") > 0) & (last_start >= 0), sequence(lit(0), last_start))
    return texts.withColumn("start", explode(starts)).withColumn(
        "hash", xxhash64(_window_words())
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _normalised_words())
    with_length = items.withColumn("length", least(size("words"), lit(window)))
    return (
        _explode_windows(with_length)
        .select("item_id", "length", "hash", _window_text())
        .distinct()
    )


def _corpus_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    texts = docs.select(*document_key(), _normalised_words())
    return _explode_windows(texts.withColumn("length", explode(lit(lengths))))


def _merge_spans(matches: Column) -> Column:
    """Merge overlapping or adjacent windows into spans."""

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("stop"))

    def group_consecutive(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, index: ~get(positions, index + step).eqNullSafe(pos + step),
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    matched_positions = transform(
        matches,
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    return bind(
        sort_array(array_distinct(flatten(matched_positions))), group_consecutive
    )
