"""Score texts by their likelihood under a subword unigram model and a word-count baseline.

Subword pieces never cross word boundaries, so a text's lattice factorises into per-word lattices
and its marginal probability is the product of theirs. The forward algorithm therefore runs once
per distinct word in the corpus. Scores for the most frequent words come from a broadcast lookup
table, which also removes skew from the join used for the remaining words.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    posexplode,
    sequence,
    struct,
    when,
)

from lodgemart.llm.lattice import Lattice, Vocabulary
from lodgemart.llm.rows import DOCUMENT_KEY, document_key
from lodgemart.llm.text import null_to_empty
from lodgemart.schemas import to_ddl
from lodgemart.sources.scratch import stage_to_parquet

# End-of-text token. Words never contain a newline, so it cannot collide with one.
END_TOKEN = "\n"

_SUM_COLUMNS = ("n_known", "base_score", "score")
_SLICE_BYTES = 4 * 1024 * 1024
_BROADCAST_WORD_BYTES = 64


def score_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    rounds: int = 2,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, token counts and log10 probabilities.

    Each text is tokenised into ASCII-lowercased words plus an end-of-text token. Rows where
    ``held_out`` is false or null form the training set.

    - ``score`` is the probability under ``vocabulary``, summed over all segmentations. The pieces
      are fixed; their probabilities are first fitted to the training set with ``rounds``
      iterations of expectation maximisation. With 0 rounds the vocabulary's own scores are used.
    - ``base_score`` is the probability under the training token counts with add-0.5 smoothing
      and one extra class for out-of-vocabulary tokens.
    - ``n_known`` is how many of the row's ``n_tokens`` occur in the training set, and
      ``train_tokens`` is the total number of training tokens.

    A null or empty text has only the end-of-text token. Duplicate rows each count towards training
    and are all returned, and ids may be null or non-unique. No other column is read.
    ``broadcast_words`` limits the size of the lookup table and does not affect the result.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(*document_key(), held_out, null_to_empty("text").alias("text"))
    counts = stage_to_parquet(_count_tokens(texts), "token-counts")
    train_count = col("trained")
    n_train, n_distinct, min_frequency = _compute_token_stats(counts, broadcast_words)
    for _ in range(rounds):
        vocabulary = vocabulary.updated(
            _expected_counts(counts.filter(train_count > 0), vocabulary)
        )

    token_scores = counts.select(
        "token",
        "occurrences",
        (train_count > 0).cast("double").alias("n_known"),
        log10((train_count + 0.5) / (n_train + 0.5 * (n_distinct + 1))).alias(
            "base_score"
        ),
        _log10_likelihood(col("token"), vocabulary).alias("score"),
    )
    return _sum_by_document(
        texts, stage_to_parquet(token_scores, "token-scores"), min_frequency
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round("n_known").cast("bigint").alias("n_known"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield batch slices of a few megabytes, with their tokens and each token's row index."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // _SLICE_BYTES
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes, strict=True):
            rows = batch.slice(start, size)
            split = pc.ascii_split_whitespace(
                pc.ascii_lower(rows["text"].cast(pa.string()))
            )
            is_word = pc.not_equal(split.flatten(), "")
            tokens = pa.concat_arrays(
                [split.flatten().filter(is_word), pa.repeat(END_TOKEN, size)]
            )
            row_indices = np.concatenate(
                [split.value_parent_indices().filter(is_word), np.arange(size)]
            )
            yield rows, tokens, row_indices


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each ``token`` in all texts (``occurrences``) and in the training set (``trained``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, row_indices in _tokenize_batches(batches):
            encoded = tokens.dictionary_encode()
            token_ids = encoded.indices.to_numpy()
            is_train = ~np.asarray(rows["held_out"])[row_indices]
            train_counts = np.bincount(
                token_ids[is_train], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "occurrences": np.bincount(token_ids),
                    "trained": train_counts,
                }
            )

    return (
        texts.select("held_out", "text")
        .mapInArrow(count_batches, "token string, occurrences bigint, trained bigint")
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
        )
    )


def _compute_token_stats(
    counts: DataFrame, broadcast_words: int
) -> tuple[int, int, float]:
    """Return the total and distinct training token counts and the minimum frequency to broadcast.

    At most ``broadcast_words`` tokens reach that frequency. It is read from a log-scale histogram
    with eight buckets per power of two, which avoids sorting the vocabulary.
    """
    buckets = counts.groupBy(floor(8 * log2("occurrences"))).agg(
        F.min("occurrences").alias("fewest"),
        count("*").alias("tokens"),
        F.sum("trained").alias("trained"),
        count_if(col("trained") > 0).alias("known"),
    )
    histogram = sorted(buckets.collect(), reverse=True)
    cumulative = zip(
        histogram, accumulate(row.tokens for row in histogram), strict=True
    )
    thresholds = (
        row.fewest for row, n_tokens in cumulative if n_tokens <= broadcast_words
    )
    n_train, n_distinct = (
        sum(row[name] for row in histogram) for name in ("trained", "known")
    )
    return n_train, n_distinct, min(thresholds, default=math.inf)


def _encode_token(token: Column) -> Column:
    return (
        when(token == END_TOKEN, token)
        .otherwise(concat(lit(" "), token))
        .cast("binary")
    )


def _expected_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's expected count in the training set, collecting one value per piece."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        expected = np.zeros(len(vocabulary.pieces))
        for batch in batches:
            encoded_tokens = batch["spelling"].to_numpy(zero_copy_only=False)
            expected += lattice.expected_counts(
                encoded_tokens, batch["trained"].to_numpy()
            )
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "expected": expected[piece_ids]})

    piece_counts = (
        counts.select(_encode_token(col("token")).alias("spelling"), "trained")
        .mapInArrow(run_e_step, "piece bigint, expected double")
        .groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    result = np.zeros(len(vocabulary.pieces))
    result[piece_counts["piece"].to_numpy()] = piece_counts["expected"].to_numpy()
    return result


def _log10_likelihood(token: Column, vocabulary: Vocabulary) -> Column:
    @arrow_udf("double")
    def lattice_likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(vocabulary)
        for encoded_tokens in batches:
            log_likelihoods = lattice.log_likelihoods(
                encoded_tokens.to_numpy(zero_copy_only=False)
            )
            yield pa.array(log_likelihoods / math.log(10))

    return lattice_likelihood(_encode_token(token))


def _sum_by_document(
    texts: DataFrame, token_scores: DataFrame, min_frequency: float
) -> DataFrame:
    """Return each row's key, its ``n_tokens``, and the sums of its per-token metrics."""
    keys = [*DOCUMENT_KEY, "held_out"]
    # Part 0 of a document holds its frequent-token sums; every other part holds one rare token.
    # Part 0's join key contains a space so it matches no token, and is salted to avoid skew.
    salted_key = concat_ws(" ", lit(""), *DOCUMENT_KEY)
    is_first = col("part") == 0
    parts = (
        _sum_frequent_tokens(
            texts, token_scores.filter(col("occurrences") >= min_frequency)
        )
        .select(
            "*", posexplode(array_prepend("rare", salted_key)).alias("part", "token")
        )
        .select(
            *keys,
            "token",
            when(is_first, struct("n_tokens", *_SUM_COLUMNS)).alias("frequent"),
        )
    )
    n_copies = count("frequent")
    sums = [
        (F.sum(coalesce(name, f"frequent.{name}")) / n_copies).alias(name)
        for name in _SUM_COLUMNS
    ]
    return (
        parts.join(token_scores, "token", "left")
        .groupBy(*keys)
        .agg(
            n_copies.alias("copies"),
            F.max("frequent.n_tokens").alias("n_tokens"),
            *sums,
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _sum_frequent_tokens(texts: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Sum each text's frequent-token metrics by broadcast lookup and list its ``rare`` tokens."""
    short_tokens = frequent_tokens.filter(
        octet_length("token") <= _BROADCAST_WORD_BYTES
    )
    table = short_tokens.select("token", *_SUM_COLUMNS).toArrow().combine_chunks()
    broadcast_table = texts.sparkSession.sparkContext.broadcast(table)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_table.value
        for rows, tokens, row_indices in _tokenize_batches(batches):
            positions = pc.index_in(tokens, lookup["token"]).fill_null(-1).to_numpy()
            hits = np.flatnonzero(positions >= 0)
            misses = np.flatnonzero(positions < 0)
            result = rows.drop_columns("text").append_column(
                "n_tokens", np.bincount(row_indices)
            )
            for name in _SUM_COLUMNS:
                sums = np.bincount(
                    row_indices[hits],
                    lookup[name].to_numpy()[positions[hits]],
                    len(rows),
                )
                result = result.append_column(name, pa.array(sums, pa.float64()))
            misses = misses[np.argsort(row_indices[misses], kind="stable")]
            offsets = np.searchsorted(
                row_indices[misses], np.arange(len(rows) + 1)
            ).astype(np.int32)
            rare_tokens = pa.ListArray.from_arrays(offsets, tokens.take(misses))
            yield result.append_column("rare", rare_tokens)

    added_columns = {
        "n_tokens": "bigint",
        **dict.fromkeys(_SUM_COLUMNS, "double"),
        "rare": "array<string>",
    }
    return texts.mapInArrow(
        look_up_tokens, to_ddl(dict(texts.drop("text").dtypes) | added_columns)
    )
