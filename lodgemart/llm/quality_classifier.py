"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. The margin is the number of
bytes the good dictionary saves over the bad one per input byte, and a sigmoid maps it to a
probability. Texts are compressed in chunks, since a long text would soon act as its own dictionary.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from lodgemart.frames import union_all
from lodgemart.llm.calibration import Sigmoid
from lodgemart.llm.rows import pack_rows, unpack_rows
from lodgemart.llm.text import utf8
from lodgemart.sources.scratch import stage_to_parquet

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 110 * 1024
COMPRESSION_LEVEL = 3
FOLDS = 4


@dataclass(frozen=True)
class Dictionaries:
    """The zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, chunks: Sequence[Row]) -> "Dictionaries":
        """Train both dictionaries from rows with a ``chunk`` and a boolean ``good`` label."""
        good_chunks = [bytes(row.chunk) for row in chunks if row.good]
        bad_chunks = [bytes(row.chunk) for row in chunks if not row.good]
        return cls(_train_dictionary(good_chunks), _train_dictionary(bad_chunks))

    def measurer(self) -> Callable[[bytes], float]:
        """Return a function that computes a text's compression margin (0 for empty text)."""
        good_compressor = _create_compressor(self.good)
        bad_compressor = _create_compressor(self.bad)

        def compute_margin(text: bytes) -> float:
            chunks = (
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            )
            bytes_saved = sum(
                len(bad_compressor.compress(chunk))
                - len(good_compressor.compress(chunk))
                for chunk in chunks
            )
            return bytes_saved / max(len(text), 1)

        return compute_margin


@dataclass(frozen=True)
class QualityClassifier:
    """A text quality classifier based on a calibrated compression margin."""

    dictionaries: Dictionaries
    calibration: Sigmoid

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_chunks: int = 4_000,
    ) -> "QualityClassifier":
        """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        Up to ``max_rows`` labelled documents are sampled by id hash, and up to ``max_chunks`` of
        their chunks per class train the dictionaries. Calibration is cross-fitted: each document
        is scored with out-of-fold dictionaries trained without it or any of its duplicates.

        Null ids and labels are ignored, labels are deduplicated, and an id with conflicting labels
        counts as bad. With only one class, all scores are biased to it; with none, they are 0.5.
        """
        sample = stage_to_parquet(
            _labelled_sample(docs, labels, max_rows), "labelled-texts"
        )
        chunks = _sample_chunks(sample, max_chunks)
        out_of_fold_dictionaries = [
            Dictionaries.build([row for row in chunks if row.fold != fold])
            for fold in range(FOLDS)
        ]
        margin = _compression_margin(
            out_of_fold_dictionaries, col("bytes"), col("fold")
        ).alias("margin")
        scored = sorted(sample.select(margin, "good").collect())
        calibration = Sigmoid.fit(
            [row.margin for row in scored], [row.good for row in scored]
        )
        return cls(Dictionaries.build(chunks), calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

        Each row is scored independently on its full ``text``, without a shuffle. Null is treated
        as empty. Other columns are preserved unless an output column has the same name.
        """
        margin = _compression_margin([self.dictionaries], utf8("text"), lit(0))
        score = self.calibration.of_column(col("margin"))
        return unpack_rows(
            pack_rows(docs, margin.alias("margin")),
            margin=col("margin"),
            score=score,
            predicted=(score >= 0.5).cast("int"),
        )


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per sampled id with its text ``bytes``, ``good`` label and ``fold``."""
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", utf8("text").alias("bytes"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("bytes").alias("bytes"))
        .select("bytes", "good", pmod(xxhash64("bytes"), lit(FOLDS)).alias("fold"))
    )


def _sample_chunks(sample: DataFrame, max_chunks: int) -> list[Row]:
    starts = sequence(lit(1), length("bytes"), lit(CHUNK_BYTES))
    chunk_array = transform(
        starts, lambda start: substring("bytes", start, CHUNK_BYTES)
    )
    chunks = sample.select(
        explode(when(length("bytes") > 0, chunk_array)).alias("chunk"), "good", "fold"
    )
    hashed = chunks.select(xxhash64("chunk").alias("draw"), "*")
    chunks_by_class = (hashed.filter(col("good") == label) for label in (True, False))
    sampled_chunks = union_all(
        df.orderBy("draw", "fold").limit(max_chunks) for df in chunks_by_class
    )
    return sorted(sampled_chunks.collect())


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to concatenating the chunks if too few exist."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(chunks)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )


def _compression_margin(
    dictionary_pairs: Sequence[Dictionaries], text: Column, pair_index: Column
) -> Column:
    """Return the margin of a text's bytes using the dictionary pair at ``pair_index``."""

    @arrow_udf("double")
    def compression_margin(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        margin_fns = [dictionaries.measurer() for dictionaries in dictionary_pairs]
        for texts, pair_indices in batches:
            rows = zip(texts, pair_indices.to_pylist(), strict=True)
            yield pa.array(
                [margin_fns[index](data.as_py()) for data, index in rows], pa.float64()
            )

    return compression_margin(text, pair_index)
