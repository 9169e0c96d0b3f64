"""Sentiment models that predict a rating of one to five stars from review text.

``WordWeights`` is a linear bag-of-words model that uses a map-side lookup or a join for its
weights. ``BatchModel`` wraps any model that scores text batches, such as a pretrained transformer.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    rint,
    sequence,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lodgemart.functions.text import split_words, normalize_word_text, words
from lodgemart.operators.joins import fits_broadcast, lookup_join
from lodgemart.settings import get_task_count
from lodgemart.sources.scratch import (
    Measured,
    materialize,
    materialize_with_size,
    stage_to_parquet,
)

TEXT_COLUMN = "comments_clean"
STARS = (1, 2, 3, 4, 5)
NEUTRAL_STARS = 3
MODEL_INPUT_TOKENS = 512

# Word weights are log-odds stored as integer hundredths, so their sums are order-independent.
WEIGHT_SCALE = 100

# Maximum vocabulary size for map-side lookups. Each task holds a copy and reindexes it per batch.
SMALL_VOCABULARY = 100_000

# Maps a batch of texts to predicted star ratings and confidence scores.
Scorer = Callable[[list[str]], tuple[Sequence[int], Sequence[float]]]


class StarModel(Protocol):
    """Interface for models that score a DataFrame of clean review texts."""

    def predict(self, texts: DataFrame) -> DataFrame:
        """Replace the text column with ``sentiment_stars`` and ``sentiment_confidence``."""


@dataclass(frozen=True)
class WordWeights:
    """A linear bag-of-words classifier that sums token weights for each star rating.

    ``weights`` has one row per ``token``, with ``weight_1`` to ``weight_5``; the null-token row is
    the bias term, added once per text. The highest-scoring rating is predicted, with ties going to
    the rating closest to neutral and then to the higher one. Confidence is its softmax probability.
    ``input_limit`` is the maximum number of tokens scored per text, or ``None`` for no limit.
    """

    weights: DataFrame
    input_limit: int | None = MODEL_INPUT_TOKENS

    def predict(self, texts: DataFrame) -> DataFrame:
        """Score texts, avoiding a shuffle when the vocabulary is small."""
        weights = materialize_with_size(self.weights)
        is_small_vocab = weights.rows <= SMALL_VOCABULARY and fits_broadcast(weights)
        sums = (self._sum_in_batches if is_small_vocab else self._sum_by_join)(
            texts, weights
        )
        scores = {
            star: col(f"_sum_{star}")
            for star in sorted(
                STARS, key=lambda star: (abs(star - NEUTRAL_STARS), -star)
            )
        }
        max_score = col("_best")
        rating = coalesce(
            *[when(score == max_score, star) for star, score in scores.items()]
        )
        exp_sum = sum(
            exp((score - max_score) / WEIGHT_SCALE) for score in scores.values()
        )
        return sums.withColumn("_best", greatest(*scores.values())).select(
            *texts.drop(TEXT_COLUMN).columns,
            rating.alias("sentiment_stars"),
            (1 / exp_sum).alias("sentiment_confidence"),
        )

    def _sum_in_batches(self, texts: DataFrame, weights: Measured) -> DataFrame:
        """Sum token weights per text in Arrow batches, avoiding a row or object per token."""
        model = weights.frame.fillna(0).toArrow()
        max_tokens = self.input_limit
        weight_matrix = np.array(
            [model[f"weight_{star}"].to_numpy() for star in STARS], dtype=float
        )
        priors = weight_matrix[:, model["token"].is_null().to_numpy()].sum(axis=1)
        vocabulary = pa.array(
            [token or None for token in model["token"].to_pylist()], pa.string()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = split_words(batch[TEXT_COLUMN])
                token_ids = (
                    pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
                )
                matched = np.flatnonzero(token_ids >= 0)
                row_ids = pc.list_parent_indices(tokens).to_numpy()
                if max_tokens is not None:
                    matched = matched[
                        matched - tokens.offsets.to_numpy()[row_ids[matched]]
                        < max_tokens
                    ]
                row_ids = row_ids[matched]
                token_ids = token_ids[matched]
                scored = batch
                for star, class_weights, prior in zip(
                    STARS, weight_matrix, priors, strict=True
                ):
                    scores = (
                        np.bincount(row_ids, class_weights[token_ids], len(batch))
                        + prior
                    )
                    scored = scored.append_column(f"_sum_{star}", pa.array(scores))
                yield scored.drop_columns([TEXT_COLUMN])

        sum_fields = [StructField(f"_sum_{star}", DoubleType()) for star in STARS]
        output_schema = StructType([*texts.drop(TEXT_COLUMN).schema, *sum_fields])
        normalized = texts.dropna(subset=TEXT_COLUMN).withColumn(
            TEXT_COLUMN, normalize_word_text(col(TEXT_COLUMN))
        )
        return normalized.mapInArrow(score_batches, output_schema)

    def _sum_by_join(self, texts: DataFrame, weights: Measured) -> DataFrame:
        """Sum token weights per text by joining on token, which supports any vocabulary size."""
        passthrough_columns = [name for name in texts.columns if name != TEXT_COLUMN]
        tokens = words(col(TEXT_COLUMN))
        if self.input_limit is not None:
            tokens = F.slice(tokens, 1, self.input_limit)

        # Group by row content, since generated ids can change on a task retry. Duplicates within a
        # partition are summed together, counted by their leading null token, then exploded again.
        group_keys = [*passthrough_columns, "_partition", "_text"]
        occurrences = texts.withColumns(
            {"_partition": spark_partition_id(), "_text": xxhash64(TEXT_COLUMN)}
        ).select(*group_keys, explode(array_prepend(tokens, None)).alias("token"))
        sums = (
            lookup_join(occurrences, weights, ["token"], "left")
            .groupBy(*group_keys)
            .agg(
                count_if(col("token").isNull()).cast("int").alias("_copies"),
                *[F.sum(f"weight_{star}").alias(f"_sum_{star}") for star in STARS],
            )
        )
        sum_cols = [f"_sum_{star}" for star in STARS]
        scores = sums.withColumns(
            {c: coalesce(c, lit(0)) / col("_copies") for c in sum_cols}
        )
        return scores.withColumn("_copy", explode(sequence(lit(1), "_copies")))


@dataclass(frozen=True)
class BatchModel:
    """A batch inference wrapper for a text scorer. ``load`` runs once per Python worker."""

    load: Callable[[], Scorer]
    batch_size: int = 64

    def predict(self, texts: DataFrame) -> DataFrame:
        """Score each distinct text once, in batches of ``batch_size``.

        Inference costs far more than a shuffle, so texts are repartitioned evenly across the
        cluster and sorted by length to minimise padding within a batch.
        """
        hashed = stage_to_parquet(
            texts.withColumn("_digest", unhex(sha2(TEXT_COLUMN, 256))), "texts"
        )
        predictions = (
            hashed.select("_digest", TEXT_COLUMN)
            .distinct()
            .repartition(get_task_count(texts.sparkSession), "_digest")
            .sortWithinPartitions(length(TEXT_COLUMN), "_digest")
            .select("_digest", self._predictor()(TEXT_COLUMN).alias("_prediction"))
            .select("_digest", "_prediction.*")
        )
        return lookup_join(hashed.drop(TEXT_COLUMN), predictions, ["_digest"]).drop(
            "_digest"
        )

    def _predictor(self) -> Callable[[str], Column]:
        # Capture only the loader in the closure, so that self is not serialised to the executors.
        load = self.load

        def make_predict_fn() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
            scorer = load()

            def predict_batch(batch: np.ndarray) -> dict[str, np.ndarray]:
                stars, confidence = scorer(batch.tolist())
                return {
                    "sentiment_stars": np.asarray(stars, dtype=np.int32),
                    "sentiment_confidence": np.asarray(confidence, dtype=np.float64),
                }

            return predict_batch

        schema = StructType.fromDDL("sentiment_stars int, sentiment_confidence double")
        return predict_batch_udf(
            make_predict_fn, return_type=schema, batch_size=self.batch_size
        )


def fit_word_weights(
    examples: DataFrame, label: str, smoothing: float = 1.0
) -> DataFrame:
    """Fit multinomial naive Bayes weights for ``WordWeights`` from labelled texts.

    Training is a single aggregation of token counts by star rating. It uses no stop words or
    stemming, so it is language-agnostic.
    """
    tokens = explode(array_prepend(words(col(TEXT_COLUMN)), None)).alias("token")
    counts = materialize(
        examples.select(label, tokens)
        .groupBy("token")
        .agg(*[count_if(col(label) == star).alias(f"count_{star}") for star in STARS])
    )
    is_word = col("token").isNotNull()
    smoothed = {star: col(f"count_{star}") + smoothing for star in STARS}
    totals = counts.agg(
        *[F.sum(when(is_word, smoothed[star])).alias(f"total_{star}") for star in STARS]
    )

    def compute_weight(star: int) -> Column:
        # The null token is counted once per text, so its weight acts as the class prior.
        frequency = smoothed[star] / when(is_word, col(f"total_{star}")).otherwise(1.0)
        return rint(log(frequency) * WEIGHT_SCALE).cast("int").alias(f"weight_{star}")

    return lookup_join(counts, totals, []).select("token", *map(compute_weight, STARS))
