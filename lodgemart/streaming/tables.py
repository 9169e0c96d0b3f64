"""Stored tables updated incrementally from a stream of raw rows.

Each class has a ``writer`` method, which takes a streaming DataFrame and returns a writer that can
be started with any trigger, and a ``read`` method for the current result. Progress is checkpointed
alongside the table and micro-batch writes are idempotent, so a restart neither loses nor
duplicates rows.

No watermarks are used: reviews can arrive years late and must still be counted. State is kept per
listing or per review, in RocksDB under the recommended session settings.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from lodgemart.operators import cleaning, master, sentiment
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordering import max_row_per_key
from lodgemart.operators.star_models import StarModel
from lodgemart.sources.merged import VERSION, UpsertTable
from lodgemart.sources.scratch import materialize_with_size, scratch_scope
from lodgemart.sources.stores import FolderStore


class StreamedTable(ABC):
    """A keyed table updated by streaming upserts; ``reads`` lists the required raw columns."""

    name: str
    reads: tuple[str, ...]
    columns: dict[str, str]
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = (VERSION,)

    def __init__(self, store: FolderStore):
        self.store = store

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Return the writer that updates the table from a stream of raw rows."""
        writer = (
            self.changes(raw_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )
        return writer.option(
            "checkpointLocation", self.store.checkpoint_path(self.name)
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()

    @abstractmethod
    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw stream into the change stream whose micro-batches go to ``upsert``."""

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""
        self._table.upsert(batch_df, batch_id)

    @property
    def _table(self) -> UpsertTable:
        path = self.store.streamed_path(self.name)
        return UpsertTable(
            self.store.spark, path, self.columns, self.keys, self.precedence
        )


class ReviewStats(StreamedTable):
    """Count of dated reviews and first and last review dates per listing."""

    name = "live_review_stats"
    reads = ("listing_id", "date")
    columns = {
        "listing_id": "bigint",
        "review_count_scraped": "bigint",
        "first_review_scraped": "date",
        "last_review_scraped": "date",
    }
    keys = ("listing_id",)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Aggregate reviews with the same operator as the batch listings master."""
        return master.review_stats(cleaning.clean_reviews(raw_df))


class CalendarStats(StreamedTable):
    """Tracked days, booked days and occupancy per listing."""

    name = "live_calendar_stats"
    reads = ("listing_id", "available")
    columns = {
        "listing_id": "bigint",
        "days_tracked": "bigint",
        "days_booked": "bigint",
        "occupancy_rate_calc": "double",
    }
    keys = ("listing_id",)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Aggregate calendar rows with the same operator as the batch listings master."""
        return master.calendar_stats(cleaning.clean_calendar(raw_df))


class ReviewVolume(StreamedTable):
    """Monthly counts of distinct reviews and delivered rows for a static set of listings.

    ``history`` holds stored reviews and is used only to detect skewed join keys.
    """

    name = "live_review_volume"
    reads = ("id", "listing_id", "date")
    columns = {"period": "date", "review_count": "bigint", "delivered_rows": "bigint"}
    keys = ("period",)

    def __init__(self, store: FolderStore, listings: DataFrame, history: DataFrame):
        super().__init__(store)
        self._listing_ids = materialize_with_size(
            listings.select(col("id").alias("listing_id")).distinct()
        )
        self._history = history

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Count matched rows and distinct review IDs per month."""
        reviews_df = cleaning.clean_reviews(raw_df).select(
            "listing_id", "id", trunc("date", "month").alias("period")
        )
        valid_df = reviews_df.dropna(subset=["listing_id", "period"])
        matched_df = lookup_join(
            valid_df, self._listing_ids, ["listing_id"], "semi", self._history
        )
        # Streaming dropDuplicates has no map-side step, so deduplicate locally before the shuffle.
        locally_deduped_df = matched_df.select("period", "id").mapInArrow(
            _deduplicate_batches, "period date, id bigint"
        )
        distinct_df = locally_deduped_df.dropDuplicates()
        return (
            matched_df.select("period", lit(1).alias("copies"))
            .unionByName(distinct_df, allowMissingColumns=True)
            .groupBy("period")
            .agg(
                count("id").alias("review_count"),
                F.sum("copies").alias("delivered_rows"),
            )
        )


class ReviewSentiment(StreamedTable):
    """Sentiment of each review's latest version; late-arriving older versions are ignored."""

    name = "live_review_sentiment"
    reads = ("id", "listing_id", "date", "comments", "ingested_at")
    columns = {
        "review_id": "bigint",
        "listing_key": "bigint",
        "review_date": "date",
        "sentiment_stars": "int",
        "sentiment_score": "double",
        "sentiment_confidence": "double",
        "ingested_at": "timestamp",
    }
    keys = ("review_id",)
    precedence = (
        "ingested_at",
        "sentiment_stars",
        "review_date",
        "listing_key",
        "sentiment_confidence",
    )

    def __init__(self, store: FolderStore, model: StarModel):
        super().__init__(store)
        self._model = model

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Clean the review text. The stream is stateless because the table resolves versions."""
        return sentiment.clean_review_text(
            cleaning.clean_reviews(raw_df), ["ingested_at"]
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score one micro-batch and upsert the highest-precedence version of each review."""
        with scratch_scope(self.store.spark):
            scored_df = sentiment.score_texts(batch_df, self._model)
            super().upsert(
                max_row_per_key(scored_df, self.keys, self.precedence), batch_id
            )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
