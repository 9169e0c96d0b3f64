"""Jobs that run each corpus operator with its production settings on the tables in a folder.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as
``<name>.parquet``. Each job returns one row per document, page, conversation or window.
"""

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lodgemart.frames import arrow_schema, create_small_dataframe
from lodgemart.llm import (
    chat_windows,
    decontamination,
    mixing,
    quality_rules,
    simhash,
    url_filter,
)
from lodgemart.llm.lattice import Vocabulary
from lodgemart.llm.line_dedup import remove_repeated_lines
from lodgemart.llm.lm_scoring import score_texts
from lodgemart.llm.pii import PiiDetector
from lodgemart.llm.pii_candidates import KINDS
from lodgemart.llm.pii_examples import generate_synthetic_examples
from lodgemart.llm.quality_classifier import QualityClassifier
from lodgemart.operators.joins import lookup_join
from lodgemart.schemas import to_ddl
from lodgemart.sources.paths import repartition_small_scan
from lodgemart.sources.scratch import materialize_with_size
from lodgemart.sources.stores import FolderStore

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)
# A site is blocklisted if its hostname contains one of these words.
SPAM_NAME_PATTERN = r"(^|[.-])(casino|pills|porn|spam|viagra|warez)([.-]|$)"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

VOCABULARY_FILE = "piece_bpe_32k.model"

# Maximum size of a conversation aggregated into a single row, and the per-turn overhead in bytes.
MAX_ROW_BYTES = 4 * 1024 * 1024
_TURN_BYTES = 16
_DIGEST_SCHEMA = {
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
    "n_windows": "bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder."""
    return FolderStore(spark, folder).read(name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return repartition_small_scan(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines within one word edit of an earlier line."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(3))
    scored = QualityClassifier.fit(docs, labels).score(docs)
    return scored.select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", "predicted", "margin"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a spam hostname check."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = create_small_dataframe(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    hosts = pages.select(url_filter.url_host("url").alias("host"))
    spam_sites = hosts.filter(col("host").rlike(SPAM_NAME_PATTERN)).distinct()
    return url_filter.evaluate_url_rules(pages, rules, spam_sites).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using rules fitted to those labelled good."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    rules = quality_rules.QualityRules().fitted(
        docs, read_table(spark, folder, "labels")
    )
    return quality_rules.judge_quality(docs, rules).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the items matched."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    passages = decontamination.find_contaminated_passages(
        docs, read_table(spark, folder, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.mark_contamination(docs, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        _sha256(item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_training_mix(
        read_documents(spark, folder).select("doc_id", "source", "text")
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix ``MIX_SCALE`` times the corpus size, assigning ``SOURCE_WEIGHTS`` round-robin."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MAX_EPOCHS)


def likelihood_scores(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log probability under models fitted to four fifths of the corpus.

    ``vocabulary`` is a SentencePiece model path, by default ``VOCABULARY_FILE`` in ``TOKENIZER_DIR``.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    model_path = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    subword_vocab = Vocabulary.from_sentencepiece(model_path)
    return score_texts(read_documents(spark, folder), subword_vocab, _is_held_out(5))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id among its transitive near-duplicates."""
    groups = simhash.group_near_duplicates(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash the ``certain`` ones."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    detections = PiiDetector.fit(generate_synthetic_examples(spark)).find(docs)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _sha256(_span_labels(certain_spans), ",").alias("base_sha256"),
        array_join(_span_labels(col("spans")), ",").alias("spans"),
    )


def redacted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with every PII span replaced by the name of its kind."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return PiiDetector.fit(generate_synthetic_examples(spark)).redact(docs)


def conversation_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat_windows.format_conversations(read_table(spark, folder, "conversations"))


def conversation_digests(
    turns: DataFrame, max_row_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Format conversations, then hash the turns and loss texts parsed back from the windows.

    If the digests match those of the source rows, formatting did not drop, alter or duplicate data.
    Spark's SHA-256 needs its input in a single row, so it is only used for conversations of up to
    ``max_row_bytes``. Windows of larger ones are sorted and hashed incrementally in Python.
    """
    total_bytes = F.sum(
        octet_length(concat_ws("", "role", "text")) + _TURN_BYTES
    ).alias("bytes")
    sizes = turns.groupBy("conv_id").agg(total_bytes)
    long_ids = materialize_with_size(
        sizes.filter(col("bytes") > max_row_bytes).select("conv_id")
    )
    if not long_ids.rows:
        return _digest_by_aggregation(_round_trip_conversations(turns))
    short_windows, long_windows = (
        _round_trip_conversations(lookup_join(turns, long_ids, ["conv_id"], how))
        for how in ("anti", "semi")
    )
    return _digest_by_aggregation(short_windows).unionByName(
        _digest_in_batches(long_windows)
    )


def _round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse each window's new ``turns`` and ``loss`` text back out."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    new_turns = chat_windows.parse_new_turns(formatted, col("n_repeated"))
    return chat_windows.format_conversations(turns).select(
        "conv_id",
        "first_turn",
        transform(new_turns, serialize_turn).alias("turns"),
        array_join(
            chat_windows.extract_loss_texts(formatted, col("loss_spans")), ""
        ).alias("loss"),
        length(formatted).alias("formatted_chars"),
    )


def _digest_by_aggregation(windows: DataFrame) -> DataFrame:
    return (
        windows.groupBy("conv_id")
        .agg(
            sort_array(collect_list(struct("first_turn", "turns", "loss"))).alias(
                "windows"
            ),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            size(flatten("windows.turns")).cast("bigint").alias("n_turns"),
            _sha256(flatten("windows.turns")).alias("turns_sha256"),
            length(array_join("windows.loss", "")).cast("bigint").alias("loss_chars"),
            _sha256(col("windows.loss")).alias("loss_sha256"),
            "formatted_chars",
            size("windows").cast("bigint").alias("n_windows"),
        )
    )


def _digest_in_batches(windows: DataFrame) -> DataFrame:
    """Like ``_digest_by_aggregation``, but with one batch in memory at a time. The sort can spill."""
    columns = {"conv_id": dict(windows.dtypes)["conv_id"], **_DIGEST_SCHEMA}
    schema = arrow_schema(columns)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter()
            for window in conv_windows:
                turns_hash.update("".join(window["turns"]).encode())
                loss_hash.update(window["loss"].encode())
                counts.update(
                    n_turns=len(window["turns"]),
                    loss_chars=len(window["loss"]),
                    formatted_chars=window["formatted_chars"],
                    n_windows=1,
                )
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(digest_partition, to_ddl(columns))


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def _sha256(parts: Column, separator: str = "") -> Column:
    return sha2(array_join(parts, separator), 256)


def _span_labels(spans: Column) -> Column:
    """Return ``kind:start:end`` for each span, sorted by start and then by position in ``KINDS``."""

    def label_span(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            array_position(lit(list(KINDS)), span["kind"]).alias("rank"),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("label"),
        )

    return sort_array(transform(spans, label_span))["label"]
