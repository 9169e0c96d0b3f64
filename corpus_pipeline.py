"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the directory containing the other
corpus tables. All stages except the last preserve the input columns. Every stage processes texts
without truncation, passes extra columns through, and returns an empty result for empty input.

    python corpus_pipeline.py run <folder> --save <new folder>
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lodgemart.cli import main
from lodgemart.llm import (
    decontamination,
    jobs,
    line_dedup,
    mixing,
    quality_rules,
    simhash,
)
from lodgemart.sources.scratch import scratch_folder, scratch_scope, stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    The lower compression thresholds are fitted on documents marked good in the ``labels`` table.
    Null and empty texts count as too short. The rules depend only on the text, so duplicate rows
    get the same result.
    """
    rules = quality_rules.QualityRules().fitted(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return quality_rules.filter_by_quality(docs, rules)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no lines.

    Null and blank texts pass through unchanged. Documents are ordered by id (nulls first), then
    by text hash. Rows with the same id and text are not deduplicated against each other.
    """
    return _refresh_char_count(line_dedup.deduplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash distances of at most two bits.

    Documents are ordered by id (nulls last), then by text hash. Duplicate rows are reduced to
    one, and null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire short item, with the benchmark.

    Null and empty texts are kept, and null and empty benchmark items match nothing. Duplicate
    rows are kept or dropped together, and ids may be null or non-unique.
    """
    passages = decontamination.find_contaminated_passages(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, passages)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mix: one row per document and ``epoch``, with the ``n_words`` it contributes.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled individually. Extra columns named ``epoch`` or ``n_words`` are overwritten, and those
    named ``size``, ``source_size``, ``target`` or ``taken`` are dropped.
    """
    return _refresh_char_count(mixing.materialize_mix(jobs.plan_training_mix(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents`` table and return the training mix.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an
    executor recomputes at most part of one stage. Intermediate outputs are cleaned up at the end.
    An empty table produces an empty mix.
    """
    output_dir = scratch_folder(spark, "training-mix")
    *filter_stages, (_, mix_stage) = STAGES
    with scratch_scope(spark):
        docs = jobs.read_documents(spark, sf_dir)
        for name, stage in filter_stages:
            docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
        mix_df = mix_stage(spark, docs, sf_dir)
        mix_df.write.parquet(output_dir)
    return spark.read.schema(mix_df.schema).parquet(output_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main(jobs={"run": run})
