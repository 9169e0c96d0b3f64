"""Test pipeline stages on synthetic cases, and jobs on empty tables and against reference SQL."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lodgemart import cli
from lodgemart.llm import (
    decontamination,
    jobs,
    line_dedup,
    mixing,
    quality_rules,
    statements,
    url_filter,
)
from lodgemart.llm.__main__ import COMMANDS
from lodgemart.llm.pii import PiiDetector
from lodgemart.llm.pii_examples import generate_synthetic_examples
from lodgemart.llm.quality_classifier import QualityClassifier
from lodgemart.session import map_concurrently
from lodgemart.sources.scratch import stage_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TABLE_SCHEMAS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    split_words,
    table,
    write_corpus,
)
from tests.support import assert_same_table, records


def test_each_stage_removes_expected_documents(spark, tmp_path):
    footer = "Sign up for our newsletter of {} today"
    question = prose(50, 15)
    texts = {n: f"{prose(n, 150)}\n{footer.format(n)}" for n in range(12)} | {
        20: prose(20, 5_000),
        21: "buy now " * 200,
        22: f"{prose(3, 150)}\n{footer.format(3)}",
        23: prose(20, 5_000).upper(),
        24: f"{prose(24, 80)} {question} {prose(25, 80)}",
    }
    rows = [
        (n, text, "ab"[n % 2], len(text)) for n, text in texts.items()
    ] + EDGE_CASE_DOCUMENTS
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, question)])
    docs = make_documents_df(spark, rows)
    expected_dtypes = docs.dtypes
    expected_ids = [row[0] for row in rows]
    removed_by_stage = [[21, 9_001, 9_002, 9_003, 9_005], [22], [23, 9_004], [24]]

    for (name, stage_fn), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs = stage_to_parquet(stage_fn(spark, docs, corpus_dir), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(str(row["doc_id"]) for row in records(docs)) == sorted(
            map(str, expected_ids)
        )
    assert [row["doc_id"] for row in records(docs) if "newsletter" in row["text"]] == [
        0
    ]

    mix = records(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))
    retained_word_count = sum(len(split_words(row["text"])) for row in records(docs))
    assert sum(row["n_words"] for row in mix) == pytest.approx(
        1.5 * retained_word_count, abs=1.5
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mix)
    assert_conflicting_columns_preserved(mix)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.quality_scores,
        jobs.url_verdicts,
        jobs.quality_verdicts,
        jobs.benchmark_overlap,
        jobs.likelihood_scores,
        jobs.near_duplicate_groups,
        jobs.personal_data_spans,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert not records(job(spark, write_corpus(tmp_path)))


def test_output_columns_overwrite_conflicting_input_columns(spark):
    rows = [(n, f"{prose(n, 30)}\n{prose(0, 30)}", "web") for n in range(3)]
    base_df = table(spark, "documents", rows).withColumn(
        "url", lit("https://example.org/")
    )
    hosts = spark.sql("SELECT 'org' AS host, '/' AS path, 'block' AS verdict")
    passages = decontamination.find_contaminated_passages(
        base_df, table(spark, "benchmark", [(1, prose(1, 12))])
    )
    transforms = [
        line_dedup.remove_repeated_lines,
        quality_rules.judge_quality,
        QualityClassifier.fit(base_df, table(spark, "labels", [(0, 0), (1, 1)])).score,
        PiiDetector.fit(generate_synthetic_examples(spark, 0)).find,
        lambda docs: url_filter.evaluate_url_rules(docs, hosts, hosts),
        lambda docs: decontamination.mark_contamination(docs, passages),
        lambda docs: mixing.materialize_mix(jobs.plan_training_mix(docs)),
    ]

    def assert_overwrites_columns(transform):
        expected = transform(base_df).toArrow()
        added_columns = [
            name.upper()
            for name in expected.column_names
            if name not in base_df.columns
        ]
        conflicting_df = base_df.withColumns(
            dict.fromkeys([*added_columns, "size", "chunks"], lit("old"))
        )
        assert_same_table(
            transform(conflicting_df).select(*expected.column_names), expected
        )

    map_concurrently(spark, assert_overwrites_columns, transforms)


def test_cli_saves_result(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        ["conversation_windows", tiny, "--save", str(tmp_path / "windows")], COMMANDS
    )
    assert "<turn>" in spark.read.parquet(str(tmp_path / "windows")).first().formatted


def test_cli_parses_pipeline_input_directory():
    parser = cli.build_parser({"run": corpus_pipeline.run})
    assert parser.parse_args(["run", "my/corpus"]).sf_dir == "my/corpus"


def test_empty_conversations_table_produces_no_digests(spark):
    assert not records(jobs.conversation_digests(table(spark, "conversations", [])))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.url_verdicts, statements.URL_VERDICTS, id="urls"),
        pytest.param(
            jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP, id="benchmark"
        ),
    ],
)
def test_jobs_match_reference_sql_on_sample(spark, sample, job, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        assert_same_table(job(spark, sample), pa.table(connection.sql(sql)))
