"""Small synthetic corpora for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgemart.frames import arrow_schema, create_small_dataframe

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Nulls, blank texts, a duplicate row, an ID with two different texts, and non-ASCII characters.
EDGE_CASE_DOCUMENTS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\r\n"),
    (None, "A text without an id, which is long enough to count as one."),
    (9_004, "This row is there twice, and is otherwise a sentence like any other."),
    (9_004, "This row is there twice, and is otherwise a sentence like any other."),
    (9_005, "One id has two texts, of which this is the first one."),
    (
        9_005,
        "Ünï\N{NO-BREAK SPACE}cödé \N{GRINNING FACE} İstanbul ΣΊΣΥΦΟΣ\x0bend\x1cof\x00it",
    ),
]

# Column names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "words",
    "key",
    "lines",
    "start",
    "count",
    "a.b",
    "_salt",
)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame for a table in ``TABLE_SCHEMAS``, padding short rows with nulls."""
    return create_small_dataframe(spark, _pad_rows(name, rows), TABLE_SCHEMAS[name])


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame that includes all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Iterable[dict]) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` are unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus folder; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True))
            for row in _pad_rows(name, tables.get(name, []))
        ]
        arrow_table = pa.Table.from_pylist(rows, arrow_schema(columns))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def prose(seed: int, count: int) -> str:
    """Generate ``count`` random words that compress like prose, with no repeated phrases."""
    rng = random.Random(seed)
    syllables = (
        "an ber co der en fi gra hol in ju ka lem mo nis or pre ster tu ve wal".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _pad_rows(name: str, rows: Iterable[Sequence]) -> list[tuple]:
    return [(*row, *[None] * (len(TABLE_SCHEMAS[name]) - len(row))) for row in rows]
