"""Helpers for adding intermediate columns while preserving the input columns.

Input columns are packed into a single ``row`` struct to avoid name collisions. Findings are keyed
by document id and text hash, so ids may be null or duplicated. Rows count as the same document
only if both match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from lodgemart.llm.text import null_to_empty
from lodgemart.operators.joins import (
    bloom_prefilter,
    equi_join,
    fits_broadcast,
    should_bloom_prefilter,
)
from lodgemart.sources.scratch import materialize_with_size

DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [col("doc_id"), xxhash64(null_to_empty("text")).alias("text_hash")]


def pack_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select ``extra_columns`` alongside it."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``columns``, replacing any with the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left", rare: bool = True
) -> DataFrame:
    """Pack documents and join them to ``findings``, which has one row per ``DOCUMENT_KEY``.

    Findings are broadcast if their measured size allows, to avoid shuffling the texts. Otherwise
    both sides are shuffled directly and adaptive query execution handles skewed keys. If findings
    are ``rare``, a Bloom filter lets documents with no match bypass the shuffle, at the cost of a
    second scan. ``how`` is ``left`` or ``anti``.
    """
    packed = pack_rows(docs, *document_key())
    sized_findings = materialize_with_size(findings)
    if rare and should_bloom_prefilter(sized_findings):
        candidates = bloom_prefilter(packed, sized_findings, DOCUMENT_KEY)
        unmatched = bloom_prefilter(packed, sized_findings, DOCUMENT_KEY, "anti")
        joined = equi_join(candidates, sized_findings.frame, DOCUMENT_KEY, how)
        return joined.unionByName(unmatched, allowMissingColumns=True)
    lookup = (
        broadcast(sized_findings.frame)
        if fits_broadcast(sized_findings)
        else sized_findings.frame
    )
    return equi_join(packed, lookup, DOCUMENT_KEY, how)
