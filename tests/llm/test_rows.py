"""Test that joining findings to documents returns the same rows for every join strategy."""

import pytest
from pyspark.sql.functions import lit

from lodgemart import settings
from lodgemart.llm.rows import document_key, join_findings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support import assert_same_rows

JOIN_STRATEGY_CONFIGS = {
    "broadcast": {},
    "screened": {settings.BROADCAST_BYTES: "-1"},
    "poorly screened": {settings.BROADCAST_BYTES: "-1", settings.FILTER_BYTES: "32"},
    "shuffled": {settings.BROADCAST_BYTES: "-1", settings.FILTER_BYTES: "0"},
}


@pytest.mark.parametrize("route", JOIN_STRATEGY_CONFIGS)
def test_join_matches_findings_without_duplicating_rows(spark, configure, route):
    configure(JOIN_STRATEGY_CONFIGS[route])
    rows = [(n, prose(n, 5)) for n in range(200)] + EDGE_CASE_DOCUMENTS
    docs = make_documents_df(spark, rows)
    flagged_df = docs.filter("doc_id IS NULL OR doc_id % 5 = 1 OR doc_id = 9004")
    findings = flagged_df.select(*document_key(), lit(True).alias("found")).distinct()
    expected = [
        (id_, text, id_ in (None, 9_004) or id_ % 5 == 1 or None) for id_, text in rows
    ]

    joined_df = join_findings(docs, findings).select("row.doc_id", "row.text", "found")
    assert_same_rows(joined_df, expected)
    unmatched_df = join_findings(docs, findings, "anti").select(
        "row.doc_id", "row.text"
    )
    assert_same_rows(
        unmatched_df, [(id_, text) for id_, text, found in expected if not found]
    )
