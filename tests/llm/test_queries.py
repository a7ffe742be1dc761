"""Tests common to all named corpus queries."""

import re

import pytest

from assaylens.llm import queries
from tests.sessions import physical_plan

SPAN_REPORT_SCHEMA = "base_sha256 string, spans string"
EXPECTED_SCHEMAS = {
    queries.source_mixture: "doc_id bigint, source string, lang string, topic string, n_tokens bigint, "
    "probability double, selected boolean",
    queries.secret_findings: f"doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, {SPAN_REPORT_SCHEMA}",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.personal_data: f"doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPAN_REPORT_SCHEMA}",
    queries.near_duplicates: "doc_id bigint, class_id bigint, kept boolean",
    queries.byte_pair_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.collect() == []
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert not re.search("Cartesian|NestedLoop", physical_plan(result_df))
