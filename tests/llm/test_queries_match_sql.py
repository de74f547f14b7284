"""Test that the exact corpus queries match their reference SQL."""

import pytest

from tests.helpers import assert_tables_equal, run_sql
from tests.llm.corpus import make_edge_case_texts, create_documents_df
from wearcast.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.suffix_array_dedup: queries_sql.SUFFIX_ARRAY_DEDUP,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward_corpus")
    docs = create_documents_df(spark, make_edge_case_texts())
    docs.write.parquet(f"{data_dir}/documents.parquet")
    # The URLs are synthetic.
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://site.example/' || doc_id AS url", "text AS html"
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["small_corpus", "awkward_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_tables_equal(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))
