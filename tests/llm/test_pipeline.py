"""Test that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_texts,
    create_documents_df,
    with_conflicting_columns,
)
from wearcast.llm import decontamination, mixing, quality, simhash
from wearcast.llm.frames import materialise
from wearcast.sources.tables import read_table


def test_pipeline_matches_operators_applied_in_sequence(spark, small_corpus):
    docs, benchmark = (
        read_table(spark, small_corpus, name) for name in ("documents", "benchmark")
    )
    filters = (
        lambda df: quality.assess_quality(df).where("kept"),
        lambda df: simhash.find_near_duplicate_groups(df).where(
            "doc_id = component_id"
        ),
        lambda df: decontamination.find_contamination(df, benchmark).where(
            "NOT contaminated"
        ),
    )
    filtered_df = docs
    for apply_filter in filters:
        input_count, filtered_df = filtered_df.count(), materialise(
            filtered_df.join(apply_filter(filtered_df), "doc_id", "left_semi")
        )
        assert 0.7 * input_count < filtered_df.count() < input_count
    copies_by_id = dict(
        mixing.plan_mix(filtered_df, mixing.assign_round_robin_weights(filtered_df))
        .select("doc_id", "n_copies")
        .collect()
    )

    result = corpus_pipeline.run(spark, small_corpus)
    assert result.columns == [*docs.columns, "shard"]
    assert Counter(result.drop("shard").collect()) == Counter(
        {row: copies_by_id[row.doc_id] for row in filtered_df.collect()}
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, small_corpus, name, stage):
    texts = make_edge_case_texts()
    docs = create_documents_df(
        spark,
        texts,
        [None, *range(1, len(texts))],
        [("a", None)[i % 2] for i in range(len(texts))],
    )
    docs = materialise(with_conflicting_columns(docs.union(docs)))
    result = stage(spark, docs, small_corpus).drop("shard")
    assert result.dtypes == docs.dtypes
    assert set() < set(result.collect()) <= set(docs.collect())
    assert stage(spark, materialise(docs.limit(0)), small_corpus).collect() == []
