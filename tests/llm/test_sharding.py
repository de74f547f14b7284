"""Test shard assignment against a recursive bucket-splitting reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame
from tests.llm.corpus import (
    make_edge_case_texts,
    create_documents_df,
    read_input_texts,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import queries
from wearcast.llm.sharding import assign_shards, write_shards


def split_recursively(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(n_bytes for _, _, n_bytes in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
    zero_rows, one_rows = (
        [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    )
    return split_recursively(zero_rows, max_bytes, f"{prefix}0") | split_recursively(
        one_rows, max_bytes, f"{prefix}1"
    )


def collect_shard_assignments(docs_df, max_bytes: int) -> dict[int, str]:
    return dict(assign_shards(docs_df, max_bytes).select("doc_id", "shard").collect())


@pytest.mark.parametrize("max_bytes", [700, 20_000])
def test_only_oversized_buckets_are_split(spark, either_plan, max_bytes):
    docs_df = create_documents_df(
        spark, make_edge_case_texts() + [generate_text(5, i) for i in range(400)]
    )
    hashed_rows = docs_df.select("doc_id", F.xxhash64("doc_id"), "text").collect()
    rows = [
        (doc_id, f"{id_hash % 2**64:064b}", len((text or "").encode()))
        for doc_id, id_hash, text in hashed_rows
    ]
    assert collect_shard_assignments(docs_df, max_bytes) == split_recursively(
        rows, max_bytes
    )


def test_adding_documents_only_subdivides_existing_shards(spark):
    docs_df = create_documents_df(spark, [generate_text(20, i) for i in range(600)])
    before = collect_shard_assignments(docs_df.where("doc_id < 400"), 5000)
    after = collect_shard_assignments(docs_df, 5000)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 400


def test_hot_keys_are_split_into_shards_within_size_limit(spark, slice_rows):
    slice_rows(20)
    ids = [(7, None, i)[i % 3] for i in range(300)]
    sharded_pdf = frame(
        assign_shards(create_documents_df(spark, ["x" * 100] * 300, ids), 1000)
    )
    assert len(sharded_pdf) == 300 and sharded_pdf.groupby("shard").size().max() == 10
    assert (
        sharded_pdf.shard[sharded_pdf.doc_id == 7].nunique()
        == sharded_pdf.shard[sharded_pdf.doc_id.isna()].nunique()
        == 10
    )


def test_write_shards_preserves_rows_and_writes_one_file_per_shard(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_texts())
    )
    written_df = write_shards(
        docs_df.withColumn("shard", F.lit(1)), str(tmp_path / "out"), 9000
    )
    assert written_df.dtypes == [*docs_df.dtypes, ("shard", "string")]
    assert collect_sorted(written_df.drop("shard")) == collect_sorted(docs_df)
    file_counts = Counter(
        path.parent.name for path in (tmp_path / "out").rglob("*.parquet")
    )
    assert file_counts == {
        f"shard={shard}": 1
        for shard in collect_shard_assignments(docs_df, 9000).values()
    }


def test_duplicate_rows_are_rarely_adjacent_within_shard(spark, tmp_path):
    docs_df = create_documents_df(
        spark, ["text"] * 600, ids=[i // 3 for i in range(600)]
    )
    ids = frame(write_shards(docs_df, str(tmp_path / "out"))).doc_id
    assert len(ids) == 600 and (ids.diff() == 0).sum() < 10


def test_hash_shards_query_reports_document_and_shard_sizes(spark, small_corpus):
    sharded_pdf = frame(queries.hash_shards(spark, small_corpus))
    expected_sizes = {
        doc_id: len(text.encode())
        for doc_id, text in read_input_texts(small_corpus).items()
    }
    assert sorted(zip(sharded_pdf.doc_id, sharded_pdf.n_bytes)) == sorted(
        expected_sizes.items()
    )
    assert (
        sharded_pdf.groupby("shard").n_bytes.transform("sum") == sharded_pdf.shard_bytes
    ).all()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path / "out")).collect()
        == []
    )
