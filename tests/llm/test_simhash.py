"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from tests.helpers import create_df
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import queries
from wearcast.llm.simhash import (
    find_near_duplicate_edges,
    deduplicate_by_simhash,
    find_near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(tokens[start : start + 4])
            for start in range(max(1, len(tokens) - 3))
        ]
        if tokens
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(column)] for column in bit_columns),
        2,
    )


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_groups(texts: dict) -> dict:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    return {
        doc_id: (fingerprints[doc_id], root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    }


def test_edge_case_texts_match_brute_force(spark, either_plan):
    texts = make_edge_case_texts()
    groups = collect_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, texts))
        ),
        "fingerprint",
        "component_id",
    )
    assert {
        doc_id: (fingerprint % 2**64, root)
        for doc_id, (fingerprint, root) in groups.items()
    } == brute_force_groups(dict(enumerate(texts)))


def test_simhash_groups_query_matches_brute_force(spark, small_corpus):
    expected = {
        doc_id: (f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in brute_force_groups(
            read_input_texts(small_corpus)
        ).items()
    }
    assert (
        collect_by_id(
            queries.simhash_groups(spark, small_corpus), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd", "tile"),
    [(4, 10**6, 1), (4, 1, 10**6), (4, 8, 40), (1, 4, 9)],
)
def test_edges_preserve_connected_components_in_dense_cluster_and_chain(
    spark, max_distance, crowd, tile
):
    rng = random.Random(3)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(200):
        chain.append(flip_random_bits(chain[-1], max_distance + (step % 10 == 0)))
    fingerprints = {
        bits - 2**63
        for bits in (
            *chain,
            *(flip_random_bits(centre, rng.randint(1, 5)) for _ in range(300)),
        )
    }
    edges = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
        crowd,
        tile,
    ).collect()
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = generate_text(3000, 1)
    second_text = generate_text(100, 2)
    third_text = generate_text(100, 3)
    texts = [
        long_text,
        long_text + " more",
        long_text,
        second_text,
        second_text,
        third_text,
        third_text,
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[5, 4, None, 7, 7, None, None, 9, 8])
    )
    deduplicated_df = deduplicate_by_simhash(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (4, long_text + " more"),
        (7, second_text),
        (8, ""),
        (None, third_text),
    ]
    groups = collect_sorted(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    )
    assert groups == [
        (4, 4),
        (5, 4),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
        (None, 4),
        (None, None),
        (None, None),
    ]


def test_texts_are_shuffled_once(spark, small_corpus, capsys):
    deduplicate_by_simhash(
        spark.read.parquet(f"{small_corpus}/documents.parquet")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
