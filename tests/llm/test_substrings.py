"""Test substring deduplication against a brute-force index of all word windows."""

import hashlib

import numpy as np
import pytest

from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)
from wearcast.llm import arrays, queries, substrings
from wearcast.llm.substrings import remove_repeated_windows


def brute_force_dedup(texts: dict, window: int) -> dict:
    first_doc_by_window, result = {}, {}
    for doc_id in sorted(texts):
        tokens, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(tokens[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        deduplicated_text = " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        )
        result[doc_id] = (
            len(tokens),
            len(removed_positions),
            list(zip(starts, ends)),
            deduplicated_text,
        )
    return result


@pytest.mark.parametrize("window", [2, 50])
def test_edge_case_texts_match_brute_force(spark, either_plan, window):
    texts = make_edge_case_texts()
    ids = [(i * 7 % len(texts) - 20) * 2**40 + i for i in range(len(texts))]
    deduplicated_df = remove_repeated_windows(
        with_conflicting_columns(create_documents_df(spark, texts, ids)), window
    )
    assert collect_by_id(
        deduplicated_df, "n_words", "n_removed", "spans", "text"
    ) == brute_force_dedup(dict(zip(ids, texts)), window)


def test_hash_collision_does_not_remove_distinct_windows(
    spark, either_plan, monkeypatch
):
    # Synthetic collision, found by searching for words whose rolling hash equals that of the first text.
    texts = [
        "x " * 16,
        "w8 w9974 w15838 w5722 w52 w9511 w14742 w4150 w8585 w2295 w9037 w3003 w6171 w2058 w11931 w3558",
    ]
    rolling_hash = arrays.RollingHash(
        arrays.WordBatch([text.encode() for text in texts]).hashes
    )
    assert len(set(rolling_hash.of(np.array([0, 16]), 16))) == 1
    monkeypatch.setattr(substrings, "_WINDOWS_PER_BUCKET", 2)
    deduplicated_df = remove_repeated_windows(create_documents_df(spark, texts * 2), 16)
    assert collect_by_id(deduplicated_df, "n_removed") == {
        0: (0,),
        1: (0,),
        2: (16,),
        3: (16,),
    }


def test_substring_dedup_query_matches_brute_force(spark, small_corpus):
    expected = {
        doc_id: (
            n_words,
            n_removed,
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, _, deduplicated_text) in brute_force_dedup(
            read_input_texts(small_corpus), 50
        ).items()
    }
    assert (
        collect_by_id(
            queries.substring_dedup(spark, small_corpus),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_duplicate_and_null_ids(spark):
    docs_df = create_documents_df(
        spark,
        ["a b c", "a b c", "a b d", "a b d", "a b x y", "x y"],
        ids=[1, 1, 2, 2, None, 3],
    )
    actual = collect_sorted(
        remove_repeated_windows(docs_df, 2).select("doc_id", "text")
    )
    assert actual == [
        (1, "a b c"),
        (1, "a b c"),
        (2, "d"),
        (2, "d"),
        (3, "x y"),
        (None, "a b x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
