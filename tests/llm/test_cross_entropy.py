"""Test cross-entropy scores against a pure Python reference implementation and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import frame, load, create_df
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import queries
from wearcast.llm.cross_entropy import cross_entropy_difference

END_TOKEN = object()


def create_ids_df(spark, doc_ids):
    return create_df(spark, "doc_id bigint", zip(doc_ids))


def brute_force_scores(texts: dict, target_ids: set, prior: float = 1000.0) -> dict:
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), END_TOKEN]
        for doc_id, text in texts.items()
    }
    target_counts = Counter(
        token for doc_id in target_ids & set(texts) for token in tokens[doc_id]
    )
    vocabulary = {token for token, n in target_counts.items() if n >= 2}
    unigrams = {
        doc_id: [token if token in vocabulary else None for token in tokens[doc_id]]
        for doc_id in texts
    }
    bigrams = {
        doc_id: list(zip([sequence[-1], *sequence], sequence))
        for doc_id, sequence in unigrams.items()
    }

    result = {doc_id: [len(tokens[doc_id])] for doc_id in texts}
    for train_ids in (target_ids & set(texts), set(texts)):
        unigram_counts = Counter(
            unigram for doc_id in train_ids for unigram in unigrams[doc_id]
        )
        bigram_counts = Counter(
            bigram for doc_id in train_ids for bigram in bigrams[doc_id]
        )
        n_tokens = target_counts.total()
        scale = n_tokens / max(1, unigram_counts.total())
        for doc_id in texts:
            doc_unigrams, doc_bigrams = (
                Counter(ngrams[doc_id] if doc_id in train_ids else ())
                for ngrams in (unigrams, bigrams)
            )
            bits = 0.0
            for prev_word, word in bigrams[doc_id]:
                unigram_prob = (scale * unigram_counts[word] + 1) / (
                    n_tokens + len(vocabulary) + 1
                )
                smoothed_count = (
                    scale
                    * (bigram_counts[prev_word, word] - doc_bigrams[prev_word, word])
                    + prior * unigram_prob
                )
                bits -= math.log2(
                    smoothed_count
                    / (
                        scale * (unigram_counts[prev_word] - doc_unigrams[prev_word])
                        + prior
                    )
                )
            result[doc_id].append(
                bits / len(bigrams[doc_id]) if len(bigrams[doc_id]) > 1 else None
            )
    return result


def assert_scores_match(scores, expected: dict) -> None:
    actual = collect_by_id(scores, "n_tokens", "target_loss", "background_loss")
    assert actual == {
        doc_id: pytest.approx(tuple(metrics), abs=1e-5)
        for doc_id, metrics in expected.items()
    }


def test_matches_brute_force_on_edge_cases(spark, either_plan):
    texts = make_edge_case_texts()
    target_ids = {0, 7, 9, 13, 14, 26, 999}
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    scores = cross_entropy_difference(
        docs, create_ids_df(spark, [*target_ids, 7, None]), min_share=0.001, prior=3.0
    )
    assert_scores_match(
        scores, brute_force_scores(dict(enumerate(texts)), target_ids, 3.0)
    )


def test_distinguishes_rare_word_from_unknown_word_in_large_target(spark):
    # Synthetic texts: "gasket" occurs only twice in a target corpus of over two million tokens.
    texts = [
        "the gasket",
        "the xqzzy",
        "the gasket and the gasket",
        *["the road " * 70_000] * 15,
    ]
    scores = collect_by_id(
        cross_entropy_difference(
            create_documents_df(spark, texts), create_ids_df(spark, range(2, 18))
        ),
        "target_loss",
    )
    assert scores[0] != scores[1]


@pytest.mark.parametrize("min_share", [0.001, 1.0])
def test_scores_do_not_depend_on_which_words_are_broadcast(spark, min_share):
    texts = [*make_edge_case_texts(), *["a common pair"] * 25]
    docs = create_documents_df(spark, texts, ids=[i % 50 for i in range(len(texts))])
    target_df = create_ids_df(spark, range(0, 50, 2))
    scores = cross_entropy_difference(
        docs, target_df, min_share=min_share, sample_fraction=1.0
    )
    assert collect_sorted(scores) == collect_sorted(
        cross_entropy_difference(docs, target_df)
    )


def test_matches_brute_force_on_corpus_regardless_of_broadcast_bigrams(
    spark, small_corpus
):
    labels = load(small_corpus, "labels").to_pandas()
    target_ids = set(labels.doc_id[(labels.quality == 1) & (labels.toxic != 1)])
    scores = queries.cross_entropy_scores(spark, small_corpus)
    assert_scores_match(
        scores, brute_force_scores(read_input_texts(small_corpus), target_ids)
    )
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    assert collect_sorted(
        cross_entropy_difference(
            docs, create_ids_df(spark, target_ids), sample_fraction=1.0
        )
    ) == collect_sorted(scores)


def test_held_out_good_documents_score_lower_than_bad_ones(spark, large_corpus):
    labels = load(large_corpus, "labels").to_pandas().sample(frac=1, random_state=0)
    train, held_out = labels[:2500], labels[2500:]
    docs = spark.read.parquet(f"{large_corpus}/documents.parquet")
    scores = frame(
        cross_entropy_difference(
            docs, create_ids_df(spark, train.doc_id[train.quality == 1])
        )
    ).merge(held_out)
    good_scores, bad_scores = (
        scores.score[scores.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert np.mean(good_scores[:, None] < bad_scores) > 0.75


def test_handles_duplicate_and_null_ids_with_empty_target(spark):
    docs = create_documents_df(
        spark, ["a b", "a b", "c", "d", None], ids=[1, 1, 2, None, 3]
    )
    scores = cross_entropy_difference(docs, create_ids_df(spark, [])).select(
        "doc_id", "n_tokens", "score"
    )
    assert collect_sorted(scores) == [(1, 6, 0.0), (2, 2, 0.0), (3, 1, None)]


def test_handles_empty_input(spark):
    assert (
        cross_entropy_difference(
            create_documents_df(spark, []), create_ids_df(spark, [1])
        ).collect()
        == []
    )
