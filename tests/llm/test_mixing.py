"""Test source mixing against reference implementations: iterative budget redistribution and a sort by odds ratio."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, create_df
from tests.llm.corpus import (
    make_edge_case_texts,
    create_documents_df,
    read_input_texts,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)
from wearcast.llm import mixing, queries
from wearcast.llm.frames import materialise
from wearcast.llm.mixing import MixSettings, assign_round_robin_weights, mix, plan_mix


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def assert_plan_meets_targets(plan) -> None:
    rows = plan.collect()
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source or "")
    )
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.n_copies for row in source_rows) <= min(
            3, min(row.n_copies for row in source_rows) + 1
        )


@pytest.fixture(scope="module")
def uneven(spark):
    """Create a skewed corpus where one source dominates and the small ones successively hit the upsampling cap."""
    counts = {
        "hot": 900,
        "B": 4,
        "a": 60,
        "": 90,
        "é": 130,
        "￿": 20,
        "😀": 200,
        None: 110,
        "empty": 3,
    }
    sources = list(Counter(counts).elements())
    rng = random.Random(0)
    texts = [
        None if source == "empty" else "w " * int(rng.lognormvariate(3, 1))
        for source in sources
    ]
    return create_documents_df(spark, texts, sources=sources)


def test_plan_meets_targets_with_skewed_sources(spark, either_plan, slice_rows, uneven):
    slice_rows(2)
    assert_plan_meets_targets(plan_mix(uneven, assign_round_robin_weights(uneven)))


def test_plan_meets_targets_on_corpus(spark, small_corpus):
    plan = queries.source_mix(spark, small_corpus)
    assert_plan_meets_targets(plan)
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_input_texts(small_corpus).items()
    }
    assert dict(plan.select("doc_id", "size").collect()) == sizes


def test_samples_documents_with_lowest_odds_ratios(uneven):
    plan = frame(plan_mix(uneven, assign_round_robin_weights(uneven)))
    plan = plan.merge(
        frame(
            mixing._measure_documents(uneven, MixSettings()).select("doc_id", "random")
        )
    ).query("inclusion > 0")
    plan["ratio"] = (
        plan.random / (1 - plan.random) / (plan.inclusion / (1 - plan.inclusion))
    )
    for _, group in plan.sort_values("ratio").groupby("source", dropna=False):
        assert group.n_copies.is_monotonic_decreasing and group.n_copies.nunique() == 2
        assert group.inclusion.nunique() > 1 and group.inclusion.between(0, 1).all()
        assert (
            (group.n_copies.min() + group.inclusion) * group["size"]
        ).sum() == pytest.approx(group.target.max())


def test_draws_fixed_size_sample_with_unequal_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    settings = MixSettings(
        budget=0.4, size=F.lit(1), preference=lambda size: F.col("doc_id") % 2
    )
    plan = frame(plan_mix(docs, assign_round_robin_weights(docs), settings))
    assert plan.n_copies.sum() == 8000
    rates = plan.groupby("inclusion").n_copies.mean()
    np.testing.assert_allclose([rates.index, rates], [[0.28, 0.52]] * 2, atol=0.015)


def test_mix_matches_plan_regardless_of_partitioning(uneven):
    weights = assign_round_robin_weights(uneven)
    docs = with_conflicting_columns(uneven.repartition(7))
    mixed = mix(docs, weights)
    assert mixed.dtypes == docs.dtypes
    expected_counts = Counter(
        dict(plan_mix(uneven, weights).select("doc_id", "n_copies").collect())
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected_counts


def test_mix_does_not_shuffle_text_column(uneven, capsys):
    docs = materialise(uneven)
    mix(docs, assign_round_robin_weights(docs)).explain()
    physical_plan = capsys.readouterr().out
    assert "text#" in physical_plan and " Exchange " not in physical_plan


def test_ties_at_sample_cutoff_do_not_exceed_target(spark, either_plan, slice_rows):
    slice_rows(20)
    docs = create_documents_df(
        spark, ["w w"] * 200, [7] * 100 + [None] * 100, ["a"] * 100 + [None] * 100
    )
    weights = create_df(spark, "source string, weight double", [("a", 3), (None, 17)])
    assert Counter(row.source for row in mix(docs, weights).collect()) == {
        "a": 30,
        None: 170,
    }


def test_excludes_sources_without_positive_weight(spark):
    docs = create_documents_df(spark, ["w w"] * 5, sources=list("abcde"))
    weights = create_df(
        spark,
        "source string, weight double",
        [("a", 1), ("b", 0), ("c", None), ("d", float("nan"))],
    )
    assert collect_sorted(mix(docs, weights).select("source")) == [("a",)] * 3


def test_handles_edge_case_texts_with_duplicate_and_null_ids(spark):
    texts = make_edge_case_texts() * 2
    ids, sources = (
        [values[i % 3] for i in range(len(texts))]
        for values in ([1, None, 2], ["a", "b", None])
    )
    docs = create_documents_df(spark, texts, ids, sources)
    plan = plan_mix(docs, assign_round_robin_weights(docs))
    assert sorted(row.size for row in plan.collect()) == sorted(
        len(split_words(text)) for text in texts
    )
    assert_plan_meets_targets(plan)


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs)).collect() == []
