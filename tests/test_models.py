"""Tests for scoring, attribution and fitting against brute-force references on small synthetic models and data."""

import itertools
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from tests.helpers import frame, rows, create_df
from wearcast.errors import ModelError, TrainingDataError
from wearcast.models import boosting
from wearcast.models.boosting import BoostingTrainer, TreeSettings
from wearcast.models.categories import CategoryEncoding, RarityThresholds
from wearcast.models.ensemble import NODE_COLUMNS, Ensemble
from wearcast.models.examples import Examples
from wearcast.models.linear import fit_logistic
from wearcast.models.refresh import refresh_leaves
from wearcast.sources.store import Store

FEATURES = ("a", "b", "c", "d")
NODES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in NODE_COLUMNS.items())


def make_random_trees(n_trees: int, max_depth: int) -> pd.DataFrame:
    """Generate unbalanced trees on three features, often repeated along a path. The first tree is a single leaf."""
    rng, nodes = np.random.default_rng(11), []

    def build_subtree(tree_no: int, node_id: str, depth: int, cover: float) -> None:
        if tree_no == 0 or depth == max_depth or rng.random() < 0.15:
            nodes.append(
                (
                    node_id,
                    tree_no,
                    depth,
                    True,
                    "",
                    0.0,
                    False,
                    "",
                    "",
                    rng.normal(),
                    cover,
                )
            )
            return
        split = (rng.choice(FEATURES[:3]), float(rng.integers(4)), rng.random() < 0.5)
        nodes.append(
            (
                node_id,
                tree_no,
                depth,
                False,
                *split,
                f"{node_id}l",
                f"{node_id}r",
                0.0,
                cover,
            )
        )
        left_fraction = rng.uniform(0.05, 0.95)
        build_subtree(tree_no, f"{node_id}l", depth + 1, cover * left_fraction)
        build_subtree(tree_no, f"{node_id}r", depth + 1, cover * (1 - left_fraction))

    for tree_no in range(n_trees):
        build_subtree(tree_no, str(tree_no), 0, 100.0)
    return pd.DataFrame(nodes, columns=list(NODE_COLUMNS)).sample(
        frac=1, random_state=0
    )


def build_ensemble(spark, nodes: pd.DataFrame) -> Ensemble:
    return Ensemble.from_table(
        create_df(spark, NODES_SCHEMA, nodes.itertuples(index=False)), FEATURES
    )


def compute_leaf_probabilities(
    nodes: dict, node_id: str, readout, known_features
) -> dict[str, float]:
    """Return the probability of reaching each leaf under ``node_id``, weighting splits on unknown features by cover."""
    node = nodes[node_id]
    if node.is_leaf:
        return {node_id: 1.0}
    if node.feature in known_features:
        value = getattr(readout, node.feature)
        goes_left = node.missing_left if math.isnan(value) else value <= node.threshold
        return compute_leaf_probabilities(
            nodes, node.left_id if goes_left else node.right_id, readout, known_features
        )
    return {
        leaf: probability * nodes[child].cover / node.cover
        for child in (node.left_id, node.right_id)
        for leaf, probability in compute_leaf_probabilities(
            nodes, child, readout, known_features
        ).items()
    }


@pytest.fixture(scope="module")
def readouts(spark):
    """Readouts with values on and between thresholds, nulls and NaNs. Column order differs from the model's."""
    rng = np.random.default_rng(2)
    values = [None, math.nan, 0.0, 1.0, 1.5, 2.0, 3.0, 9.0]
    records = [
        (i, int(i % 4 == 0), *(values[j] for j in rng.integers(8, size=4)))
        for i in range(60)
    ]
    return create_df(
        spark,
        "readout_id int, label int, d double, c double, b double, a double",
        records,
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Training examples whose label depends on ``a`` and whether ``b`` is null or 0; ``c`` is noise, ``d`` constant."""
    features = spark.range(3000, numPartitions=2).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "pmod(hash(id, 1), 100) AS a",
        "if(pmod(hash(id, 2), 10) = 0, NULL, 0D) AS b",
        "pmod(hash(id, 3), 100) AS c",
        "1D AS d",
        "int(a > 90 OR b IS NULL OR pmod(hash(id, 4), 20) = 0) AS label",
    )
    return Examples.of(features, FEATURES)


def test_ensemble_validates_inputs_and_nodes_by_name(spark, readouts):
    trees = make_random_trees(n_trees=3, max_depth=3)
    with pytest.raises(ModelError, match="lacks the model inputs: b"):
        build_ensemble(spark, trees).score(readouts.drop("b"))
    with pytest.raises(ModelError, match="unknown inputs: z"):
        build_ensemble(spark, trees.replace({"feature": {"a": "z"}}))
    with pytest.raises(ModelError, match="lacks the nodes: 1l"):
        build_ensemble(spark, trees[trees.node_id != "1l"])


def test_refresh_leaves_matches_reference_implementation(spark, readouts):
    trees = make_random_trees(n_trees=18, max_depth=3)
    refreshed, n_readouts = refresh_leaves(
        build_ensemble(spark, trees), readouts, rate=0.3
    )
    actual = refreshed.nodes.assign(n=n_readouts).set_index("node_id")

    nodes = {node.node_id: node for node in trees.itertuples()}
    train = frame(readouts)
    weight = np.where(train.label == 1, 3.0, 1.0)
    margin = pd.Series(0.0, train.index)
    for tree_no in range(18):
        leaf = pd.Series(
            [
                min(compute_leaf_probabilities(nodes, str(tree_no), readout, FEATURES))
                for readout in train.itertuples()
            ]
        )
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = (
            (weight * term).groupby(leaf).sum()
            for term in (train.label - p, p * (1 - p))
        )
        leaf_values = 0.3 * gradient / (hessian + 1)
        margin += leaf.map(leaf_values)
        tree = actual[actual.tree_no == tree_no]
        np.testing.assert_allclose(
            tree.leaf_value, leaf_values.reindex(tree.index, fill_value=0), atol=1e-12
        )
        np.testing.assert_array_equal(
            tree.n, leaf.value_counts().reindex(tree.index, fill_value=0)
        )


def test_ensemble_scores_match_mllib_after_save_and_load(spark, examples, tmp_path):
    model = boosting.fit(
        examples,
        settings=TreeSettings(3, 0.3, colsample_bytree=1.0),
        n_trees=3,
        max_bins=32,
    )
    model.save(Store(spark, tmp_path))
    scored = frame(Ensemble.load(Store(spark, tmp_path)).score(examples.features()))

    vectors = examples.vectors(FEATURES).withColumn(
        "weight", boosting.balancing_weight(*examples.class_counts)
    )
    estimator = GBTClassifier(
        weightCol="weight", maxIter=3, maxDepth=3, stepSize=0.3, minInstancesPerNode=4
    )
    expected = frame(
        estimator.fit(vectors)
        .transform(vectors)
        .select(vector_to_array("probability")[1].alias("risk"))
    )
    np.testing.assert_allclose(scored.risk, expected.risk, atol=1e-12)
    assert (
        scored.risk[scored.b.isna()].min()
        > 0.8
        > scored.risk[(scored.b == 0) & (scored.a < 80)].max()
    )


def test_increasing_n_trees_preserves_earlier_trees(examples):
    settings = TreeSettings(max_depth=2, subsample=0.7)
    small_model, large_model = (
        boosting.fit(examples, settings=settings, n_trees=n) for n in (2, 4)
    )
    pd.testing.assert_frame_equal(small_model.nodes, large_model.first_trees(2).nodes)


def test_fold_filter_uses_partition_pruning(examples, capsys):
    examples.where("fold = 0").features().explain("formatted")
    assert re.search(r"PartitionFilters: .*fold#\d+ = 0", capsys.readouterr().out)


def test_training_requires_both_classes(examples):
    with pytest.raises(TrainingDataError, match="both classes"):
        boosting.fit(examples.where("label = 0"))


def test_fit_logistic_converges_to_zero_gradient(examples):
    train = examples.features().fillna(-1.0)
    *coefficients, intercept = fit_logistic(train, FEATURES).values()
    data = frame(train)
    x = (
        (
            (data[list(FEATURES)] - data[list(FEATURES)].mean())
            / data[list(FEATURES)].std()
        )
        .fillna(0)
        .to_numpy()
    )
    weight = np.where(data.label == 1, (data.label == 0).sum() / data.label.sum(), 1)
    error = (
        weight
        / weight.sum()
        * (1 / (1 + np.exp(-x @ coefficients - intercept)) - data.label)
    )
    assert [*(error @ x + 0.01 * np.array(coefficients)), error.sum()] == pytest.approx(
        [0] * 5, abs=5e-7
    )


def test_category_encoding_matches_exact_values_after_save_and_load(spark, tmp_path):
    train_values = ["it's", "it's", "it's", "", "", "IT'S", None, None, None, None]
    CategoryEncoding.learn(
        create_df(spark, "cab string", zip(train_values)), ["cab"]
    ).save(Store(spark, tmp_path))
    encoding = CategoryEncoding.load(Store(spark, tmp_path))
    vehicles = create_df(
        spark,
        "id int, cab string",
        enumerate(["it's", "", "IT'S", " it's", "unseen", None]),
    )
    assert encoding.categories == {"cab": ["it's", ""]}
    assert encoding.inputs == ["cab_is_null", "cab_is_rare", "cab_is_1", "cab_is_2"]
    one_hot = [row[1:] for row in rows(encoding.expand(encoding.codes(vehicles)))]
    assert one_hot == [(0, 0, 1, 0), (0, 0, 0, 1), *[(0, 1, 0, 0)] * 3, (1, 0, 0, 0)]


def test_encodes_all_categories_meeting_rarity_thresholds(spark):
    vehicles = spark.range(1000).selectExpr("string(if(id < 400, -1, id % 300)) AS cab")
    thresholds = (
        RarityThresholds(),
        RarityThresholds(min_vehicles=3),
        RarityThresholds(min_share=0.01),
    )
    counts = [
        len(CategoryEncoding.learn(vehicles, ["cab"], threshold).categories["cab"])
        for threshold in thresholds
    ]
    assert counts == [301, 1, 1]
