"""Train class-weighted gradient-boosted trees.

Uses the same algorithm as MLlib's ``GBTClassifier``, but bins the rows once into compact blocks and supports
incremental training.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession

from wearcast.errors import TrainingDataError
from wearcast.models.binning import bin_edges, write_blocks
from wearcast.models.ensemble import NODE_COLUMNS, Ensemble
from wearcast.models.examples import Examples
from wearcast.models.growing import Draw, Grower, Tree
from wearcast.operators.splits import class_weight
from wearcast.sources import folders
from wearcast.sources.shared import get_shared_folder

SEED = 42
N_TREES = 100
MAX_BINS = 256

# With logistic loss each row's Hessian is at most 1/4, so one unit of child weight requires at least four rows.
_ROWS_PER_CHILD_WEIGHT = 4


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for growing each tree.

    ``subsample`` is the fraction of rows and ``colsample_bytree`` the fraction of features available to a tree.
    Both are resampled for every tree. ``min_child_weight`` keeps leaves from getting too small.
    The first tree has no shrinkage and so carries the most weight. It samples features per node, so none is excluded.
    """

    max_depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 0.5
    min_child_weight: int = 1

    def __post_init__(self):
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        if (
            self.max_depth < 0
            or self.min_child_weight <= 0
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(f"a setting is out of range: {self}")


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training data stored as ``blocks``, with the bin ``edges`` of each feature in ``inputs``."""

    spark: SparkSession
    inputs: tuple[str, ...]
    max_bins: int
    edges: Sequence[np.ndarray]
    blocks: Sequence[str]
    positive_weight: float


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains a model with a fixed number of trees. ``max_bins`` is the maximum number of bins per feature."""

    n_trees: int = N_TREES
    max_bins: int = MAX_BINS
    settings: TreeSettings = TreeSettings()

    def fit(
        self, train: Examples | BinnedDataset, inputs: Sequence[str] | None = None
    ) -> Ensemble:
        return fit(train, inputs, self.settings, self.n_trees, self.max_bins)


def fit(
    train: Examples | BinnedDataset,
    inputs: Sequence[str] | None = None,
    settings: TreeSettings = TreeSettings(),
    n_trees: int = N_TREES,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> Ensemble:
    """Fit trees to predict ``label`` from ``inputs`` (all features by default), using balanced class weights."""
    with fitting(train, inputs, settings, max_bins, seed) as grow_ensemble:
        return grow_ensemble(n_trees)


@contextmanager
def fitting(
    train: Examples | BinnedDataset,
    inputs: Sequence[str] | None = None,
    settings: TreeSettings = TreeSettings(),
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> Iterator[Callable[[int], Ensemble]]:
    """Yield a warm-start ``fit`` function that returns a model with the given number of trees, reusing earlier ones."""
    inputs = train.inputs if inputs is None else inputs
    rng = np.random.default_rng(seed)
    min_rows = _ROWS_PER_CHILD_WEIGHT * settings.min_child_weight

    def grow_ensemble(
        dataset: BinnedDataset,
        feature_indices: np.ndarray,
        grower: Grower,
        n_trees: int,
    ) -> Ensemble:
        while len(grower.trees) < n_trees:
            sample = Draw.of(
                rng, len(inputs), settings.colsample_bytree, settings.subsample
            )
            sample = replace(sample, inputs=feature_indices[sample.inputs])
            if not grower.trees:
                sample = replace(
                    sample, inputs=feature_indices, node_share=settings.colsample_bytree
                )
            grower.add_tree(
                sample, settings.max_depth, min_rows, settings.learning_rate
            )
        return replace(
            _to_ensemble(grower.trees[:n_trees], dataset.inputs, dataset.edges),
            inputs=tuple(inputs),
        )

    with (
        nullcontext(train)
        if isinstance(train, BinnedDataset)
        else binned(train, inputs, max_bins)
    ) as dataset:
        if dataset.max_bins != max_bins:
            raise ValueError(
                f"the rows are binned for {dataset.max_bins} bins, not for {max_bins}"
            )
        feature_indices = [dataset.inputs.index(name) for name in inputs]
        spark = dataset.spark
        n_bins = {index: 1 + len(dataset.edges[index]) for index in feature_indices}
        with closing(
            Grower(
                spark,
                dataset.blocks,
                n_bins,
                dataset.positive_weight,
                get_shared_folder(spark),
            )
        ) as grower:
            yield partial(grow_ensemble, dataset, np.array(feature_indices), grower)


@contextmanager
def binned(
    train: Examples,
    inputs: Sequence[str] | None = None,
    max_bins: int = MAX_BINS,
    core_share: float = 1.0,
) -> Iterator[BinnedDataset]:
    """Bin ``train`` once for all fits in the ``with`` block. Each may use any subset of ``inputs`` (default: all).

    Every task adds a fixed overhead at each level of each tree. Concurrent fits should therefore each request only
    a fraction of the cluster's cores through ``core_share``, which gives them fewer, larger tasks.
    """
    if max_bins < 2:
        raise ValueError("trees need at least two bins")
    inputs = train.inputs if inputs is None else tuple(inputs)
    n_negative, n_positive = _require_both_classes(*train.class_counts)
    if not train.rows.where("label IS NULL OR label NOT IN (0, 1)").isEmpty():
        raise TrainingDataError("training labels must be 0 or 1")
    spark = train.rows.sparkSession
    positive_weight = n_negative / n_positive
    edges = bin_edges(train, inputs, max_bins, positive_weight)
    with folders.scratch(spark, get_shared_folder(spark)) as folder:
        blocks = write_blocks(train, inputs, edges, folder, core_share)
        yield BinnedDataset(spark, inputs, max_bins, edges, blocks, positive_weight)


def balancing_weight(n_negative: int, n_positive: int) -> Column:
    """Return the ``class_weight`` column for a training set, raising an error if either class is missing."""
    return class_weight(*_require_both_classes(n_negative, n_positive))


def _require_both_classes(n_negative: int, n_positive: int) -> tuple[int, int]:
    if not (n_negative and n_positive):
        raise TrainingDataError(
            f"training needs both classes, got {n_negative} healthy and {n_positive} repaired rows"
        )
    return n_negative, n_positive


def _to_ensemble(
    trees: Sequence[Tree], inputs: Sequence[str], edges: Sequence[np.ndarray]
) -> Ensemble:
    """Convert trees to an ``Ensemble``, mapping feature indices to names and bin indices to thresholds."""
    nodes = []
    for tree_no, tree in enumerate(trees):
        for node_no, node in enumerate(tree):
            if node.left is None:
                node_fields = (True, "", 0.0, False, "", "", node.value)
            else:
                children = (f"{tree_no}-{node.left}", f"{tree_no}-{node.left + 1}")
                node_fields = (
                    False,
                    inputs[node.input_no],
                    edges[node.input_no][node.last_bin],
                    True,
                    *children,
                    0.0,
                )
            nodes.append(
                (f"{tree_no}-{node_no}", tree_no, node.depth, *node_fields, node.cover)
            )
    nodes_pdf = pd.DataFrame(nodes, columns=list(NODE_COLUMNS)).astype(
        {"tree_no": "int32", "node_depth": "int32"}
    )
    return Ensemble(tuple(inputs), nodes_pdf)
