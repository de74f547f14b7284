"""Refit a model's leaf values while keeping its tree structure fixed."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.models.ensemble import Ensemble
from wearcast.operators.splits import class_counts, class_weight
from wearcast.sources.shared import materialised

# Materialise the margins after this many trees to bound the work per row and truncate the lineage.
_TREES_PER_WRITE = 30


def refresh_leaves(
    model: Ensemble, train_df: DataFrame, rate: float = 0.1, l2_penalty: float = 1.0
) -> tuple[Ensemble, np.ndarray]:
    """Refit every leaf, tree by tree, with one damped Newton step on the class-weighted log-loss of ``train_df``.

    Returns the new model and, per row of its ``nodes``, the number of readouts assigned to that leaf. Leaf indices are
    computed once and stored in one narrow column per tree. Trees are updated sequentially with one aggregation each,
    which reads only the leaf columns since the last materialised margin and returns one row per leaf.
    """
    tree_offsets = np.searchsorted(model.nodes.tree_no, np.arange(model.n_trees + 1))
    leaf_exprs = (
        f"get(leaves, {tree}) - {tree_offsets[tree]} AS leaf{tree}"
        for tree in range(model.n_trees)
    )
    leaves_df = materialised(
        train_df.select("label", model.leaves(train_df).alias("leaves")).selectExpr(
            "label", *leaf_exprs
        )
    )
    weighted_df = leaves_df.withColumn("weight", class_weight(*class_counts(leaves_df)))
    margin_expr = "0D"
    leaf_values = np.zeros(len(model.nodes))
    n_readouts = np.zeros(len(model.nodes), dtype=np.int64)
    aggregations = [
        F.expr("count(*)"),
        F.expr("sum(weight * (label - p))"),
        F.expr("sum(weight * p * (1 - p))"),
    ]

    for tree in range(model.n_trees):
        if tree and tree % _TREES_PER_WRITE == 0:
            remaining_leaf_cols = (f"leaf{i}" for i in range(tree, model.n_trees))
            weighted_df = materialised(
                weighted_df.selectExpr(
                    "label", "weight", f"{margin_expr} AS margin", *remaining_leaf_cols
                )
            )
            margin_expr = "margin"
        scored_df = weighted_df.selectExpr(
            f"leaf{tree} AS leaf",
            "label",
            "weight",
            f"1D / (1D + exp(-({margin_expr}))) AS p",
        )
        for leaf, count, neg_gradient, hessian in (
            scored_df.groupBy("leaf").agg(*aggregations).collect()
        ):
            leaf_values[tree_offsets[tree] + leaf] = (
                rate * neg_gradient / (hessian + l2_penalty)
            )
            n_readouts[tree_offsets[tree] + leaf] = count
        new_values = leaf_values[tree_offsets[tree] : tree_offsets[tree + 1]].tolist()
        margin_expr += f" + get(from_json('{new_values}', 'array<double>'), leaf{tree})"
    return model.with_leaf_values(leaf_values), n_readouts
