"""Gradient-boosted tree ensemble and the prediction columns it adds to a feature table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.errors import ModelError
from wearcast.functions.columns import array_of, quote
from wearcast.functions.risk import sigmoid
from wearcast.models.examples import MISSING, get_packed_input_names, unpack_inputs
from wearcast.models.forest import Forest
from wearcast.operators.batches import sum_over_batches
from wearcast.sources.store import Store
from wearcast.sources.tables import small_table

NODE_COLUMNS = {
    "node_id": "string",
    "tree_no": "int",
    "node_depth": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "missing_left": "boolean",
    "left_id": "string",
    "right_id": "string",
    "leaf_value": "double",
    "cover": "double",
}

# The model is copied to every task. The limit is twice the largest model tuning can produce (1,000 trees of depth 9).
MAX_NODES = 2**21


@dataclass(frozen=True)
class Ensemble:
    """Tree ensemble over named ``inputs``, stored as a ``nodes`` table with ``NODE_COLUMNS``, sorted by ``tree_no``.

    A readout goes left if its ``feature`` is at most ``threshold``, or is missing and ``missing_left`` is true. Its
    margin, in log-odds, is the sum of its leaf values. ``cover`` is the total training weight that reached a node.
    """

    inputs: tuple[str, ...]
    nodes: pd.DataFrame

    @classmethod
    def from_table(cls, nodes_df: DataFrame, inputs: Sequence[str]) -> "Ensemble":
        """Load and validate a node table. Every split feature must be one of ``inputs``."""
        nodes = (
            nodes_df.select(*NODE_COLUMNS).limit(MAX_NODES + 1).toArrow().to_pandas()
        )
        if not 0 < len(nodes) <= MAX_NODES:
            raise ModelError(f"a model must have between 1 and {MAX_NODES} nodes")
        splits = nodes[~nodes.is_leaf]
        if unknown_inputs := set(splits.feature) - set(inputs):
            raise ModelError(
                f"the model splits on unknown inputs: {', '.join(sorted(unknown_inputs))}"
            )
        if missing_node_ids := {*splits.left_id, *splits.right_id} - set(nodes.node_id):
            raise ModelError(
                f"the model lacks the nodes: {', '.join(sorted(missing_node_ids))}"
            )
        return cls(
            tuple(inputs),
            nodes.sort_values(["tree_no", "node_depth", "node_id"], ignore_index=True),
        )

    @classmethod
    def load(cls, store: Store) -> "Ensemble":
        inputs = store.read_json("model_inputs", "inputs array<string>").first().inputs
        return cls.from_table(store.read("model_nodes"), inputs)

    def save(self, store: Store) -> None:
        """Write the ``model_nodes`` and ``model_inputs`` tables in a single transaction."""
        with store.transaction() as staged:
            staged.write_json(
                "model_inputs",
                small_table(store.spark, [[list(self.inputs)]], "inputs array<string>"),
            )
            staged.write("model_nodes", self.to_table(store.spark))

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in NODE_COLUMNS.items()
        )
        return spark.createDataFrame(
            pa.Table.from_pandas(self.nodes, preserve_index=False), schema
        )

    @property
    def n_trees(self) -> int:
        return self.nodes.tree_no.nunique()

    @property
    def base_value(self) -> float:
        """The expected margin: the cover-weighted mean leaf value, summed over all trees."""
        leaves = self.nodes[self.nodes.is_leaf]
        return float(
            (
                leaves.leaf_value
                * leaves.cover
                / leaves.groupby("tree_no").cover.transform("sum")
            ).sum()
        )

    def first_trees(self, n: int) -> "Ensemble":
        return replace(self, nodes=self.nodes[self.nodes.tree_no < n])

    def with_leaf_values(self, values: np.ndarray) -> "Ensemble":
        """Return a copy with the same splits and new leaf values, given one value per row of ``nodes``."""
        return replace(self, nodes=self.nodes.assign(leaf_value=values))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``margin`` and ``risk``, the probability of a failure."""
        return features.withColumn("margin", self.margin(features)).withColumn(
            "risk", sigmoid(F.col("margin"))
        )

    def margin(self, features: DataFrame) -> Column:
        return self._per_readout(
            features, "double", lambda forest, x: pa.array(forest.margins(x))
        )

    def staged_losses(self, labelled_df: DataFrame) -> tuple[int, list[float]]:
        """Return the readout count and the total ``log_loss`` after each tree. Tasks emit only these aggregates."""
        used_inputs = self._used_inputs
        forest = self._bind(labelled_df, used_inputs)
        input_col, to_matrix = _prepare_batch_input(labelled_df, used_inputs)

        def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
            margins = np.zeros(len(batch))
            loss_signs = batch["against"].to_numpy()
            totals = [len(batch)]
            for leaf in forest.leaves(to_matrix(batch["readout"])):
                margins += forest.value[leaf]
                totals.append(
                    (
                        np.maximum(loss_signs * margins, 0)
                        + np.log1p(np.exp(-np.abs(margins)))
                    ).sum()
                )
            return np.array(totals)

        input_df = labelled_df.select(
            input_col.alias("readout"), F.expr("if(label = 1, -1D, 1D) AS against")
        )
        n_readouts, *losses = sum_over_batches(
            input_df, compute_batch_losses, (1 + len(forest.roots),)
        ).tolist()
        return int(n_readouts), losses

    def leaves(self, features: DataFrame) -> Column:
        """Return an array column of the leaf reached in each tree, as a row index into ``nodes``."""
        return self._per_readout(
            features,
            "array<int>",
            lambda forest, x: _matrix_to_lists(np.int32([*forest.leaves(x)])),
        )

    def attributions(self, features: DataFrame) -> Column:
        """Return an array column of exact Shapley values, one per input. Their sum plus ``base_value`` is the margin."""
        n_inputs = len(self.inputs)
        used_indices = [self.inputs.index(name) for name in self._used_inputs]

        def compute_attributions(forest: Forest, x: np.ndarray) -> pa.Array:
            shapley_values = np.zeros((n_inputs, x.shape[1]))
            shapley_values[used_indices] = forest.shapley(x)
            return _matrix_to_lists(shapley_values)

        return self._per_readout(features, "array<double>", compute_attributions)

    @property
    def _used_inputs(self) -> list[str]:
        return sorted(set(self.nodes.feature[~self.nodes.is_leaf]))

    def _per_readout(
        self,
        features: DataFrame,
        result_type: str,
        batch_fn: Callable[[Forest, np.ndarray], pa.Array],
    ) -> Column:
        """Apply ``batch_fn`` to Arrow batches. Inputs are bound by name, and only those used in a split are read."""
        used_inputs = self._used_inputs
        forest = self._bind(features, used_inputs)
        input_col, to_matrix = _prepare_batch_input(features, used_inputs)

        @F.arrow_udf(result_type)
        def apply_trees(readouts: pa.Array) -> pa.Array:
            return batch_fn(forest, to_matrix(readouts))

        return apply_trees(input_col)

    def _bind(self, features: DataFrame, input_names: Sequence[str]) -> Forest:
        """Build a ``Forest`` for batches that contain the ``input_names`` columns of ``features``."""
        if missing_inputs := set(self.inputs) - set(
            get_packed_input_names(features) or features.columns
        ):
            raise ModelError(
                f"the table lacks the model inputs: {', '.join(sorted(missing_inputs))}"
            )
        nodes = self.nodes
        node_ids = pd.Index(nodes.node_id)
        node_indices = np.arange(len(nodes))
        return Forest(
            roots=np.flatnonzero(nodes.node_depth == 0),
            depths=nodes.groupby("tree_no").node_depth.max().to_numpy(),
            feature=np.where(
                nodes.is_leaf, 0, pd.Index(input_names).get_indexer(nodes.feature)
            ),
            threshold=nodes.threshold.to_numpy(),
            missing_left=nodes.missing_left.to_numpy(),
            left=np.where(
                nodes.is_leaf, node_indices, node_ids.get_indexer(nodes.left_id)
            ),
            right=np.where(
                nodes.is_leaf, node_indices, node_ids.get_indexer(nodes.right_id)
            ),
            value=nodes.leaf_value.to_numpy(),
            cover=nodes.cover.to_numpy(),
        )


def margin_by_case(
    models: Mapping[int, Ensemble], model_key: Column, features: DataFrame
) -> Column:
    """Compute each row's margin with the model selected by ``model_key``, in a single pass over ``features``."""
    used_inputs = sorted(
        {name for model in models.values() for name in model._used_inputs}
    )
    forests = {key: model._bind(features, used_inputs) for key, model in models.items()}
    input_col, to_matrix = _prepare_batch_input(features, used_inputs)

    @F.arrow_udf("double")
    def apply_trees(model_keys: pa.Array, readouts: pa.Array) -> pa.Array:
        x = to_matrix(readouts)
        margins = np.full(len(model_keys), np.nan)
        for key, forest in forests.items():
            row_mask = model_keys.to_numpy(zero_copy_only=False) == key
            margins[row_mask] = forest.margins(x[:, row_mask])
        return pa.array(margins, mask=np.isnan(margins))

    return apply_trees(model_key, input_col)


def _prepare_batch_input(
    features: DataFrame, names: Sequence[str]
) -> tuple[Column, Callable[[pa.Array], np.ndarray]]:
    """Return the UDF input column for the inputs in ``names``, and a function that converts a batch of it to a matrix."""
    if packed_names := get_packed_input_names(features):
        return F.col("_inputs"), partial(
            _unpack_to_matrix, places=[packed_names.index(name) for name in names]
        )
    return array_of(f"double({quote(name)})" for name in names), partial(
        _lists_to_matrix, n_inputs=len(names)
    )


def _unpack_to_matrix(readouts: pa.Array, places: Sequence[int]) -> np.ndarray:
    x = unpack_inputs(readouts, places)
    x[x == MISSING] = np.nan
    return x


def _lists_to_matrix(readouts: pa.Array, n_inputs: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one column per list. Nulls become NaN."""
    flat_values = readouts.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat_values.reshape(len(readouts), n_inputs).T)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each column of ``matrix`` to an Arrow list."""
    list_size, n_lists = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )
