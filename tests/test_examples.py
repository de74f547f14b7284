"""Test the packed storage format for training examples, using synthetic rows."""

import math

import pytest
from pyspark.sql import DataFrame

from tests.helpers import rows, create_df
from wearcast.errors import ModelError
from wearcast.models import boosting
from wearcast.models.examples import Examples
from wearcast.sources.shared import materialised


def test_inputs_round_trip_through_single_binary_column(spark):
    values = [0.1, -math.inf, math.inf, 5e-324, 0.0, None]
    features_df = create_df(
        spark,
        "id int, a double, b int",
        [(i, a, -i) for i, a in enumerate([*values, math.nan])],
    )
    examples = Examples.of(features_df, ["b", "a"])
    assert dict(examples.rows.dtypes)["_inputs"] == "binary"
    assert rows(examples.features()) == [
        (i, -i, a) for i, a in enumerate([*values, None])
    ]
    assert examples.where("id < 0").features().count() == 0


def test_packed_and_unpacked_features_score_identically(spark):
    features_df = spark.range(600, numPartitions=1).selectExpr(
        "id",
        "id % 17 AS a",
        "nullif(id % 5, 3) AS b",
        "id % 3 AS c",
        "int(a > 12 OR b IS NULL) AS label",
    )
    examples = Examples.of(features_df, ["c", "a", "b"])
    model = boosting.fit(
        examples, ["b", "a"], boosting.TreeSettings(2, colsample_bytree=1.0), n_trees=2
    )
    model.nodes["missing_left"] = False
    assert rows(model.score(examples.rows).select("id", "risk")) == rows(
        model.score(features_df).select("id", "risk")
    )
    with pytest.raises(ModelError, match="lacks the model inputs: b"):
        model.score(Examples.of(features_df.drop("b"), ["a"]).rows)


def test_packed_examples_are_smaller_than_plain_parquet_arrays(spark):
    def get_file_size(df: DataFrame) -> int:
        return df.select("_metadata.file_size").first()[0]

    feature_names = [f"x{i}" for i in range(40)]
    feature_exprs = (
        f"double(pmod(hash(id, '{name}'), 1000000)) AS {name}" for name in feature_names
    )
    features_df = spark.range(5000, numPartitions=1).selectExpr(*feature_exprs)
    array_df = materialised(features_df.selectExpr("array(*) AS inputs"))
    assert get_file_size(
        Examples.of(features_df, feature_names).rows
    ) < 0.85 * get_file_size(array_df)
