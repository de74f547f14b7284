"""Test reuse of binned training data in gradient boosting, using synthetic rows."""

from pathlib import Path

import numpy as np
import pytest

from tests.helpers import frame
from wearcast.models import boosting
from wearcast.models.boosting import TreeSettings
from wearcast.models.examples import Examples


@pytest.fixture(scope="module")
def examples(spark):
    features_df = spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "hash(id, 1) / 2e9D AS a",
        "if(id % 7 = 0, NULL, hash(id, 2) / 2e9D) AS b",
        "pmod(hash(id, 3), 5) AS c",
        "int(a * coalesce(b, 1) + c / 10 + hash(id, 4) / 2e9D > 0.7) AS label",
    )
    return Examples.of(features_df, ("a", "b", "c"))


def test_fit_on_prebinned_feature_subset_matches_standalone_fit(examples):
    trainer = boosting.BoostingTrainer(
        n_trees=3, max_bins=32, settings=TreeSettings(max_depth=2, subsample=0.7)
    )
    with boosting.binned(examples, max_bins=32) as binned_examples:
        prebinned_model = trainer.fit(binned_examples, ["c", "b"])
        with pytest.raises(ValueError, match="binned for 32 bins"):
            boosting.fit(binned_examples, max_bins=16)
    standalone_model = trainer.fit(examples, ["c", "b"])
    assert (
        prebinned_model.inputs == standalone_model.inputs
        and prebinned_model.nodes.equals(standalone_model.nodes)
    )
