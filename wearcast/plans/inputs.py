"""Data and model loaders shared by multiple jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wearcast.errors import ModelError
from wearcast.models.categories import CategoryEncoding
from wearcast.models.ensemble import Ensemble
from wearcast.models.release import Release
from wearcast.operators import splits
from wearcast.operators.features import subset_features
from wearcast.operators.slices import salted_join
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table
from wearcast.spec import FLEET


def load_readouts_and_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the readouts and their vehicles' split assignments from ``split_vehicles``."""
    readouts = read_table(spark, data_dir, "readouts")
    return readouts, splits.split_vehicles(
        readouts, read_table(spark, data_dir, "outcomes")
    )


def load_risk_log_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``risk_log`` and ``outcomes`` tables."""
    return read_table(spark, data_dir, "risk_log"), read_table(
        spark, data_dir, "outcomes"
    )


@dataclass(frozen=True)
class ActiveModel:
    """The model release loaded from ``model_dir`` (a training job's output) if set, otherwise from ``data_dir``."""

    spark: SparkSession
    data_dir: str
    model_dir: str | None = None

    @cached_property
    def model(self) -> Ensemble:
        if self.model_dir:
            return self.release.model
        return Ensemble.from_table(self._table("model_nodes"), FLEET.model_inputs)

    @cached_property
    def release(self) -> Release:
        if self.model_dir:
            return Release.load(Store(self.spark, self.model_dir))
        return Release(self.model, self._table("holdout_vehicles"))

    @property
    def encoding(self) -> CategoryEncoding | None:
        return self.release.encoding if self.model_dir else None

    def with_inputs(self, features: DataFrame) -> DataFrame:
        """Add the non-sensor features (encoded vehicle specifications), if the model uses any."""
        if not (encoding := self.encoding):
            return features
        specifications = self._table("specifications")
        if missing_columns := set(encoding.categories) - set(specifications.columns):
            raise ModelError(
                f"the specifications lack the attributes: {', '.join(sorted(missing_columns))}"
            )
        encoded_specs = encoding.codes(
            specifications.select("vehicle_id", *encoding.categories)
        )
        salt_columns = [name for name in FLEET.order if name in features.columns]
        return encoding.expand(
            salted_join(features, encoded_specs, "vehicle_id", salt_columns, "left")
        )

    def score(self, features: DataFrame) -> DataFrame:
        return self.model.score(self.with_inputs(features))

    def holdout_features(self) -> DataFrame:
        """Return labelled features for the vehicles held out from training."""
        labels = splits.get_holdout_labels(
            self.release.holdout, self._table("outcomes")
        )
        return self.with_inputs(subset_features(self._table("readouts"), labels))

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
