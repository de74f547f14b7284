"""A model bundled with the artifacts needed for scoring and evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearcast.errors import StaleTableError
from wearcast.models.categories import CategoryEncoding
from wearcast.models.ensemble import Ensemble
from wearcast.sources.store import Store


@dataclass(frozen=True)
class Release:
    """A ``model``, the ids of the ``holdout`` vehicles excluded from training, and an optional category ``encoding``."""

    model: Ensemble
    holdout: DataFrame
    encoding: CategoryEncoding | None = None

    @classmethod
    def load(cls, store: Store) -> "Release":
        """Load the release from a training job's output directory. Tables from different runs are never combined."""
        model = Ensemble.load(store)
        holdout = store.read("holdout_vehicles")
        if not store.published_together(
            "model_nodes", "model_inputs", "holdout_vehicles"
        ):
            raise StaleTableError(
                f"model_nodes and holdout_vehicles in {store.root} come from different runs"
            )
        has_encoding = store.published_together("model_nodes", "model_categories")
        return cls(
            model, holdout, CategoryEncoding.load(store) if has_encoding else None
        )

    def save(self, store: Store) -> None:
        """Write the model, ``holdout_vehicles`` and any encoding in a single transaction."""
        with store.transaction() as staged:
            self.model.save(staged)
            staged.write("holdout_vehicles", self.holdout.select("vehicle_id"))
            if self.encoding:
                self.encoding.save(staged)
