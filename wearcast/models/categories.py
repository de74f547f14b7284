"""One-hot encode static vehicle attributes as model features, so that no order among categories is implied."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import name_array, quote
from wearcast.sources.store import Store
from wearcast.sources.tables import small_table

_SCHEMA = "attribute string, categories array<string>"
_NULL, _RARE = -1, 0


@dataclass(frozen=True)
class RarityThresholds:
    """Frequency thresholds for categories. A category is rare unless it meets both ``min_vehicles`` and ``min_share``.

    A feature that identifies a single vehicle would encourage overfitting. ``min_share`` is a fraction of all vehicles
    and caps each attribute at ``1 / min_share`` categories regardless of fleet size.
    """

    min_vehicles: int = 2
    min_share: float = 0.001


@dataclass(frozen=True)
class CategoryEncoding:
    """One-hot encoding of each attribute's categories. Null gets its own column; rare and unseen values share one."""

    categories: dict[str, list[str]]

    @classmethod
    def learn(
        cls,
        vehicles: DataFrame,
        attributes: Sequence[str],
        thresholds: RarityThresholds = RarityThresholds(),
    ) -> "CategoryEncoding":
        """Fit the encoding on ``vehicles``: each attribute's non-rare values, matched exactly, most frequent first."""
        min_count = max(
            thresholds.min_vehicles, thresholds.min_share * vehicles.count()
        )
        frequent_df = (
            vehicles.unpivot(
                [],
                [F.col(name).cast("string") for name in attributes],
                "attribute",
                "category",
            )
            .groupBy("attribute", "category")
            .count()
            .where(F.col("category").isNotNull() & (F.col("count") >= min_count))
            .select("attribute", -F.col("count"), "category")
        )
        categories = {attribute: [] for attribute in attributes}
        for attribute, _, category in sorted(frequent_df.collect()):
            categories[attribute].append(category)
        return cls(categories)

    @classmethod
    def load(cls, store: Store) -> "CategoryEncoding":
        return cls(dict(sorted(store.read_json("model_categories", _SCHEMA).collect())))

    def save(self, store: Store) -> None:
        """Write the encoding to the ``model_categories`` table."""
        store.write_json(
            "model_categories",
            small_table(store.spark, self.categories.items(), _SCHEMA),
        )

    @property
    def inputs(self) -> list[str]:
        return [name for name, _, _ in self._indicators()]

    def codes(self, vehicles: DataFrame) -> DataFrame:
        """Replace each attribute with its 1-based category index, a compact form for joining to readouts."""

        def encode_attribute(attribute: str) -> Column:
            return F.array_position(
                name_array(self.categories[attribute]), F.col(attribute).cast("string")
            )

        return vehicles.withColumns(
            {attribute: encode_attribute(attribute) for attribute in self.categories}
        )

    def expand(self, indexed_df: DataFrame) -> DataFrame:
        """Replace the category indices produced by ``codes`` with the one-hot columns listed in ``inputs``."""
        indicator_exprs = (
            f"int(coalesce({quote(attribute)}, {_NULL}) = {code}) AS {quote(name)}"
            for name, attribute, code in self._indicators()
        )
        return indexed_df.selectExpr("*", *indicator_exprs).drop(*self.categories)

    def _indicators(self) -> list[tuple[str, str, int]]:
        special_labels = {_NULL: "null", _RARE: "rare"}
        return [
            (f"{attribute}_is_{special_labels.get(code, code)}", attribute, code)
            for attribute, categories in self.categories.items()
            for code in range(_NULL, len(categories) + 1)
        ]
