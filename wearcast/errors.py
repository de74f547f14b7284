"""Exceptions for job failures that require operator action."""

from collections.abc import Iterable


class WearcastError(Exception):
    """Base exception for problems with input data or stored outputs that prevent a job from continuing."""


class IncompleteDataError(WearcastError):
    """Values are still missing after imputation."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"values are still missing in: {', '.join(self.columns)}")


class MissingTableError(WearcastError):
    """A stored table was never written, or its write did not finish."""

    def __init__(self, tables: Iterable[str], folder: str):
        self.tables = list(tables)
        super().__init__(
            f"{folder} holds no complete table named: {', '.join(self.tables)}"
        )


class StaleTableError(WearcastError):
    """A stored table is older than one of its upstream tables."""


class DuplicateKeyError(WearcastError):
    """A key that must be unique occurs more than once."""


class TrainingDataError(WearcastError):
    """The labelled readouts are unsuitable for training or validating a model."""


class ModelError(WearcastError):
    """A model is malformed or incompatible with its input table."""
