"""Versioned storage for named output tables.

Each write goes to a new folder ``<root>/<table>/v<n>`` and is marked as published once it is complete and validated.
Readers use the latest published version, so a rerun replaces a table atomically, partial writes are never visible,
and a table can be overwritten by a query that reads it. Tables written in one transaction share a commit marker.
Nothing is deleted: ``superseded`` lists the old versions that storage lifecycle tools may expire.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wearcast.errors import MissingTableError
from wearcast.sources import folders
from wearcast.sources.shared import new_temp_path

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_TRANSACTION_MARKER_PREFIX = "_PART_OF_"


class Version(NamedTuple):
    """A table version: its folder, the ``marker`` that published it, and its publish time in epoch milliseconds."""

    folder: str
    marker: str
    published_at: int


class Store:
    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        _transaction: int | None = None,
    ):
        """Open a store at ``root``, which defaults to a new folder inside the cluster's shared folder."""
        self.spark = spark
        self._transaction = _transaction
        self.root = str(root) if root else new_temp_path(spark)
        if not root:
            log.warning("no output folder was given; tables go to %s", self.root)

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Yield a store whose writes are committed atomically on exit, or not at all if the block raises.

        Uncommitted writes are visible only to that store. A nested transaction joins the outer one.
        """
        if self._transaction is not None:
            yield self
            return
        txn_id = uuid.uuid4().int
        yield Store(self.spark, self.root, txn_id)
        folders.create_marker(self.spark, self._commit_marker(txn_id))

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace ``table`` with ``df`` as Parquet and return a DataFrame that reads the new version.

        ``check`` validates the written data before it is published. If it raises, the previous version stays current.
        """
        folder = self.next_folder(table)
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        if check:
            check(written_df)
        self._publish(folder)
        return written_df

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(table))

    def write_json(self, table: str, df: DataFrame) -> None:
        """Replace ``table`` with ``df`` as JSON Lines, including null fields."""
        folder = self.next_folder(table)
        df.write.json(folder, ignoreNullFields=False)
        self._publish(folder)

    def read_json(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.json(self.folder(table), schema=schema, mode="FAILFAST")

    def version(self, table: str) -> Version:
        """Return the current version of ``table``."""
        current = self._current(table)
        if current is None:
            raise MissingTableError([table], self.root)
        return current

    def folder(self, table: str) -> str:
        return self.version(table).folder

    def has(self, table: str) -> bool:
        return self._current(table) is not None

    def published_together(self, *tables: str) -> bool:
        """Return whether all ``tables`` exist and their current versions come from the same transaction."""
        versions = [self._current(table) for table in tables]
        return all(versions) and len({version.marker for version in versions}) == 1

    def next_folder(self, table: str) -> str:
        """Return the output folder for the next version of ``table``."""
        return self._version_folder(table, max(self._versions(table), default=0) + 1)

    def superseded(self) -> list[str]:
        """Return the folders of all versions, complete or not, that are older than their table's current version."""
        superseded_folders = []
        for table in folders.list_children(self.spark, self.root):
            if current := self._current(table):
                version_folders = [
                    self._version_folder(table, version)
                    for version in self._versions(table)
                ]
                superseded_folders += version_folders[
                    : version_folders.index(current.folder)
                ]
        return superseded_folders

    def _publish(self, folder: str) -> None:
        name = (
            _PUBLISHED_MARKER
            if self._transaction is None
            else f"{_TRANSACTION_MARKER_PREFIX}{self._transaction}"
        )
        folders.create_marker(self.spark, f"{folder}/{name}")

    def _current(self, table: str) -> Version | None:
        for version in reversed(self._versions(table)):
            folder = self._version_folder(table, version)
            marker = visibility_marker = f"{folder}/{_PUBLISHED_MARKER}"
            for txn_id in folders.list_child_numbers(
                self.spark, folder, _TRANSACTION_MARKER_PREFIX
            ):
                marker = self._commit_marker(txn_id)
                visibility_marker = (
                    f"{folder}/{_TRANSACTION_MARKER_PREFIX}{txn_id}"
                    if txn_id == self._transaction
                    else marker
                )
            published_at = folders.modified_at(self.spark, visibility_marker)
            if published_at is not None:
                return Version(folder, marker, published_at)
        return None

    def _commit_marker(self, txn_id: int) -> str:
        return f"{self.root}/_commits/{txn_id}"

    def _versions(self, table: str) -> list[int]:
        return folders.list_child_numbers(self.spark, f"{self.root}/{table}", "v")

    def _version_folder(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:05d}"
