"""A two-level index of web captures, laid out like a ZipNum CDX cluster.

Each capture is a line starting with its URL key, in which the host is reversed so that a domain's pages sort together.
The sorted lines are stored in compressed blocks, and a sparse index holds the first line of each block. A lookup
binary-searches the sparse index, reads only the byte ranges of the candidate blocks, and binary-searches those.

The index is range-partitioned into *parts*, each with its own sparse index. Only the first line of each part is
collected and broadcast, and the number of parts never exceeds the number of shuffle partitions.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from wearcast.llm import files
from wearcast.llm.arrays import iter_rows

_URL_PATTERN = re.compile(
    r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^/?#]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_WWW_PREFIX = re.compile(r"^www\d*\.")
_DEFAULT_PORTS = (None, ":", ":80", ":443")
_PREFIX_END_SENTINEL = "\x7f"
_LINES_PER_BATCH = 10_000


def percent_encode(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.Example.com/a?y=2&x=1#top`` gives ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www``, default port, fragment, case and the order of the parameters are dropped. Any text has a
    key, and null has that of the empty text.
    """
    host, port, path, query = _URL_PATTERN.match(
        percent_encode(url or "").lower()
    ).groups()
    labels = _WWW_PREFIX.sub("", host).strip(".").split(".")
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{','.join(reversed(labels))}{'' if port in _DEFAULT_PORTS else port}){path or '/'}{sorted_query}"


def write_index(
    lines_df: DataFrame, index_dir: str, lines_per_block: int = 1000
) -> None:
    """Index a materialised DataFrame whose ``line`` column is printable ASCII.

    The index becomes visible once ``<index_dir>/parts`` is committed.
    """

    def write_part(batches):
        lines = (line for (line,) in iter_rows(batches))
        if not (block := list(islice(lines, lines_per_block))):
            return
        name = files.unique_name(".cdx")
        first_line = block[0]
        with files.create(f"{index_dir}/{name}.gz") as data_file, files.create(
            f"{index_dir}/{name}.idx"
        ) as index_file:
            while block:
                offset, length = files.append_member(
                    data_file, "".join(f"{line}\n" for line in block).encode()
                )
                index_file.write(f"{block[0]}\t{offset}\t{length}\n".encode())
                block = list(islice(lines, lines_per_block))
        yield pa.record_batch({"first_line": [first_line], "name": [name]})

    sorted_df = (
        lines_df.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    sorted_df.mapInArrow(write_part, "first_line string, name string").write.parquet(
        f"{index_dir}/parts"
    )


def search_index(prefixes_df: DataFrame, index_dir: str) -> DataFrame:
    """Return ``prefix`` and ``line`` for each distinct prefix and every indexed line that starts with it."""
    spark = prefixes_df.sparkSession
    manifest = spark.read.parquet(f"{index_dir}/parts").toArrow().sort_by("first_line")
    manifest_bc = spark.sparkContext.broadcast(manifest.to_pydict())

    def route_prefixes(batches):
        first_lines = manifest_bc.value["first_line"]
        names = manifest_bc.value["name"]
        lookups = (
            (names[i], prefix)
            for (prefix,) in iter_rows(batches)
            for i in _find_prefix_range(first_lines, prefix)
        )
        return _to_record_batches(lookups, ["part", "prefix"])

    def search_parts(batches):
        for name, lookups in groupby(iter_rows(batches), key=lambda row: row[0]):
            reader = _IndexPartReader(f"{index_dir}/{name}")
            matches = (
                (prefix, line)
                for _, prefix in lookups
                for line in reader.starting_with(prefix)
            )
            yield from _to_record_batches(matches, ["prefix", "line"])

    # A prefix spanning multiple parts is searched in parallel. Sorting the lookups means each block is read about once.
    routed_df = (
        prefixes_df.select("prefix")
        .dropna()
        .distinct()
        .mapInArrow(route_prefixes, "part string, prefix string")
    )
    sorted_df = routed_df.repartition(
        max(1, len(manifest)), "part"
    ).sortWithinPartitions("part", "prefix")
    return sorted_df.mapInArrow(search_parts, "prefix string, line string")


class _IndexPartReader:
    """Reads one part using its sparse index, with an LRU cache of decompressed blocks."""

    def __init__(self, path: str):
        with files.open_for_reading(f"{path}.idx") as file:
            entries = [entry.split("\t") for entry in file.read().decode().splitlines()]
        self._first_lines = [first_line for first_line, _, _ in entries]
        self._ranges = [(int(offset), int(length)) for _, offset, length in entries]
        self._block = lru_cache(2)(partial(_read_block, path))

    def starting_with(self, prefix: str) -> Iterator[str]:
        for block_idx in _find_prefix_range(self._first_lines, prefix):
            lines = self._block(*self._ranges[block_idx])
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _PREFIX_END_SENTINEL
                )
            ]


def _find_prefix_range(first_lines: Sequence[str], prefix: str) -> range:
    """Given the first line of each part or block, return the indices of those that may match ``prefix``."""
    return range(
        max(0, bisect_left(first_lines, prefix) - 1),
        bisect_left(first_lines, prefix + _PREFIX_END_SENTINEL),
    )


def _read_block(part: str, offset: int, length: int) -> list[str]:
    with files.open_for_reading(f"{part}.gz") as file:
        return files.read_member(file, offset, length).decode().splitlines()


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _LINES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), column_names)
