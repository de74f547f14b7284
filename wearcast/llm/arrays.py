"""Executor-side NumPy helpers for text chunking, rolling hashes, run-length encoding and intervals."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20
ODD_MULTIPLIER = 0x9E3779B97F4A7C15
SPANS_TYPE = "array<struct<start: long, end: long>>"


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of roughly ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, length in zip(starts, run_lengths(starts, len(sizes))):
            yield batch.slice(start, length)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class WordBatch:
    """A batch of tokenised texts, flattened into a single sequence of words.

    Attributes:
        per_text: the words of each text.
        counts, firsts: each text's word count and the offset of its first word.
        hashes, text_no: each word's 64-bit hash and the index of its source text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.per_text = [text.split() for text in texts]
        self.counts = np.fromiter(map(len, self.per_text), np.int64, len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.per_text))
        self.hashes = np.fromiter(hashes, np.uint64, len(self.text_no))


class RollingHash:
    """Computes the Rabin-Karp hash (modulo 2**64) of any slice of ``symbols`` in constant time using prefix sums."""

    def __init__(self, symbols: np.ndarray, base: int = ODD_MULTIPLIER):
        self._powers = _powers(base, len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * _powers(pow(base, -1, 2**64), len(symbols)), out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        ends = starts + length
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that any subset of the output bits can be used as a hash."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed *= np.uint64(ODD_MULTIPLIER)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def window_starts(text_idx: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` tokens that does not cross a text boundary."""
    return np.flatnonzero(
        text_idx[: max(0, len(text_idx) - length + 1)] == text_idx[length - 1 :]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def remove_spans(
    sequence: Sequence, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[tuple[int, int]], list[Sequence]]:
    """Return the merged spans and the segments of ``sequence`` that remain after removing them."""
    starts, ends = (bounds.tolist() for bounds in merge_intervals(starts, ends))
    return list(zip(starts, ends)), [
        sequence[a:b] for a, b in zip([0, *ends], [*starts, len(sequence)])
    ]


def list_values(cell: pa.ListScalar) -> np.ndarray:
    """Convert a Spark ``array<long>`` value to a NumPy array, treating null as empty."""
    return cell.values.to_numpy() if cell.is_valid else np.empty(0, np.int64)
