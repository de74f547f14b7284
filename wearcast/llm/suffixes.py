"""Suffix-array deduplication: remove all long duplicate substrings using a distributed merge sort of suffixes.

Tasks sort their suffixes into runs, range-partition the runs by shared splitters and shuffle them as front-coded
blocks. Each reducer merges its blocks with an LCP (longest common prefix) loser tree, producing its partition of the
suffix array and LCP array (Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020).

The suffix array is sparse, but the result is exact. A *window* is a substring of the minimum length. Each window has an
*anchor* (its minimizer position) that depends only on its content, so equal windows have the same anchor and adjacent
windows usually share one. Only suffixes at anchors are sorted. Each is truncated at the end of its windows and carries
their bytes before the anchor as *left context*. Suffixes of equal windows therefore start with the same *seed* and
sort together. A seed with too many distinct contexts for one task is *hot*: each of its windows is sorted as a separate
suffix, so the splitters can spread them across partitions. Duplicates are always found by comparing bytes, not hashes.

The number of splitters is capped. If a corpus needs more ranges, its seeds are hash-partitioned into several suffix
arrays, which share the splitters and are sorted in parallel.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.llm import arrays, blocks, string_runs
from wearcast.llm.documents import select_id_and_bytes, total_bytes
from wearcast.llm.frames import materialise

# Caps the data that is collected and broadcast: the splitters, plus at most about two hot seeds per splitter.
MAX_SPLITTER_BITS = 20
_SAMPLES_PER_RANGE = 32
_RUN_SUFFIXES = 100_000
_PIECE_WINDOWS = 2**15

Suffix = tuple[bytes, bytes, int, int, int, int]
"""A suffix record: bytes from the anchor onwards, reversed left context, partition key length, ``doc_id``, text
checksum and anchor offset. The offset becomes ``_KNOWN_DUPLICATE`` once the span has been reported as a duplicate."""
_KNOWN_DUPLICATE = -1


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, range_suffixes: int = 60_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document; substrings never span
    documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, end exclusive) and
    ``kept`` for each row. ``kept`` holds the remaining bytes and is binary because a span may end mid-character.

    Duplicate rows are treated like any other duplicate text. Rows with a null id are unchanged and never matched.
    ``range_suffixes`` is the number of suffixes a task merges at once and does not affect the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    spark = docs.sparkSession
    texts_df = select_id_and_bytes(docs).withColumn("checksum", F.crc32("text"))
    valid_df = texts_df.where("doc_id IS NOT NULL")
    window_settings = _WindowSettings(min_length, seed=max(8, min_length // 4))
    n_suffixes = 2 * total_bytes(texts_df) / (window_settings.n_anchors + 1)
    bucket_bits = blocks.compute_bucket_bits(spark, n_suffixes, range_suffixes)
    n_arrays = 2 ** max(0, bucket_bits - MAX_SPLITTER_BITS)
    hot_seeds, splitters = _plan_ranges(
        valid_df,
        window_settings,
        2**bucket_bits // n_arrays,
        n_suffixes,
        range_suffixes,
    )
    partitioner = _RangePartitioner(splitters, n_arrays)
    schema = StructType.fromDDL(
        f"doc_id long, n_bytes long, n_removed long, spans {arrays.SPANS_TYPE}, kept binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def emit_suffixes(batches, writer):
        return _emit_sorted_runs(
            window_settings.suffixes(batches, hot_seeds.value), partitioner, writer
        )

    def merge_and_match(encoded_runs, writer):
        merged = string_runs.merge([_decode_run(block) for block in encoded_runs])
        if writer.is_final:
            return [
                writer.reply(
                    *_merge_spans(*_find_repeated_spans(merged, window_settings))
                )
            ]
        return _emit_sorted_runs(
            ((suffix_bytes, *rest) for _, suffix_bytes, rest in merged),
            partitioner,
            writer,
        )

    def remove_duplicate_spans(batches):
        for chunk in arrays.iter_text_chunks(batches):
            span_columns = (
                map(arrays.list_values, chunk[name])
                for name in ("checksums", "starts", "ends")
            )
            columns = zip(
                *map(
                    _remove_spans,
                    chunk["text"].to_pylist(),
                    chunk["checksum"].to_pylist(),
                    *span_columns,
                )
            )
            yield pa.record_batch([chunk["doc_id"], *columns], arrow_schema)

    spans_df = materialise(
        blocks.scatter_gather(
            valid_df,
            bucket_bits,
            emit_suffixes,
            merge_and_match,
            ["checksums", "starts", "ends"],
        )
    )
    return texts_df.join(spans_df.hint("merge"), "doc_id", "left").mapInArrow(
        remove_duplicate_spans, schema
    )


@dataclass(frozen=True)
class _WindowSettings:
    """Settings for sliding windows of ``length`` bytes, each anchored at least ``seed`` bytes before its end."""

    length: int
    seed: int

    @property
    def n_anchors(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.seed + 1

    def suffixes(
        self, batches: Iterable[pa.RecordBatch], hot_seeds: frozenset[bytes]
    ) -> Iterator[Suffix]:
        """Yield suffix records that together cover every window of the texts exactly once."""
        length, seed_length = self.length, self.seed
        for chunk in arrays.iter_text_chunks(batches):
            for doc_id, text, checksum in zip(
                *(chunk[name].to_pylist() for name in ("doc_id", "text", "checksum"))
            ):
                for start, anchor, end in self._stretches(text):
                    if hot_seeds and text[anchor : anchor + seed_length] in hot_seeds:
                        for offset in range(start, end - length + 1):
                            yield text[
                                offset : offset + length
                            ], b"", length, doc_id, checksum, offset
                    else:
                        yield text[anchor:end], text[start:anchor][
                            ::-1
                        ], seed_length, doc_id, checksum, anchor

    def _stretches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, anchor, end)`` for each run of windows that share an anchor.

        The anchor is the leftmost candidate position whose 8-byte n-gram has the smallest hash.
        """
        n_windows = len(text) - self.length + 1
        n_anchors = self.n_anchors
        position_mask = np.uint64(2**32 - 1)
        for chunk_start in range(0, n_windows, _PIECE_WINDOWS):
            chunk_end = min(n_windows, chunk_start + _PIECE_WINDOWS)
            positions = np.arange(
                chunk_start, chunk_end + n_anchors - 1, dtype=np.uint64
            )
            ngrams = np.ndarray(len(positions), "<u8", text, chunk_start, strides=(1,))
            minimizers = (
                ngrams * np.uint64(arrays.ODD_MULTIPLIER) & ~position_mask | positions
            )
            width = 1
            while width < n_anchors:
                step = min(width, n_anchors - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            run_starts = arrays.run_starts(minimizers)
            starts = (run_starts + chunk_start).tolist()
            ends = [start + self.length - 1 for start in (*starts[1:], chunk_end)]
            yield from zip(
                starts, (minimizers[run_starts] & position_mask).tolist(), ends
            )


@dataclass(frozen=True)
class _RangePartitioner:
    """Assigns suffixes to range partitions across ``n_arrays`` suffix arrays that share the same ``splitters``."""

    splitters: Broadcast
    n_arrays: int

    def of(self, suffixes: Sequence[Suffix]) -> np.ndarray:
        splitters = self.splitters.value
        keys = [suffix[0][: suffix[2]] for suffix in suffixes]
        partition_ids = (
            np.array([bisect_right(splitters, key) for key in keys], np.int64)
            * self.n_arrays
        )
        if self.n_arrays > 1:
            partition_ids += np.array(
                [xxhash.xxh3_64_intdigest(key) % self.n_arrays for key in keys],
                np.int64,
            )
        return partition_ids


def _plan_ranges(
    df: DataFrame,
    window_settings: _WindowSettings,
    n_ranges: int,
    n_suffixes: float,
    range_suffixes: int,
) -> tuple[Broadcast, Broadcast]:
    """Estimate the hot seeds and splitters from a sample and broadcast them. They affect only load balancing."""
    sc = df.sparkSession.sparkContext
    sample_rate = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(1.0, n_suffixes))
    doc_rate = sample_rate**0.5

    def sample_keys(hot_seeds: Broadcast) -> DataFrame:
        def sample_partition(batches):
            for chunk in arrays.iter_text_chunks(batches):
                keys_by_hash = {}
                for (
                    suffix_bytes,
                    left_context,
                    key_length,
                    *_,
                ) in window_settings.suffixes([chunk], hot_seeds.value):
                    content_hash = (
                        xxhash.xxh3_64_intdigest(suffix_bytes + left_context) >> 1
                    )
                    if content_hash <= doc_rate * 2**63:
                        keys_by_hash[content_hash] = suffix_bytes[:key_length]
                columns = [
                    pa.array(keys_by_hash.values(), pa.binary()),
                    pa.array(keys_by_hash.keys(), pa.int64()),
                ]
                yield pa.record_batch(columns, ["key", "content"])

        return materialise(
            df.sample(doc_rate, seed=0)
            .mapInArrow(sample_partition, "key binary, content long")
            .distinct()
        )

    hot_seeds = sc.broadcast(frozenset())
    keys_df = sample_keys(hot_seeds)
    skew_threshold = max(_SAMPLES_PER_RANGE, range_suffixes * sample_rate) / 2
    if (
        hot_seed_rows := keys_df.groupBy("key")
        .count()
        .where(F.col("count") > skew_threshold)
        .collect()
    ):
        hot_seeds = sc.broadcast(frozenset(bytes(row.key) for row in hot_seed_rows))
        keys_df = sample_keys(hot_seeds)
    partitioned_df = keys_df.repartitionByRange(n_ranges, "key").withColumn(
        "range", F.spark_partition_id()
    )
    min_keys = sorted(
        bytes(row[1])
        for row in partitioned_df.groupBy("range").agg(F.min("key")).collect()
    )
    splitters = (
        [min_keys[len(min_keys) * n // n_ranges] for n in range(1, n_ranges)]
        if min_keys
        else []
    )
    return hot_seeds, sc.broadcast(splitters)


def _emit_sorted_runs(
    suffixes: Iterable[Suffix],
    partitioner: _RangePartitioner,
    writer: blocks.ShuffleWriter,
) -> Iterator[pa.RecordBatch]:
    """Emit ``suffixes`` in sorted runs. Duplicates within a run are reported directly and only one copy is shuffled."""
    run, duplicate_spans = {}, []

    def flush():
        sorted_run = sorted(run.values(), key=lambda suffix: suffix[0])
        run.clear()
        yield writer.forward(
            partitioner.of(sorted_run),
            lambda indices: _encode_run([sorted_run[i] for i in indices.tolist()]),
        )
        yield writer.reply(
            *_merge_spans(*np.array(duplicate_spans, np.int64).reshape(-1, 4).T)
        )
        duplicate_spans.clear()

    for suffix in suffixes:
        existing = run.setdefault(suffix[:2], suffix)
        if existing is not suffix:
            for suffix_bytes, left_context, _, doc_id, checksum, anchor in (
                existing,
                suffix,
            ):
                if anchor != _KNOWN_DUPLICATE:
                    duplicate_spans.append(
                        (
                            doc_id,
                            checksum,
                            anchor - len(left_context),
                            anchor + len(suffix_bytes),
                        )
                    )
            run[suffix[:2]] = (*existing[:-1], _KNOWN_DUPLICATE)
        if len(run) + len(duplicate_spans) >= _RUN_SUFFIXES:
            yield from flush()
    yield from flush()


def _encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Serialise a run as a header length, a header of packed integers, and the compressed tails and left contexts."""
    suffix_bytes, contexts, *rest = zip(*suffixes)
    lcps, tails = string_runs.front_code(suffix_bytes)
    header = blocks.pack(
        np.array(
            [lcps, list(map(len, tails)), list(map(len, contexts)), *rest], np.int64
        )
    )
    return (
        len(header).to_bytes(4)
        + header
        + zstandard.compress(b"".join(tails) + b"".join(contexts)[::-1], 1)
    )


def _decode_run(block: bytes) -> Iterator[string_runs.RunEntry]:
    header_end = 4 + int.from_bytes(block[:4])
    lcps, tail_lengths, context_lengths, *rest = blocks.unpack(
        [block[4:header_end]]
    ).tolist()
    payload = zstandard.decompress(block[header_end:])
    tails_end = sum(tail_lengths)
    tails = _split_by_lengths(payload[:tails_end], tail_lengths)
    contexts = _split_by_lengths(payload[tails_end:][::-1], context_lengths)
    return zip(lcps, string_runs.front_decode(lcps, tails), zip(contexts, *rest))


def _split_by_lengths(data: bytes, lengths: Iterable[int]) -> Iterator[bytes]:
    return (data[start:end] for start, end in pairwise(accumulate(lengths, initial=0)))


def _find_repeated_spans(
    merged: Iterable[string_runs.RunEntry], window_settings: _WindowSettings
) -> tuple[np.ndarray, ...]:
    """Return the ``doc_id``, checksum, start and end of the span covered by each sorted suffix's duplicate windows.

    Two windows that start ``n_left`` bytes before their anchors are equal if their suffixes share ``length - n_left``
    bytes and their left contexts share ``n_left``. Each condition defines an LCP interval in its sort order, so a
    window is a duplicate if its pair of intervals occurs more than once. This avoids pairwise suffix comparisons.
    """
    lcps, left_contexts, locations = _find_seed_matches(merged, window_settings.seed)
    context_order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    context_lcps = string_runs.neighbour_lcps([left_contexts[i] for i in context_order])
    context_rank = np.argsort(context_order)
    max_right_lcp = np.maximum(lcps, np.roll(lcps, -1))
    max_left_lcp = np.maximum(context_lcps, np.roll(context_lcps, -1))[context_rank]

    covered_left, covered_right = np.zeros((2, len(lcps)), np.int64)
    for n_left in range(window_settings.n_anchors):
        n_right = window_settings.length - n_left
        candidates = np.flatnonzero(
            (max_left_lcp >= n_left) & (max_right_lcp >= n_right)
        )
        interval_keys = (
            np.cumsum(lcps < n_right)[candidates] << 32
            | np.cumsum(context_lcps < n_left)[context_rank[candidates]]
        )
        duplicates = candidates[arrays.count_occurrences(interval_keys) > 1]
        covered_left[duplicates] = n_left
        covered_right[duplicates] = np.maximum(covered_right[duplicates], n_right)

    doc_ids, checksums, anchors = locations
    emit_mask = (covered_right > 0) & (anchors != _KNOWN_DUPLICATE)
    return (
        doc_ids[emit_mask],
        checksums[emit_mask],
        (anchors - covered_left)[emit_mask],
        (anchors + covered_right)[emit_mask],
    )


def _find_seed_matches(
    merged: Iterable[string_runs.RunEntry], seed_length: int
) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Return the LCPs, left contexts and locations of suffixes that share ``seed_length`` bytes with a neighbour."""
    matches, pending = [], None
    for entry in merged:
        if entry[0] < seed_length:
            pending = entry
        else:
            matches += (pending, entry) if pending else (entry,)
            pending = None
    lcps = np.array([lcp for lcp, _, _ in matches], np.int64)
    locations = (
        np.array([rest[2:] for _, _, rest in matches], np.int64).reshape(-1, 3).T
    )
    return lcps, [rest[0] for _, _, rest in matches], locations


def _merge_spans(
    doc_ids: np.ndarray, checksums: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping spans within each text. Without this, a periodic text would produce one span per byte."""
    text_keys, text_no = np.unique(
        np.stack([doc_ids, checksums], axis=1), axis=0, return_inverse=True
    )
    # Offsets are below 2**31, so spans from different texts are never merged.
    starts, ends = arrays.merge_intervals(
        text_no.ravel() << 32 | starts, text_no.ravel() << 32 | ends
    )
    return [*text_keys[starts >> 32].T, starts % 2**32, ends % 2**32]


def _remove_spans(
    text: bytes,
    checksum: int,
    checksums: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[int, int, list, bytes]:
    matches_checksum = checksums == checksum
    spans, segments = arrays.remove_spans(
        text, starts[matches_checksum], ends[matches_checksum]
    )
    remaining_bytes = b"".join(segments)
    return len(text), len(text) - len(remaining_bytes), spans, remaining_bytes
