"""Substring deduplication: remove every passage that also occurs in an earlier document.

Each fixed-size window of words gets a Rabin-Karp hash. Matching windows are shuffled to the same bucket, where the
smallest ``doc_id`` keeps the window. Each task deduplicates locally and forwards one record per hash, so even a passage
shared by a third of the corpus does not skew its bucket.

The bucket id comes from a second, independent rolling hash, so it extends the 64 bits that distinguish windows. A
larger corpus has more buckets, which keeps the collision probability per window constant.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.llm import arrays, blocks
from wearcast.llm.documents import select_id_and_bytes, total_bytes
from wearcast.llm.frames import materialise

_BYTES_PER_WORD = 6
_WINDOWS_PER_BUCKET = 1_200_000
_BUCKET_BASE = 0xD1342543DE82EF95


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed intervals as zero-based
    word offsets, end exclusive) and ``text`` (the remaining words joined by single spaces).

    Windows are taken from the original input and compared by hash, with an expected false positive rate below one in
    10**13 at any corpus size. No words are removed from texts shorter than the window. Rows with the same id are not
    deduplicated against each other. Rows with a null id are returned but excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = select_id_and_bytes(docs)
    schema = StructType.fromDDL(
        f"doc_id long, n_words long, n_removed long, spans {arrays.SPANS_TYPE}, text binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def emit_windows(batches, writer):
        for chunk in arrays.iter_text_chunks(batches):
            words = arrays.WordBatch(chunk["text"].to_pylist())
            starts, hashes = _hash_windows(words, window)
            bucket_hashes = arrays.RollingHash(
                arrays.mix64(words.hashes), _BUCKET_BASE
            ).of(starts, window)
            buckets = (bucket_hashes >> np.uint64(64 - writer.bits)).view(np.int64)
            yield from _deduplicate_windows(
                hashes,
                buckets,
                chunk["doc_id"].to_numpy()[words.text_no[starts]],
                writer,
            )

    def match_windows(received, writer):
        return _deduplicate_windows(*blocks.unpack(received), writer)

    def remove_duplicates(batches):
        for chunk in arrays.iter_text_chunks(batches):
            pairs = zip(
                chunk["text"].to_pylist(), map(arrays.list_values, chunk["lost"])
            )
            columns = zip(
                *(
                    _remove_windows(text, duplicate_hashes, window)
                    for text, duplicate_hashes in pairs
                )
            )
            yield pa.record_batch([chunk["doc_id"], *columns], arrow_schema)

    bits = blocks.compute_bucket_bits(
        docs.sparkSession, total_bytes(rows) / _BYTES_PER_WORD, _WINDOWS_PER_BUCKET
    )
    duplicates = materialise(
        blocks.scatter_gather(
            rows.where("doc_id IS NOT NULL"),
            bits,
            emit_windows,
            match_windows,
            ["lost"],
        )
    )
    cleaned = rows.join(duplicates.hint("merge"), "doc_id", "left").mapInArrow(
        remove_duplicates, schema
    )
    return cleaned.withColumn("text", cleaned["text"].cast("string"))


def _hash_windows(
    words: arrays.WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = arrays.window_starts(words.text_no, window)
    return starts, arrays.RollingHash(words.hashes).of(starts, window).view(np.int64)


def _deduplicate_windows(
    hashes: np.ndarray,
    buckets: np.ndarray,
    ids: np.ndarray,
    writer: blocks.ShuffleWriter,
) -> Iterator[pa.RecordBatch]:
    """Mark each window as a duplicate for all but its smallest id, and forward that id to the next stage, if any."""
    window_keys = hashes ^ buckets
    order = np.argsort(window_keys)
    starts = arrays.run_starts(window_keys[order])
    min_ids = np.minimum.reduceat(ids[order], starts)
    duplicate_indices = np.sort(
        order[ids[order] > np.repeat(min_ids, arrays.run_lengths(starts, len(ids)))]
    )
    yield writer.reply(ids[duplicate_indices], hashes[duplicate_indices])
    if not writer.is_final:
        # Sorted ids compress very well, as do the bucket bits shared by all records in a block.
        id_order = np.argsort(min_ids)
        indices = order[starts[id_order]]
        unique_windows = np.stack(
            [hashes[indices], buckets[indices], min_ids[id_order]]
        )
        yield writer.forward(
            unique_windows[1],
            lambda rows: blocks.pack(unique_windows.take(rows, axis=1)),
        )


def _remove_windows(
    text: bytes, duplicate_hashes: np.ndarray, window: int
) -> tuple[int, int, list, bytes]:
    if not len(duplicate_hashes):
        all_words = text.split()
        return len(all_words), 0, [], b" ".join(all_words)
    words = arrays.WordBatch([text])
    starts, hashes = _hash_windows(words, window)
    starts = starts[np.isin(hashes, duplicate_hashes)]
    spans, segments = arrays.remove_spans(words.per_text[0], starts, starts + window)
    return (
        len(words.hashes),
        sum(end - start for start, end in spans),
        spans,
        b" ".join(chain.from_iterable(segments)),
    )
