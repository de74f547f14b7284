"""SimHash near-deduplication with deletion-variant signatures (Zhang et al., "HmSearch", 2013).

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Each fingerprint is therefore indexed under 64 *signatures*, each a segment with one wildcard bit. An
equi-join on the signature finds all candidate pairs, and the Hamming distance is verified in the join.

Identical fingerprints are indexed once. A signature shared by many fingerprints is a *hot key* and is not joined row by
row. Its fingerprints are hash-partitioned into tiles, which are compared pairwise in NumPy and emit only enough edges
to preserve connectivity. A signature that would need many tiles is first refined with each of k + 1 blocks of the
remaining bits, since near-duplicate fingerprints must match on at least one block.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm import arrays
from wearcast.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from wearcast.llm.documents import wrap_rows, row_key, text_bytes
from wearcast.llm.frames import (
    skew_safe_join,
    salted_join,
    materialise,
    with_group_aggregate,
)

SEED = 42
_SIGNATURE_KEYS = ["wildcard", "bits"]
_REFINED_SIGNATURE_KEYS = ["wildcard", "block", "bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its component.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. Texts with no words have
    fingerprint 0 and are treated like any other. Grouping depends only on the text, even for rows with a duplicate or
    null id. ``component_id`` is null if every id in the group is null.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    labelled = with_group_aggregate(
        grouped, ["root"], "key", "component_id", F.min, "doc_id"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``, choosing the smallest id (nulls last)."""
    retained_keys = materialise(
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return (
        wrap_rows(docs)
        .dropDuplicates(["key"])
        .join(retained_keys.hint("merge"), "key")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash as a signed long, by strict bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles count each time, and a text shorter than ``shingle_words`` is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    hot_threshold: int = 32,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all near-duplicate pairs.

    Signatures with more than ``hot_threshold`` fingerprints are verified in tiles of about ``tile_size`` fingerprints.
    Neither parameter affects the components.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16")
    segments = [
        _bit_mask(bits) for bits in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]
    segment_by_bit = [
        next(segment for segment in segments if segment >> bit & 1) for bit in range(64)
    ]
    masks = _long_array(
        [segment & ~_bit_mask([bit]) for bit, segment in enumerate(segment_by_bit)]
    )
    variants = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("wildcard", "mask")
    )
    variants = variants.selectExpr(
        "wildcard", "fingerprint & mask AS bits", "fingerprint"
    )

    hot_keys = materialise(
        variants.groupBy(_SIGNATURE_KEYS)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > hot_threshold)
    )
    if not (max_size := hot_keys.agg(F.max("size")).first()[0]):
        return _join_on_signature(variants, segments, max_distance)
    cold_rows, hot_rows = (
        skew_safe_join(variants, hot_keys, _SIGNATURE_KEYS, "fingerprint", how)
        for how in ("left_anti", "inner")
    )

    # Refinement replicates each row once per block, so it only helps when there would be more tiles than blocks.
    refine_threshold = (max_distance + 1) * tile_size
    with_sizes = hot_rows.where(F.col("size") <= refine_threshold).withColumn(
        "block", F.lit(-1)
    )
    if max_size > refine_threshold:
        refined = _refine_signatures(
            hot_rows.where(F.col("size") > refine_threshold).drop("size"),
            segment_by_bit,
            max_distance,
        )
        with_sizes = with_sizes.unionByName(
            with_group_aggregate(
                refined, _REFINED_SIGNATURE_KEYS, "fingerprint", "size", F.sum, F.lit(1)
            )
        )
    tiles = materialise(_build_tiles(with_sizes, tile_size))
    return _join_on_signature(cold_rows, segments, max_distance).union(
        _join_tiles(tiles, segments, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and ``root``, its group's representative fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(batches):
        for chunk in arrays.iter_text_chunks(batches):
            values = [
                fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    rows = docs.select(
        row_key().alias("key"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    fingerprinted = materialise(
        rows.mapInArrow(
            compute_fingerprints, rows.drop("text").schema.add("fingerprint", "long")
        )
    )
    # Each fingerprint explodes into 64 rows, so use more partitions than the input size suggests.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = materialise(
        fingerprinted.select("fingerprint").distinct().repartition(n_partitions)
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprinted, roots, ["fingerprint"], "key", "left")
    return materialise(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed long with the given bit positions set."""
    return sum(-(2**63) if bit == 63 else 2 ** int(bit) for bit in bits)


def _long_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _join_on_signature(
    variants: DataFrame, segments: Sequence[int], max_distance: int
) -> DataFrame:
    """Self-join on the signature to find fingerprint pairs within ``max_distance`` bits.

    A pair can share many signatures but is emitted only for its canonical one. In the first segment with at most one
    differing bit, the canonical wildcard is that bit, or the segment's lowest bit if none differs.
    """
    left, right = (
        variants.withColumnRenamed("fingerprint", name) for name in ("node", "root")
    )
    diff_bits = F.col("node").bitwiseXOR(F.col("root"))
    wildcard_masks = []
    for segment in segments:
        segment_diff = diff_bits.bitwiseAND(F.lit(segment).cast("long"))
        wildcard_masks.append(
            F.when(segment_diff == 0, segment & -segment).when(
                F.bit_count(segment_diff) == 1, segment_diff
            )
        )
    is_canonical = F.coalesce(*wildcard_masks) == F.expr("shiftleft(1L, wildcard)")
    pairs = left.join(right.hint("merge"), _SIGNATURE_KEYS).where("node > root")
    return pairs.where((F.bit_count(diff_bits) <= max_distance) & is_canonical).select(
        "node", "root"
    )


def _refine_signatures(
    variants: DataFrame, segment_by_bit: Sequence[int], max_distance: int
) -> DataFrame:
    """Explode each variant into one row per block of bits outside its segment, adding that block to the signature."""
    other_bits = (
        [bit for bit in range(64) if not segment >> bit & 1]
        for segment in segment_by_bit
    )
    masks = F.array(
        *(
            _long_array(
                [_bit_mask(block) for block in np.array_split(bits, max_distance + 1)]
            )
            for bits in other_bits
        )
    )
    per_block = variants.select(
        "*", F.posexplode(masks[F.col("wildcard")]).alias("block", "mask")
    )
    return per_block.withColumn("bits", F.expr("bits | (fingerprint & mask)")).drop(
        "mask"
    )


def _build_tiles(variants: DataFrame, tile_size: int) -> DataFrame:
    tiled = variants.where("size > 1").withColumn(
        "tile", F.pmod(F.hash("fingerprint"), F.ceil(F.col("size") / tile_size))
    )
    return tiled.groupBy(*_REFINED_SIGNATURE_KEYS, "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )


def _join_tiles(
    tiles: DataFrame, segments: Sequence[int], max_distance: int
) -> DataFrame:
    """Compare each tile with itself and earlier tiles of its signature, and return edges connecting near-duplicates."""

    def iter_canonical_pairs(batches) -> Iterator[np.ndarray]:
        for batch in batches:
            sides = (
                map(arrays.list_values, batch[name]) for name in ("later", "members")
            )
            for wildcard, left, right in zip(batch["wildcard"].to_pylist(), *sides):
                rows, columns = np.nonzero(
                    _bit_count(left[:, None] ^ right) <= max_distance
                )
                pairs = np.stack([left[rows], right[columns]])
                diff_bits = pairs[0] ^ pairs[1]
                if diff_bits.any():
                    yield pairs[
                        :,
                        _find_canonical_wildcards(diff_bits, segments)
                        == _bit_mask([wildcard]),
                    ]

    later_tiles = tiles.selectExpr(
        *_REFINED_SIGNATURE_KEYS,
        "explode(sequence(0, tile)) AS tile",
        "members AS later",
    )
    tile_pairs = later_tiles.join(
        tiles.hint("merge"), [*_REFINED_SIGNATURE_KEYS, "tile"]
    ).select("wildcard", "later", "members")
    return tile_pairs.mapInArrow(
        lambda batches: contract_to_stars(iter_canonical_pairs(batches)), EDGE_SCHEMA
    )


def _find_canonical_wildcards(
    diff_bits: np.ndarray, segments: Sequence[int]
) -> np.ndarray:
    """Return the wildcard bit mask of each pair's canonical signature; see ``_join_on_signature``."""
    masks = np.zeros_like(diff_bits)
    for segment in reversed(segments):
        segment_diff = diff_bits & segment
        masks = np.where(
            segment_diff == 0,
            segment & -segment,
            np.where(_bit_count(segment_diff) == 1, segment_diff, masks),
        )
    return masks


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
