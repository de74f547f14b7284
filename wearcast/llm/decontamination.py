"""Benchmark decontamination: detect benchmark items in documents, even with changed numbers, names or units.

Items and documents are normalised into templates, and their token windows are joined on hash. Windows that match at the
same offset form an *alignment*. An alignment is valid if it covers enough words and its slots map one-to-one: each item
value is always replaced by the same value, and distinct values stay distinct. Windows are also joined with their slot
values intact, which catches verbatim copies whose names are not detected because their case has changed.

A size-bounded bitmap of the item hashes filters out nearly all corpus windows before the join. Items with the same
template and documents with the same matching windows are deduplicated, so large groups are joined only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.llm import arrays
from wearcast.llm.documents import wrap_rows, row_key, text_bytes
from wearcast.llm.frames import (
    broadcast_if_small,
    skew_safe_join,
    salted_join,
    materialise,
)
from wearcast.llm.templates import TemplateBatch, TokenBatch

# Caps the bitmap at 2**27 bits (16 MiB). A denser bitmap gives more false positives, but never false negatives.
MAX_BITMAP_BITS = 27
_ITEM_WINDOWS_SCHEMA = (
    "template long, hash long, item_place long, roles array<long>, word_places array<long>, "
    "first_token long, last_token long, n_tokens long, is_verbatim boolean"
)
_N_WORDS_SQL = "size(array_distinct(flatten(collect_set(word_places)))) AS n_words"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window, shortest_item: tokens per window, and minimum item length. Items shorter than a window are matched whole.
        min_words: minimum number of words in an alignment, excluding placeholders and numbers.
        min_tokens, min_share: matches must cover either this number or this fraction of the item's tokens.
        max_conflicts: maximum fraction of conflicting slot replacements in an alignment. Conflicts can occur when two
            quantities are equal by chance.
    """

    window: int = 8
    shortest_item: int = 5
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.8
    max_conflicts: float = 0.15


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag each row of ``docs`` that contains an item from ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and ``reparameterised`` for the
    item with the highest coverage. Clean rows have a null ``item_id`` and a coverage of 0.

    Items are deduplicated by template, keeping the smallest id. Items that are null or too short never match. Each row
    is evaluated on its own text, even if its id is null or duplicated.
    """
    return (
        docs.select(row_key().alias("key"), "doc_id")
        .join(_find_contaminated_rows(docs, benchmark, settings), "key", "left")
        .withColumn("contaminated", F.col("n_items").isNotNull())
        .select(
            "doc_id",
            "contaminated",
            "n_items",
            "best.item_id",
            "best.coverage",
            "best.reparameterised",
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def keep_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with all their columns."""
    contaminated_keys = materialise(
        _find_contaminated_rows(docs, benchmark, settings).select("key")
    )
    return (
        wrap_rows(docs)
        .join(broadcast_if_small(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``key`` of each contaminated row, with ``n_items`` and the ``best`` matching item."""
    items = materialise(
        _with_template_hash(benchmark.select("item_id", text_bytes().alias("text")))
    )
    windows = materialise(_build_item_windows(items, settings))
    candidates = materialise(_build_document_windows(docs, windows))
    hashes = materialise(windows.select("hash").distinct())
    hits = materialise(
        _with_hit_profile(skew_safe_join(candidates, hashes, ["hash"], "key"))
    )

    item_ids = items.groupBy("template").agg(F.min("item_id").alias("item_id"))
    leaks = _find_leaks(
        _match_windows(hits.drop("key").distinct(), windows, settings), settings
    )
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("order"),
            "item_id",
            "coverage",
            "reparameterised",
        )
    )
    leaks_with_ids = salted_join(materialise(leaks), item_ids, ["template"], "profile")
    profile_results = leaks_with_ids.groupBy("profile").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return salted_join(
        hits.select("key", "profile").distinct(), profile_results, ["profile"], "key"
    )


def _with_hit_profile(hits: DataFrame) -> DataFrame:
    """Make positions relative to each row's first hit and add ``profile``, a hash of the row's hits.

    Rows with the same profile get the same result.
    """
    row_window = Window.partitionBy("key")
    relative_hits = (
        hits.repartition("key")
        .distinct()
        .withColumn("place", F.col("place") - F.min("place").over(row_window))
    )
    return relative_hits.withColumn(
        "profile", F.bit_xor(F.xxhash64("hash", "place", "tokens")).over(row_window)
    )


def _match_windows(
    hits: DataFrame, windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join ``hits`` to the matching item ``windows`` and add ``shift``, the offset between their positions.

    A placeholder-only window matches any numeric table at every position, but adds no words to an alignment. Such
    windows are therefore joined only at offsets where other windows cover enough words, as no other offset can qualify.
    """
    is_placeholder_only = F.expr("NOT is_verbatim AND size(word_places) = 0") & F.lit(
        settings.min_words > 0
    )
    word_windows = windows.where(~is_placeholder_only)
    placeholder_windows = windows.where(is_placeholder_only)
    matches = skew_safe_join(hits, word_windows, ["hash"], "profile").withColumn(
        "shift", F.expr("place - item_place")
    )
    if placeholder_windows.isEmpty():
        return matches
    alignments = (
        matches.where("NOT is_verbatim")
        .groupBy("profile", "template", "shift")
        .agg(F.expr(_N_WORDS_SQL))
    )
    eligible_alignments = materialise(
        alignments.where(F.col("n_words") >= settings.min_words).drop("n_words")
    )
    candidates = skew_safe_join(
        eligible_alignments, placeholder_windows, ["template"], "profile"
    ).withColumn("place", F.expr("item_place + shift"))
    return matches.unionByName(candidates.join(hits, ["profile", "hash", "place"]))


def _find_leaks(matches: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return ``coverage`` and ``reparameterised`` for each ``profile`` and ``template`` that meets the thresholds."""
    matches_with_slots = matches.withColumns(
        {
            "places": F.expr("sequence(first_token, last_token)"),
            "slots": F.expr(
                "filter(arrays_zip(roles, tokens), slot -> slot.roles >= 0)"
            ),
        }
    )
    alignments = matches_with_slots.groupBy(
        "profile", "template", "n_tokens", "is_verbatim", "shift"
    ).agg(
        F.expr("array_distinct(flatten(collect_set(places))) AS places"),
        F.expr("array_distinct(flatten(collect_set(slots))) AS slots"),
        F.expr(_N_WORDS_SQL),
    )
    # The mapping is one-to-one if the number of replacements equals the number of distinct values on each side.
    n_values = F.least(
        F.size(F.array_distinct("slots.roles")),
        F.size(F.array_distinct("slots.tokens")),
    )
    is_consistent = F.size("slots") - n_values <= settings.max_conflicts * F.size(
        "slots"
    )
    valid_alignments = alignments.where(
        is_consistent & (F.col("n_words") >= settings.min_words)
    )
    item_coverage = valid_alignments.groupBy("profile", "template", "n_tokens").agg(
        F.expr("size(array_distinct(flatten(collect_set(places)))) AS n_covered"),
        F.expr(
            "size(flatten(collect_set(places) FILTER (WHERE is_verbatim))) AS n_verbatim"
        ),
    )
    return (
        item_coverage.withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))
        .where(
            (F.col("n_covered") >= settings.min_tokens)
            | (F.col("coverage") >= settings.min_share)
        )
        .selectExpr(
            "profile",
            "template",
            "coverage",
            "n_verbatim < n_covered AS reparameterised",
        )
    )


def _with_template_hash(items: DataFrame) -> DataFrame:
    def hash_templates(batches):
        for chunk, templates in _iter_template_chunks(batches):
            yield chunk.append_column(
                "template", pa.array(templates.canonical.identities())
            )

    return items.mapInArrow(hash_templates, f"{items.schema.toDDL()}, template long")


def _build_item_windows(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return every item window in verbatim form, and also in template form if it contains a placeholder."""
    min_width = max(1, min(settings.shortest_item, settings.window))

    def extract_windows(batches):
        for chunk, templates in _iter_template_chunks(batches):
            for is_verbatim, tokens in (
                (True, templates.plain),
                (False, templates.canonical),
            ):
                widths = np.minimum(tokens.counts, settings.window)
                roles = tokens.roles()
                word_positions = np.where(
                    tokens.is_word,
                    np.arange(len(roles)) - tokens.firsts[tokens.text_no],
                    -1,
                )
                for width in np.unique(widths[widths >= min_width]).tolist():
                    starts = arrays.window_starts(tokens.text_no, width)
                    starts = starts[widths[tokens.text_no[starts]] == width]
                    starts = starts[
                        is_verbatim | (tokens.n_words(starts, width) < width)
                    ]
                    hashes = arrays.RollingHash(tokens.symbols).of(starts, width)
                    text_no = tokens.text_no[starts]
                    base_columns = _build_window_columns(
                        chunk["template"], tokens, hashes, starts, width, roles
                    )
                    first, end = (
                        tokens.bounds[np.stack([starts, starts + width])]
                        - templates.plain.firsts[text_no]
                    )
                    extra_columns = [
                        first,
                        end - 1,
                        templates.plain.counts[text_no],
                        np.full(len(starts), is_verbatim),
                    ]
                    yield pa.record_batch(
                        [
                            *base_columns,
                            _gather_window_values(word_positions, starts, width),
                            *extra_columns,
                        ],
                        schema.names,
                    )

    schema = StructType.fromDDL(_ITEM_WINDOWS_SCHEMA)
    return (
        items.mapInArrow(extract_windows, schema)
        .withColumn("word_places", F.array_remove("word_places", -1))
        .distinct()
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the template and verbatim document windows that pass the bitmap filter built from ``item_windows``.

    Verbatim windows have no slots to align, so their position is null and repeats within a text count as one hit.
    """
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("roles"))
    ).first()
    prefix_bits = min(MAX_BITMAP_BITS, n_windows.bit_length() + 11)
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_hash_bitmap(item_windows, prefix_bits)
    )
    keyed_docs = docs.select(row_key().alias("key"), text_bytes().alias("text"))

    def probe_bitmap(batches):
        for chunk, templates in _iter_template_chunks(batches):
            for is_verbatim, tokens in (
                (True, templates.plain),
                (False, templates.canonical),
            ):
                rolling_hash = arrays.RollingHash(tokens.symbols)
                for width in widths:
                    starts = arrays.window_starts(tokens.text_no, width)
                    hashes = rolling_hash.of(starts, width)
                    bit_indices = (hashes >> np.uint64(64 - prefix_bits)).view(np.int64)
                    hit_indices = np.flatnonzero(
                        bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                    )
                    hit_indices = hit_indices[
                        is_verbatim
                        | (tokens.n_words(starts[hit_indices], width) < width)
                    ]
                    keys, hashes, positions, values = _build_window_columns(
                        chunk["key"],
                        tokens,
                        hashes[hit_indices],
                        starts[hit_indices],
                        width,
                        tokens.values.view(np.int64),
                    )
                    positions = (
                        pa.nulls(len(hit_indices), pa.int64())
                        if is_verbatim
                        else positions
                    )
                    yield pa.record_batch(
                        [keys, hashes, positions, values],
                        ["key", "hash", "place", "tokens"],
                    )

    return keyed_docs.mapInArrow(
        probe_bitmap,
        f"{keyed_docs.select('key').schema.toDDL()}, hash long, place long, tokens array<long>",
    )


def _build_hash_bitmap(item_windows: DataFrame, prefix_bits: int) -> np.ndarray:
    """Build a bitmap indexed by the leading ``prefix_bits`` of a hash, with a bit set for each item window."""
    bit_indices = item_windows.select(
        F.shiftrightunsigned("hash", 64 - prefix_bits).alias("cell")
    )
    bitmasks = (
        bit_indices.groupBy(F.expr("cell DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**prefix_bits // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _iter_template_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TemplateBatch]]:
    for chunk in arrays.iter_text_chunks(batches):
        yield chunk, TemplateBatch(
            [text.decode(errors="replace") for text in chunk["text"].to_pylist()]
        )


def _build_window_columns(
    text_keys: pa.Array,
    tokens: TokenBatch,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    token_values: np.ndarray,
) -> list:
    """Return columns holding each window's text key, hash, position in the text and slice of ``token_values``."""
    text_no = tokens.text_no[starts]
    values = _gather_window_values(token_values, starts, width)
    return [
        text_keys.take(text_no),
        hashes.view(np.int64),
        starts - tokens.firsts[text_no],
        values,
    ]


def _gather_window_values(
    token_values: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, token_values[starts[:, None] + np.arange(width)].ravel()
    )
