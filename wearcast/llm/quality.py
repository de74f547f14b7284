"""Quality filters that reject highly repetitive documents.

Rolling hashes find the repeated word n-grams in each text, for n from 2 to 10. The rules limit the fraction of
characters covered by these n-grams or by duplicate lines. The metrics follow Rae et al., "Scaling Language Models"
(2021). Characters are counted as code points, excluding whitespace.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm import arrays
from wearcast.llm.documents import text_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words, repeat_word_percent: the base rules: minimum word count, and maximum percentage of words inside
            repeated 8-word windows.
        dup_lines, dup_line_chars: maximum fraction of lines that duplicate an earlier line, and of characters in them.
        top_ngram_chars: maximum fraction of characters in the most frequent n-gram, keyed by n. Applies only if the
            n-gram occurs at least three times.
        dup_ngram_chars: maximum fraction of characters in any repeated n-gram, keyed by n. First occurrences are
            counted too, so the defaults are twice the published limits.
        symbols_per_word: maximum number of ``SYMBOLS`` per word.
    """

    min_words: int = 20
    repeat_word_percent: int = 30
    dup_lines: float = 0.4
    dup_line_chars: float = 0.2
    top_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )
    symbols_per_word: float = 0.25

    def character_limits(self) -> dict[str, float]:
        """Return the threshold for each n-gram metric, keyed by column name."""
        top_limits = {
            f"top_{n}gram_chars": limit for n, limit in self.top_ngram_chars.items()
        }
        return top_limits | {
            f"dup_{n}gram_chars": limit for n, limit in self.dup_ngram_chars.items()
        }

    def base_failures(self, metrics: Column) -> dict[str, Column]:
        return {
            "n_words": metrics["n_words"] < self.min_words,
            "n_repeat_words": 100 * metrics["n_repeat_words"]
            > self.repeat_word_percent * metrics["n_words"],
        }

    def failures(self, metrics: Column) -> Column:
        """Return an array column with the names of the metrics that violate their thresholds."""
        char_limits = {"dup_line_chars": self.dup_line_chars, **self.character_limits()}
        violations = {
            **self.base_failures(metrics),
            "n_symbols": metrics["n_symbols"]
            > self.symbols_per_word * metrics["n_words"],
            "n_dup_lines": metrics["n_dup_lines"] > self.dup_lines * metrics["n_lines"],
            **{
                name: metrics[name] > limit * metrics["word_chars"]
                for name, limit in char_limits.items()
            },
        }
        return F.array_compact(
            F.array(
                *(F.when(is_violated, name) for name, is_violated in violations.items())
            )
        )


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute quality metrics for each row and check them against ``thresholds``, without a shuffle.

    Returns ``doc_id``, the metrics as counts, ``base_failed``, ``failures`` (the metrics that violate a threshold) and
    ``kept``. Rows are evaluated independently, so null and duplicate ids have no effect. A text with no words has 0 for
    every metric and is rejected as too short.
    """
    metrics = F.col("measures")
    assessed = docs.select(
        "doc_id", _metrics_column(thresholds).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        reduce(or_, thresholds.base_failures(metrics).values()).alias("base_failed"),
        thresholds.failures(metrics).alias("failures"),
    )
    return assessed.withColumn("kept", F.size("failures") == 0)


def filter_by_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, preserving all columns."""
    with_metrics = docs.select(
        F.struct("*").alias("row"), _metrics_column(thresholds).alias("measures")
    )
    return with_metrics.where(
        F.size(thresholds.failures(F.col("measures"))) == 0
    ).select("row.*")


def _metrics_column(thresholds: QualityThresholds) -> Column:
    names = [*_COUNT_COLUMNS, *thresholds.character_limits()]
    schema = pa.schema(dict.fromkeys(names, pa.int64()))

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_text_chunks([pa.record_batch([texts], ["text"])])
        batches = [
            pa.record_batch(
                _compute_metrics(chunk["text"].to_pylist(), thresholds), schema
            )
            for chunk in chunks
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return metrics_udf(text_bytes())


def _compute_metrics(
    texts: Sequence[bytes], thresholds: QualityThresholds
) -> dict[str, Sequence[int]]:
    words = arrays.WordBatch(texts)
    joined_bytes = np.frombuffer(
        b" ".join(chain([b""], *words.per_text, [b""])), np.uint8
    )
    space_positions = np.flatnonzero(
        joined_bytes[joined_bytes & 0xC0 != 0x80] == ord(" ")
    )
    word_offsets = np.arange(len(space_positions))
    char_offsets = space_positions - word_offsets

    def count_covered(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        """Count the words or characters per text covered by the n-grams at sorted ``starts``; overlaps count once."""
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.hashes)))
        return np.bincount(
            words.text_no[starts], offsets[ends] - offsets[starts], len(texts)
        ).astype(np.int64)

    metrics = {
        "n_words": words.counts,
        "word_chars": char_offsets[words.firsts + words.counts]
        - char_offsets[words.firsts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        **dict(
            zip(
                ("n_lines", "n_dup_lines", "dup_line_chars"),
                zip(*map(_compute_line_metrics, texts)),
            )
        ),
    }
    max_n = max(
        [REPEAT_WINDOW, *thresholds.top_ngram_chars, *thresholds.dup_ngram_chars]
    )
    for n, starts, hashes, counts in _iter_repeated_ngrams(words, max_n):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = count_covered(starts, n, word_offsets)
        if n in thresholds.dup_ngram_chars:
            metrics[f"dup_{n}gram_chars"] = count_covered(starts, n, char_offsets)
        if n in thresholds.top_ngram_chars:
            starts, hashes, counts = (
                column[counts >= 3] for column in (starts, hashes, counts)
            )
            order = np.lexsort(
                (hashes, char_offsets[starts] - char_offsets[starts + n], -counts)
            )
            _, top_indices = np.unique(words.text_no[starts[order]], return_index=True)
            metrics[f"top_{n}gram_chars"] = count_covered(
                starts[np.isin(hashes, hashes[order[top_indices]])], n, char_offsets
            )
    return metrics


def _iter_repeated_ngrams(
    words: arrays.WordBatch, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, hashes, counts)`` for the n-grams repeated within a text, for n from 2 to ``max_n``."""
    rolling_hash = arrays.RollingHash(words.hashes)
    text_salts = arrays.mix64(np.arange(len(words.counts)))
    text_ends = words.firsts + words.counts
    starts = np.arange(len(words.hashes))
    for n in range(2, max_n + 1):
        # An n-gram can repeat only if its (n-1)-gram prefix does, so each iteration checks fewer positions.
        starts = starts[starts + n <= text_ends[words.text_no[starts]]]
        hashes = rolling_hash.of(starts, n) ^ text_salts[words.text_no[starts]]
        counts = arrays.count_occurrences(hashes)
        starts, hashes, counts = (
            column[counts > 1] for column in (starts, hashes, counts)
        )
        yield n, starts, hashes, counts


def _compute_line_metrics(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, lines that duplicate an earlier line, and the characters in those duplicates."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    distinct = set(lines)
    if len(distinct) == len(lines):
        return len(lines), 0, 0
    total_chars, distinct_chars = (
        len(b"".join(group).translate(None, _UNCOUNTED_BYTES))
        for group in (lines, distinct)
    )
    return len(lines), len(lines) - len(distinct), total_chars - distinct_chars
