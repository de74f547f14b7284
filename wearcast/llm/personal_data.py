"""Detect personal data (PII) by bootstrapped contextual extraction, using only DataFrame operations.

Validated e-mail addresses, IP addresses, card and phone numbers are the *seeds*. The one or two words on either side
of a mention are its *patterns*. Patterns and values form a graph that is scored iteratively, as in Snowball (Agichtein
and Gravano, 2000): a pattern's confidence comes from the known values it occurs with, and other identifier-like values
next to a trusted pattern become known values. These are used to score further patterns in the next iteration.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.documents import wrap_rows, row_key, text_or_empty
from wearcast.llm.frames import skew_safe_join, materialise
from wearcast.operators.keys import prefilter_by_keys

# Lookbehinds and possessive quantifiers don't alter matches; they keep matching linear and prevent stack overflows.
PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "identifier": r"(?<![\w./@-])(?=[A-Za-z_./@-]*+[0-9])\w++(?:[./@-]\w++|(?<=[0-9]) [0-9]++)*+",
}
PII_KINDS = tuple(PII_REGEXES)
DISCOVERED_KIND = PII_KINDS[-1]
MIN_IDENTIFIER_LENGTH = 6

_CONTEXT_WORD_REGEX = r"[\p{L}\p{N}]+"
_CONTEXT_CHARS = 80
_PATTERN_KEYS = ["side", "cue"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration limit and thresholds for trusting a pattern.

    Attributes:
        turns: maximum number of scoring iterations. By default, iterate until no new value is found.
        min_support: minimum number of distinct known values that a pattern must occur with.
        min_confidence: minimum pattern confidence, computed over its known values as sum(confidence) / (count + 1).
            Seeds have confidence 1, and a discovered value inherits the confidence of the best pattern that found it.
        unknown_weight: weight of each unknown value in that count. It is below 1 because such values may also be PII.
        min_specificity: minimum fraction of the corpus occurrences of a pattern's words that are next to a value.
    """

    turns: int | None = None
    min_support: int = 3
    min_confidence: float = 0.5
    unknown_weight: float = 0.25
    min_specificity: float = 0.2


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are zero-based, in code points and end-exclusive. Spans are sorted in ``PII_KINDS`` order, then by start.
    Seeds are the leftmost non-overlapping matches of each kind that pass validation; seeds of different kinds may
    overlap. A discovered value is reported wherever it occurs outside a seed. ``examples`` is an optional table whose
    ``value`` column lists identifiers known in advance, such as customer numbers.

    Texts that are null or contain no personal data have no spans. Each row gets the spans of its own text, even if its
    id is null or duplicated.
    """
    spans = F.transform(
        F.coalesce("found", F.array()),
        lambda span: F.struct(
            _kind_name(span).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "confidence")),
        ),
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("kind_no", "start", "end", "confidence"))
    )
    spans_by_row = (
        _detect_spans(docs, settings, examples)
        .groupBy("key")
        .agg(sorted_spans.alias("found"))
    )
    doc_keys = docs.select(row_key().alias("key"), "doc_id")
    return doc_keys.join(spans_by_row, "key", "left").select(
        "doc_id", spans.alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Replace each ``find_personal_data`` span with its kind, e.g. ``<email>``, keeping all rows and columns.

    Overlapping spans are merged and masked with the kind of the first. Texts with no spans, including nulls, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _detect_spans(docs, settings, examples).withColumn(
        "reach", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    masks_by_row = spans.groupBy("key").agg(
        F.expr(
            "array_sort(collect_list(struct(reach, start, kind_no)) FILTER (WHERE start >= reach)) AS masks"
        ),
        F.max("end").alias("tail"),
    )

    def apply_masks(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
            slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), slice_bytes), "UTF-32")

        def build_masked_segment(mask: Column) -> Column:
            return F.concat(
                decode_slice(mask["reach"], mask["start"]),
                F.lit("<"),
                _kind_name(mask),
                F.lit(">"),
            )

        return F.concat(
            F.array_join(F.transform("masks", build_masked_segment), ""),
            decode_slice(F.col("tail"), F.length("row.text")),
        )

    # UTF-32 is fixed-width, so slicing is O(slice length). The one-element array ensures each text is encoded only once.
    masked_text = F.when(
        F.col("masks").isNotNull(),
        F.transform(F.array(F.encode("row.text", "UTF-32")), apply_masks)[0],
    )
    masked_row = F.col("row").withField(
        "text", masked_text.otherwise(F.col("row.text"))
    )
    return (
        wrap_rows(docs)
        .join(masks_by_row.hint("merge"), "key", "left")
        .select(masked_row.alias("row"))
        .select("row.*")
    )


def _kind_name(span: Column) -> Column:
    return F.lit(list(PII_KINDS))[span["kind_no"]]


def _detect_spans(
    docs: DataFrame, settings: BootstrapSettings, examples: DataFrame | None
) -> DataFrame:
    """Return the mentions of seeds and discovered values, each with its ``confidence``."""
    mentions = materialise(_extract_mentions(docs))
    seeds = mentions.where("is_seed").withColumn("confidence", F.lit(1.0))
    seed_values = (
        seeds.select("value")
        if examples is None
        else seeds.select("value").union(examples.select("value"))
    )
    known_values = _bootstrap(
        _build_pattern_graph(docs, mentions, settings), seed_values, settings
    )
    return seeds.unionByName(
        skew_safe_join(mentions.where("NOT is_seed"), known_values, ["value"], "key")
    )


def _case_by_kind(exprs_by_kind: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind_no") == PII_KINDS.index(kind), value)
            for kind, value in exprs_by_kind.items()
        )
    )


def _is_valid() -> Column:
    value = F.col("value")
    digits = F.regexp_replace("value", "[^0-9]", "")
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    luhn_terms = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    passes_luhn = (
        F.aggregate(luhn_terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return _case_by_kind(
        {
            "email": F.lit(True),
            "ip": F.forall(
                F.split(value, r"\."),
                lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
            ),
            "card": F.length(digits).between(13, 19) & passes_luhn,
            "phone": F.length(digits).between(9, 15),
            DISCOVERED_KIND: F.length(value) >= MIN_IDENTIFIER_LENGTH,
        }
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return every regex match with its row ``key``, ``kind_no``, ``value``, offsets and surrounding text."""
    text = F.col("text")
    prefilters = {"email": text.contains("@"), "phone": text.contains("+")}
    matches_by_kind = (
        F.when(
            prefilters.get(kind, F.lit(True)),
            F.regexp_extract_all(text, F.lit(regex), 0),
        )
        for kind, regex in PII_REGEXES.items()
    )
    # Splitting on the same regex gives the gaps between matches, from which offsets and contexts are derived.
    segments = (
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        .where(text.rlike("[0-9@]"))
        .select(
            "key",
            "text",
            F.posexplode(F.array(*matches_by_kind)).alias("kind_no", "values"),
        )
        .where("size(values) > 0")
        .withColumn(
            "gaps",
            _case_by_kind(
                {kind: F.split(text, regex) for kind, regex in PII_REGEXES.items()}
            ),
        )
        .withColumn("next_gaps", F.expr("slice(gaps, 2, size(gaps))"))
        .selectExpr(
            "key",
            "kind_no",
            "posexplode(arrays_zip(values, gaps, next_gaps)) AS (match_no, piece)",
        )
        .where("piece.values IS NOT NULL")
    )
    matches = segments.selectExpr(
        "key",
        "kind_no",
        "match_no",
        "piece.values AS value",
        "length(piece.gaps) + length(piece.values) AS advance",
        f"right(piece.gaps, {_CONTEXT_CHARS}) AS before",
        f"left(piece.next_gaps, {_CONTEXT_CHARS}) AS after",
    ).distinct()
    end = F.sum("advance").over(
        Window.partitionBy("key", "kind_no").orderBy("match_no")
    )
    return matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the seeds and the identifier-like values that do not overlap a seed."""
    valid_matches = (
        _extract_matches(docs)
        .where(_is_valid())
        .withColumn("is_seed", F.col("kind_no") != PII_KINDS.index(DISCOVERED_KIND))
    )
    row_window = Window.partitionBy("key")
    max_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    mentions = valid_matches.withColumn("overlaps", overlaps_seed).where(
        "is_seed OR overlaps IS NOT TRUE"
    )
    return mentions.select(
        "key", "kind_no", "start", "end", "value", "before", "after", "is_seed"
    )


def _extract_context_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_WORD_REGEX), 0)


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return one edge per ``value`` and sufficiently frequent and specific pattern, with the pattern's ``n_values``."""
    contexts = mentions.select(
        "value",
        F.reverse(_extract_context_words("before")).alias("before"),
        _extract_context_words("after").alias("after"),
    )
    patterns_sql = """stack(4,
        'before', get(before, 0), 'before', get(before, 1) || ' ' || get(before, 0),
        'after', get(after, 0), 'after', get(after, 0) || ' ' || get(after, 1)) AS (side, cue)"""
    edges = materialise(
        contexts.selectExpr("value", patterns_sql)
        .where("cue IS NOT NULL")
        .groupBy(*_PATTERN_KEYS, "value")
        .count()
    )
    pattern_counts = edges.groupBy(_PATTERN_KEYS).agg(
        F.count("*").alias("n_values"), F.sum("count").alias("n_mentions")
    )
    frequent_patterns = materialise(
        pattern_counts.where(F.col("n_values") >= settings.min_support)
    )
    pattern_stats = frequent_patterns.join(
        _count_cue_occurrences(docs, frequent_patterns.select("cue")), "cue"
    )
    specific_patterns = materialise(
        pattern_stats.where(
            F.col("n_mentions") >= settings.min_specificity * F.col("n_occurrences")
        )
    )
    return materialise(
        skew_safe_join(edges, specific_patterns, _PATTERN_KEYS, "value").select(
            *_PATTERN_KEYS, "n_values", "value"
        )
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the corpus occurrences of the unigrams and bigrams in ``cues``. The result may include other n-grams."""
    words = docs.select(
        _extract_context_words(text_or_empty()).alias("words")
    ).selectExpr("words", "posexplode_outer(words) AS (i, word)")
    ngrams = words.selectExpr(
        "explode(array(word, word || ' ' || get(words, i + 1))) AS cue"
    )
    return (
        prefilter_by_keys(ngrams, cues, "cue")
        .groupBy("cue")
        .agg(F.count("*").alias("n_occurrences"))
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return ``value`` and ``confidence`` for the seeds and all values discovered through trusted patterns."""
    known_values = materialise(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    smoothed_count = (
        F.count("*") + settings.unknown_weight * (F.max("n_values") - F.count("*")) + 1
    )
    # Round so that summation order cannot push a pattern across the confidence threshold.
    scores = F.count("*").alias("support"), F.round(
        F.sum("confidence") / smoothed_count, 9
    ).alias("confidence")
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    # Every iteration except the last adds at least one value from the graph, so the loop terminates.
    for _ in itertools.count() if settings.turns is None else range(settings.turns):
        trusted_patterns = materialise(
            skew_safe_join(graph, known_values, ["value"], "cue")
            .groupBy(_PATTERN_KEYS)
            .agg(*scores)
            .where(is_trusted)
        )
        max_confidence = F.max("confidence").alias("confidence")
        candidates = (
            skew_safe_join(graph, trusted_patterns, _PATTERN_KEYS, "value")
            .groupBy("value")
            .agg(max_confidence)
        )
        new_values = materialise(candidates.join(known_values, "value", "left_anti"))
        if new_values.isEmpty():
            break
        known_values = materialise(known_values.union(new_values))
    return known_values
