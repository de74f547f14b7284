"""Deduplication by key and upserts of corrections into stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.errors import DuplicateKeyError
from wearcast.functions.missing import nan_to_null

READOUT_KEY = ("vehicle_id", "time_step")
MESSAGE_PRECEDENCE = ("sent_at", "message_id")
# Maximum size of the bitmap broadcast by ``prefilter_by_keys``, in 64-bit words.
_BITMAP_WORDS = 2**22
# Maximum bitmap size for duplicate keys in a merge, where a false positive only adds one row to the shuffle.
_CONFLICT_BITMAP_WORDS = 2**19


def latest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence``. Nulls rank lowest.

    Spark keeps one row per key in each task before the shuffle, so skewed keys are safe.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, precedence))
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def prefilter_by_keys(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` for a join without shuffling them, keeping every row whose ``key`` is in ``lookup_keys``.

    Key hashes are broadcast as the non-zero words of a fixed-size bitmap (a single-hash Bloom filter). The result may
    include false positives, which become more likely as the bitmap fills up.
    """
    bitmap, might_contain = _build_bitmap(
        lookup_keys, F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
    )
    return rows.join(bitmap, might_contain, "left_semi")


def require_unique(rows: DataFrame, key: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``DuplicateKeyError`` if ``key`` is not unique."""
    duplicates = rows.groupBy(key).count().where("count > 1").take(5)
    if duplicates:
        raise DuplicateKeyError(
            f"{key} is not unique, for example: {', '.join(str(row[key]) for row in duplicates)}"
        )
    return rows


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each workshop report's validation error, or null if the report is valid."""
    validation_error = (
        F.when(F.col("vehicle_id").isNull(), "no vehicle")
        .when(F.col("in_study_repair").isNull(), "no label")
        .when(~F.col("in_study_repair").isin(0, 1), "label is neither 0 nor 1")
    )
    return reports.withColumn("problem", validation_error)


def merge_reports(outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert valid workshop reports into ``outcomes``. Each vehicle's latest report replaces its entire row.

    The applied report's ``reported_at`` and ``update_id`` are retained, so the merge is idempotent and a
    late-arriving older report cannot overwrite a newer one.
    """
    valid_reports = validate_reports(reports).where("problem IS NULL").drop("problem")
    candidates = outcomes.unionByName(valid_reports, allowMissingColumns=True)
    merged = latest_per_key(candidates, ["vehicle_id"], ["reported_at", "update_id"])
    return merged.withColumn(
        "length_of_study_time_step", nan_to_null("length_of_study_time_step")
    )


def merge_messages(readouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert feed messages into the stored readouts, returning one row per vehicle and time step.

    The most recently sent message replaces the entire row, with ties broken by the highest ``message_id``. Keys with
    no message keep the last stored readout in export order. All three ordering columns are retained, so the result
    can be merged again.

    Potential duplicates are detected from the keys alone. All other rows skip the sort and shuffle.
    """
    candidates = readouts.unionByName(
        messages.drop("received_at"), allowMissingColumns=True
    )
    duplicate_keys = candidates.groupBy(*READOUT_KEY).count().where("count > 1")
    bitmap, might_contain = _build_bitmap(
        duplicate_keys, F.xxhash64(*READOUT_KEY), _CONFLICT_BITMAP_WORDS
    )
    maybe_duplicates, unique_rows = (
        candidates.join(bitmap, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_rows.unionByName(
        latest_per_key(
            maybe_duplicates, READOUT_KEY, [*MESSAGE_PRECEDENCE, "readout_id"]
        )
    )


def _build_bitmap(
    rows: DataFrame, key_hash: Column, n_words: int = _BITMAP_WORDS
) -> tuple[DataFrame, Column]:
    """Build a bitmap of ``key_hash`` over ``rows``. Return its non-zero words and a join condition for membership."""
    word_index = F.pmod(key_hash, F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return F.broadcast(bitmap), (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
