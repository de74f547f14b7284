"""Sharding by extendible hashing (Fagin et al., 1979), using only DataFrame operations.

Each shard is a bucket of rows that share a hash prefix. All rows start in a single bucket, and a bucket is split on its
next bit only if it exceeds the byte limit. Adding documents therefore affects only the shards they hash to.

The directory maps a fixed-length hash prefix, a *slot*, to the depth of its bucket. Slots that are still too large move
to a deeper directory page, so a few deep buckets do not force the whole directory to double.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.frames import skew_safe_join, materialise
from wearcast.operators.slices import add_row_number

SHARD_BYTES = 64 * 2**20
_SPARE_BITS = 2
_BITS_PER_PAGE = 8


@dataclass(frozen=True)
class _DirectoryPage:
    """Maps each ``slot`` (a hash prefix of length ``bits``) to its ``bucket`` (``depth`` and ``rows_per_part``)."""

    bits: int
    slots: DataFrame


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the ``shard`` column so that no shard has more than ``max_bytes`` of text.

    A shard's name is ``s`` followed by the binary prefix of the ``key`` hash that its rows share. Null keys are hashed
    like any other value, and null text counts as zero bytes. Rows with the same key cannot be split by a longer prefix;
    if they exceed the limit, they overflow into parts suffixed ``-0``, ``-1`` and so on. A single text that exceeds the
    limit gets its own shard.
    """
    return _unwrap_rows(_compute_shard_assignments(docs, max_bytes, key))


def write_shards(
    docs: DataFrame,
    out_dir: str,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Write each shard from ``assign_shards`` as one Parquet file in ``<out_dir>/shard=<name>``, and read them back.

    Rows are ordered pseudo-randomly within each shard for training, which also spreads out rows with the same key.
    ``out_dir`` must not already exist.
    """
    copy_no = F.row_number().over(Window.partitionBy("shard", "hash").orderBy("hash"))
    by_shard = (
        _compute_shard_assignments(docs, max_bytes, key)
        .repartition("shard")
        .withColumn("copy_no", copy_no)
    )
    rows = _unwrap_rows(
        by_shard.sortWithinPartitions("shard", F.xxhash64("hash", "copy_no"))
    )
    rows.write.parquet(out_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(rows.schema).parquet(out_dir)


def with_shard_sizes(sharded: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``shard`` and ``n_bytes``, with the totals ``shard_bytes`` and ``shard_docs``."""
    rows = materialise(sharded.select("doc_id", "shard", _n_bytes().alias("n_bytes")))
    totals = materialise(
        rows.groupBy("shard").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")
        )
    )
    return skew_safe_join(rows, totals, ["shard"], "doc_id").select(
        *rows.columns, "shard_bytes", "shard_docs"
    )


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _hash_prefix(hash_col: str, bits: int | str) -> Column:
    return F.expr(f"if({bits} = 0, 0L, shiftrightunsigned({hash_col}, 64 - {bits}))")


def _unwrap_rows(assigned: DataFrame) -> DataFrame:
    names = [
        name
        for name in assigned.schema["row"].dataType.names
        if name.lower() != "shard"
    ]
    return assigned.select(*(F.col("row")[name].alias(name) for name in names), "shard")


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int, key: Sequence[Column | str]
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``hash`` and ``shard``."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(*key).alias("hash"),
        _n_bytes().alias("n_bytes"),
    )
    pages = _build_directory(materialise(rows.drop("row")), max_bytes)
    for page in pages:
        slots = page.slots.selectExpr("slot", f"bucket AS bucket_{page.bits}")
        rows = skew_safe_join(
            rows.withColumn("slot", _hash_prefix("hash", page.bits)),
            slots,
            ["slot"],
            "hash",
            "left",
        )
    assigned = rows.withColumn(
        "bucket", F.coalesce(*(f"bucket_{page.bits}" for page in pages))
    ).selectExpr(
        "row",
        "hash",
        "'s' || left(lpad(bin(hash), 64, '0'), bucket.depth) AS shard",
        "bucket.rows_per_part",
    )
    if all(page.slots.where("bucket.rows_per_part > 0").isEmpty() for page in pages):
        return assigned
    overflow_rows = materialise(
        assigned.where("rows_per_part > 0").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    numbered = add_row_number(overflow_rows, ["hash"], ["serial"], "place")
    parts = numbered.withColumn(
        "shard", F.expr("concat(shard, '-', place DIV rows_per_part)")
    )
    return assigned.where("rows_per_part = 0").union(parts.select(assigned.columns))


def _build_directory(pending: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    """Build directory pages covering every row of ``pending``, a materialised DataFrame of ``hash`` and ``n_bytes``."""
    n_shards = (pending.agg(F.sum("n_bytes")).first()[0] or 0) // max_bytes
    pages = []
    min_depth = 0
    bits = n_shards.bit_length() + _SPARE_BITS
    while True:
        with_slots = pending.withColumn("slot", _hash_prefix("hash", bits))
        row_stats = with_slots.selectExpr(
            "*", "1L AS n_rows", "n_bytes AS longest", "hash AS low", "hash AS high"
        )
        slot_stats = materialise(_aggregate_totals(row_stats, "slot"))
        page = _DirectoryPage(
            bits, materialise(_buckets(slot_stats, min_depth, bits, max_bytes))
        )
        pages.append(page)
        if page.slots.count() == slot_stats.count():
            return pages
        pending = materialise(
            skew_safe_join(with_slots, page.slots, ["slot"], "hash", "left_anti").drop(
                "slot"
            )
        )
        min_depth = bits + 1
        bits = min(64, bits + _BITS_PER_PAGE)


def _aggregate_totals(stats: DataFrame, *group_cols: str) -> DataFrame:
    aggregations = {
        "n_bytes": F.sum,
        "n_rows": F.sum,
        "longest": F.max,
        "low": F.min,
        "high": F.max,
    }
    return stats.groupBy(*group_cols).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _buckets(
    slot_stats: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest bucket that fits in ``max_bytes`` or cannot be split; omit slots with none."""
    expanded = slot_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    expanded = expanded.withColumn("prefix", _hash_prefix("low", "depth"))
    eligible_buckets = _aggregate_totals(expanded, "depth", "prefix").where(
        f"n_bytes <= {max_bytes} OR low = high"
    )
    overflows = f"n_bytes > {max_bytes} AND n_rows > 1"
    bucket = F.expr(
        f"struct(depth, if({overflows}, greatest({max_bytes} DIV longest, 1), 0) AS rows_per_part)"
    )
    candidates = expanded.select("slot", "depth", "prefix").join(
        eligible_buckets, ["depth", "prefix"]
    )
    return candidates.groupBy("slot").agg(F.min(bucket).alias("bucket"))
