"""Queries that run each operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import (
    cross_entropy,
    decontamination,
    mixing,
    personal_data,
    quality,
    sharding,
    simhash,
    substrings,
    suffixes,
    warc,
)
from wearcast.sources.shared import new_temp_path
from wearcast.sources.tables import read_repartitioned, read_table


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality and not flagged as toxic; lower is more similar."""
    target = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy.cross_entropy_difference(
        read_repartitioned(spark, data_dir, "documents"), target
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return a digest of each remaining text."""
    cleaned = substrings.remove_repeated_windows(
        read_repartitioned(spark, data_dir, "documents"), window=50
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(spans)) AS n_spans",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and return a digest of each remaining text."""
    cleaned = suffixes.remove_repeated_bytes(
        read_repartitioned(spark, data_dir, "documents"), min_length=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, whether it passes the quality filter, and any failed rules."""
    assessed = quality.assess_quality(read_repartitioned(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reordered = assessed.select(
        *leading_cols, *(name for name in assessed.columns if name not in leading_cols)
    )
    return reordered.withColumn("failures", F.array_join("failures", ","))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by SimHash, using 4-word shingles and a maximum Hamming distance of 4."""
    groups = simhash.find_near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents"),
        shingle_words=4,
        max_distance=4,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with different numbers, names or units."""
    docs = read_repartitioned(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin weights 1, 2, 3, and return the word count each document contributes."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs),
        mixing.MixSettings(budget=1.0, max_copies=3),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the capture index, and return the record metadata."""
    archive = warc.WarcArchive(out_dir or new_temp_path(spark))
    records = archive.read(
        archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate PII in each text: e-mail and IP addresses, card and phone numbers, and discovered identifiers."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    seed_kinds = [
        kind
        for kind in personal_data.PII_KINDS
        if kind != personal_data.DISCOVERED_KIND
    ]
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def hash_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text, and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.with_shard_sizes(
        sharding.write_shards(docs, out_dir or new_temp_path(spark))
    )
