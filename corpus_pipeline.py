"""From raw documents to training shards: quality rules, near-deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and returns rows with
the columns of ``docs``. Handling of nulls, empty texts, duplicate rows and extra columns is defined by the underlying
operator. Empty input produces empty output.

    python corpus_pipeline.py --data tables/ --output shards/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wearcast import session
from wearcast.llm import decontamination, mixing, quality, sharding, simhash
from wearcast.llm.frames import materialise
from wearcast.sources.shared import new_temp_path
from wearcast.sources.tables import read_repartitioned, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy. Null texts count as too short."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return simhash.deduplicate_by_simhash(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.keep_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights 1, 2, 3. A document appears up to three times and keeps its ID."""
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs))


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write shards to ``out_dir`` (default: a shared temp path) and read them back with a ``shard`` column."""
    return sharding.write_shards(docs, out_dir or new_temp_path(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising intermediate results as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return write_shards(spark, docs, sf_dir, out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    arguments = parser.parse_args()
    run(session.builder().getOrCreate(), arguments.data, arguments.output).groupBy(
        "shard"
    ).count().show()
