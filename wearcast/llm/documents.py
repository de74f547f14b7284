"""Column expressions and helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a non-null join key that sorts by id (nulls last) and distinguishes different texts with the same id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    # Cast to nullable to match the schema read back from Parquet; a cast inside a join would hide its partitioning.
    return F.struct(doc_id, F.xxhash64(text_or_empty())).cast(
        "struct<doc: long, checksum: long>"
    )


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes, the input schema that tasks expect."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``key``, so temporary columns cannot collide with the caller's."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
