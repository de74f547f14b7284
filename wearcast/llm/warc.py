"""Write pages to WARC files with a capture index, and use the index to read them back by byte range.

An archive folder contains ``warc/``, with one gzip member per record, and ``index/``. Each task attempt writes its own
files and only files from successful attempts are indexed, so executor failures cannot cause missing or duplicate
records.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.llm import arrays, capture_index, files, warc_records
from wearcast.llm.frames import (
    broadcast_if_small,
    skew_safe_join,
    salted_join,
    materialise,
)

FILE_BYTES = 2**30
_BYTES_PER_READER = 8 * 2**20
_LINES_PER_BATCH = 10_000


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in ``folder``. Its index lines are ``<URL key> <page id> <time> <file> <offset> <length>``."""

    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = FILE_BYTES,
        block_lines: int = 1000,
    ) -> DataFrame:
        """Write and index one record per row of ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to now.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
        response record and the others get revisit records. A null ``html`` becomes an empty payload, and URLs are
        stored percent-encoded. Duplicate rows each get a record. A row with a null id is always written as a response
        and is never referenced by a revisit.

        Returns the ``prefix`` of each record, which can be passed to ``read`` to look it up.
        """
        folder = self.folder
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{capture_time:%Y%m%d%H%M%S}"

        def write_files(batches):
            page_iter = arrays.iter_rows(arrays.iter_text_chunks(batches))
            lines = []
            page = next(page_iter, None)
            while page:
                name = files.unique_name(".warc.gz")
                with files.create(f"{folder}/warc/{name}") as file:
                    files.append_member(
                        file, warc_records.build_warcinfo_record(name, warc_date)
                    )
                    is_full = False
                    while page and not is_full:
                        offset, length = files.append_member(
                            file,
                            warc_records.build_page_record(*page, warc_date),
                            level=3,
                        )
                        page_id = "-" if page[0] is None else page[0]
                        lines.append(
                            f"{capture_index.url_key(page[1])} {page_id} {timestamp} {name} {offset} {length}"
                        )
                        page, is_full = (
                            next(page_iter, None),
                            offset + length >= file_bytes,
                        )
                        if not page or len(lines) == _LINES_PER_BATCH:
                            yield pa.record_batch({"line": lines})
                            lines = []

        index_df = materialise(
            _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
                write_files, "line string"
            )
        )
        capture_index.write_index(index_df, f"{folder}/index", block_lines)
        return index_df.selectExpr("substring_index(line, ' ', 2) || ' ' AS prefix")

    def read(self, prefixes: DataFrame) -> DataFrame:
        """Read the records whose index line starts with a ``prefix``.

        ``com,example,`` matches the subdomains of example.com and ``com,example)`` matches that host. A ``url_key``
        followed by a space matches the captures of one URL, and the empty prefix matches everything.

        Returns one row per match, with the schema ``warc_records.RECORD_SCHEMA``.
        """
        folder = self.folder
        schema = StructType.fromDDL(warc_records.RECORD_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def read_ranges(batches):
            records, n_bytes = [], 0
            for name, ranges in groupby(
                arrays.iter_rows(batches), key=lambda location: location[0]
            ):
                with files.open_for_reading(f"{folder}/warc/{name}") as file:
                    for _, offset, length in ranges:
                        record = files.read_member(file, offset, length)
                        records.append(warc_records.parse_page_record(record))
                        n_bytes += len(record)
                        if n_bytes >= arrays.CHUNK_BYTES:
                            yield pa.record_batch(list(zip(*records)), arrow_schema)
                            records, n_bytes = [], 0
            if records:
                yield pa.record_batch(list(zip(*records)), arrow_schema)

        matches_df = capture_index.search_index(prefixes, f"{folder}/index").select(
            F.split("line", " ").alias("fields")
        )
        ranges_df = matches_df.selectExpr(
            "fields[3] AS file",
            "bigint(fields[4]) AS offset",
            "bigint(fields[5]) AS length",
        )
        # These small rows expand into much larger records, so Spark must not coalesce their partitions.
        n_partitions = int(
            prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = ranges_df.repartition(
            n_partitions, "file", F.expr(f"offset DIV {_BYTES_PER_READER}")
        )
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, schema
        )


def restore_pages(records: DataFrame) -> DataFrame:
    """Resolve revisits and return the ``page_id``, ``url`` and ``html`` of each record.

    ``html`` is null for a revisit whose response is missing from ``records``.
    """
    records = materialise(records)
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'")
    join_keys = ["refers_to", "payload_digest"]
    payloads_df = responses_df.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    ).dropDuplicates(join_keys)
    resolved_df = salted_join(
        revisits_df.drop("payload"), payloads_df, join_keys, "page_id", "left"
    )
    return responses_df.unionByName(resolved_df).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, the payload as ``text`` and, for revisits, the ``original`` page they refer to."""
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS text",
    )
    # Records store SHA-1 digests, but deduplication uses SHA-256 because SHA-1 collisions can be crafted.
    df = df.withColumn("content", F.unhex(F.sha2("text", 256)))
    hashes_df = materialise(
        df.where(
            F.col("page_id").isNotNull() & (F.length("text") >= min_revisit_bytes)
        ).drop("text")
    )
    groups_df = hashes_df.groupBy("content").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates_df = skew_safe_join(
        hashes_df,
        materialise(groups_df.where("n > 1").drop("n")),
        ["content"],
        "page_id",
    )
    revisits_df = materialise(
        duplicates_df.where("page_id > original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )
    joined_df = df.join(broadcast_if_small(revisits_df), ["page_id", "content"], "left")
    return joined_df.select("page_id", "url", "text", "original")
