"""Test WARC round trips, the file format (using an independent parser) and index searches. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from tests.helpers import load, create_df
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import capture_index, files, queries, warc_records
from wearcast.llm.capture_index import url_key
from wearcast.llm.warc import WarcArchive, restore_pages

SCHEMA = "page_id bigint, url string, html string"
HOSTS = (
    "example.com",
    "www.example.com",
    "blog.example.com",
    "example.org",
    "examples.com",
)
PAGES = [
    *(
        (
            i,
            f"https://{HOSTS[i % 5]}/p{i % 40}",
            generate_text(30, i) if i % 3 else "same",
        )
        for i in range(3, 300)
    ),
    *(
        (300, None, None),
        (301, "", ""),
        (-5, "http://example.net/", "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n\x00😀"),
    ),
    *(
        (302, "http://example.net/long", generate_text(400_000, 0)),
        (None, None, "same"),
        *[(303, "no-url", "twice")] * 2,
    ),
]


def expected_records(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", first_id) if is_revisit else ("response", None)),
            )
        )
    return sorted(records, key=repr)


def collect_record_metadata(records_df) -> list[tuple]:
    return collect_sorted(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def create_prefixes_df(spark, *prefixes):
    return create_df(spark, "prefix string", zip(prefixes))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WarcArchive:
    warc_archive = WarcArchive((tmp_path_factory.mktemp("archive") / "crawl").as_uri())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warc_archive.write(
            with_conflicting_columns(create_df(spark, SCHEMA, PAGES)),
            file_bytes=20_000,
            block_lines=7,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return warc_archive


def get_local_path(archive: WarcArchive) -> Path:
    return Path(archive.folder.removeprefix("file://"))


def test_round_trip_preserves_pages(spark, archive):
    records_df = archive.read(create_prefixes_df(spark, ""))
    assert collect_record_metadata(records_df) == expected_records(PAGES)
    assert collect_sorted(restore_pages(records_df)) == sorted(
        ((page_id, url, html or "") for page_id, url, html in PAGES), key=repr
    )


def test_small_payloads_are_always_responses(spark, either_plan, tmp_path):
    archive = WarcArchive(str(tmp_path))
    pages = [*PAGES[:20], (400, None, "twice"), *PAGES[-3:]]
    captures_df = archive.write(create_df(spark, SCHEMA, pages), min_revisit_bytes=5)
    assert collect_record_metadata(archive.read(captures_df)) == expected_records(
        pages, 5
    )


def test_files_are_valid_warc_and_revisits_reference_matching_responses(archive):
    headers = []
    for path in get_local_path(archive).glob("warc/*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        offset = 0
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while offset < len(data):
            block_start = data.index(b"\r\n\r\n", offset) + 4
            headers.append(
                dict(re.findall(r"(.+?): (.*)\r\n", data[offset:block_start].decode()))
            )
            offset = block_start + int(headers[-1]["Content-Length"]) + 4
            assert data[offset - 4 : offset] == b"\r\n\r\n"
    headers_by_type = {
        record_type: [
            fields for fields in headers if fields["WARC-Type"] == record_type
        ]
        for record_type in ("response", "revisit")
    }
    digests = {
        fields["WARC-Record-ID"]: fields["WARC-Payload-Digest"]
        for fields in headers_by_type["response"]
    }
    assert len(headers_by_type["response"]) + len(headers_by_type["revisit"]) == len(
        PAGES
    )
    assert all(
        digests[fields["WARC-Refers-To"]] == fields["WARC-Payload-Digest"]
        for fields in headers_by_type["revisit"]
    )


def test_index_search_matches_full_scan(spark, archive):
    prefixes = [
        "com,example)",
        "com,example,",
        "com,example)/p5 ",
        "com,example)/p1",
        "a",
        "org",
        "zz",
        ")/ 300 ",
        None,
    ]
    matches_df = capture_index.search_index(
        create_prefixes_df(spark, *prefixes, *prefixes), f"{archive.folder}/index"
    )
    keys = [
        f"{url_key(url)} {'-' if page_id is None else page_id} "
        for page_id, url, _ in PAGES
    ]
    expected = sorted(
        (prefix, key)
        for prefix in prefixes[:-1]
        for key in keys
        if key.startswith(prefix)
    )
    assert (
        sorted(
            (prefix, " ".join(line.split()[:2]) + " ")
            for prefix, line in matches_df.collect()
        )
        == expected
    )


def test_point_lookup_reads_at_most_two_byte_ranges(spark, archive, monkeypatch):
    parts = sorted(
        map(tuple, spark.read.parquet(f"{archive.folder}/index/parts").collect())
    )
    original_read_member = files.read_member
    byte_ranges = []
    monkeypatch.setattr(
        files,
        "read_member",
        lambda file, *byte_range: byte_ranges.append(byte_range)
        or original_read_member(file, *byte_range),
    )
    prefix = "org,example)/p13 53 "
    part_indices = capture_index._find_prefix_range(
        [first_line for first_line, _ in parts], prefix
    )
    readers = [
        capture_index._IndexPartReader(f"{archive.folder}/index/{parts[i][1]}")
        for i in part_indices
    ]
    assert (
        len([line for reader in readers for line in reader.starting_with(prefix)]) == 1
    )
    assert len(parts) > 1 and 1 <= len(byte_ranges) <= 2


def test_read_ignores_orphan_file_from_failed_attempt(spark, tmp_path):
    archive = WarcArchive(str(tmp_path))
    archive.write(create_df(spark, SCHEMA, PAGES[:5]))
    warc_file = next(tmp_path.glob("warc/*"))
    warc_file.with_name("lost.warc.gz").write_bytes(warc_file.read_bytes()[:-9])
    assert collect_record_metadata(
        archive.read(create_prefixes_df(spark, ""))
    ) == expected_records(PAGES[:5])


def test_corrupt_payload_raises_error():
    record = warc_records.build_page_record(
        1, "http://example.com/", b"intact", None, "2020-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="does not match"):
        warc_records.parse_page_record(record.replace(b"intact", b"broken"))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/a?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://me@m.example.com:8080", "com,example,m:8080)/"),
        ("example.com:443/é x\r\n", "com,example)/%c3%a9%20x%0d%0a"),
        ("http://[::1]/", "[::1])/"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalisation(url, key):
    assert url_key(url) == key


def test_warc_round_trip_query_matches_input_pages(spark, small_corpus):
    pages = [tuple(page.values()) for page in load(small_corpus, "pages").to_pylist()]
    records_df = queries.warc_round_trip(spark, small_corpus)
    assert collect_record_metadata(records_df) == expected_records(pages)
    assert collect_by_id(records_df, "url") == {
        page_id: (url,) for page_id, url, _ in pages
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive = WarcArchive(str(tmp_path))
    assert archive.read(archive.write(create_df(spark, SCHEMA, []))).collect() == []
    assert archive.read(create_prefixes_df(spark, "")).collect() == []
